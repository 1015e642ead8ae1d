"""Shared fixtures. The Spark session uses a time zone with DST to expose UTC assumptions."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyweir import build_session
from tallyweir.operators.skew import MAX_BROADCAST_ROWS_SETTING, MAX_GROUP_ROWS_SETTING
from tallyweir.session import session_defaults
from tests.hostile_data import write_adversarial_data

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyweir-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def large_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> Path:
    return write_adversarial_data(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so small groups count as skewed and no lookup table is broadcast."""
    with session_defaults(
        spark, {MAX_GROUP_ROWS_SETTING: "20", MAX_BROADCAST_ROWS_SETTING: "0"}
    ):
        yield
