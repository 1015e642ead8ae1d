"""Settings stored in tables: application deployments and labelling rules.

Settings become literals in a query plan, so they are collected to the driver. They are processed
in chunks of bounded size, and each chunk requires one pass over the input.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby, islice
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallyweir.functions.labels import Rule
from tallyweir.windows import WindowSpec

MAX_SETTINGS_ROWS = 100_000
SETTINGS_PER_PASS = 64

Setting = TypeVar("Setting")


def parse_deployment_windows(
    deployments: DataFrame,
) -> tuple[dict[str, WindowSpec], dict[str, str]]:
    """Return window specs for valid deployments and errors for invalid ones, keyed by app ID."""
    window_specs, errors = {}, {}
    for row in _collect_settings_rows(
        deployments.select("app_id", "window_size", "window_step")
    ):
        try:
            window_specs[row.app_id] = WindowSpec.parse(
                row.window_size, row.window_step
            )
        except ValueError as error:
            errors[row.app_id] = str(error)
    return window_specs, errors


def get_application_ids(deployments: DataFrame) -> list[str]:
    """Return the IDs of the deployed applications."""
    return [row.app_id for row in _collect_settings_rows(deployments.select("app_id"))]


def parse_rule_sets(label_rules: DataFrame) -> dict[str, list[Rule]]:
    """Return each rule set in rank order, skipping rules with null fields or a zero divisor."""
    ranked_rules = label_rules.select(
        "rule_set", "rule_rank", "rule_id", "divisor", "item_type"
    )
    rows = _collect_settings_rows(ranked_rules.dropna().filter(col("divisor") != 0))
    return {
        name: [Rule(row.divisor, row.item_type) for row in rules]
        for name, rules in groupby(sorted(rows), key=lambda row: row.rule_set)
    }


def chunk_settings(settings: Mapping[str, Setting]) -> Iterator[dict[str, Setting]]:
    """Split named settings into chunks small enough for a single query plan."""
    entries = iter(settings.items())
    while chunk := dict(islice(entries, SETTINGS_PER_PASS)):
        yield chunk


def _collect_settings_rows(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a table of settings may hold at most {MAX_SETTINGS_ROWS} rows"
        )
    return rows
