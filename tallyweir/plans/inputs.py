"""Loaders for the dataset tables used by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.operators.records import filter_countable, filter_usable
from tallyweir.sources.files import read_files, read_records, read_updates


def table_path(data_dir: str, name: str = "input_log") -> str:
    """Return the Parquet path of the named table in a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from ``schemas.TABLES``."""
    return read_files(spark, table_path(data_dir, name), schemas.TABLES[name])


def load_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir))


def load_usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable(load_all_records(spark, data_dir))


def load_countable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_countable(load_all_records(spark, data_dir))


def load_published_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_updates(spark, table_path(data_dir, "output_log"))
