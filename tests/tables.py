"""Helpers for building small test tables from tuples in schema column order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY_SECONDS = 86_400


def timestamp_at(seconds: float, origin: datetime = EPOCH) -> datetime:
    return origin + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_parquet_file(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    """Write a single Parquet file atomically and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(create_arrow_table(schema, rows), staging_path)
    return str(staging_path.rename(path))


def build_input_rows(
    events: Iterable[tuple], partition: int = 0, first_offset: int = 0
) -> list[tuple]:
    """Build input log rows with sequential offsets from (client, value, event time) tuples."""
    return [
        (partition, offset, timestamp_at(offset), client, (value, event_time))
        for offset, (client, value, event_time) in enumerate(events, first_offset)
    ]
