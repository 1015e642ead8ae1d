"""Helpers for comparing DataFrames with expected rows or SQL over the same Parquet files."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with UTC timestamps regardless of the system time zone."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def get_sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    """Run a DuckDB query on a dataset and return the result in the same format as ``rows``."""
    return _to_sorted_tuples(_run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that column names, types and rows match the query, with a tolerance for doubles."""
    actual = _cast_timestamps_to_utc(df.toArrow())
    expected = _cast_timestamps_to_utc(_run_sql(data_dir, sql))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if pa.float64() not in actual.schema.types:
        assert not Counter(_to_sorted_tuples(expected)) - Counter(
            _to_sorted_tuples(actual)
        )
        return
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        approx_values = (
            pytest.approx(v, rel=1e-11) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def sort_rows(tuples) -> list[tuple]:
    """Sort tuples with nulls last."""
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def _run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = (
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    return table.cast(pa.schema(fields))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in _cast_timestamps_to_utc(table).columns))
    )
