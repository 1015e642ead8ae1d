"""Utilities for handling data skew and limiting broadcast size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyweir.session import materialize, get_shuffle_partitions

MAX_GROUP_ROWS_SETTING = "spark.tallyweir.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

MAX_BROADCAST_ROWS_SETTING = "spark.tallyweir.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20

SPLIT_ID_COLUMN = "_piece"

# Group sizes are estimated by sampling; a group at the limit yields about this many sampled rows.
_ESTIMATE_ROWS = 200
_SPLITS_PER_TASK = 4
_SALT_BUCKETS = 1024
# Spark's storage overhead per field.
_FIELD_BYTES = 8


def broadcast_if_small(df: DataFrame, stored: bool = False) -> DataFrame:
    """Add a broadcast hint if a lookup table is within both the row and byte limits.

    The table is materialized before it is measured, unless ``stored`` indicates it already is.
    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    df = df if stored else materialize(df)
    max_rows = _get_int_setting(
        df, MAX_BROADCAST_ROWS_SETTING, DEFAULT_MAX_BROADCAST_ROWS
    )
    row_bytes = octet_length(struct("*").cast("string")) + _FIELD_BYTES * len(
        df.columns
    )
    row_count, total_bytes = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return (
        broadcast(df)
        if row_count <= max_rows and total_bytes <= MAX_BROADCAST_BYTES
        else df
    )


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the group minimum of ``value_col`` to each row, salting to spread groups across tasks."""
    salted_df = df.withColumn("_salt", pmod(F.hash(value_col), lit(_SALT_BUCKETS)))
    group_min_df = (
        salted_df.groupBy(key_col, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key_col)))
    )
    return salted_df.join(group_min_df, [key_col, "_salt"]).drop("_salt")


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one ordered group that a task may process."""
    return _get_int_setting(df, MAX_GROUP_ROWS_SETTING, DEFAULT_MAX_GROUP_ROWS)


def fits_one_task(df: DataFrame, group_rows: int | None) -> bool:
    """Return whether the maximum group size is known and within the per-task limit."""
    return group_rows is not None and group_rows <= get_max_group_rows(df)


def split_skewed_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    block_cols: Sequence[str] = (),
    group_rows: int | None = None,
    block_sizes_df: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Choose the cheapest way to split ordered groups so that each split fits in one task.

    Returns all rows and the extra columns to partition by: none if no group is oversized,
    otherwise ``block_cols``, plus ``SPLIT_ID_COLUMN`` if a block is still oversized.

    If known, pass an upper bound on group size as ``group_rows``, or per-block counts (in a
    ``rows`` column) as ``block_sizes_df``. Otherwise sizes are estimated from a sample, which does
    not affect query results.
    """
    if fits_one_task(df, group_rows):
        return df, []

    max_rows = get_max_group_rows(df)
    block_key = [*key_cols, *block_cols]
    if block_sizes_df is None:
        fraction = min(1.0, _ESTIMATE_ROWS / max_rows)
        sample_df = df.select(*block_key).sample(fraction, seed=0)
        block_sizes_df = sample_df.groupBy(*block_key).agg(
            (count("*") / fraction).alias("rows")
        )
    group_sizes_df = block_sizes_df.groupBy(*key_cols).agg(
        F.sum("rows").alias("rows"), F.max("rows").alias("in_block")
    )
    total_rows, largest_group_rows, largest_block_rows = group_sizes_df.agg(
        F.sum("rows"), F.max("rows"), F.max("in_block")
    ).first()
    if total_rows is None or largest_group_rows <= max_rows:
        return df, []
    threshold = max(max_rows, total_rows / get_shuffle_partitions(df.sparkSession))
    if largest_block_rows <= threshold:
        return df, list(block_cols)

    # Safe to broadcast: each skewed block exceeds the average partition size, so there are fewer
    # of them than shuffle partitions.
    skewed_blocks_df = broadcast(
        materialize(block_sizes_df.filter(col("rows") > threshold).select(*block_key))
    )
    non_skewed_df = df.join(skewed_blocks_df, block_key, "left_anti").withColumn(
        SPLIT_ID_COLUMN, lit(0)
    )
    split_df = _with_split_ids(
        df.join(skewed_blocks_df, block_key, "left_semi"), [*block_key, *order_cols]
    )
    return split_df.unionByName(non_skewed_df), [*block_cols, SPLIT_ID_COLUMN]


def _with_split_ids(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Assign split IDs by range partitioning on ``order_cols``; source partition breaks ties."""
    split_df = (
        df.withColumn(SPLIT_ID_COLUMN, spark_partition_id())
        .repartitionByRange(
            _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession),
            *order_cols,
            SPLIT_ID_COLUMN,
        )
        .withColumn(SPLIT_ID_COLUMN, spark_partition_id())
    )
    # Range bounds are nondeterministic, so materialize to keep the split IDs stable. Adding 1
    # forces a projection: Spark fails on a bare checkpoint in a self-joined union.
    return materialize(split_df).withColumn(SPLIT_ID_COLUMN, col(SPLIT_ID_COLUMN) + 1)


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
