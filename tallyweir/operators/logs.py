"""Assign log partitions and offsets to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, pmod, shiftright, when, xxhash64

from tallyweir.operators.scan import RunningSum, running
from tallyweir.schemas import POSITION_COLUMNS

# Each new partition receives only a fraction of the source offsets, so its blocks can span more.
_COPY_BLOCK_BITS = 18


def partition_for_key(key_cols: Sequence[str], num_partitions: int) -> Column:
    """Hash the key columns to a partition number in ``[0, num_partitions)``."""
    if num_partitions < 1:
        raise ValueError("a log needs at least one partition")
    return pmod(xxhash64(*key_cols), lit(num_partitions))


def with_offsets(
    df: DataFrame,
    partition_col: str,
    offset_col: str,
    order: Sequence[str],
    blocks: Sequence[Column | str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Assign consecutive offsets from 0 per partition. See ``running`` for the last three arguments."""
    numbered = running(
        df, [partition_col], order, {offset_col: RunningSum(lit(1))}, blocks, bounded
    )
    return numbered.withColumn(offset_col, col(offset_col) - 1)


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    position: Column,
    boundaries: Column,
    max_boundaries: int,
) -> DataFrame:
    """Add the number of ascending ``boundaries`` at or below ``position``, using binary search."""
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = col(output_col) + (1 << bit)
        should_advance = get(boundaries, candidate - 1) <= position
        df = df.withColumn(
            output_col, when(should_advance, candidate).otherwise(col(output_col))
        )
    return df


def repartition_log(log: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate records and assign each a ``new_partition``, by client, and a ``new_offset``.

    Record order is preserved. Records with a null ``client_name`` are distributed evenly.
    """
    new_partition = when(
        col("client_name").isNull(), partition_for_key(POSITION_COLUMNS, num_partitions)
    ).otherwise(partition_for_key(["client_name"], num_partitions))
    return with_offsets(
        log.distinct().withColumn("new_partition", new_partition.cast("int")),
        "new_partition",
        "new_offset",
        order=POSITION_COLUMNS,
        blocks=["partition_no", shiftright("offset_no", _COPY_BLOCK_BITS)],
        bounded=True,
    )
