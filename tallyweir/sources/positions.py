"""Consumer positions: the offset at which an application starts or resumes each partition.

A position is stored as ``next_offset``, the first unprocessed offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyweir.operators.logs import with_bucket_index
from tallyweir.operators.skew import broadcast_if_small
from tallyweir.sources.settings_tables import get_application_ids

POSITION_SCHEMA = "partition_no bigint, next_offset bigint"

# Limits on the number of terms in the pushdown filter and the number of partitions it covers.
_MAX_FILTER_TERMS = 32
_MAX_FILTERED_PARTITIONS = 10_000


def get_offset_ranges(log: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` (inclusive) and ``next_offset`` (exclusive)."""
    return log.groupBy("partition_no").agg(
        F.min("offset_no").alias("first_offset"),
        (F.max("offset_no") + 1).alias("next_offset"),
    )


def filter_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep each partition's rows at or after its stored position, or all rows if it has none."""
    is_unread = col("next_offset").isNull() | (col("offset_no") >= col("next_offset"))
    return (
        log.filter(_build_offset_pushdown_filter(positions))
        .join(broadcast_if_small(positions, stored=True), "partition_no", "left")
        .filter(is_unread)
        .select(*log.columns)
    )


def get_resume_positions(
    log: DataFrame, commits: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Return the resume and end offsets for each deployed application and partition.

    ``resume_offset`` is the application's latest committed offset, if it is in range. Otherwise
    it resets to the start of the partition for applications set to ``earliest``, and to the end
    for all others. ``next_offset`` is the position to commit after reading the partition.
    """
    latest_commits = commits.groupBy("app_id", "partition_no").agg(
        max_by("next_offset", struct("committed_at", "commit_id")).alias("committed")
    )
    start = col("first_offset")
    end = col("next_offset")
    committed = col("committed")
    resume_offset = (
        when(committed.between(start, end), committed)
        .when(col("reset_offset") == "earliest", start)
        .otherwise(end)
    )
    return (
        get_offset_ranges(log)
        .withColumn(
            "app_id",
            explode(lit(get_application_ids(deployments)).cast("array<string>")),
        )
        .join(deployments, "app_id")
        .join(latest_commits, ["app_id", "partition_no"], "left")
        .select(
            "app_id",
            "partition_no",
            resume_offset.alias("resume_offset"),
            "next_offset",
        )
    )


def split_by_offset_ranges(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Split each partition into offset ranges, dropping records before the first range.

    Adds ``stretch``, the largest of ``start_offsets`` at or below the record's offset. A consumer
    starting at any of those offsets reads whole ranges, so each range is counted once and reused.
    """
    sorted_offsets = sort_array(collect_set("next_offset")).alias("cuts")
    boundaries = broadcast_if_small(
        start_offsets.groupBy("partition_no").agg(sorted_offsets)
    )
    min_offsets = boundaries.select("partition_no", col("cuts")[0].alias("next_offset"))
    max_boundaries = boundaries.agg(zeroifnull(F.max(size("cuts")))).first()[0]
    joined = records.filter(_build_offset_pushdown_filter(min_offsets)).join(
        boundaries, "partition_no"
    )
    return (
        with_bucket_index(
            joined, "passed", col("offset_no"), col("cuts"), max_boundaries
        )
        .filter(col("offset_no") >= col("cuts")[0])
        .select(*records.columns, get("cuts", col("passed") - 1).alias("stretch"))
    )


def _build_offset_pushdown_filter(positions: DataFrame) -> Column:
    """Build a literal predicate that lets the scan skip fully processed files and row groups.

    Partitions with similar offsets share a term, so the filter keeps every unread row but may
    also keep some that were already processed.
    """
    top_positions = positions.orderBy(desc("next_offset")).take(
        _MAX_FILTERED_PARTITIONS
    )
    group_size = len(top_positions) // _MAX_FILTER_TERMS + 1
    terms = (
        f"(partition_no NOT IN ({', '.join(f'{row.partition_no}L' for row in group)})"
        f" OR offset_no >= {group[-1].next_offset}L)"
        for group in (
            top_positions[start : start + group_size]
            for start in range(0, len(top_positions), group_size)
        )
    )
    return expr(" AND ".join(["true", *terms]))
