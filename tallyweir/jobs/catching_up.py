"""Count the unread backlog of stopped applications and advance their committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    greatest,
    lit,
    zeroifnull,
)

from tallyweir import schemas
from tallyweir.folders import Folder
from tallyweir.jobs.maintenance import WINDOW_DAY
from tallyweir.operators.logs import with_offsets
from tallyweir.operators.skew import broadcast_if_small
from tallyweir.operators.tally import (
    CELL_KEY,
    CELL_SCHEMA,
    format_results,
    cell_sums,
    tally,
)
from tallyweir.session import materialize
from tallyweir.sinks.tables import PartitionedTable, Snapshots, publish_table
from tallyweir.sources.files import read_countable, read_files
from tallyweir.sources.positions import split_by_offset_ranges, get_resume_positions
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec

_CONSUMER_KEY = ["app_id", "partition_no"]
_COUNTED_SCHEMA = "app_id string, partition_no bigint, counted_to bigint"


def catch_up(
    spark: SparkSession,
    input: str,
    commits: str,
    deployments: str,
    output: str,
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Count each stopped application's unread backlog, and return only those counts.

    Merges them into the ``counts`` table before writing the new ``positions``, which the next run
    can use as its commits. Processed offsets are checkpointed in ``counted``, so neither a failure
    between the two writes nor an offset rewind causes double counting.
    """
    counts_table = PartitionedTable(
        Folder(spark, output) / "counts", f"app_id string, {CELL_SCHEMA}", WINDOW_DAY
    )
    checkpoints = Snapshots(Folder(spark, output) / "counted", _COUNTED_SCHEMA)
    version = counts_table.next_number()
    checkpoint_df = checkpoints.read(
        counts_table.commits.note(version - 1)["counted_versions"] if version else 0
    )

    commits_df = read_files(spark, commits, schemas.OFFSET_COMMITS)
    log_df = read_files(spark, input, schemas.INPUT_LOG)
    consumers_df = broadcast_if_small(
        get_resume_positions(
            log_df, commits_df, read_files(spark, deployments, schemas.DEPLOYMENTS)
        )
        .join(checkpoint_df, _CONSUMER_KEY, "left")
        .withColumn("add_from", greatest("resume_offset", "counted_to"))
    )
    range_counts_df = _count_offset_ranges(
        read_countable(spark, input), consumers_df, window
    )

    offsets_df = consumers_df.select(
        *_CONSUMER_KEY, col("next_offset").alias("counted_to")
    ).union(checkpoint_df)
    checkpoints.write(
        offsets_df.groupBy(*_CONSUMER_KEY).agg(F.max("counted_to").alias("counted_to"))
    )
    partitions = counts_table.parts_of(range_counts_df)
    merged_df = _sum_cells_by_app(
        _assign_ranges_to_consumers("add_from", range_counts_df, consumers_df).union(
            counts_table.read(version, partitions)
        )
    )
    counts_table.replace(
        merged_df, version, partitions, {"counted_versions": checkpoints.next_number()}
    )
    publish_table(_build_commits(consumers_df, commits_df), f"{output}/positions")

    backlog_df = _sum_cells_by_app(
        _assign_ranges_to_consumers("resume_offset", range_counts_df, consumers_df)
    )
    result_df = format_results(backlog_df, window, ["app_id"])
    return result_df.select("app_id", *result_df.drop("app_id").columns)


def _count_offset_ranges(
    df: DataFrame, consumers_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compute window counts per offset range, splitting at each consumer's start and end offset."""
    offsets = explode(array("resume_offset", "add_from", "next_offset")).alias(
        "next_offset"
    )
    unread_df = split_by_offset_ranges(df, consumers_df.select("partition_no", offsets))
    return materialize(
        tally(unread_df, window, ["partition_no", "stretch", "client_name"])
    )


def _assign_ranges_to_consumers(
    start_col: str, range_counts_df: DataFrame, consumers_df: DataFrame
) -> DataFrame:
    """Join each offset range's counts to every application that consumes that range."""
    return (
        range_counts_df.join(consumers_df, "partition_no")
        .filter(
            (col("stretch") >= col(start_col)) & (col("stretch") < col("next_offset"))
        )
        .select("app_id", *range_counts_df.drop("partition_no", "stretch").columns)
    )


def _sum_cells_by_app(cells_df: DataFrame) -> DataFrame:
    return cells_df.groupBy("app_id", *CELL_KEY).agg(*cell_sums())


def _build_commits(consumers_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Build commits for the new offsets, with ids continuing after those in ``commits_df``."""
    first_id = commits_df.agg(zeroifnull(F.max("commit_id") + 1)).scalar()
    timestamped_df = consumers_df.withColumn("committed_at", current_timestamp())
    numbered_df = with_offsets(
        timestamped_df.withColumn("run", lit(0)), "run", "place", _CONSUMER_KEY
    )
    commit_id = (first_id + col("place")).alias("commit_id")
    return numbered_df.select(commit_id, *_CONSUMER_KEY, "next_offset", "committed_at")
