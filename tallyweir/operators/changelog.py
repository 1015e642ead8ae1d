"""Build a changelog of running cell counts, with an update for every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyweir.functions.labels import LABELS
from tallyweir.operators.logs import partition_for_key
from tallyweir.operators.scan import RunningMax, RunningSum, running
from tallyweir.operators.skew import get_max_group_rows, split_skewed_groups
from tallyweir.operators.tally import (
    CELL_KEY,
    COUNTER_COLUMNS,
    RESULT_KEY,
    format_results,
)
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.session import materialize
from tallyweir.windows import WindowSpec

DEFAULT_OUTPUT_PARTITIONS = 256

# Lineage columns added to the output log's own: the update's sequence number within its key, and
# the position of the input record that produced it.
LINEAGE_SCHEMA = "update_no bigint, source_partition_no bigint, source_offset_no bigint"

_ALL_OFFSETS = range(1 << 52)
_RUNNING_AGGREGATES = {
    **{counter: RunningSum(counter) for counter in COUNTER_COLUMNS},
    "record_time": RunningMax("record_time"),
}


def with_running_counts(
    records: DataFrame,
    order: Sequence[str],
    earlier: DataFrame | None = None,
    cell_rows: int | None = None,
) -> DataFrame:
    """Add the cell's running counts up to and including each windowed record, sorted by ``order``.

    Cells in ``earlier`` resume from the counts given there. ``cell_rows`` is an optional upper
    bound on the number of records per cell.
    """
    increments = _compute_increments(records, earlier)
    return running(
        increments, CELL_KEY, order, _RUNNING_AGGREGATES, group_rows=cell_rows
    ).filter("is_record")


def assign_update_positions(
    records: DataFrame,
    order: Sequence[str],
    earlier: DataFrame | None = None,
    *,
    partitions: int = DEFAULT_OUTPUT_PARTITIONS,
    lanes: int = 1,
    offsets: range = _ALL_OFFSETS,
    lane_rows: int | None = None,
) -> DataFrame:
    """Like ``with_running_counts``, but also assign an output ``new_partition`` and ``new_offset``.

    All updates to a cell go to one partition, at increasing offsets. A partition's cells are hashed
    into ``lanes`` sub-partitions, each with its own slice of ``offsets``. Multiple lanes leave gaps
    in the log, but allow more parallel tasks than partitions. ``lane_rows`` is an optional estimate
    of the number of records in the largest lane.
    """
    lane_order = [*CELL_KEY, *order]
    df = _compute_increments(records, earlier).withColumn(
        "lane", partition_for_key(CELL_KEY, partitions * lanes)
    )
    if lane_rows is not None and lane_rows > get_max_group_rows(df):
        # Splitting a skewed lane takes several passes, so materialize to avoid recomputation.
        df = materialize(df)
    df, blocks = split_skewed_groups(df, ["lane"], lane_order, group_rows=lane_rows)
    # Both scans need the same order, so they share one shuffle and one sort.
    row_number_agg = {"place": RunningSum(col("is_record").cast("int"))}
    df = running(df, ["lane"], lane_order, row_number_agg, blocks, bounded=True)
    # A split lane is re-sorted, so "place" is needed as a tiebreaker for duplicate deliveries.
    cell_order = [*order, "place"] if blocks else order
    df = running(
        df, ["lane", *CELL_KEY], cell_order, _RUNNING_AGGREGATES, blocks, bounded=True
    )
    lane_start = (
        expr(f"lane div {partitions}") * (len(offsets) // lanes) + offsets.start
    )
    return df.filter("is_record").withColumns(
        {
            "new_partition": col("lane") % partitions,
            "new_offset": lane_start + col("place") - 1,
        }
    )


def format_update_log(updates: DataFrame, window: WindowSpec) -> DataFrame:
    """Format ``assign_update_positions`` output for publishing, with ``LINEAGE_SCHEMA`` columns."""
    metadata_cols = [
        "record_time",
        "appended_at",
        col("events").alias("update_no"),
        col("partition_no").alias("source_partition_no"),
        col("offset_no").alias("source_offset_no"),
        col("new_partition").alias("partition_no"),
        col("new_offset").alias("offset_no"),
    ]
    return format_results(updates, window, metadata_cols)


def build_update_log(
    records: DataFrame, order: Sequence[str], window: WindowSpec, **layout
) -> DataFrame:
    """Build the output log for windowed records, passing ``layout`` to ``assign_update_positions``."""
    return format_update_log(assign_update_positions(records, order, **layout), window)


def get_final_counts(running_counts: DataFrame) -> DataFrame:
    """Return each cell's final state. Running values never decrease, so the maximum is the latest."""
    return running_counts.groupBy(*CELL_KEY).agg(
        *(F.max(name).alias(name) for name in _RUNNING_AGGREGATES)
    )


def key_by_source_position(updates: DataFrame) -> DataFrame:
    """Key flattened updates by the partition and offset of their source records."""
    source_position = (col(f"source_{name}").alias(name) for name in POSITION_COLUMNS)
    return updates.select(
        *source_position, *RESULT_KEY, *LABELS, "update_no", "record_time"
    )


def _compute_increments(records: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Convert records to counter increments. ``earlier`` rows have null positions, so sort first."""
    increments = records.withColumns(
        {
            **{label: expr(f"bigint(item_type = '{label}')") for label in LABELS},
            "events": lit(1).cast("long"),
            "record_time": col("event_time"),
            "is_record": lit(True),
        }
    ).drop("item_type", "event_time")
    if earlier is None:
        return increments
    initial_counts = earlier.withColumn("is_record", lit(False))
    return increments.unionByName(initial_counts, allowMissingColumns=True)
