"""Table-backed state for jobs whose results depend on the order of individual records.

Spark's built-in aggregations process a micro-batch as a whole. They expose neither a partition's
stream time at a given record nor a window's maximum timestamp before the batch, and a stateful
processor would route a hot partition or client through one Python task. These jobs instead process
each micro-batch with the batch operators, which split skewed groups, and merge the result into
tables partitioned by hour. A batch reads and writes only the hourly partitions that it affects.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, unix_millis

from tallyweir.folders import Folder
from tallyweir.operators.lateness import (
    STREAM_TIME_SCHEMA,
    advance_stream_times,
    filter_on_time,
)
from tallyweir.operators.tally import CELL_KEY, CELL_SCHEMA, cell_sums
from tallyweir.sinks.tables import PartitionedTable, Snapshots, hour_partition_sql
from tallyweir.windows import WindowSpec

# Crash recovery rolls back one micro-batch. Older versions are retained for concurrent readers.
STATES_KEPT = 5

# Tables without a timestamp in their key are hash-partitioned by client instead.
CLIENT_BUCKETS = 32

WINDOW_HOUR = hour_partition_sql("unix_millis(window_start)")


class BatchExtent(NamedTuple):
    """Size statistics for a batch of cell counts, and the range of stored state that it affects."""

    events: int
    fullest_cell: int
    earliest_ms: int | None
    parts: set[int]

    @classmethod
    def of(cls, cells_df: DataFrame) -> BatchExtent:
        total_events, max_cell_events, earliest_ms, partitions = cells_df.agg(
            F.sum("events"),
            F.max("events"),
            F.min(unix_millis("window_start")),
            collect_set(expr(WINDOW_HOUR)),
        ).first()
        return cls(
            total_events or 0, max_cell_events or 0, earliest_ms, set(partitions)
        )


class CellTable(PartitionedTable):
    """Running counts for each cell (client and window), partitioned by hour."""

    def __init__(self, folder: Folder):
        super().__init__(folder, CELL_SCHEMA, WINDOW_HOUR, STATES_KEPT)

    def add(
        self, delta_df: DataFrame, batch_id: int, partitions: Collection[int]
    ) -> None:
        """Merge a batch's cell counts, which must fall within ``partitions``, into the table."""
        self.replace(
            merge_cell_counts(self.read(batch_id, partitions), delta_df),
            batch_id,
            partitions,
        )


class PartitionStreamTimes:
    """Per-batch snapshots of each input partition's stream time and number of new rows."""

    def __init__(self, folder: Folder, window: WindowSpec):
        self.table = Snapshots(
            folder, f"{STREAM_TIME_SCHEMA}, new_rows bigint", keep=STATES_KEPT
        )
        self.window = window

    def read(self, before: int) -> DataFrame:
        """Return the stream times at the start of the batch with ID ``before``."""
        return self.table.read(before).drop("new_rows")

    def advance(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        """Save and return the updated stream times after a batch."""
        return self.table.write(
            advance_stream_times(self.read(batch_id), records_df), batch_id
        )

    def admit(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        """Advance stream times with a cached batch and return one row per record and open window."""
        # There is only one row per log partition, so coalesce to avoid a shuffle.
        max_partition_rows = (
            self.advance(records_df, batch_id)
            .coalesce(1)
            .agg(F.max("new_rows"))
            .first()[0]
        )
        return filter_on_time(
            records_df, self.window, self.read(batch_id), max_partition_rows
        )

    def closed_until(
        self, batch_id: int, expected_partitions: int | None = None
    ) -> int | None:
        """Return the window start up to which all partitions have closed windows after a batch.

        The result is in epoch milliseconds, or None if no partitions, or fewer than
        ``expected_partitions``, have delivered a record.
        """
        stream_times_df = self.read(batch_id + 1).coalesce(1)
        num_partitions, min_time_ms = stream_times_df.agg(
            count("*"), F.min(unix_millis("stream_time"))
        ).first()
        return (
            min_time_ms - self.window.retention_ms
            if num_partitions >= (expected_partitions or 1)
            else None
        )


def merge_cell_counts(stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Merge stored and new counts by cell key."""
    return delta_df.unionByName(stored_df).groupBy(*CELL_KEY).agg(*cell_sums())
