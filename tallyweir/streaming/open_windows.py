"""Per-partition window state that retains only open windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    sequence,
    timestamp_millis,
    unix_millis,
)

from tallyweir.functions.labels import LABELS, int32_counters, label_counts, label_sums
from tallyweir.operators.expiry import PARTITION_CELL, with_expiring_record
from tallyweir.operators.lateness import is_window_closed
from tallyweir.operators.tally import tally
from tallyweir.session import cached
from tallyweir.sinks.tables import AppendLog, PartitionedTable
from tallyweir.sources.formats import COUNTED_COLUMNS
from tallyweir.streaming.job import MicroBatchJob
from tallyweir.streaming.settings import StreamSettings
from tallyweir.streaming.state import STATES_KEPT, WINDOW_HOUR, PartitionStreamTimes
from tallyweir.windows import HOUR_MS

_SCHEMA = """
    partition_no bigint, client_name string, window_start timestamp, by3 int, by5 int, by15 int"""


class OpenWindows(MicroBatchJob):
    """Maintain each partition's counts for the windows still open at its own stream time.

    A record is late only if its window is closed, so evicting closed windows after each batch is
    the only late-data handling needed here.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.clocks = PartitionStreamTimes(self.state / "clocks", self.window)
        self.windows = PartitionedTable(
            self.state / "windows", _SCHEMA, WINDOW_HOUR, STATES_KEPT
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        return self.counted(log_df).select(*COUNTED_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            tally(batch_df, self.window, by=["partition_no", "client_name"])
        ) as delta_df:
            self.clocks.advance(
                delta_df.withColumnRenamed("record_time", "event_time"), batch_id
            )
            windows_df, partitions = self.changing_windows(delta_df, batch_id)
            self.windows.replace(
                windows_df.filter(~is_window_closed(self.window)), batch_id, partitions
            )

    def result(self) -> DataFrame:
        """Return the saved state without reading the input."""
        next_batch_id = self.windows.next_number()
        return self.windows.read(next_batch_id).join(
            self.clocks.read(next_batch_id), "partition_no"
        )

    def changing_windows(
        self, delta_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, set[int]]:
        """Merge a batch's counts with the hourly partitions in which it updates or closes windows.

        Returns the merged windows with their new stream times, and the affected hourly partitions.
        """
        starts_df = delta_df.select("window_start").union(self._closing_hours(batch_id))
        partitions = self.windows.parts_of(starts_df)
        windows_df = (
            delta_df.select(*PARTITION_CELL, *LABELS)
            .unionByName(self.windows.read(batch_id, partitions))
            .groupBy(*PARTITION_CELL)
            .agg(*label_sums())
            .select(*PARTITION_CELL, *int32_counters())
        )
        return (
            windows_df.join(self.clocks.read(batch_id + 1), "partition_no"),
            partitions,
        )

    def _closing_hours(self, batch_id: int) -> DataFrame:
        """Return the start of each hour with windows that an input partition closed in this batch."""
        previous_df = self.clocks.read(batch_id).withColumnRenamed(
            "stream_time", "before"
        )
        previous_ms = unix_millis("before")
        current_ms = unix_millis("stream_time")
        first_ms = previous_ms - self.window.retention_ms
        last_ms = least(previous_ms, current_ms - self.window.retention_ms)
        hours = explode(sequence(floor(first_ms / HOUR_MS), floor(last_ms / HOUR_MS)))
        return (
            previous_df.join(self.clocks.read(batch_id + 1), "partition_no")
            .filter(current_ms > previous_ms)
            .select(hours.alias("hour"))
            .select(timestamp_millis(col("hour") * HOUR_MS))
        )


class ExpiringWindows(OpenWindows):
    """Append each evicted window to ``expired``, along with the record that triggered its expiry.

    Partitions need not be known in advance: each expires its windows based on its own stream time.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        schema = f"{_SCHEMA}, expired_by_offset bigint, expired_at timestamp"
        self.expired = AppendLog(self.output / "expired", schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            on_time_df = self.clocks.admit(batch_df.drop("appended_at"), batch_id)
            with cached(
                on_time_df.groupBy(*PARTITION_CELL).agg(*label_counts())
            ) as delta_df:
                windows_df, partitions = self.changing_windows(delta_df, batch_id)
                with cached(windows_df):
                    closed_df = windows_df.filter(is_window_closed(self.window))
                    self.expired.append(
                        with_expiring_record(closed_df, batch_df, self.window), batch_id
                    )
                    self.windows.replace(
                        windows_df.filter(~is_window_closed(self.window)),
                        batch_id,
                        partitions,
                    )

    def result(self) -> DataFrame:
        return self.expired.read()
