"""Windowed counting services that emit a keyed update for every counted record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from tallyweir.functions.labels import LABELS
from tallyweir.operators.changelog import (
    LINEAGE_SCHEMA,
    format_update_log,
    get_final_counts,
    assign_update_positions,
)
from tallyweir.operators.tally import (
    CELL_KEY,
    RESULT_KEY,
    cell_counts,
    window_bounds,
    with_windows,
)
from tallyweir.operators.updates import flatten_updates
from tallyweir.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from tallyweir.session import cached
from tallyweir.sinks.tables import AppendLog, hour_partitions_between
from tallyweir.sinks.topics import send_to_topic
from tallyweir.sources.formats import filter_accepted, filter_rejected
from tallyweir.streaming.job import MicroBatchJob
from tallyweir.streaming.settings import StreamSettings
from tallyweir.streaming.state import (
    CellTable,
    BatchExtent,
    PartitionStreamTimes,
    merge_cell_counts,
)
from tallyweir.windows import HOUR_MS

# Each micro-batch reserves an offset range in every partition of the output log. Up to _LANES
# tasks may share that range.
_OFFSETS_PER_BATCH = 1 << 36
_LANES = 16

# No window starts before the Unix epoch.
_MIN_WINDOW_SENTINEL = -1


class ChangelogService(MicroBatchJob):
    """Publish updated window counts after every record, including late ones, in arrival order.

    Writes the changelog to ``updates`` and rows that cannot be counted to ``quarantine``.
    """

    order = ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.cells = CellTable(self.state / "windows")
        self.updates = AppendLog(
            self.output / "updates", f"{self.format.output_schema}, {LINEAGE_SCHEMA}"
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        return self.format.sift(self.decoded(log_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append(filter_rejected(batch_df), batch_id)
            with (
                cached(self.admit(filter_accepted(batch_df), batch_id)) as records_df,
                cached(records_df.groupBy(*CELL_KEY).agg(*cell_counts())) as delta_df,
            ):
                extent = BatchExtent.of(delta_df)
                stored_df = self.stored_counts(delta_df, extent, batch_id)
                self._publish(records_df, stored_df, extent, batch_id)
                self.save_counts(
                    merge_cell_counts(stored_df, delta_df), extent, batch_id
                )
        if topic := self.settings.output_topic:
            updates_df = self.updates.read_batch(batch_id)
            send_to_topic(
                updates_df, topic, self.format.codec, self.settings.sink_options
            )

    def result(self) -> DataFrame:
        """Return all published updates, decoded and flattened."""
        return flatten_updates(self.format.decode_updates(self.updates.read()))

    def admit(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        """Assign records to the windows they count in, returning one row per record and window."""
        return with_windows(records_df, self.window)

    def stored_counts(
        self, delta_df: DataFrame, extent: BatchExtent, batch_id: int
    ) -> DataFrame:
        """Read the pre-batch cell counts from the hourly partitions that the batch affects."""
        return self.cells.read(batch_id, extent.parts)

    def save_counts(
        self, cells_df: DataFrame, extent: BatchExtent, batch_id: int
    ) -> None:
        """Overwrite the affected hourly partitions with the updated counts."""
        self.cells.replace(cells_df, batch_id, extent.parts)

    def _publish(
        self,
        records_df: DataFrame,
        stored_df: DataFrame,
        extent: BatchExtent,
        batch_id: int,
    ) -> None:
        num_partitions = self.settings.output_partitions
        updates_df = assign_update_positions(
            records_df,
            self.order,
            earlier=stored_df,
            partitions=num_partitions,
            lanes=_LANES,
            offsets=range(
                batch_id * _OFFSETS_PER_BATCH, (batch_id + 1) * _OFFSETS_PER_BATCH
            ),
            lane_rows=extent.fullest_cell + extent.events // (num_partitions * _LANES),
        )
        self.updates.append(
            self.format.encode_updates(format_update_log(updates_df, self.window)),
            batch_id,
        )


class TallyService(ChangelogService):
    """Publish updated window counts after every on-time record.

    Each partition is read in offset order, and each record is checked for lateness against the
    partition's stream time. Counts are therefore independent of batch sizes and restarts.

    A window is evicted from state once every partition seen so far has closed it. If a new
    partition later delivers records for it, its counts are restored from the published updates.
    """

    order = POSITION_COLUMNS

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.clocks = PartitionStreamTimes(self.state / "clocks", self.window)

    def admit(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        return self.clocks.admit(records_df, batch_id)

    def stored_counts(
        self, delta_df: DataFrame, extent: BatchExtent, batch_id: int
    ) -> DataFrame:
        stored_df = super().stored_counts(delta_df, extent, batch_id)
        _, evicted_until_ms = self._horizons(batch_id)
        if extent.earliest_ms is None or extent.earliest_ms > evicted_until_ms:
            return stored_df
        time_range_ms = (extent.earliest_ms, evicted_until_ms + self.window.size_ms)
        return get_final_counts(
            stored_df.unionByName(
                self._published_counts(delta_df, time_range_ms, batch_id)
            )
        )

    def save_counts(
        self, cells_df: DataFrame, extent: BatchExtent, batch_id: int
    ) -> None:
        previous_cutoff_ms, evicted_until_ms = self._horizons(batch_id)
        cutoff_ms = self.clocks.closed_until(batch_id, self.settings.input_partitions)
        cutoff_ms = _MIN_WINDOW_SENTINEL if cutoff_ms is None else cutoff_ms
        expired_partitions = (
            hour_partitions_between(previous_cutoff_ms, cutoff_ms - HOUR_MS)
            - extent.parts
        )
        cells_df = cells_df.unionByName(self.cells.read(batch_id, expired_partitions))
        self.cells.replace(
            # Filter on the raw column so predicate pushdown can skip the files of closed hours.
            cells_df.filter(col("window_start") > timestamp_millis(lit(cutoff_ms))),
            batch_id,
            extent.parts | expired_partitions,
            note={"horizons": [cutoff_ms, max(cutoff_ms, evicted_until_ms)]},
            one_pass=True,
        )

    def _horizons(self, batch_id: int) -> list[int]:
        """Return the eviction cutoff before a batch and its high-water mark, in epoch milliseconds.

        Windows that start at or before the cutoff are closed in all input partitions.
        """
        if batch_id == 0:
            return [_MIN_WINDOW_SENTINEL, _MIN_WINDOW_SENTINEL]
        return self.cells.commits.note(batch_id - 1)["horizons"]

    def _published_counts(
        self, cells_df: DataFrame, time_range_ms: tuple[int, int], batch_id: int
    ) -> DataFrame:
        """Return all updates from earlier batches for ``cells_df`` within a record-time range."""
        bounds = (timestamp_millis(lit(millis)) for millis in time_range_ms)
        log_df = self.updates.read(batch_id).filter(col("record_time").between(*bounds))
        start = col("window_start").alias("start")
        events = col("update_no").alias("events")
        keys_df = cells_df.select(
            "client_name", start, *window_bounds(self.window.size_ms)
        )
        updates_df = flatten_updates(self.format.decode_updates(log_df)).join(
            keys_df, list(RESULT_KEY)
        )
        return updates_df.select(
            "client_name",
            col("start").alias("window_start"),
            *LABELS,
            events,
            "record_time",
        )
