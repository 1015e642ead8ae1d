"""Jobs that maintain a table of window counts, with one update per window per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyweir.functions.labels import LABELS, int32_counters, label_sums
from tallyweir.functions.times import epoch
from tallyweir.operators.duplicates import (
    SEEN_SCHEMA,
    build_offset_bitmaps,
    mark_seen,
    count_unseen_records,
)
from tallyweir.operators.tally import (
    CELL_KEY,
    RESULT_KEY,
    RESULT_SCHEMA,
    format_results,
    cell_counts,
    window_bounds,
    with_windows,
)
from tallyweir.operators.updates import compact
from tallyweir.session import cached
from tallyweir.sinks.tables import (
    KeyedTable,
    PartitionedTable,
    Snapshots,
    hour_partition_sql,
)
from tallyweir.sources.files import read_file_stream, read_updates
from tallyweir.sources.formats import COUNTED_COLUMNS
from tallyweir.streaming.job import MicroBatchJob, StreamJob, drain
from tallyweir.streaming.settings import StreamSettings
from tallyweir.streaming.state import STATES_KEPT, CellTable, PartitionStreamTimes
from tallyweir.windows import WindowSpec


class CountsTable(MicroBatchJob):
    """Maintain the ``counts`` table using Spark's state store. Late records are never dropped."""

    schema = f"{RESULT_SCHEMA}, record_time timestamp"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.counts = KeyedTable(self.output / "counts", self.schema, RESULT_KEY)

    def cells(self, records: DataFrame) -> DataFrame:
        """Build the streaming aggregation of counts per client and window."""
        return with_windows(records, self.window).groupBy(*CELL_KEY).agg(*cell_counts())

    def transform(self, log: DataFrame) -> DataFrame:
        return format_results(
            self.cells(self.counted(log)), self.window, ["record_time"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.counts.commits:
            drain(batch)
        else:
            self.counts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class GraceCounts(CountsTable):
    """Maintain ``counts`` with bounded state, expiring windows with a global watermark.

    The watermark advances between micro-batches, so a few late records may still be counted.
    """

    def cells(self, records: DataFrame) -> DataFrame:
        return count_cells_with_watermark(records, self.window)


class RestoredCounts(CountsTable):
    """Restore lost state from the ``published`` output log, then continue updating ``counts``.

    The log is compacted once, before the first start. The resulting snapshot is a second streaming
    source for the aggregation, read in full in the first micro-batch and never reprocessed.
    """

    schema = f"{RESULT_SCHEMA}, origin string"

    def __init__(self, spark: SparkSession, settings: StreamSettings, published: str):
        super().__init__(spark, settings)
        self.published = published
        self.restored = Snapshots(self.state / "restored", RESULT_SCHEMA)

    def start(self, **trigger) -> StreamingQuery:
        if self.restored.next_number() == 0:
            updates = read_updates(
                self.spark, self.published, self.settings.record_format
            )
            self.restored.write(compact(updates))
        return super().start(**trigger)

    def transform(self, log: DataFrame) -> DataFrame:
        restored = read_file_stream(self.spark, self.restored.root.path, RESULT_SCHEMA)
        increments = with_windows(self.counted(log), self.window).select(
            "client_name",
            *window_bounds(self.window.size_ms),
            *((col("item_type") == label).cast("int").alias(label) for label in LABELS),
        )
        origin = when(bool_and("is_new"), "new").when(bool_or("is_new"), "both")
        return (
            restored.withColumn("is_new", lit(False))
            .unionByName(increments.withColumn("is_new", lit(True)))
            .groupBy(*RESULT_KEY)
            .agg(*label_sums(), origin.otherwise("restored").alias("origin"))
            .select(*RESULT_KEY, *int32_counters(), "origin")
        )


class FilteredCounts(MicroBatchJob):
    """Maintain ``counts`` of the records that pass a stateful filter based on earlier batches.

    The table is also the job's window state: each batch adds to the hourly partitions it affects.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.counts = CellTable(self.output / "counts")

    def transform(self, log: DataFrame) -> DataFrame:
        return self.counted(log).select(*COUNTED_COLUMNS)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        with cached(increments):
            self.counts.add(increments, batch_id, self.counts.parts_of(increments))

    def result(self) -> DataFrame:
        return format_results(self.counts.read(), self.window, ["record_time"])


class OnTimeCounts(FilteredCounts):
    """Maintain ``counts`` with an exact lateness check for each window a record belongs to."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.clocks = PartitionStreamTimes(self.state / "clocks", self.window)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.drop("appended_at")) as records:
            windowed = self.clocks.admit(records, batch_id)
            self.add(windowed.groupBy(*CELL_KEY).agg(*cell_counts()), batch_id)


class RedeliverySafeCounts(FilteredCounts):
    """Maintain ``counts``, deduplicating redelivered records by partition and offset.

    Every offset is tracked as one bit in a bitmap, so records may arrive arbitrarily late and in
    any order. ``dropDuplicates`` would instead keep one state row per record and shuffle all
    duplicates of a record to a single task.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        hour_sql = hour_partition_sql("arrival_hour_ms")
        self.seen = PartitionedTable(
            self.state / "seen", SEEN_SCHEMA, hour_sql, STATES_KEPT
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(build_offset_bitmaps(batch, self.window)) as batch_bitmaps:
            partitions = self.seen.parts_of(batch_bitmaps)
            seen_bitmaps = self.seen.read(batch_id, partitions)
            self.add(count_unseen_records(batch_bitmaps, seen_bitmaps), batch_id)
            self.seen.replace(
                mark_seen(batch_bitmaps, seen_bitmaps), batch_id, partitions
            )


class ClosedWindows(StreamJob):
    """Append each window to ``closed`` once, after the watermark passes its grace period."""

    def writer(self, log: DataFrame) -> DataStreamWriter:
        closed = format_results(
            count_cells_with_watermark(self.counted(log), self.window), self.window
        )
        return closed.writeStream.format("parquet").option(
            "path", (self.output / "closed").path
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(RESULT_SCHEMA).parquet(
            (self.output / "closed").path
        )


def count_cells_with_watermark(records: DataFrame, window: WindowSpec) -> DataFrame:
    """Count by client and window, using a watermark to evict state after the grace period."""
    size = f"{window.size_ms} milliseconds"
    step = f"{window.step_ms} milliseconds"
    return (
        records.withWatermark(
            "event_time", f"{window.retention_ms - window.size_ms} milliseconds"
        )
        .groupBy("client_name", F.window("event_time", size, step))
        .agg(*cell_counts())
        .withColumn("window_start", col("window.start"))
        .filter(col("window_start") >= epoch())
        .drop("window")
    )
