"""Labelling and counting as separate applications, connected only by a log of labelled frames."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.times import epoch
from tallyweir.operators.records import is_usable
from tallyweir.operators.tally import with_windows
from tallyweir.session import cached
from tallyweir.sinks.tables import AggregateTable
from tallyweir.sources.formats import (
    LABELLED_WIRE_FORMAT,
    LabelledWireFormat,
    filter_rejected,
)
from tallyweir.streaming.job import MicroBatchJob, StreamJob
from tallyweir.streaming.settings import StreamSettings


class Quarantine(MicroBatchJob):
    """Append invalid log rows to ``quarantine`` with their rejection reason."""

    def transform(self, log_df: DataFrame) -> DataFrame:
        return filter_rejected(self.format.sift(self.decoded(log_df)))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.quarantine.read()


class LabellingStage(StreamJob):
    """Write each record that has a client to the ``labelled`` log, as name and label frames.

    The event time is stored in a separate column. The log uses Spark's file sink, so downstream
    queries read each message exactly once. Invalid rows go to ``rejects/quarantine``.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.labelled = (self.output / "labelled").path
        overrides = {
            "app_id": f"{settings.app_id}-rejects",
            "output": (self.output / "rejects").path,
        }
        self.rejects = Quarantine(spark, replace(settings, **overrides))

    def side_jobs(self) -> list[StreamJob]:
        return [self.rejects]

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        messages_df = LABELLED_WIRE_FORMAT.encode_labelled(
            self.decoded(log_df).filter(is_usable())
        )
        return messages_df.writeStream.format("parquet").option("path", self.labelled)

    def result(self) -> DataFrame:
        return self.spark.read.schema(LABELLED_WIRE_FORMAT.input_schema).parquet(
            self.labelled
        )


class CountingStage(MicroBatchJob):
    """Count labelled messages by window, key and value in the ``counts`` table.

    Late messages are never dropped. Malformed frames and unknown label numbers go to
    ``quarantine``. One pass over a batch feeds both tables, and ``counts`` sums the batch counts.
    """

    key = ("window_start", "key_bytes", "value_bytes")
    schema = """
        key_bytes binary, value_bytes binary, window_start timestamp,
        client_name string, item_type string, events bigint, record_time timestamp"""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        if not isinstance(self.format, LabelledWireFormat):
            raise ValueError("the counting stage's record format must be labelled-wire")
        decoded_aggregates = {"client_name": "any_value", "item_type": "any_value"}
        aggregates = {**decoded_aggregates, "events": "sum", "record_time": "max"}
        self.counts = AggregateTable(self.output / "counts", self.schema, aggregates)

    def fixed_settings(self) -> dict:
        return {**super().fixed_settings(), "counts": self.counts.kind}

    def transform(self, log_df: DataFrame) -> DataFrame:
        columns = ("key_bytes", "value_bytes", "record_time", "appended_at")
        messages_df = self.format.sift(self.decoded(log_df), columns)
        # Rejected messages use the epoch, which falls in exactly one window, so each is kept once
        # whether or not it has a timestamp.
        event_time = when(isnull("rejected"), col("record_time")).otherwise(epoch())
        return with_windows(
            messages_df.withColumn("event_time", event_time), self.window
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._condensed(batch_df)) as messages_df:
            self.quarantine.append(filter_rejected(messages_df), batch_id)
            self.counts.upsert(self.counted(messages_df), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _condensed(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate messages by window, key and value, keeping rejected rows separate."""
        rejected_id = when(isnotnull("rejected"), monotonically_increasing_id())
        max_timestamps = (
            F.max(name).alias(name) for name in ("record_time", "appended_at")
        )
        return (
            batch_df.withColumn("rejected_no", rejected_id)
            .groupBy(*self.key, "rejected", "rejected_no")
            .agg(count("*").alias("events"), *max_timestamps)
            .drop("rejected_no")
        )
