"""What all streaming jobs share: their source, their start position and their life cycle."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyweir.folders import Folder
from tallyweir.operators.records import nullify_future_event_times
from tallyweir.session import (
    WRITE_DEFAULTS,
    is_local,
    session_defaults,
    get_shared_folder,
)
from tallyweir.sinks.tables import AppendLog, Snapshots
from tallyweir.sources.files import read_file_stream, read_available_files
from tallyweir.sources.formats import get_format
from tallyweir.sources.positions import (
    POSITION_SCHEMA,
    get_offset_ranges,
    filter_from_positions,
)
from tallyweir.sources.topics import KAFKA, read_topic_stream
from tallyweir.streaming.settings import StreamSettings

_STREAM_DEFAULTS = {
    **WRITE_DEFAULTS,
    # Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With an isolated class loader, a query would recompile all its code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Micro-batch caches last only seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200
_FIRST_START = "first_start.json"
_POLL_SECONDS = 0.01


class StreamJob(ABC):
    """Base class for a streaming query that reads a log and persists its results."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = spark
        self.settings = settings
        self.window = settings.window
        self.format = get_format(settings.record_format)
        self.output = Folder(spark, settings.output)
        self.state = (
            Folder(spark, settings.state or get_shared_folder(spark))
            / settings.state_name
        )
        self.quarantine = AppendLog(
            self.output / "quarantine", f"{self.format.input_schema}, reason string"
        )

    @property
    def input_schema(self) -> str:
        return self.format.input_schema

    @abstractmethod
    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        """Build the query from the streaming input log to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output as currently stored. The job need not be running."""

    def side_jobs(self) -> list[StreamJob]:
        """Return the auxiliary jobs that ``running`` starts and stops along with this one."""
        return []

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query. Arguments such as ``availableNow`` go to Spark's ``trigger``."""
        # The number of state partitions cannot change after the first run.
        num_partitions = self.spark.sparkContext.defaultParallelism
        if not is_local(self.spark):
            num_partitions = max(num_partitions, _MIN_CLUSTER_STATE_PARTITIONS)
        defaults = {"spark.sql.shuffle.partitions": str(num_partitions)}
        with session_defaults(self.spark, defaults | _STREAM_DEFAULTS):
            writer = (
                self.writer(self._source())
                .queryName(self.settings.state_name)
                .option("checkpointLocation", (self.state / "progress").path)
            )
            return (writer.trigger(**trigger) if trigger else writer).start()

    def running(self, **trigger) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager that starts the job, then its side jobs, and stops all on exit."""
        return stopping_all(job.start(**trigger) for job in (self, *self.side_jobs()))

    def catch_up(self) -> StreamingQuery:
        """Start or resume the job, process all available input, and stop."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
        return queries[0]

    def follow(self, path_or_topic: str, schema: str, start_position: str) -> DataFrame:
        """Stream a topic from a start position, or all files of a folder."""
        source_format = self.settings.source_format
        options = self.settings.source_options
        if source_format == KAFKA:
            return read_topic_stream(
                self.spark, path_or_topic, self.format.codec, start_position, options
            )
        return read_file_stream(
            self.spark, path_or_topic, schema, source_format, options
        )

    def decoded(self, log_df: DataFrame) -> DataFrame:
        """Decode all rows into labelled records, with a rejection ``reason`` for invalid ones."""
        records_df = self.format.decode(log_df)
        max_lead_ms = self.settings.max_lead_ms
        return (
            records_df
            if max_lead_ms is None
            else nullify_future_event_times(records_df, max_lead_ms)
        )

    def counted(self, log_df: DataFrame) -> DataFrame:
        """Decode the log and return the labelled records eligible for counting."""
        return self.decoded(log_df).filter(self.format.is_counted())

    def fixed_settings(self) -> dict:
        """Return the settings that must stay unchanged for existing state to be read correctly."""
        return {
            "job": type(self).__name__,
            "app_id": self.settings.app_id,
            "window": asdict(self.window),
            "output": self.output.path,
            "output_partitions": self.settings.output_partitions,
        }

    def _source(self) -> DataFrame:
        settings = self.settings
        start_position = self._claim_state()
        log_df = self.follow(settings.input, self.input_schema, start_position)
        if start_position == "earliest" or settings.source_format == KAFKA:
            return log_df
        start_offsets = Snapshots(self.state / "start_offsets", POSITION_SCHEMA)
        if start_offsets.next_number() == 0:
            source_args = (settings.input, self.input_schema, settings.source_format)
            start_offsets.write(
                get_offset_ranges(read_available_files(self.spark, *source_args))
            )
        return filter_from_positions(log_df, start_offsets.read())

    def _claim_state(self) -> str:
        """Check that state and output are this application's; return its first start position."""
        fixed_settings = self.fixed_settings()
        if not (self.state / _FIRST_START).exists():
            if not self.output.is_empty():
                raise ValueError(
                    f"{self.output} is in use, but {self.state} holds no state for it"
                )
            first_start = {
                "start_position": self.settings.start_position,
                "fixed": fixed_settings,
            }
            self.state.write_json(_FIRST_START, first_start)
        first_start = self.state.read_json(_FIRST_START)
        if first_start["fixed"] != fixed_settings:
            raise ValueError(
                f"{self.state} belongs to an application with {first_start['fixed']}"
            )
        return first_start["start_position"]


class MicroBatchJob(StreamJob):
    """A ``foreachBatch`` job that versions its output by batch ID.

    ``write_batch`` must read its tables as they were before that batch ID. This makes retries after
    a crash idempotent: the batch produces the same rows and completes any missing writes.
    """

    @abstractmethod
    def transform(self, log_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may use Spark's state store."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from ``transform`` and write the results."""

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(log_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop a query on exit, first waiting for any running micro-batch unless the block raised."""
    try:
        yield query
        _await_running_batch(query)
    finally:
        query.stop()


@contextmanager
def stopping_all(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Apply ``stopping`` to each query. If one fails to start, stop those already started."""
    with ExitStack() as stack:
        yield [stack.enter_context(stopping(query)) for query in queries]


def drain(batch_df: DataFrame) -> None:
    """Run an already written stateful micro-batch against the no-op sink to commit its state."""
    batch_df.write.format("noop").mode("append").save()


def _await_running_batch(query: StreamingQuery) -> None:
    def is_batch_running() -> bool:
        status = query.status
        return (
            query.isActive and status["isTriggerActive"] and status["isDataAvailable"]
        )

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_last_progress_timestamp()
    while is_batch_running() and get_last_progress_timestamp() == initial_timestamp:
        time.sleep(_POLL_SECONDS)
