"""An unbounded stream of random records for load testing the streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir import schemas
from tallyweir.folders import Folder
from tallyweir.session import WRITE_DEFAULTS, session_defaults
from tallyweir.sinks.tables import Snapshots
from tallyweir.sinks.topics import log_as_messages
from tallyweir.sources.files import read_files
from tallyweir.sources.formats import get_format, get_topic_codec
from tallyweir.sources.generator import (
    SLOT_SCHEMA,
    assign_feed_slots,
    generate_live_events,
)
from tallyweir.sources.topics import KAFKA


def start_feed(
    spark: SparkSession,
    producers: str,
    output: str,
    state: str,
    seed: int = 0,
    partitions: int = 32,
    interval: str = "1 second",
    record_format: str = "typed",
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that appends records with current timestamps to the input log at ``output``.

    Each valid producer is a client with its own value range and rate. Producer slots are saved in
    ``state`` on the first run, so a restarted feed continues the same log. If ``sink_format`` is
    ``kafka``, ``output`` is a topic name.
    """
    slot_snapshots = Snapshots(Folder(spark, state) / "fleet", SLOT_SCHEMA)
    if slot_snapshots.next_number() == 0:
        slot_snapshots.write(
            assign_feed_slots(read_files(spark, producers, schemas.PRODUCER_STARTS))
        )
    slots_df = slot_snapshots.read()
    num_slots = max(slots_df.count(), 1)
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", num_slots).load()
    log_df = get_format(record_format).encode(
        generate_live_events(rate_df, slots_df, num_slots, partitions, seed)
    )
    if sink_format == KAFKA:
        messages_df = log_as_messages(log_df, get_topic_codec(record_format))
        writer = messages_df.writeStream.option("topic", output)
    else:
        writer = log_df.writeStream.option("path", output)
    with session_defaults(spark, WRITE_DEFAULTS):
        return (
            writer.format(sink_format)
            .options(**(sink_options or {}))
            .option("checkpointLocation", f"{state}/progress")
            .trigger(processingTime=interval)
            .start()
        )
