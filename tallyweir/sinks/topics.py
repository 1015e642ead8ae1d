"""Kafka sink for encoded logs. Requires the ``spark-sql-kafka-0-10`` connector."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct, unix_millis

from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.sources.codecs import Codec
from tallyweir.sources.topics import KAFKA, RECORD_TIME_HEADER


def send_to_topic(
    batch_df: DataFrame, topic: str, codec: Codec, options: Mapping[str, str]
) -> None:
    """Write one micro-batch of an encoded log to Kafka with at-least-once delivery.

    Kafka only preserves ordering per producer, so all records with the same key are sent by one
    task. The source's ``maxOffsetsPerTrigger`` limits how many records that task can receive.
    """
    sorted_df = batch_df.repartition(codec.key_column).sortWithinPartitions(
        *POSITION_COLUMNS
    )
    writer = log_as_messages(sorted_df, codec).write.format(KAFKA).options(**options)
    writer.option("topic", topic).mode("append").save()


def log_as_messages(log_df: DataFrame, codec: Codec) -> DataFrame:
    """Convert an encoded log to the Kafka sink schema, with ``record_time`` as a header if present."""
    message_columns = [
        col(codec.key_column).cast("binary").alias("key"),
        col(codec.value_column).cast("binary").alias("value"),
    ]
    if "record_time" in log_df.columns:
        record_time_ms = unix_millis("record_time").cast("string").cast("binary")
        header = struct(
            lit(RECORD_TIME_HEADER).alias("key"), record_time_ms.alias("value")
        )
        message_columns.append(array(header).alias("headers"))
    return log_df.select(*message_columns)
