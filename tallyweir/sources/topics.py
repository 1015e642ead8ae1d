"""Read Kafka topics as logs. Requires Spark's ``spark-sql-kafka-0-10`` connector."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    timestamp_millis,
    try_element_at,
    when,
)

from tallyweir.sources.codecs import Codec

KAFKA = "kafka"

# Header that carries the record time as decimal epoch milliseconds, because Spark's Kafka sink
# cannot set the message timestamp.
RECORD_TIME_HEADER = "record_time"


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    codec: Codec,
    start_position: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Stream a topic as a log of encoded keys and values.

    ``start_position`` (``earliest`` or ``latest``) applies only the first time a query starts.
    """
    messages = (
        spark.readStream.format(KAFKA)
        .option("includeHeaders", True)
        .options(**{"subscribe": topic, "startingOffsets": start_position, **options})
        .load()
    )
    return messages_as_log(messages, codec)


def messages_as_log(messages: DataFrame, codec: Codec) -> DataFrame:
    """Map rows from Spark's Kafka source to the log schema.

    ``record_time`` is parsed from its header, and is null if the header value is null or malformed.
    If the header is absent, the producer is assumed to use the message timestamp as record time.
    """
    header = try_element_at(
        F.filter("headers", lambda header: header["key"] == RECORD_TIME_HEADER), lit(-1)
    )
    millis = regexp_extract(header["value"].cast("string"), r"\A-?[0-9]{1,15}\z", 0)
    record_time = when(header.isNull(), col("timestamp")).otherwise(
        timestamp_millis(millis.try_cast("long"))
    )
    return messages.select(
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("appended_at"),
        record_time.alias("record_time"),
        col("key").cast(codec.column_type).alias(codec.key_column),
        col("value").cast(codec.column_type).alias(codec.value_column),
    )
