"""Jobs that clean a log or convert it to another format or layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tallyweir import schemas
from tallyweir.functions.labels import LABELS
from tallyweir.functions.times import period_start
from tallyweir.operators.logs import repartition_log
from tallyweir.operators.records import flatten_input, flatten_labelled
from tallyweir.operators.tally import RESULT_KEY
from tallyweir.operators.updates import compact, flatten_updates
from tallyweir.schemas import LOG_COLUMNS, POSITION_COLUMNS
from tallyweir.sinks.tables import publish_table
from tallyweir.sources import codecs
from tallyweir.sources.files import read_files, read_records, read_updates
from tallyweir.sources.formats import get_format


def split_input(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Split an input log into ``valid``, which keeps the input schema, and ``quarantine``.

    Returns the quarantined rows, which have no valid event time, with their rejection reasons.
    """
    log_df = read_files(spark, input, schemas.INPUT_LOG)
    records_df = flatten_input(log_df)
    is_valid = col("reason").isNull()
    publish_table(
        records_df.filter(is_valid).select(*log_df.columns), f"{output}/valid"
    )
    return publish_table(
        records_df.filter(~is_valid).drop("payload"), f"{output}/quarantine"
    )


def clean_labels(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write a label log's matched rows to ``matched``, and unknown labels to ``quarantine``.

    Only the label is validated; keys and timestamps pass through unchanged.
    """
    log_df = read_files(spark, input, schemas.LABEL_LOG)
    labelled_df = flatten_labelled(log_df)
    unknown_df = labelled_df.filter(col("reason") == "unknown_label")
    publish_table(unknown_df.select(*log_df.columns, "reason"), f"{output}/quarantine")
    matched_df = labelled_df.filter(col("item_type").isin(*LABELS))
    return publish_table(
        matched_df.select(*LOG_COLUMNS, "client_name", "item_type", "record_time"),
        f"{output}/matched",
    )


def decode_wire(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write a log of binary frames to ``decoded`` as typed columns, with a status per frame."""
    return _decode_and_publish(
        read_files(spark, input, schemas.WIRE_LOG), codecs.WIRE, output
    )


def decode_json(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write a JSON log to ``decoded`` as typed columns, with a status per key and value."""
    return _decode_and_publish(
        read_files(spark, input, schemas.JSON_LOG), codecs.JSON, output
    )


def encode_wire(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Serialize an input log to ``frames`` in the producers' wire format.

    Frames cannot encode null fields, so payloads that contain one are written to ``quarantine``.
    """
    log_df = read_files(spark, input, schemas.INPUT_LOG)
    has_null_field = col("payload").isNotNull() & (
        col("payload.num_value").isNull() | col("payload.event_time").isNull()
    )
    invalid_df = log_df.filter(has_null_field).withColumn("reason", lit("null_field"))
    publish_table(invalid_df, f"{output}/quarantine")
    return publish_table(
        get_format("wire").encode(log_df.filter(~has_null_field)), f"{output}/frames"
    )


def export_json(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Export an input log to ``lines`` as JSON Lines, and return the exported records."""
    key = when(
        col("client_name").isNotNull(), codecs.columns_to_struct(codecs.INPUT_KEY)
    )
    value = when(
        col("payload").isNotNull(), codecs.columns_to_struct(codecs.INPUT_VALUE)
    )
    export_df = (
        read_records(spark, input)
        .withColumn("event_ms", unix_millis("event_time"))
        .select(*POSITION_COLUMNS, key.alias("key"), value.alias("value"))
    )
    return publish_table(export_df, f"{output}/lines", file_format="json").select(
        *POSITION_COLUMNS,
        col("key.name").alias("client_name"),
        col("value").isNotNull().alias("has_payload"),
        col("value.value").alias("num_value"),
        timestamp_millis("value.timestamp").alias("event_time"),
    )


def repartition(
    spark: SparkSession, input: str, output: str, partitions: int = 32
) -> DataFrame:
    """Repartition an input log by client and write it to ``log``, one folder per partition.

    The output is also a valid input log. Each record's original partition and offset are preserved
    as ``source_partition_no`` and ``source_offset_no``.
    """
    repartitioned_df = (
        repartition_log(read_files(spark, input, schemas.INPUT_LOG), partitions)
        .withColumnsRenamed({name: f"source_{name}" for name in POSITION_COLUMNS})
        .withColumnRenamed("new_offset", "offset_no")
        .withColumn("partition_no", col("new_partition").cast("long"))
    )
    return publish_table(repartitioned_df, f"{output}/log", ["new_partition"])


def migrate_schemas(
    spark: SparkSession,
    input: str,
    output: str,
    key_ids: Sequence[int] = (codecs.INPUT_KEY.schema_id,),
    value_ids: Sequence[int] = (codecs.INPUT_VALUE.schema_id,),
) -> DataFrame:
    """Re-encode a binary log to ``frames`` using the first id in each compatible schema list.

    Rows with an unreadable frame go to ``quarantine`` with their raw bytes. Both tables include
    each row's ``status`` and the original schema ids of its readable frames. Returns their union.
    """
    codec = codecs.WireCodec({codecs.INPUT_KEY: key_ids, codecs.INPUT_VALUE: value_ids})
    log_df = read_files(spark, input, schemas.WIRE_LOG)
    key_status = col("key_status")
    value_status = col("value_status")
    is_readable = key_status.isin(
        codecs.STATUS_OK, codecs.STATUS_MISSING
    ) & value_status.isin(codecs.STATUS_OK, codecs.STATUS_MISSING)
    is_outdated = (col("key_schema") != key_ids[0]) | (
        col("value_schema") != value_ids[0]
    )
    status = (
        when(~is_readable, "quarantined")
        .when(is_outdated, "migrated")
        .otherwise("current")
    )
    source_schema_ids = {
        "key_schema": when(
            key_status == codecs.STATUS_OK, codecs.frame_schema_id("key_bytes")
        ),
        "value_schema": when(
            value_status == codecs.STATUS_OK, codecs.frame_schema_id("value_bytes")
        ),
    }
    decoded_df = (
        codecs.decode_key_values(log_df, codec)
        .withColumns(source_schema_ids)
        .withColumn("status", status)
    )
    reencoded_columns = {
        "key_bytes": codec.encode(codecs.INPUT_KEY),
        "value_bytes": codec.encode(codecs.INPUT_VALUE),
    }
    columns = (*log_df.columns, "key_schema", "value_schema", "status")
    unreadable_df = decoded_df.filter(~is_readable).select(
        *columns, "key_status", "value_status"
    )
    quarantine_df = publish_table(unreadable_df, f"{output}/quarantine")
    frames_df = (
        decoded_df.filter(is_readable).withColumns(reencoded_columns).select(*columns)
    )
    return publish_table(frames_df, f"{output}/frames").unionByName(
        quarantine_df.select(*columns)
    )


def relay_updates(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Serialize a typed output log to ``messages`` as binary frames with record timestamps.

    Frames cannot encode null fields, so keys that contain one are written to ``quarantine``.
    Returns the messages decoded as a consumer would read them.
    """
    log_df = read_files(spark, input, schemas.OUTPUT_LOG)
    wire = get_format("wire")
    key_fields = (col("msg_key")[name] for name in RESULT_KEY)
    has_null_field = isnotnull("msg_key") & concat(*key_fields).isNull()
    invalid_df = (
        log_df.filter(has_null_field).distinct().withColumn("reason", lit("null_field"))
    )
    publish_table(invalid_df, f"{output}/quarantine")
    messages_df = wire.encode_updates(
        flatten_updates(log_df.filter(~has_null_field)).distinct()
    ).select(
        *LOG_COLUMNS,
        "key_bytes",
        when(~col("is_delete"), col("value_bytes")).alias("value_bytes"),
        period_start("record_time", 1).alias("record_time"),
    )
    published_df = publish_table(messages_df, f"{output}/messages")
    return codecs.decode_key_values(
        published_df, wire.codec, codecs.OUTPUT_KEY, codecs.OUTPUT_VALUE
    )


def compact_updates(
    spark: SparkSession, input: str, output: str, record_format: str = "typed"
) -> DataFrame:
    """Compact an entire output log and write the latest counts to ``counts``."""
    return publish_table(
        compact(read_updates(spark, input, record_format)), f"{output}/counts"
    )


def _decode_and_publish(
    log_df: DataFrame, codec: codecs.Codec, output: str
) -> DataFrame:
    decoded_df = codecs.decode_key_values(log_df, codec).select(
        *LOG_COLUMNS,
        "client_name",
        "num_value",
        "event_ms",
        "key_status",
        "value_status",
    )
    return publish_table(decoded_df, f"{output}/decoded")
