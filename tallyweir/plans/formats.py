"""Plans for cleaning, decoding, encoding and generating logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis, when

from tallyweir.functions.labels import LABELS, has_client
from tallyweir.jobs import conversions, load
from tallyweir.operators.records import labelled
from tallyweir.operators.tally import RESULT_KEY
from tallyweir.plans.inputs import load_all_records, load_countable_records, table_path
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.session import new_workspace
from tallyweir.sources.formats import COUNTED_COLUMNS


def input_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input row with its label and event time, without filtering."""
    return labelled(load_all_records(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "client_name",
        "num_value",
        unix_millis("event_time").alias("event_ms"),
        "item_type",
        has_client(col("client_name")).alias("has_client"),
    )


def input_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countable records: labelled records that have a client and match a rule."""
    return load_countable_records(spark, data_dir).select(*COUNTED_COLUMNS)


def input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the input rows without a valid event time."""
    return conversions.split_input(
        spark, table_path(data_dir), new_workspace(spark, "split")
    )


def label_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the label log to rows with one of the three matched labels."""
    log_path = table_path(data_dir, "label_log")
    return conversions.clean_labels(
        spark, log_path, new_workspace(spark, "labels")
    ).drop("appended_at")


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the binary log into typed columns, with a status for each frame."""
    log_path = table_path(data_dir, "wire_log")
    return conversions.decode_wire(
        spark, log_path, new_workspace(spark, "decoded")
    ).drop("appended_at")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON log into typed columns, with a status for each key and value."""
    log_path = table_path(data_dir, "json_log")
    return conversions.decode_json(
        spark, log_path, new_workspace(spark, "decoded")
    ).drop("appended_at")


def wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input log as binary frames and return them as hex strings."""
    frames_df = conversions.encode_wire(
        spark, table_path(data_dir), new_workspace(spark, "frames")
    )
    return frames_df.select(
        *POSITION_COLUMNS,
        F.hex("key_bytes").alias("key_hex"),
        F.hex("value_bytes").alias("value_hex"),
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the input log as JSON Lines and read it back."""
    return conversions.export_json(
        spark, table_path(data_dir), new_workspace(spark, "export")
    )


def log_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the input log into 32 partitions and return each record's old and new position."""
    log_df = conversions.repartition(
        spark, table_path(data_dir), new_workspace(spark, "copy"), 32
    )
    old_position = (col(f"source_{name}").alias(name) for name in POSITION_COLUMNS)
    new_offset = col("offset_no").alias("new_offset")
    return log_df.select(*old_position, "client_name", "new_partition", new_offset)


def wire_schema_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the binary log to the current schema IDs and return each row with its status."""
    log_path = table_path(data_dir, "wire_log")
    output_dir = new_workspace(spark, "migrated")
    migrated_df = conversions.migrate_schemas(
        spark, log_path, output_dir, key_ids=[11, 267], value_ids=[12, 268]
    )
    is_valid = col("status") != "quarantined"
    hex_cols = (
        when(is_valid, F.hex(f"{n}_bytes")).alias(f"{n}_hex") for n in ("key", "value")
    )
    return migrated_df.select(
        *POSITION_COLUMNS, "key_schema", "value_schema", "status", *hex_cols
    )


def output_wire_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the published updates as binary messages and read them back with their record times."""
    log_path = table_path(data_dir, "output_log")
    messages_df = conversions.relay_updates(
        spark, log_path, new_workspace(spark, "relay")
    )
    hex_cols = (
        F.hex(f"{name}_bytes").alias(f"{name}_hex") for name in ("key", "value")
    )
    return messages_df.select(
        *POSITION_COLUMNS, *hex_cols, *RESULT_KEY, *LABELS, "record_time"
    )


def load_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an input log with 100 reproducible random events per producer."""
    producers_path = table_path(data_dir, "producer_starts")
    log_df = load.generate_load(
        spark, producers_path, new_workspace(spark, "load"), events_each=100
    )
    return log_df.select(
        "run_id",
        "seq_no",
        "client_name",
        "payload.num_value",
        "delay_ms",
        "payload.event_time",
    )
