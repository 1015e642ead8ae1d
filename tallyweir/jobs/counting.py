"""Batch jobs that aggregate an archived log."""

from __future__ import annotations

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, left, lit, regexp_replace, sha2

from tallyweir import schemas
from tallyweir.functions.labels import int32_counters
from tallyweir.functions.times import utc_date
from tallyweir.operators.changelog import build_update_log
from tallyweir.operators.lateness import find_late_records, count_on_time
from tallyweir.operators.reconciliation import reconcile
from tallyweir.operators.series import GRAINS, roll_up
from tallyweir.operators.sketches import active_clients, build_hourly_client_sketches
from tallyweir.operators.tally import (
    RESULT_SCHEMA,
    format_results,
    tally,
    tally_by_application,
    window_bounds,
    with_windows,
)
from tallyweir.session import cached, empty_dataframe
from tallyweir.sinks.tables import publish_table
from tallyweir.sources import codecs
from tallyweir.sources.files import read_countable, read_files, read_updates
from tallyweir.sources.formats import (
    COUNTED_COLUMNS,
    filter_accepted,
    get_format,
    filter_rejected,
)
from tallyweir.sources.settings_tables import parse_deployment_windows, chunk_settings
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec

logger = logging.getLogger(__name__)

# Maximum number of parallel tasks per partition of a rebuilt output log.
_LOG_LANES = 4096


def backfill(
    spark: SparkSession,
    input: str,
    output: str,
    window: WindowSpec = DEFAULT_WINDOW,
    record_format: str = "typed",
) -> DataFrame:
    """Recompute all window counts, including late-arriving records.

    Writes ``counts``, partitioned by ``window_date``, and ``quarantine``.
    """
    log_format = get_format(record_format)
    records = log_format.decode(read_files(spark, input, log_format.input_schema))
    publish_table(filter_rejected(log_format.sift(records)), f"{output}/quarantine")
    counts = (
        tally(records.filter(log_format.is_counted()), window)
        .withColumn("window_date", utc_date("window_start"))
        .hint("rebalance", "window_date")
    )
    return publish_table(
        format_results(counts, window, ["window_date"]),
        f"{output}/counts",
        ["window_date"],
    )


def count_json(
    spark: SparkSession, input: str, output: str, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Compute window counts from a log with JSON keys and values.

    Writes ``counts`` as JSON lines with a key and a value, and ``quarantine``.
    """
    log_format = get_format("json")
    raw_df = read_files(spark, input, log_format.input_schema)
    # Parsing dominates the cost, so cache the parsed records for both outputs.
    with cached(log_format.sift(log_format.decode(raw_df))) as records:
        publish_table(filter_rejected(records), f"{output}/quarantine")
        key_value_df = format_results(
            tally(filter_accepted(records), window), window
        ).select(
            codecs.columns_to_struct(codecs.OUTPUT_KEY).alias("key"),
            codecs.columns_to_struct(codecs.OUTPUT_VALUE).alias("value"),
        )
        published_df = publish_table(
            key_value_df, f"{output}/counts", file_format="json"
        )
    return published_df.select(
        *codecs.struct_to_columns("key", codecs.OUTPUT_KEY),
        *codecs.struct_to_columns("value", codecs.OUTPUT_VALUE),
    )


def rebuild_updates(
    spark: SparkSession, input: str, output: str, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Rebuild the output log, one update per counted record, and write it to ``updates``."""
    records = read_countable(spark, input).select(*COUNTED_COLUMNS)
    updates = build_update_log(
        with_windows(records, window),
        schemas.POSITION_COLUMNS,
        window,
        lanes=_LOG_LANES,
    )
    return publish_table(
        get_format("typed").encode_updates(updates), f"{output}/updates"
    )


def count_deployments(
    spark: SparkSession, input: str, deployments: str, output: str
) -> DataFrame:
    """Compute counts for each deployed application using its own window settings.

    Writes ``counts``, partitioned by application, and ``rejected``, which lists the applications
    with invalid settings.
    """
    settings = read_files(spark, deployments, schemas.DEPLOYMENTS)
    accepted_windows, rejection_reasons = parse_deployment_windows(settings)
    for app_id, reason in rejection_reasons.items():
        logger.warning("deployment %r is rejected: %s", app_id, reason)
    publish_table(
        _create_text_df(spark, rejection_reasons, "app_id", "reason"),
        f"{output}/rejected",
    )

    records = read_countable(spark, input)
    row_count = records.count() if accepted_windows else 0
    chunk_dfs = (
        tally_by_application(records, windows, row_count).select(
            "app_id", "client_name", *window_bounds("size_ms"), *int32_counters()
        )
        for windows in chunk_settings(accepted_windows)
    )
    empty_df = empty_dataframe(spark, f"app_id string, {RESULT_SCHEMA}")
    # Not every id is a valid directory name, so use a sanitized prefix plus a hash of the full id.
    sanitized_prefix = regexp_replace(left("app_id", lit(32)), "[^A-Za-z0-9_]", "_")
    partition_value = concat_ws(
        "-", sanitized_prefix, left(sha2("app_id", 256), lit(16))
    )
    counts = reduce(DataFrame.unionByName, chunk_dfs, empty_df).withColumn(
        "app", partition_value
    )
    return publish_table(counts, f"{output}/counts", ["app"]).drop("app")


def list_late_records(
    spark: SparkSession, input: str, output: str, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Write the records that the live application drops as late to ``late``."""
    return publish_table(
        find_late_records(read_countable(spark, input), window), f"{output}/late"
    )


def reconcile_output(
    spark: SparkSession,
    input: str,
    published: str,
    output: str,
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Recount an application's input and write mismatches with its published table to ``faults``."""
    expected_counts = format_results(
        count_on_time(read_countable(spark, input), window), window
    )
    return publish_table(
        reconcile(expected_counts, read_updates(spark, published)), f"{output}/faults"
    )


def roll_up_counts(
    spark: SparkSession, input: str, output: str, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Write the counts per minute, hour and day to ``rollup``, partitioned by grain."""
    if not window.is_tumbling or min(GRAINS.values()) % window.size_ms:
        raise ValueError(
            "only windows that divide a minute without overlap can be rolled up"
        )
    counts = tally(read_countable(spark, input), window)
    return publish_table(roll_up(counts), f"{output}/rollup", ["grain"])


def estimate_active_clients(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write hourly client sketches to ``sketches`` and active client estimates to ``estimates``."""
    sketches = publish_table(
        build_hourly_client_sketches(read_countable(spark, input)), f"{output}/sketches"
    )
    return publish_table(active_clients(sketches), f"{output}/estimates")


def _create_text_df(
    spark: SparkSession, entries: dict[str, str], key_col: str, value_col: str
) -> DataFrame:
    string_type = pa.string()
    table = pa.table(
        {
            key_col: pa.array(entries.keys(), string_type),
            value_col: pa.array(entries.values(), string_type),
        }
    )
    return spark.createDataFrame(table).coalesce(1)
