"""Batch variants of the window counts over the archived input log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyweir.functions.labels import int32_counter, int32_counters
from tallyweir.functions.times import utc_date
from tallyweir.jobs import catching_up, conversions, counting, maintenance
from tallyweir.operators import lateness
from tallyweir.operators.changelog import key_by_source_position
from tallyweir.operators.duplicates import count_distinct_events
from tallyweir.operators.records import labelled, records_from
from tallyweir.operators.tally import (
    CELL_KEY,
    format_results,
    tally,
    tally_by_rules,
    unmatched_count,
)
from tallyweir.operators.updates import flatten_updates
from tallyweir.pipeline import build_pipeline
from tallyweir.plans.inputs import (
    load_all_records,
    load_countable_records,
    table,
    table_path,
    load_usable_records,
)
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.session import empty_dataframe, new_workspace
from tallyweir.sources.settings_tables import chunk_settings, parse_rule_sets
from tallyweir.windows import WindowSpec

_RULE_COUNTS_SCHEMA = """
    rule_set string, client_name string, window_start timestamp, item_type string, events bigint"""


def tally_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts and record time per client and 20-second tumbling window."""
    return build_pipeline(load_all_records(spark, data_dir))


def tally_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all window counts into a table partitioned by date."""
    return counting.backfill(
        spark, table_path(data_dir), new_workspace(spark, "backfill")
    )


def json_tally_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts from the JSON log, write them as JSON and read them back."""
    log_path = table_path(data_dir, "json_log")
    return counting.count_json(spark, log_path, new_workspace(spark, "json-counts"))


def tally_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels in 50-second hopping windows that advance every 20 seconds."""
    return build_pipeline(
        load_all_records(spark, data_dir), WindowSpec.parse("50s", "20s")
    )


def tally_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's counts over the trailing hour, at one-minute intervals."""
    window = WindowSpec.parse("1 hour", "1 minute")
    return build_pipeline(load_all_records(spark, data_dir), window).drop("record_time")


def tally_subsecond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels in 500 ms windows to reveal bursts.

    Window bounds with fractional seconds are formatted to three decimal places.
    """
    return build_pipeline(
        load_all_records(spark, data_dir), WindowSpec.parse("500ms", "500ms")
    )


def tally_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts that include unmatched integers.

    A window containing only unmatched integers appears with zero label counts.
    """
    window_counts = tally(load_usable_records(spark, data_dir)).select(
        "*", unmatched_count()
    )
    return format_results(window_counts, extra=[int32_counter("unmatched")])


def events_daily_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per UTC day in the ``events`` table, treating each user as a client."""
    client_name = concat(lit("client-"), col("user_id").cast("string"))
    records = records_from(
        table(spark, data_dir, "events"), client_name, value="value", time="ts"
    )
    return build_pipeline(records, WindowSpec.parse("1 day", "1 day")).drop(
        "record_time"
    )


def tally_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the output log in batch, with the running counts after every counted record."""
    changelog = counting.rebuild_updates(
        spark, table_path(data_dir), new_workspace(spark, "changelog")
    )
    return key_by_source_position(flatten_updates(changelog))


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rebuilt output log as a consumer would; the result equals the batch counts."""
    output_dir = new_workspace(spark, "changelog")
    counting.rebuild_updates(spark, table_path(data_dir), output_dir)
    return conversions.compact_updates(spark, f"{output_dir}/updates", output_dir).drop(
        *POSITION_COLUMNS
    )


def tally_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events and report how many duplicates were removed."""
    window_counts = count_distinct_events(load_countable_records(spark, data_dir))
    return format_results(window_counts, extra=["redelivered", "resent"])


def tally_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels using each rule set in ``label_rules`` instead of the built-in rules."""
    records = load_usable_records(spark, data_dir)
    rule_set_chunks = chunk_settings(
        parse_rule_sets(table(spark, data_dir, "label_rules"))
    )
    chunk_results = (tally_by_rules(records, chunk) for chunk in rule_set_chunks)
    return reduce(
        DataFrame.unionByName,
        chunk_results,
        empty_dataframe(spark, _RULE_COUNTS_SCHEMA),
    )


def tally_by_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts for each valid row of ``deployments``, using its own window settings."""
    return counting.count_deployments(
        spark,
        table_path(data_dir),
        table_path(data_dir, "deployments"),
        new_workspace(spark, "deployments"),
    )


def tally_resume_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each deployed application's unread records, resuming from its committed offsets."""
    return catching_up.catch_up(
        spark,
        table_path(data_dir),
        table_path(data_dir, "offset_commits"),
        table_path(data_dir, "deployments"),
        new_workspace(spark, "catch-up"),
    )


def tally_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counts table incrementally by arrival date, loading the last date twice."""
    log_path = table_path(data_dir)
    output_dir = new_workspace(spark, "daily-loads")
    dates_df = (
        table(spark, data_dir, "input_log").select(utc_date("appended_at")).distinct()
    )
    arrival_dates = sorted(day for (day,) in dates_df.collect())
    for day in arrival_dates + arrival_dates[-1:]:
        maintenance.load_day(spark, log_path, output_dir, day)
    merged_counts = maintenance.get_daily_counts_table(spark, output_dir).read()
    return format_results(merged_counts, extra=["first_load", "last_load"])


def tally_replay_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the live application's counts, with the number of late records it dropped."""
    return format_results(
        lateness.count_on_time(load_countable_records(spark, data_dir)),
        extra=["dropped"],
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dropped late record with the record that advanced its partition's stream time."""
    return counting.list_late_records(
        spark, table_path(data_dir), new_workspace(spark, "late")
    )


def late_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clients whose timestamps made records late, and how many belonged to other clients."""
    return lateness.attribute_drops_to_clients(
        lateness.find_late_records(load_countable_records(spark, data_dir))
    )


def late_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late records into a table of on-time counts and return the changes."""
    log_path = table_path(data_dir)
    output_dir = new_workspace(spark, "repair")
    maintenance.publish_on_time(spark, log_path, output_dir)
    corrections = maintenance.repair_late(spark, log_path, output_dir)
    return corrections.select(*CELL_KEY, *int32_counters(), "added", "change_type")


def grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much late data would be dropped under each of seven grace periods."""
    return lateness.compute_grace_losses(load_countable_records(spark, data_dir))


def record_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows by pipeline outcome, per partition and arrival date."""
    return lateness.build_stage_funnel(labelled(load_all_records(spark, data_dir)))
