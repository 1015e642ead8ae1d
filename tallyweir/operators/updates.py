"""Consumer-side transformations of the published updates.

An update holds the cumulative counts for its key, and a null payload (tombstone) deletes the key.
Keys are compared as exact strings. Log order is by partition, then offset, and duplicate
deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tallyweir.functions.labels import LABELS
from tallyweir.functions.times import period_start, utc_date
from tallyweir.operators.scan import Lag, RunningSum, running
from tallyweir.operators.tally import RESULT_KEY
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.windows import HOUR_MS

UPDATE_KINDS = ("deletes", "rewinds", "unchanged", "single_steps", "jumps")
CLIENT_TOTAL_COLUMNS = ("windows", *LABELS)


def flatten_updates(output_log_df: DataFrame) -> DataFrame:
    """Flatten the key and payload structs and add ``is_delete``. Null counters default to 0."""
    return output_log_df.withColumns(
        {
            **{name: col("msg_key")[name] for name in RESULT_KEY},
            **{label: coalesce(col("payload")[label], lit(0)) for label in LABELS},
            "is_delete": col("payload").isNull(),
        }
    ).drop("msg_key", "payload")


def get_latest_per_key(updates_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each key's latest update in log order, including tombstones, plus ``extra_aggs``."""
    latest_update = F.max(
        struct(*POSITION_COLUMNS, *LABELS, "record_time", "is_delete")
    ).alias("last")
    return (
        _filter_complete_keys(updates_df)
        .groupBy(*RESULT_KEY)
        .agg(latest_update, *extra_aggs)
        .select("*", "last.*")
        .drop("last")
    )


def compact(updates_df: DataFrame) -> DataFrame:
    """Compact the updates to the latest row per key, dropping deleted keys."""
    active_df = get_latest_per_key(updates_df).filter(~col("is_delete"))
    return active_df.select(*RESULT_KEY, *LABELS, "record_time", *POSITION_COLUMNS)


def get_latest_per_client(updates_df: DataFrame) -> DataFrame:
    """Return each client's latest result by record time, breaking ties by highest offset."""
    result = struct("window_start", "window_stop", *LABELS, "record_time")
    sort_key = struct("record_time", "offset_no", "partition_no")
    return (
        _filter_timestamped_results(updates_df)
        .groupBy("client_name")
        .agg(max_by(result, sort_key).alias("latest"))
        .select("client_name", "latest.*")
    )


def build_client_history(updates_df: DataFrame) -> DataFrame:
    """Return each client's deduplicated results, numbered by ``seq_no`` in record-time order."""
    result_cols = (*RESULT_KEY, *LABELS, "record_time")
    numbered_df = running(
        _filter_timestamped_results(updates_df)
        .select(*POSITION_COLUMNS, *result_cols)
        .distinct(),
        ["client_name"],
        ["record_time", "offset_no", "partition_no"],
        {"seq_no": RunningSum(lit(1))},
        [period_start("record_time", HOUR_MS)],
    )
    return numbered_df.select(*POSITION_COLUMNS, "seq_no", *result_cols)


def compute_deltas(updates_df: DataFrame) -> DataFrame:
    """Compute the counter deltas for each update. A key's deltas sum to its latest state."""
    keyed_df = _filter_complete_keys(updates_df).select(
        *POSITION_COLUMNS, *RESULT_KEY, *LABELS, "is_delete"
    )
    lag_spec = Lag(struct(*POSITION_COLUMNS, *LABELS))
    lagged_df = running(keyed_df, RESULT_KEY, POSITION_COLUMNS, {"before": lag_spec})
    previous = col("before")
    # Duplicate deliveries are adjacent in log order, so deduplication needs no extra shuffle.
    is_duplicate = previous["partition_no"].eqNullSafe(col("partition_no")) & previous[
        "offset_no"
    ].eqNullSafe(col("offset_no"))
    deltas = (
        (col(label).cast("long") - coalesce(previous[label], lit(0))).alias(
            f"d_{label}"
        )
        for label in LABELS
    )
    return lagged_df.filter(~is_duplicate).select(
        *POSITION_COLUMNS, *RESULT_KEY, *deltas, "is_delete"
    )


def audit_updates(updates_df: DataFrame) -> DataFrame:
    """Count each client's updates by kind. A single step increments one counter by one."""
    deltas = [col(f"d_{label}") for label in LABELS]
    total_delta = sum(deltas)
    update_kind = (
        when(col("is_delete"), "deletes")
        .when(least(*deltas) < 0, "rewinds")
        .when(total_delta == 0, "unchanged")
        .when(total_delta == 1, "single_steps")
        .otherwise("jumps")
    )
    return (
        compute_deltas(updates_df)
        .withColumn("kind", update_kind)
        .groupBy(*RESULT_KEY)
        .agg(*(count_if(col("kind") == name).alias(name) for name in UPDATE_KINDS))
        .groupBy("client_name")
        .agg(
            *(F.sum(name).alias(name) for name in UPDATE_KINDS),
            count("*").alias("windows"),
            count_if(col("rewinds") + col("jumps") > 0).alias("broken_windows"),
        )
    )


def contribution_to_totals(update: Column) -> dict[str, Column]:
    """Return a key's contribution to its client's totals as of ``update``, or zeros if null."""
    contributions = {
        "windows": ~update["is_delete"],
        **{label: update[label] for label in LABELS},
    }
    return {
        name: coalesce(value.cast("long"), lit(0))
        for name, value in contributions.items()
    }


def build_daily_snapshots(updates_df: DataFrame) -> DataFrame:
    """Build each client's end-of-day totals over its active keys for every date with updates.

    Keys are first aggregated to daily deltas, so only client rows are exploded per snapshot. Each
    window partition holds at most one row per date.
    """
    dated_df = _filter_complete_keys(updates_df).withColumn(
        "date", utc_date("appended_at")
    )
    key_window = Window.partitionBy(*RESULT_KEY).orderBy("date")
    prior_dates_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    current = contribution_to_totals(col("now"))
    previous = contribution_to_totals(col("before"))
    daily_deltas_df = (
        dated_df.groupBy(*RESULT_KEY, "date")
        .agg(F.max(struct(*POSITION_COLUMNS, *LABELS, "is_delete")).alias("last"))
        .withColumn("before", F.max("last").over(prior_dates_window))
        .withColumn("now", greatest("before", "last"))
        .groupBy("client_name", "date")
        .agg(
            *(
                F.sum(current[name] - previous[name]).alias(name)
                for name in CLIENT_TOTAL_COLUMNS
            )
        )
    )
    client_window = Window.partitionBy("client_name").orderBy("date")
    totals_df = daily_deltas_df.withColumns(
        {
            **{name: F.sum(name).over(client_window) for name in CLIENT_TOTAL_COLUMNS},
            "next_change": lead("date").over(client_window),
        }
    )
    snapshot_dates = F.filter(
        "calendar",
        lambda day: (day >= col("date"))
        & ~(day >= col("next_change")).eqNullSafe(True),
    )
    return (
        totals_df.filter(col("windows") > 0)
        .withColumn("calendar", dated_df.agg(collect_set("date")).scalar())
        .select(
            explode(snapshot_dates).alias("snapshot_date"),
            "client_name",
            *CLIENT_TOTAL_COLUMNS,
        )
    )


def _filter_complete_keys(updates_df: DataFrame) -> DataFrame:
    has_client, has_start, has_stop = (col(name).isNotNull() for name in RESULT_KEY)
    return updates_df.filter(has_client & has_start & has_stop)


def _filter_timestamped_results(updates_df: DataFrame) -> DataFrame:
    return updates_df.filter(
        col("client_name").isNotNull()
        & col("record_time").isNotNull()
        & ~col("is_delete")
    )
