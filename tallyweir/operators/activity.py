"""Sessionization and inactivity detection for clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyweir.functions.labels import label_counts, label_sums
from tallyweir.functions.times import floor_to, period_start, add_millis
from tallyweir.operators.scan import Lag, RunningSum, running

PAUSE_SCHEMA = "client_name string, last_seen timestamp, resumed_at timestamp"

# Block size for scanning a client's timeline, as a multiple of the session gap.
_GAPS_PER_BLOCK = 2000
_MAX_MICROS = 2**63 - 1


def sessionize(records: DataFrame, gap_ms: int) -> DataFrame:
    """Return each client's sessions with label counts. A pause over ``gap_ms`` ends a session.

    Sessions are first merged within time blocks. Only those near a block boundary, at most two per
    block, are then merged across the client's whole timeline.
    """
    block_ms = gap_ms * _GAPS_PER_BLOCK
    block = period_start("session_start", block_ms)
    is_interior = period_start(
        add_millis("session_start", -gap_ms), block_ms
    ) == period_start(add_millis("session_end", gap_ms), block_ms)
    sessions = aggregate_bursts(
        records, gap_ms, count("*").alias("events"), *label_counts()
    )
    sessions = _merge_adjacent_sessions(sessions, block, gap_ms)
    return _merge_adjacent_sessions(sessions, when(is_interior, block), gap_ms)


def aggregate_bursts(records: DataFrame, gap_ms: int, *aggregates: Column) -> DataFrame:
    """Pre-aggregate records, before any shuffle, into time buckets too short to contain a pause."""
    return (
        records.groupBy(
            "client_name", period_start("event_time", gap_ms).alias("period")
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *aggregates,
        )
        .drop("period")
    )


def pauses(
    bursts: DataFrame, gap_ms: int, known_pauses: DataFrame | None = None
) -> DataFrame:
    """Return all pauses over ``gap_ms`` for the clients in ``bursts``, given their ``known_pauses``.

    The time before a client's first event is a pause with a null ``last_seen``, and the time after
    its last is one with a null ``resumed_at``, so the pauses fully describe when it was active.

    A sweep line counts the activity intervals covering each instant, with each interval extended
    by ``gap_ms``. A pause ends wherever that count rises from zero.
    """

    def interval_endpoints(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        start_point = struct(
            unix_micros(start_col).alias("at"), lit(False).alias("closes")
        )
        extended_end = add_millis(end_col, gap_ms)
        end_point = struct(
            unix_micros(extended_end).alias("at"), lit(True).alias("closes")
        )
        return df.select("client_name", inline(array(start_point, end_point))).dropna()

    clients = bursts.select("client_name").distinct()
    endpoints = interval_endpoints(bursts, "session_start", "session_end").unionByName(
        clients.withColumns({"at": lit(_MAX_MICROS), "closes": lit(False)})
    )
    if known_pauses is not None:
        endpoints = endpoints.unionByName(
            interval_endpoints(known_pauses, "resumed_at", "last_seen")
        )
    time_micros = col("at")
    coverage = running(
        endpoints,
        ["client_name"],
        ["at", "closes"],
        {
            "cover": RunningSum(when(col("closes"), -1).otherwise(1)),
            "before": Lag(time_micros),
        },
        [floor_to(time_micros, gap_ms * 1000 * _GAPS_PER_BLOCK)],
        bounded=True,
    )
    return coverage.filter(~col("closes") & (col("cover") == 1)).select(
        "client_name",
        add_millis(timestamp_micros("before"), -gap_ms).alias("last_seen"),
        timestamp_micros(when(time_micros < _MAX_MICROS, time_micros)).alias(
            "resumed_at"
        ),
    )


def _merge_adjacent_sessions(
    sessions: DataFrame, group_key: Column, gap_ms: int
) -> DataFrame:
    ordered_window = Window.partitionBy("client_name", "group").orderBy("session_start")
    previous_timeout = add_millis(lag("session_end").over(ordered_window), gap_ms)
    return (
        sessions.withColumn("group", group_key)
        .withColumn("after_pause", col("session_start") > previous_timeout)
        .withColumn("spell", count_if("after_pause").over(ordered_window))
        .groupBy("client_name", "group", "spell")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            *label_sums(),
        )
        .drop("group", "spell")
    )
