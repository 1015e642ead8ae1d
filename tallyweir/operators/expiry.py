"""Track window expiry and the number of open windows in each partition's state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    stack,
    struct,
    unix_micros,
    unix_millis,
)

from tallyweir.functions.times import floor_to, period_start
from tallyweir.operators.scan import (
    RunningMax,
    RunningMin,
    RunningSum,
    offset_blocks,
    running,
)
from tallyweir.operators.tally import CELL_KEY, with_windows
from tallyweir.schemas import LOG_COLUMNS
from tallyweir.session import materialize
from tallyweir.windows import DEFAULT_WINDOW, HOUR_MS, SECOND_MS, WindowSpec

PARTITION_CELL = ("partition_no", *CELL_KEY)

# Number of window starts per block when scanning a partition.
_BLOCK_WINDOWS = 100_000


def with_expiring_record(
    closed_windows: DataFrame, records: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add ``expired_by_offset`` and ``expired_at`` to the windows closed by ``records``.

    A window expires at the partition's first record whose event time reaches the end of its
    retention period. Records are reduced to the first that closes each window start. A record also
    closes all earlier windows, so a running minimum of the offset is taken in descending start order.
    """
    latest_expired_ms = floor_to(
        unix_millis("event_time") - window.retention_ms, window.step_ms
    )
    closed_windows = closed_windows.withColumn("depth", -unix_millis("window_start"))
    record = struct("offset_no", "appended_at").alias("record")
    window_starts = (
        records.select("partition_no", (-latest_expired_ms).alias("depth"), record)
        .unionByName(
            closed_windows.select("partition_no", "depth"), allowMissingColumns=True
        )
        .groupBy("partition_no", "depth")
        .agg(F.min("record").alias("record"))
    )
    blocks = [floor_to(col("depth"), window.step_ms * _BLOCK_WINDOWS)]
    expiries = running(
        window_starts,
        ["partition_no"],
        ["depth"],
        {"first": RunningMin("record")},
        blocks,
        True,
    )
    return closed_windows.join(expiries, ["partition_no", "depth"]).select(
        *closed_windows.drop("depth").columns,
        col("first.offset_no").alias("expired_by_offset"),
        col("first.appended_at").alias("expired_at"),
    )


def build_open_window_timeline(
    records: DataFrame,
    grace_periods_seconds: Sequence[int],
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Count the windows opened, closed and still open per grace period, partition and log hour.

    Stream time never decreases within a partition, so it can order the opens and closes. Their
    running sum is the open window count, sampled at each open and at both ends of each hour.
    """
    time_bounds = _window_stream_time_bounds(records, window)
    grace_col = explode(
        lit(sorted(set(grace_periods_seconds))).cast("array<int>")
    ).alias("grace_seconds")
    retention_ms = window.size_ms + col("grace_seconds").cast("long") * SECOND_MS
    closes_at = unix_micros("window_start") + retention_ms * 1000
    delta_cols = stack(
        lit(2), "first", "hour_start", lit(1), closes_at, lit(None), lit(-1)
    ).alias("at", "hour_start", "change")
    deltas = (
        time_bounds.groupBy(*PARTITION_CELL)
        .agg(F.min("first").alias("first"), F.min("hour_start").alias("hour_start"))
        .select("*", grace_col)
        .filter(col("first") < closes_at)
        .select("grace_seconds", "partition_no", delta_cols)
    )
    hour_bounds = (
        time_bounds.groupBy("partition_no", "hour_start")
        .agg(explode(array(F.min("first"), F.max("last"))).alias("at"))
        .select(grace_col, "partition_no", "at", "hour_start", lit(0).alias("change"))
    )
    group_keys = ["grace_seconds", "partition_no"]
    net_deltas = (
        deltas.union(hour_bounds).groupBy(*group_keys, "at", "hour_start").sum("change")
    )
    # A close has a null hour_start, so it sorts before any opens at the same stream time.
    open_counts = running(
        materialize(net_deltas.withColumnRenamed("sum(change)", "change")),
        group_keys,
        ["at", "hour_start"],
        {"level": RunningSum("change")},
        [floor_to(col("at"), HOUR_MS * 1000)],
    )
    previous_open = lag("open_windows", 1, 0).over(
        Window.partitionBy(*group_keys).orderBy("hour_start")
    )
    return (
        open_counts.filter(isnotnull("hour_start"))
        .groupBy(*group_keys, "hour_start")
        .agg(
            F.sum("change").alias("opened"),
            max_by("level", "at").alias("open_windows"),
            F.max("level").alias("peak_open"),
        )
        .withColumn("closed", previous_open + col("opened") - col("open_windows"))
        .select(
            *group_keys, "hour_start", "opened", "closed", "open_windows", "peak_open"
        )
    )


def _window_stream_time_bounds(records: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the first and last stream time, in microseconds, per partition, cell and log hour."""
    aggregates = {
        "stream_time": RunningMax("event_time"),
        "log_time": RunningMax("appended_at"),
    }
    projected = records.select(*LOG_COLUMNS, "client_name", "event_time")
    timed_records = running(
        projected, ["partition_no"], ["offset_no"], aggregates, offset_blocks()
    )
    stream_time_micros = unix_micros("stream_time")
    return materialize(
        with_windows(timed_records, window)
        .groupBy(*PARTITION_CELL, period_start("log_time", HOUR_MS).alias("hour_start"))
        .agg(
            F.min(stream_time_micros).alias("first"),
            F.max(stream_time_micros).alias("last"),
        )
    )
