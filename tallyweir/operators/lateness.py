"""Exact per-record handling of late data, and reports on dropped records.

Each partition has its own *stream time*: the maximum event time among the records that have reached
the aggregation so far, in offset order. A record is late for a window whose grace period ended at
or before that time. Spark's watermark cannot express this rule, because it is global to the stream
and advances only between micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyweir.functions.labels import LABELS, UNMATCHED, has_client
from tallyweir.functions.times import millis_between, period_start, add_millis, utc_date
from tallyweir.operators.records import is_countable
from tallyweir.operators.scan import RunningMax, offset_blocks, running
from tallyweir.operators.tally import CELL_KEY, with_windows
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.windows import DEFAULT_WINDOW, SECOND_MS, WindowSpec

STREAM_TIME_SCHEMA = "partition_no bigint, stream_time timestamp"

# Grace periods to compare, in seconds; the last is the default for 20-second windows.
GRACE_PERIODS_SECONDS = (0, 20, 60, 600, 3600, 21600, 86380)

FUNNEL_STAGES = ("invalid", "no_client", "unmatched", "late", "counted")


def with_stream_time(
    records: DataFrame,
    stream_times: DataFrame | None = None,
    max_partition_rows: int | None = None,
) -> DataFrame:
    """Add each record's ``stream_time``, resuming from the per-partition ``stream_times`` if given.

    ``max_partition_rows`` is an optional upper bound on the number of records per partition.
    """
    timed_records = _running_by_offset(
        records, max_partition_rows, stream_time=RunningMax("event_time")
    )
    if stream_times is None:
        return timed_records
    return (
        timed_records.join(
            stream_times.withColumnRenamed("stream_time", "clock"),
            "partition_no",
            "left",
        )
        .withColumn("stream_time", greatest("stream_time", "clock"))
        .drop("clock")
    )


def advance_stream_times(stream_times: DataFrame, records: DataFrame) -> DataFrame:
    """Return each partition's stream time after ``records``, with their count as ``new_rows``."""
    event_times = records.select("partition_no", col("event_time").alias("stream_time"))
    return (
        stream_times.unionByName(
            event_times.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy("partition_no")
        .agg(
            F.max("stream_time").alias("stream_time"), count("is_new").alias("new_rows")
        )
    )


def is_window_closed(window: WindowSpec, stream_time: Column | None = None) -> Column:
    """Return whether the window at ``window_start`` is closed as of the stream time."""
    as_of_time = col("stream_time") if stream_time is None else stream_time
    return add_millis("window_start", window.retention_ms) <= as_of_time


def filter_on_time(
    records: DataFrame,
    window: WindowSpec = DEFAULT_WINDOW,
    stream_times: DataFrame | None = None,
    max_partition_rows: int | None = None,
) -> DataFrame:
    """Return one row per record and window, excluding windows the record is late for."""
    windowed = with_windows(
        with_stream_time(records, stream_times, max_partition_rows), window
    )
    return windowed.filter(~is_window_closed(window)).drop("stream_time")


def count_on_time(records: DataFrame, window: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Count on-time records per cell, with the number of late records as ``dropped``."""
    projected = records.select(
        *POSITION_COLUMNS, "client_name", "event_time", "item_type"
    )
    is_late = col("late")
    return (
        with_windows(with_stream_time(projected), window)
        .withColumn("late", is_window_closed(window))
        .groupBy(*CELL_KEY)
        .agg(
            *(
                count_if(~is_late & (col("item_type") == label)).alias(label)
                for label in LABELS
            ),
            count_if(~is_late).alias("events"),
            F.max(when(~is_late, col("event_time"))).alias("record_time"),
            count_if(is_late).alias("dropped"),
        )
        .filter(col("events") > 0)
    )


def find_late_records(
    records: DataFrame, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Return late records, each with the offset and client of the record that set its stream time."""
    columns = (*POSITION_COLUMNS, "client_name", "num_value", "event_time")
    # Bitwise NOT reverses the offset order, so ties on event time go to the earliest record.
    sort_key = struct(
        "event_time", bitwise_not("offset_no").alias("earliness"), "client_name"
    )
    timed_records = _running_by_offset(
        records.select(*columns), leader=RunningMax(sort_key)
    )
    return (
        with_windows(timed_records, window)
        .select(
            *columns,
            "window_start",
            col("leader.event_time").alias("stream_time"),
            bitwise_not("leader.earliness").alias("pushed_by_offset"),
            col("leader.client_name").alias("pushed_by_client"),
        )
        .filter(is_window_closed(window))
    )


def attribute_drops_to_clients(late_records: DataFrame) -> DataFrame:
    """Summarize ``find_late_records`` output by the client that advanced the stream time.

    A producer whose clock runs ahead shows a high ``stream_time`` and many ``foreign_rows``, the
    records dropped from ``other_clients`` in its partition.
    """
    is_other_client = col("client_name") != col("pushed_by_client")
    return (
        late_records.groupBy("pushed_by_client", "client_name")
        .agg(count("*").alias("rows"), F.max("stream_time").alias("stream_time"))
        .groupBy("pushed_by_client")
        .agg(
            F.sum("rows").alias("late_rows"),
            F.sum(when(is_other_client, col("rows")).otherwise(0)).alias(
                "foreign_rows"
            ),
            count_if(is_other_client).alias("other_clients"),
            F.max("stream_time").alias("stream_time"),
        )
    )


def compute_grace_losses(
    records: DataFrame,
    grace_periods_seconds: Sequence[int] = GRACE_PERIODS_SECONDS,
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Count the records each grace period would drop, and the windows and clients affected.

    Grace periods are unpivoted only at the end, to avoid duplicating the data for each one.
    """
    dropped_cols = {grace: f"dropped_{grace}" for grace in grace_periods_seconds}
    lateness_ms = millis_between("window_start", "stream_time") - window.size_ms
    timed_records = with_stream_time(
        records.select(*POSITION_COLUMNS, "client_name", "event_time")
    )
    cells = (
        with_windows(timed_records, window)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("events"),
            *(
                count_if(lateness_ms >= g * SECOND_MS).alias(name)
                for g, name in dropped_cols.items()
            ),
        )
    )
    client_totals = cells.groupBy("client_name").agg(
        F.sum("events").alias("events"),
        *(F.sum(name).alias(name) for name in dropped_cols.values()),
        *(
            count_if(col(name) > 0).alias(f"hit_{g}")
            for g, name in dropped_cols.items()
        ),
        *(
            count_if(expr(f"{name} = events")).alias(f"lost_{g}")
            for g, name in dropped_cols.items()
        ),
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    losses = (
        struct(
            lit(grace).alias("grace_seconds"),
            (sum_or_zero("events") - sum_or_zero(name)).alias("kept_rows"),
            sum_or_zero(name).alias("dropped_rows"),
            sum_or_zero(f"hit_{grace}").alias("windows_hit"),
            sum_or_zero(f"lost_{grace}").alias("windows_lost"),
            count_if(col(name) > 0).alias("clients_hit"),
        )
        for grace, name in dropped_cols.items()
    )
    return client_totals.agg(array(*losses).alias("losses")).select(inline("losses"))


def build_stage_funnel(
    records: DataFrame, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Report how many decoded records each stage drops or counts, per partition and arrival date.

    A record is classified as late only if it is late for the last of its windows.
    """
    dated_records = records.withColumn("log_date", utc_date("appended_at"))
    rejection_stage = (
        when(col("reason").isNotNull(), "invalid")
        .when(~has_client(col("client_name")), "no_client")
        .when(col("item_type") == UNMATCHED, "unmatched")
    )
    rejected = dated_records.select(
        "partition_no", "log_date", rejection_stage.alias("stage")
    ).dropna()
    countable_records = (
        with_stream_time(
            dated_records.filter(is_countable()).select(
                *POSITION_COLUMNS, "log_date", "event_time"
            )
        )
        .withColumn("window_start", period_start("event_time", window.step_ms))
        .withColumn(
            "stage", when(is_window_closed(window), "late").otherwise("counted")
        )
        .select(*rejected.columns)
    )
    return (
        rejected.unionByName(countable_records)
        .groupBy("partition_no", "log_date")
        .agg(
            count("*").alias("rows_in"),
            *(count_if(col("stage") == stage).alias(stage) for stage in FUNNEL_STAGES),
        )
    )


def _running_by_offset(
    records: DataFrame, max_partition_rows: int | None = None, **aggregates: RunningMax
) -> DataFrame:
    blocks = offset_blocks()
    return running(
        records,
        ["partition_no"],
        ["offset_no"],
        aggregates,
        blocks,
        group_rows=max_partition_rows,
    )
