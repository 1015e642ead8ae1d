"""Label counts per client and event-time window.

Results are aggregated into *cells*, one per client and window. A cell DataFrame has the columns
``client_name`` and ``window_start``, one counter per label, ``events`` (the record count, including
unmatched records) and ``record_time`` (the maximum event time).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
)

from tallyweir.functions.labels import (
    LABELS,
    Rule,
    first_matching_label,
    int32_counters,
    label_counts,
    label_sums,
)
from tallyweir.functions.times import (
    floor_to,
    period_start,
    format_utc_millis,
    window_start_range,
)
from tallyweir.session import get_shuffle_partitions
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec

CELL_KEY = ("client_name", "window_start")
# Sort order for stored cells, which enables data skipping on time range filters.
CELL_KEY_BY_TIME = ("window_start", "client_name")
COUNTER_COLUMNS = (*LABELS, "events")
RESULT_KEY = ("client_name", "window_start", "window_stop")

CELL_SCHEMA = """
    client_name string, window_start timestamp,
    by3 bigint, by5 bigint, by15 bigint, events bigint, record_time timestamp"""
RESULT_SCHEMA = """
    client_name string, window_start string, window_stop string, by3 int, by5 int, by15 int"""

# Overlapping windows are aggregated in time buckets spanning this many window lengths.
_WINDOWS_PER_BUCKET = 16

# Target maximum per task, since a task keeps all the windows it aggregates in memory.
WINDOWS_PER_TASK = 2_000_000
# More tasks would cost more in shuffle blocks and small files than they save in memory.
_MAX_ASSEMBLY_TASKS = 10_000


def cell_counts() -> list[Column]:
    """Return the expressions that aggregate labelled records into a cell."""
    return [
        *label_counts(),
        count("*").alias("events"),
        F.max("event_time").alias("record_time"),
    ]


def cell_sums() -> list[Column]:
    """Return the aggregate expressions that merge cells."""
    return [
        *label_sums(),
        F.sum("events").alias("events"),
        F.max("record_time").alias("record_time"),
    ]


def unmatched_count() -> Column:
    """Return the number of records in a cell that matched no rule."""
    return (col("events") - sum(col(label) for label in LABELS)).alias("unmatched")


def tally(
    items: DataFrame,
    window: WindowSpec = DEFAULT_WINDOW,
    by: Sequence[str] = ("client_name",),
) -> DataFrame:
    """Aggregate labelled records into cells, including late records.

    Each record is pre-aggregated into a single pane before the shuffle, so neither client skew nor
    window overlap inflates the shuffle size.
    """
    pane_start = period_start("event_time", window.pane_ms).alias("window_start")
    panes_df = items.groupBy(*by, pane_start).agg(*cell_counts())
    if window.is_tumbling:
        return panes_df
    num_tasks = _estimate_assembly_tasks(items, [window])
    return _panes_to_windows(
        panes_df,
        by,
        _long_literal(window.size_ms),
        _long_literal(window.step_ms),
        num_tasks,
    )


def tally_by_application(
    items: DataFrame, windows: Mapping[str, WindowSpec], row_count: int | None = None
) -> DataFrame:
    """Compute cells for multiple applications in one pass, adding ``app_id`` and ``size_ms``.

    Applications with the same pane size share pane aggregates. ``row_count`` is an optional upper
    bound on the number of records, used to scale the task count instead of the task size.
    """
    pane_sizes_ms = sorted({window.pane_ms for window in windows.values()})
    app_configs = (
        struct(
            lit(app_id).alias("app_id"),
            _long_literal(window.pane_ms).alias("own_pane_ms"),
            _long_literal(window.size_ms).alias("size_ms"),
            _long_literal(window.step_ms).alias("step_ms"),
        )
        for app_id, window in windows.items()
    )
    pane_start = period_start("event_time", col("pane_ms")).alias("window_start")
    panes_df = (
        items.withColumn("pane_ms", explode(array(*map(_long_literal, pane_sizes_ms))))
        .groupBy("pane_ms", "client_name", pane_start)
        .agg(*cell_counts())
        .select("*", inline(array(*app_configs)))
        .filter(col("pane_ms") == col("own_pane_ms"))
    )
    by = ["app_id", "size_ms", "client_name"]
    num_tasks = _estimate_assembly_tasks(items, windows.values(), row_count)
    return _panes_to_windows(panes_df, by, col("size_ms"), col("step_ms"), num_tasks)


def tally_by_rules(
    records_df: DataFrame,
    rule_sets: Mapping[str, Sequence[Rule]],
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Count ``events`` per rule set, cell and label in one pass over the records.

    The result is in long format (one row per label), because each rule set has its own labels.
    """
    rule_set_labels = (
        struct(
            lit(name).alias("rule_set"),
            first_matching_label(col("num_value"), rules).alias("item_type"),
        )
        for name, rules in rule_sets.items()
    )
    return (
        with_windows(records_df, window)
        .select(*CELL_KEY, inline(array(*rule_set_labels)))
        .filter(col("item_type").isNotNull())
        .groupBy("rule_set", *CELL_KEY, "item_type")
        .agg(count("*").alias("events"))
    )


def with_windows(
    records_df: DataFrame, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Add ``window_start``, emitting one row for each window containing the record's event time."""
    if window.is_tumbling:
        return records_df.withColumn(
            "window_start", period_start("event_time", window.size_ms)
        )
    first_start, last_start = window_start_range(
        "event_time", window.size_ms, window.step_ms
    )
    window_starts = explode(
        sequence(first_start, last_start, _long_literal(window.step_ms))
    )
    return records_df.withColumn("window_start", window_starts).withColumn(
        "window_start", timestamp_millis("window_start")
    )


def format_results(
    cells_df: DataFrame,
    window: WindowSpec = DEFAULT_WINDOW,
    extra: Sequence[Column | str] = (),
) -> DataFrame:
    """Convert cells to the output schema: window bounds as UTC strings and 32-bit counters."""
    return cells_df.select(
        "client_name", *window_bounds(window.size_ms), *int32_counters(), *extra
    )


def window_bounds(size_ms: int | str) -> list[Column]:
    """Return the bounds of the window at ``window_start`` as UTC strings.

    ``size_ms`` may be a number or a column name.
    """
    start_expr = "unix_millis(window_start)"
    return [
        format_utc_millis(start_expr).alias("window_start"),
        format_utc_millis(f"{start_expr} + {size_ms}").alias("window_stop"),
    ]


def _estimate_assembly_tasks(
    items: DataFrame, windows: Iterable[WindowSpec], row_count: int | None = None
) -> int:
    """Estimate the number of tasks needed to aggregate panes into windows.

    Without an explicit count, adaptive query execution coalesces partitions by compressed pane
    size, which is a poor predictor of the memory the windows need.
    """
    spark = items.sparkSession
    if row_count is None:
        return get_shuffle_partitions(spark)
    windows_per_record = sum(
        math.ceil(window.size_ms / window.step_ms) for window in windows
    )
    required_tasks = math.ceil(row_count * windows_per_record / WINDOWS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism, min(required_tasks, _MAX_ASSEMBLY_TASKS)
    )


def _panes_to_windows(
    panes_df: DataFrame,
    by: Sequence[str],
    size_ms: Column,
    step_ms: Column,
    num_tasks: int,
) -> DataFrame:
    """Aggregate panes into the windows that contain them.

    Each pane is shuffled to the one or two time buckets in which its windows start, and only then
    exploded to one row per window. Shuffle size therefore does not grow with window overlap.
    """
    first_start, last_start = window_start_range("window_start", size_ms, step_ms)
    bucket_ms = floor_to(size_ms * _WINDOWS_PER_BUCKET, step_ms)
    bucket_start = col("stretch")
    window_starts = sequence(
        greatest(first_start, bucket_start),
        least(last_start, bucket_start + bucket_ms - step_ms),
        step_ms,
    )
    return (
        panes_df.withColumn(
            "stretch",
            explode(
                sequence(
                    floor_to(first_start, bucket_ms),
                    floor_to(last_start, bucket_ms),
                    bucket_ms,
                )
            ),
        )
        .repartition(num_tasks, *by, bucket_start)
        .withColumn("start_ms", explode(window_starts))
        .groupBy(*by, bucket_start, timestamp_millis("start_ms").alias("window_start"))
        .agg(*cell_sums())
        .drop("stretch")
    )


def _long_literal(number: int) -> Column:
    return lit(number).cast("long")
