"""Reports over tumbling-window aggregates (cells), treated as one time series per client."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_millis,
    when,
)

from tallyweir.functions.labels import LABELS, int32_counters, label_sums
from tallyweir.functions.times import period_start, add_millis
from tallyweir.operators.scan import (
    Lag,
    RunningSum,
    filter_non_null_keys,
    running,
    with_bounded_window_columns,
)
from tallyweir.operators.tally import CELL_KEY
from tallyweir.windows import DAY_MS, DEFAULT_WINDOW, HOUR_MS, MINUTE_MS, WindowSpec

GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

# A client's series is scanned in blocks of at most this many windows.
_BLOCK_WINDOWS = 4000


def window_index(window: WindowSpec) -> Column:
    """Return the number of window steps from the Unix epoch to ``window_start``."""
    return (unix_millis("window_start") / window.step_ms).cast("long")


def series_block(window: WindowSpec) -> Column:
    """Return an expression that splits a client's series into bounded-size blocks for a scan."""
    return period_start("window_start", window.step_ms * _BLOCK_WINDOWS)


def roll_up(cells: DataFrame) -> DataFrame:
    """Roll up each client's label counts, non-empty windows and peak events by minute, hour and day."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start("window_start", period_ms).alias("period_start"),
        )
        for grain, period_ms in GRAINS.items()
    )
    return (
        cells.select("*", inline(array(*periods)))
        .groupBy("grain", "client_name", "period_start")
        .agg(*label_sums(), count("*").alias("windows"), F.max("events").alias("peak"))
    )


def compute_fleet_totals(cells: DataFrame) -> DataFrame:
    """Compute each window's totals across clients and its top client, breaking ties by name."""
    sort_key = struct(-col("events"), "client_name")
    return cells.groupBy("window_start").agg(
        *label_sums(),
        count("*").alias("active_clients"),
        F.min(sort_key)["client_name"].alias("top_client"),
        F.max("events").alias("top_events"),
    )


def get_top_clients(cells: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` clients per window and label, breaking ties by ascending name.

    Spark applies the limit per window and label within each task before the shuffle.
    """
    label_window = Window.partitionBy("window_start", "item_type")
    rank_window = label_window.orderBy(desc("events"), "client_name")
    return (
        cells.unpivot(list(CELL_KEY), list(LABELS), "item_type", "events")
        .filter(col("events") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("window_start", "item_type", "place", "client_name", "events")
    )


def fill_gaps(
    cells: DataFrame, max_gap: int, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Zero-fill gaps of at most ``max_gap`` empty windows in each client's series."""
    index = window_index(window)
    with_gap_size = with_bounded_window_columns(
        cells.select(*CELL_KEY, *int32_counters()),
        ["client_name"],
        index,
        max_gap + 1,
        lambda series_window: {"gap": index - lag(index).over(series_window) - 1},
    )
    fill_count = when(col("gap") <= max_gap, col("gap")).otherwise(0)
    is_gap = col("steps_back") > 0
    return with_gap_size.withColumn(
        "steps_back", explode(sequence(lit(0), fill_count))
    ).select(
        "client_name",
        add_millis("window_start", col("steps_back") * -window.step_ms).alias(
            "window_start"
        ),
        *(when(is_gap, 0).otherwise(col(label)).alias(label) for label in LABELS),
        is_gap.alias("is_gap"),
    )


def compute_running_totals(
    cells: DataFrame, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each client's cumulative counts and the change in events from the previous window."""
    measures = {
        "before": Lag(struct("window_start", "events")),
        **{f"cum_{label}": RunningSum(label) for label in LABELS},
    }
    scanned = running(
        cells,
        ["client_name"],
        ["window_start"],
        measures,
        [series_block(window)],
        bounded=True,
    )
    is_adjacent = add_millis("before.window_start", window.step_ms) == col(
        "window_start"
    )
    previous_events = when(is_adjacent, col("before.events")).otherwise(0)
    return scanned.select(
        *CELL_KEY,
        "events",
        (col("events") - previous_events).alias("events_change"),
        *(f"cum_{label}" for label in LABELS),
    )


def compute_rate_baseline(
    cells: DataFrame, smoothing: float = 0.2, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Compare each window's events with the client's exponential moving average of earlier windows.

    The average is seeded with the first window's event count and skips empty windows. Its
    recurrence is linear, so each block of the series is solved in closed form from a level of zero,
    and the block's actual initial level is added afterwards.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie strictly between 0 and 1")
    decay = lit(1 - smoothing)
    digits_per_step = -math.log10(1 - smoothing)
    # Limit the block size so that the weights stay below 1e200 and do not overflow.
    windows_per_block = min(_BLOCK_WINDOWS, int(200 / digits_per_step))

    block_window = Window.partitionBy("client_name", "block").orderBy("window_start")
    block = period_start("window_start", window.step_ms * windows_per_block)
    weighted_cells = (
        filter_non_null_keys(cells.withColumn("block", block), "client_name", "block")
        .withColumn("step", row_number().over(block_window))
        .withColumn("weighted", smoothing * col("events") / F.pow(decay, "step"))
    )
    series_window = Window.partitionBy("client_name").orderBy("block")
    preceding_blocks = series_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_level = aggregate(
        collect_list(struct("steps", "weighted")).over(preceding_blocks),
        first("first_events").over(series_window).cast("double"),
        lambda acc, summary: (acc + summary["weighted"])
        * F.pow(decay, summary["steps"]),
    )
    block_initial_levels = (
        weighted_cells.groupBy("client_name", "block")
        .agg(
            count("*").alias("steps"),
            F.sum("weighted").alias("weighted"),
            min_by("events", "step").alias("first_events"),
        )
        .select(
            "client_name",
            "block",
            initial_level.alias("opening"),
            row_number().over(series_window).alias("block_no"),
        )
    )
    preceding_sum = F.sum("weighted").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    level = (col("opening") + col("earlier")) * F.pow(decay, col("step") - 1)
    baseline = when((col("block_no") > 1) | (col("step") > 1), level)
    return (
        weighted_cells.withColumn("earlier", coalesce(preceding_sum, lit(0.0)))
        .join(block_initial_levels, ["client_name", "block"])
        .select(*CELL_KEY, "events", baseline.alias("baseline"))
        .withColumn("ratio", col("events") / col("baseline"))
    )
