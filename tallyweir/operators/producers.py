"""Data quality checks on producer output: value range, event rate, label mix and clock skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, shiftright, struct, unix_micros, when

from tallyweir.functions.labels import UNMATCHED, label_counts
from tallyweir.functions.times import period_start
from tallyweir.operators.records import delay_ms, labelled, filter_has_client
from tallyweir.operators.scan import (
    RunningMax,
    filter_non_null_keys,
    offset_blocks,
    running,
)
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.windows import HOUR_MS

# Default producer settings: integers below 300, pauses below three seconds.
DEFAULT_MAX_VALUE = 300
DEFAULT_MAX_DELAY_MS = 3000

# Label counts for the integers 0 to 299.
DEFAULT_MIX = {"by3": 80, "by5": 40, "by15": 20, "unmatched": 160}

# The chi-square critical value at 0.1% significance with three degrees of freedom, and the minimum
# sample size that gives the rarest label an expected count of five.
_CHI_SQUARE_THRESHOLD = 16.266
_CHI_SQUARE_MIN_ROWS = 75

_MEDIAN_BLOCK_BITS = 20


def with_default_settings(producer_starts: DataFrame) -> DataFrame:
    """Fill null producer settings with their defaults."""
    defaults = {"max_value": DEFAULT_MAX_VALUE, "max_delay_ms": DEFAULT_MAX_DELAY_MS}
    return producer_starts.fillna(defaults)


def assign_runs(records: DataFrame, producer_starts: DataFrame) -> DataFrame:
    """As-of join each record to its client's latest run started at or before its event time.

    Adds ``run_id``, ``started_at``, the run's effective settings, and ``pause_ms`` since the run's
    previous event. Records without a run are dropped. Starts and records are unioned and scanned
    once in time order, so a client's cost grows with their sum rather than their product.
    """
    run = struct("started_at", "run_id", "max_value", "max_delay_ms")
    starts = with_default_settings(producer_starts).select(
        "client_name", col("started_at").alias("event_time"), run.alias("run")
    )
    merged = (
        records.unionByName(starts, allowMissingColumns=True)
        .filter(col("client_name").isNotNull() & col("event_time").isNotNull())
        .withColumn("is_record", col("run").isNull())
    )
    previous_event_time = RunningMax(
        when(col("is_record"), col("event_time")), inclusive=False
    )
    scanned = running(
        merged,
        ["client_name"],
        ["event_time", "is_record"],
        {"run": RunningMax("run"), "before": previous_event_time},
        [period_start("event_time", HOUR_MS)],
    )
    pause_ms = (unix_micros("event_time") - unix_micros("before")) / 1000
    in_same_run = col("before") >= col("run.started_at")
    return scanned.filter(col("is_record") & col("run").isNotNull()).select(
        *records.columns, "run.*", when(in_same_run, pause_ms).alias("pause_ms")
    )


def check_conformance(records: DataFrame, producer_starts: DataFrame) -> DataFrame:
    """Count each run's out-of-range values and the pauses that violate its configured limit."""
    value = col("num_value")
    pause_ms = col("pause_ms")
    run_stats = (
        assign_runs(
            records.select("client_name", "num_value", "event_time"), producer_starts
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("events"),
            count_if((value < 0) | (value >= col("max_value"))).alias("out_of_range"),
            count_if((pause_ms > 0) & (pause_ms >= col("max_delay_ms"))).alias(
                "long_pauses"
            ),
            F.max("event_time").alias("last_event_time"),
        )
    )
    all_runs = producer_starts.select("run_id").join(run_stats, "run_id", "left")
    return all_runs.fillna(0, ["events", "out_of_range", "long_pauses"])


def compute_label_mix(records: DataFrame) -> DataFrame:
    """Count each client's non-null values by label, regardless of event time."""
    return (
        labelled(filter_has_client(records).filter(col("num_value").isNotNull()))
        .groupBy("client_name")
        .agg(
            *label_counts(), count_if(col("item_type") == UNMATCHED).alias("unmatched")
        )
    )


def check_label_mix(label_mix: DataFrame) -> DataFrame:
    """Add Pearson's chi-square statistic against the default label mix, and a ``suspect`` flag."""
    row_count = sum(col(label) for label in DEFAULT_MIX)
    expected_counts = {
        label: row_count * count / DEFAULT_MAX_VALUE
        for label, count in DEFAULT_MIX.items()
    }
    statistic = sum(
        F.pow(col(label) - expected, 2) / expected
        for label, expected in expected_counts.items()
    )
    chi_square = col("chi_square")
    return label_mix.withColumn("chi_square", statistic).withColumns(
        {
            "chi_square": when(chi_square < 1e-12, 0.0).otherwise(chi_square),
            "suspect": (row_count >= _CHI_SQUARE_MIN_ROWS)
            & (chi_square > _CHI_SQUARE_THRESHOLD),
        }
    )


def compute_clock_skew(records: DataFrame) -> DataFrame:
    """Compute each client's minimum, median and maximum delay, and its out-of-order record count."""
    out_of_order_counts = (
        running(
            records.select("client_name", *POSITION_COLUMNS, "event_time"),
            ["client_name", "partition_no"],
            ["offset_no"],
            {"newest": RunningMax("event_time")},
            offset_blocks(),
        )
        .groupBy("client_name")
        .agg(count_if(col("event_time") < col("newest")).alias("out_of_order"))
    )
    return _summarize_delays(records).join(out_of_order_counts, "client_name")


def _summarize_delays(records: DataFrame) -> DataFrame:
    """Compute delay statistics per client, including the exact median.

    A coarse histogram locates the block containing the median, so only that block is sorted.
    """
    block = shiftright("delay", _MEDIAN_BLOCK_BITS)
    delays = records.select("client_name", delay_ms().alias("delay")).withColumn(
        "block", block
    )
    delay_counts = (
        filter_non_null_keys(delays, "client_name", "block")
        .groupBy("client_name", "block", "delay")
        .agg(F.count("*").alias("rows"))
    )
    row_count = col("rows")
    cum_count = col("through")
    median_rank = col("middle")
    contains_median = (cum_count - row_count < median_rank) & (median_rank <= cum_count)

    client_window = Window.partitionBy("client_name")
    median_blocks = (
        delay_counts.groupBy("client_name", "block")
        .agg(
            F.sum(row_count).alias("rows"),
            F.min("delay").alias("low"),
            F.max("delay").alias("high"),
        )
        .withColumns(
            {
                "events": F.sum(row_count).over(client_window),
                "min_delay_ms": F.min("low").over(client_window),
                "max_delay_ms": F.max("high").over(client_window),
                "through": F.sum(row_count).over(client_window.orderBy("block")),
            }
        )
        .withColumn("middle", shiftright(col("events") + 1, 1))
        .filter(contains_median)
        .withColumn("middle", median_rank - (cum_count - row_count))
        .drop("rows", "through")
    )
    block_window = Window.partitionBy("client_name", "block").orderBy("delay")
    return (
        delay_counts.join(median_blocks, ["client_name", "block"])
        .withColumn("through", F.sum(row_count).over(block_window))
        .filter(contains_median)
        .select(
            "client_name",
            "events",
            "min_delay_ms",
            col("delay").alias("median_delay_ms"),
            "max_delay_ms",
        )
    )
