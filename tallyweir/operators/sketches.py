"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyweir.functions.times import epoch, period_start, utc_date
from tallyweir.operators.records import delay_ms
from tallyweir.session import get_shuffle_partitions
from tallyweir.windows import DAY_MS, HOUR_MS

HEAVY_HITTER_SCHEMA = """
    log_date date, day_rows bigint, counters array<struct<rows: bigint, client_name: string>>"""

# 2**14 HyperLogLog registers take at most 16 KiB, and give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def build_hourly_client_sketches(records: DataFrame) -> DataFrame:
    """Build an exact record count and a HyperLogLog sketch of clients for each event-time hour."""
    # Hash the names first, because the sketch would skip empty strings.
    sketch = hll_sketch_agg(xxhash64("client_name"), _REGISTER_BITS)
    return records.groupBy(period_start("event_time", HOUR_MS).alias("hour_start")).agg(
        count("*").alias("events"), sketch.alias("clients")
    )


def active_clients(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per hour, per day and overall by merging the hourly sketches."""
    period_starts = {
        "hour": col("hour_start"),
        "day": period_start("hour_start", DAY_MS),
        "all": epoch(),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        hourly_sketches.select("events", "clients", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("active_clients"),
        )
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 delay and the exact maximum per arrival date."""
    estimates = percentile_approx(
        "delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        records.select(
            utc_date("appended_at").alias("log_date"), delay_ms().alias("delay")
        )
        .groupBy("log_date")
        .agg(
            count("*").alias("events"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("delay").alias("max_ms"),
        )
    )


def merge_heavy_hitters(
    summaries: DataFrame, counts: DataFrame, resolution: int
) -> DataFrame:
    """Merge exact row counts per date and client into per-date Misra-Gries summaries.

    A summary holds fewer than ``resolution`` clients, and undercounts a client by at most
    ``1 / resolution`` of its date's rows, regardless of batching (Agarwal et al., "Mergeable
    Summaries", 2012).
    """
    daily_totals = (
        counts.select("log_date", col("rows").alias("day_rows"))
        .unionByName(summaries.select("log_date", "day_rows"))
        .groupBy("log_date")
        .agg(F.sum("day_rows").alias("day_rows"))
    )
    # Take the top clients per hash bucket first, so that no task sorts all the clients of a date.
    order = (desc("rows"), "client_name")
    bucket = pmod(
        xxhash64("client_name"), lit(get_shuffle_partitions(counts.sparkSession))
    )
    bucket_window = Window.partitionBy("log_date", bucket).orderBy(*order)
    date_window = Window.partitionBy("log_date").orderBy(*order)
    top_clients = (
        counts.unionByName(summaries.select("log_date", inline("counters")))
        .groupBy("log_date", "client_name")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("place", row_number().over(bucket_window))
        .filter(col("place") <= resolution)
        .withColumn("place", row_number().over(date_window))
        .filter(col("place") <= resolution)
        .groupBy("log_date")
        .agg(
            collect_list(struct("rows", "client_name")).alias("counters"),
            F.max(when(col("place") == resolution, col("rows")).otherwise(0)).alias(
                "toll"
            ),
        )
    )
    decremented = transform(
        "counters", lambda c: c.withField("rows", c["rows"] - col("toll"))
    )
    counters = F.filter(decremented, lambda counter: counter["rows"] > 0).alias(
        "counters"
    )
    return daily_totals.join(top_clients, "log_date").select(
        "log_date", "day_rows", counters
    )


def get_heavy_hitters(summaries: DataFrame, resolution: int) -> DataFrame:
    """Return each date's heavy hitters with their estimated row counts.

    Includes every client with at least ``2 / resolution`` of the date's rows, and none with less
    than ``1 / resolution``.
    """
    return (
        summaries.select("log_date", "day_rows", inline("counters"))
        .filter(col("rows") * resolution >= col("day_rows"))
        .select("log_date", "client_name", col("rows").alias("est_rows"), "day_rows")
    )
