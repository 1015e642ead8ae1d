"""Reports on window counts, producer behaviour and log health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import counting
from tallyweir.operators import (
    activity,
    expiry,
    log_health,
    mirrors,
    producers,
    series,
    sketches,
)
from tallyweir.operators.tally import tally
from tallyweir.plans.inputs import (
    load_all_records,
    load_countable_records,
    table,
    table_path,
    load_usable_records,
)
from tallyweir.session import new_workspace
from tallyweir.windows import HOUR_MS, MINUTE_MS, WindowSpec


def tally_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 20-second counts to minutes, hours and days, and store them by grain."""
    return counting.roll_up_counts(
        spark, table_path(data_dir), new_workspace(spark, "rollup")
    )


def fleet_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's totals across all clients and its top client by event count."""
    return series.compute_fleet_totals(tally(load_countable_records(spark, data_dir)))


def tally_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's window counts, zero-filling gaps of up to five minutes."""
    return series.fill_gaps(tally(load_countable_records(spark, data_dir)), max_gap=15)


def client_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's cumulative counts after every window."""
    return series.compute_running_totals(tally(load_countable_records(spark, data_dir)))


def client_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's count with a smoothed baseline of the client's earlier windows."""
    return series.compute_rate_baseline(
        tally(load_countable_records(spark, data_dir)), smoothing=0.2
    )


def top_clients_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three clients by event count for each label and hour."""
    hourly_counts = tally(
        load_countable_records(spark, data_dir), WindowSpec.tumbling(HOUR_MS)
    )
    return series.get_top_clients(hourly_counts, places=3).withColumnRenamed(
        "window_start", "hour_start"
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per client session, where a gap of over a minute ends a session."""
    return activity.sessionize(load_usable_records(spark, data_dir), gap_ms=MINUTE_MS)


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input partition's duplicates, offset gaps, row share and cross-partition clients."""
    return log_health.audit_partitions(table(spark, data_dir, "input_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's consumer lag, in records, at every offset commit."""
    return log_health.compute_commit_lag(
        table(spark, data_dir, "offset_commits"), table(spark, data_dir, "input_log")
    )


def producer_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each producer run's events against its configured limits."""
    producer_starts = table(spark, data_dir, "producer_starts")
    return producers.check_conformance(
        load_usable_records(spark, data_dir), producer_starts
    )


def label_mix_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each client's label distribution fits that of a default producer."""
    return producers.check_label_mix(
        producers.compute_label_mix(load_all_records(spark, data_dir))
    )


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's ingestion delays and out-of-order record count."""
    return producers.compute_clock_skew(load_usable_records(spark, data_dir))


def mirrored_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of client names linked by at least ten shared events."""
    return mirrors.find_mirrored_groups(
        load_usable_records(spark, data_dir), min_shared=10
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per hour, per day and overall from stored hourly sketches."""
    output_dir = new_workspace(spark, "active-clients")
    return counting.estimate_active_clients(spark, table_path(data_dir), output_dir)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the delay from event time to log append time."""
    return sketches.estimate_delay_quantiles(load_usable_records(spark, data_dir))


def open_window_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open windows per partition and hour for three grace periods."""
    return expiry.build_open_window_timeline(
        load_countable_records(spark, data_dir), (60, 3600, 86380)
    )
