"""Plans for downstream consumers of the published updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.conversions import compact_updates
from tallyweir.jobs.counting import reconcile_output
from tallyweir.operators import updates
from tallyweir.plans.inputs import load_published_updates, table_path
from tallyweir.session import new_workspace


def output_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the full output log and write the current counts per key."""
    log_path = table_path(data_dir, "output_log")
    return compact_updates(spark, log_path, new_workspace(spark, "compacted"))


def output_latest_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest result by record time."""
    return updates.get_latest_per_client(load_published_updates(spark, data_dir))


def output_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's results, numbered in record-time order."""
    return updates.build_client_history(load_published_updates(spark, data_dir))


def output_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative updates to additive deltas."""
    return updates.compute_deltas(load_published_updates(spark, data_dir))


def output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the output log for lost or replayed updates per client."""
    return updates.audit_updates(load_published_updates(spark, data_dir))


def output_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of each client's published totals."""
    return updates.build_daily_snapshots(load_published_updates(spark, data_dir))


def output_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose published counts differ from counts recomputed from the input."""
    log_paths = table_path(data_dir), table_path(data_dir, "published_log")
    return reconcile_output(spark, *log_paths, new_workspace(spark, "reconciled"))
