"""Plans that fit models to the input log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import training
from tallyweir.models.change_points import segment_series
from tallyweir.models.clusters import cluster_clients
from tallyweir.operators.producers import compute_label_mix
from tallyweir.operators.tally import tally
from tallyweir.plans.inputs import load_all_records, table_path, load_usable_records
from tallyweir.session import new_workspace

# Train/test cutoff: models are trained on data before this time and evaluated on the rest.
TEST_FROM = datetime(2025, 3, 31, tzinfo=UTC)


def client_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five clusters by label distribution."""
    return cluster_clients(compute_label_mix(load_all_records(spark, data_dir)))


def client_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each client's time series at change points in event rate or label distribution."""
    return segment_series(tally(load_usable_records(spark, data_dir)))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client's windows for anomalies in count, label distribution and delay."""
    return training.score_anomalies(
        spark, table_path(data_dir), new_workspace(spark, "anomalies")
    )


def next_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active client's count in its next window."""
    output_dir = new_workspace(spark, "forecast")
    return training.train_forecast(spark, table_path(data_dir), output_dir, TEST_FROM)


def producer_fault_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each producer run is faulty."""
    scores_df = training.train_fault_model(
        spark,
        table_path(data_dir),
        table_path(data_dir, "producer_starts"),
        new_workspace(spark, "faults"),
        TEST_FROM,
    )
    return scores_df.drop("faulty")
