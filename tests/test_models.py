"""Model tests using NumPy references, held-out data, and injected change points and outliers."""

from datetime import UTC, datetime
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc, lit

from tallyweir import schemas
from tallyweir.jobs import training
from tallyweir.models.anomalies import bin_windows, fit_histograms, score_windows
from tallyweir.models.change_points import segment_series
from tallyweir.models.clusters import INITIAL_CENTROIDS, cluster_clients
from tallyweir.operators.producers import compute_label_mix
from tallyweir.operators.records import flatten_input, filter_usable
from tallyweir.operators.tally import CELL_KEY, tally
from tallyweir.plans import learning
from tallyweir.plans.inputs import (
    load_all_records,
    table,
    table_path,
    load_usable_records,
)
from tallyweir.plans.learning import TEST_FROM
from tallyweir.plans.learning_sql import NEXT_EVENTS
from tallyweir.sources.files import read_files
from tests.compare import rows, get_sql_rows
from tests.tables import (
    DAY_SECONDS,
    timestamp_at,
    create_df,
    build_input_rows,
    write_parquet_file,
)


def simulate_producer_run(rng, name, start, duration_s, max_delay_s, values=range(300)):
    event_time_s = start
    while (
        event_time_s := event_time_s + rng.uniform(0, max_delay_s)
    ) < start + duration_s:
        yield name, rng.choice(values), timestamp_at(event_time_s)


@pytest.mark.parametrize("iterations", [2, 20])
def test_clusters_match_numpy_kmeans(spark, medium_data, iterations):
    label_mix_df = compute_label_mix(load_all_records(spark, medium_data))
    counts = np.array([row[1:] for row in rows(label_mix_df)])
    points = counts[:, :3] / counts.sum(axis=1, keepdims=True)
    centroids = np.array(INITIAL_CENTROIDS)
    for _ in range(iterations):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = (
            distances <= distances.min(axis=1, keepdims=True) + 1e-12
        ).argmax(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    clusters = rows(cluster_clients(label_mix_df, max_iterations=iterations))
    assert [row[1] for row in clusters] == assignments.tolist()
    assert np.allclose(
        [row[2:] for row in clusters], centroids[assignments], rtol=0, atol=1e-12
    )


def test_detects_injected_change_points_and_ignores_restarts(spark):
    rng = Random(8)
    events = [
        *simulate_producer_run(rng, "changing", 0, 600, 3),
        *simulate_producer_run(rng, "changing", 600, 600, 0.5),
        *simulate_producer_run(
            rng, "changing", 2 * DAY_SECONDS, 600, 0.5, values=[0, 5, 7]
        ),
        *(
            event
            for start in range(7, 4000, 900)
            for event in simulate_producer_run(rng, "steady", start, 395, 0.4)
        ),
    ]
    counts_df = tally(
        filter_usable(
            flatten_input(create_df(spark, schemas.INPUT_LOG, build_input_rows(events)))
        )
    )
    assert rows(
        segment_series(counts_df), "client_name", "segment_no", "first_window", "change"
    ) == [
        ("changing", 1, timestamp_at(0), None),
        ("changing", 2, timestamp_at(600), "pace"),
        ("changing", 3, timestamp_at(2 * DAY_SECONDS), "mix"),
        ("steady", 1, timestamp_at(0), None),
    ]


def test_detects_change_points_in_short_series_and_near_boundaries(spark):
    rng = Random(3)
    phase_durations = {
        "short": (100, 120),
        "late": (600, 40),
        "last": (600, 20),
        "early": (40, 600),
    }
    events = [
        event
        for name, (slow_s, fast_s) in phase_durations.items()
        for start, duration_s, max_delay_s in ((0, slow_s, 10), (slow_s, fast_s, 0.1))
        for event in simulate_producer_run(rng, name, start, duration_s, max_delay_s)
    ]
    counts_df = tally(
        filter_usable(
            flatten_input(create_df(spark, schemas.INPUT_LOG, build_input_rows(events)))
        )
    )
    change_points_df = segment_series(counts_df).filter("segment_no > 1")
    expected = sorted(
        (name, timestamp_at(slow_s), "pace")
        for name, (slow_s, _) in phase_durations.items()
    )
    assert rows(change_points_df, "client_name", "first_window", "change") == expected


def test_window_in_unseen_bin_has_highest_anomaly_score(spark):
    def create_binned_df(events):
        log_rows = [
            (0, n, event_time, name, (value, event_time))
            for n, (name, value, event_time) in enumerate(events)
        ]
        return bin_windows(
            filter_usable(flatten_input(create_df(spark, schemas.INPUT_LOG, log_rows)))
        )

    train_events = [
        ("a", 3, timestamp_at(20 * window))
        for window in range(20)
        for _ in range(5 + 5 * (window < 1))
    ]
    scores_df = score_windows(
        create_binned_df(train_events + [("b", 3, timestamp_at(0))] * 500),
        fit_histograms(create_binned_df(train_events)),
    )
    ranked = rows(scores_df, "anomaly_score", "client_name")
    assert len(ranked) == 21 and ranked[-1][1] == "b" and ranked[-1][0] > ranked[-2][0]


def test_segments_cover_all_usable_records(spark, hostile_data):
    segments_df = learning.client_change_points(spark, hostile_data)
    client_counts_df = (
        load_usable_records(spark, hostile_data).groupBy("client_name").count()
    )
    assert rows(segments_df.groupBy("client_name").sum("events")) == rows(
        client_counts_df
    )


def test_injected_outliers_have_highest_anomaly_scores(spark, tmp_path):
    rng = Random(9)
    events = [
        event
        for n in range(60)
        for event in simulate_producer_run(rng, f"normal-{n}", 0, 1000, 2)
    ]
    events += simulate_producer_run(rng, "count", 0, 20, 0.02)
    events += simulate_producer_run(rng, "mix", 0, 20, 2, values=[15])
    events += simulate_producer_run(rng, "delay", 0, 20, 2)
    log_rows = [
        (
            0,
            offset,
            timestamp_at(DAY_SECONDS if name == "delay" else 0.1, event_time),
            name,
            (value, event_time),
        )
        for offset, (name, value, event_time) in enumerate(events)
    ]
    scores_df = training.score_anomalies(
        spark,
        write_parquet_file(tmp_path / "log", schemas.INPUT_LOG, log_rows),
        str(tmp_path),
    )
    top_scores_df = scores_df.orderBy(desc("anomaly_score")).limit(5)
    assert {(feature, feature) for feature in ("count", "mix", "delay")} <= set(
        rows(top_scores_df, "client_name", "main_aspect")
    )


def test_every_window_has_finite_anomaly_score(spark, hostile_data):
    scores = rows(
        learning.window_anomaly_scores(spark, hostile_data), *CELL_KEY, "anomaly_score"
    )
    assert [row[:2] for row in scores] == rows(
        tally(load_usable_records(spark, hostile_data)), *CELL_KEY
    )
    assert all(0 <= row[2] < 100 for row in scores)


def test_forecast_outperforms_both_baselines_on_held_out_windows(
    spark, large_data, tmp_path
):
    forecasts_df = training.train_forecast(
        spark, table_path(large_data), str(tmp_path), TEST_FROM
    )
    event_counts, actual, is_test, forecast = map(
        np.array, zip(*rows(forecasts_df.drop(*CELL_KEY)))
    )
    predictions = (forecast[is_test], event_counts[is_test], actual[~is_test].mean())
    rmse_values = [
        np.sqrt(np.mean((prediction - actual[is_test]) ** 2))
        for prediction in predictions
    ]
    assert rmse_values[0] < 0.8 * min(rmse_values[1:])
    metrics_df = read_files(
        spark,
        f"{tmp_path}/quality",
        "model_rmse double, repeat_rmse double, mean_rmse double",
    )
    assert list(metrics_df.first()) == pytest.approx(rmse_values)
    assert PipelineModel.load(str(next(tmp_path.glob("model/version-*")))).stages


def test_forecasts_have_no_leakage_from_future_events(spark, hostile_data, tmp_path):
    forecasts = rows(learning.next_window_forecast(spark, hostile_data))
    assert [row[:5] for row in forecasts] == get_sql_rows(hostile_data, NEXT_EVENTS)
    assert all(0 <= row[5] < 1e6 for row in forecasts)

    train_df = table(spark, hostile_data, "input_log").filter(
        col("payload.event_time") < lit(TEST_FROM)
    )
    train_df.write.parquet(table_path(tmp_path))
    train_only_forecasts = rows(learning.next_window_forecast(spark, tmp_path))
    assert [row[5] for row in train_only_forecasts] == pytest.approx(
        [row[5] for row in forecasts if not row[4]], abs=1e-6
    )


def test_detects_faulty_runs_without_label_leakage(spark, large_data, tmp_path):
    log_path = table_path(large_data)
    starts_df = table(spark, large_data, "producer_starts")
    scores_df = training.train_fault_model(
        spark,
        log_path,
        table_path(large_data, "producer_starts"),
        str(tmp_path),
        TEST_FROM,
    )
    faulty_scores, healthy_scores = (
        np.array(rows(scores_df.filter(f"is_test AND faulty = {label}"), "fault_score"))
        for label in (True, False)
    )
    roc_auc = np.mean(np.sign(faulty_scores - healthy_scores.T) + 1) / 2
    assert roc_auc >= 0.85
    metrics_df = read_files(spark, f"{tmp_path}/quality", "roc_area double")
    assert metrics_df.first()[0] == pytest.approx(roc_auc, abs=0.01)

    flipped_label = col("faulty") != (col("started_at") >= lit(TEST_FROM))
    starts_df.withColumn("faulty", flipped_label).repartition(3).write.parquet(
        f"{tmp_path}/flipped"
    )
    retrained_scores_df = training.train_fault_model(
        spark, log_path, f"{tmp_path}/flipped", str(tmp_path), TEST_FROM
    )
    assert rows(retrained_scores_df, "run_id", "fault_score") == rows(
        scores_df, "run_id", "fault_score"
    )
    assert len(list(tmp_path.glob("model/version-*"))) == 2


def test_every_run_is_scored_regardless_of_settings(spark, hostile_data):
    scores = rows(
        learning.producer_fault_model(spark, hostile_data), "run_id", "fault_score"
    )
    assert [row[:1] for row in scores] == get_sql_rows(
        hostile_data, "SELECT run_id FROM producer_starts"
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_jobs_fall_back_to_baselines_without_training_data(spark, small_data, tmp_path):
    log_path = table_path(small_data)
    early_cutoff = datetime(1960, 1, 1, tzinfo=UTC)
    forecasts_df = training.train_forecast(
        spark, log_path, f"{tmp_path}/forecast", early_cutoff
    )
    assert forecasts_df.filter("forecast <> events").isEmpty()
    starts_path = table_path(small_data, "producer_starts")
    scores_df = training.train_fault_model(
        spark, log_path, starts_path, f"{tmp_path}/faults", early_cutoff
    )
    assert rows(scores_df.select("fault_score").distinct()) == [(0.5,)]
