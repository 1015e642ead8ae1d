"""Jobs that train and save a model, score data with it and report evaluation metrics."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.folders import Folder
from tallyweir.models import anomalies, faults, forecast
from tallyweir.operators.records import filter_usable
from tallyweir.session import cached, materialize
from tallyweir.sinks.commits import CommitLog
from tallyweir.sinks.tables import Snapshots, publish_table
from tallyweir.sources.files import read_files, read_records
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec

logger = logging.getLogger(__name__)


def train_forecast(
    spark: SparkSession,
    input: str,
    output: str,
    test_from: datetime,
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Forecast each client's next window. Writes ``model``, ``forecasts`` and ``quality``."""
    records = filter_usable(read_records(spark, input))
    with cached(
        forecast.build_forecast_examples(records, test_from, window)
    ) as examples:
        model = forecast.fit_forecaster(examples)
        _save_model(spark, model, output)
        forecasts = publish_table(
            forecast.forecast(examples, model), f"{output}/forecasts"
        )
    _report_quality(forecast.evaluate_forecasts(forecasts), output)
    return forecasts


def train_fault_model(
    spark: SparkSession, input: str, producers: str, output: str, test_from: datetime
) -> DataFrame:
    """Score every producer run for faults. Writes ``model``, ``scores`` and ``quality``."""
    producer_starts = read_files(spark, producers, schemas.PRODUCER_STARTS)
    features = materialize(
        faults.build_run_features(
            read_records(spark, input), producer_starts, test_from
        )
    )
    model = faults.fit_fault_model(features)
    _save_model(spark, model, output)
    scores = publish_table(faults.score_runs(features, model), f"{output}/scores")
    _report_quality(faults.evaluate_fault_model(scores), output)
    return scores


def score_anomalies(
    spark: SparkSession, input: str, output: str, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Compute an anomaly score for every window. Writes ``model`` and ``scores``."""
    binned_df = anomalies.bin_windows(filter_usable(read_records(spark, input)), window)
    histograms = publish_table(anomalies.fit_histograms(binned_df), f"{output}/model")
    return publish_table(
        anomalies.score_windows(binned_df, histograms), f"{output}/scores"
    )


def _save_model(spark: SparkSession, model: PipelineModel | None, output: str) -> None:
    if model is None:
        logger.warning("there is too little training data to fit a model")
        return
    commit_log = CommitLog(Folder(spark, output) / "model", Snapshots.kind)
    with commit_log.writing(commit_log.next_number(), note={}) as folder:
        model.save(folder.path)


def _report_quality(metrics: DataFrame, output: str) -> None:
    logger.info(
        "quality on the test period: %s",
        publish_table(metrics, f"{output}/quality").first(),
    )
