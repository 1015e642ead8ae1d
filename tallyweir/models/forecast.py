"""Forecast each active client's event count in its next window.

A producer sends at a steady rate until it stops, so the features are several estimates of that rate
and a flag for whether it was still sending at the end of the window. A linear model is used because
it trains in one pass and extrapolates to clients busier than any in the training data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import WindowSpec as Frame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
)

from tallyweir.functions.labels import UNMATCHED
from tallyweir.functions.times import millis_between, add_millis
from tallyweir.operators.scan import with_bounded_window_columns
from tallyweir.operators.series import window_index
from tallyweir.operators.tally import CELL_KEY, with_windows
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec

_HISTORY_WINDOWS = 6
_RATE_NAMES = ("now", "before", "recent", "expected", "projected")
FEATURES = (
    "sending",
    *(f"{prefix}_{rate}" for rate in _RATE_NAMES for prefix in ("pace", "sending")),
)


def build_forecast_examples(
    records: DataFrame, test_start: datetime, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Return ``FEATURES`` and the target ``next_events`` for each cell with a matched event.

    Features use only events before the window's end. Unmatched events also inform the send rate.
    """
    elapsed_ms = millis_between("window_start", "event_time")
    cells = (
        with_windows(records, window)
        .groupBy(*CELL_KEY)
        .agg(
            count_if(col("item_type") != UNMATCHED).alias("events"),
            count("*").alias("sent"),
            F.min(elapsed_ms).alias("first_ms"),
            F.max(elapsed_ms).alias("last_ms"),
        )
    )
    cells_with_context = with_bounded_window_columns(
        cells, ["client_name"], window_index(window), _HISTORY_WINDOWS, _context_columns
    )
    next_window_end = add_millis("window_start", window.step_ms + window.size_ms)
    return cells_with_context.filter(col("events") > 0).select(
        *CELL_KEY,
        "events",
        "next_events",
        (col("window_start") >= lit(test_start)).alias("is_test"),
        (next_window_end <= lit(test_start)).alias("is_training"),
        *(
            value.cast("double").alias(name)
            for name, value in _feature_columns(window).items()
        ),
    )


def fit_forecaster(examples: DataFrame) -> PipelineModel | None:
    """Fit on examples whose target window ends by the test start, or return None if there are none."""
    training = examples.filter("is_training")
    if training.isEmpty():
        return None
    regression = LinearRegression(
        labelCol="next_events", solver="normal", regParam=1e-3
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(training)


def forecast(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a non-negative ``forecast``, falling back to the current count if there is no model."""
    if model is None:
        predictions = examples.withColumn("prediction", col("events"))
    else:
        predictions = model.transform(examples)
    clipped_forecast = greatest("prediction", lit(0.0)).alias("forecast")
    return predictions.select(
        *CELL_KEY, "events", "next_events", "is_test", clipped_forecast
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute test RMSE for the model and two baselines: the current count and the pre-test mean."""
    pre_test_mean = forecasts.filter(~col("is_test")).agg(avg("next_events")).scalar()
    prediction_cols = {
        "model_rmse": "forecast",
        "repeat_rmse": "events",
        "mean_rmse": "earlier_mean",
    }
    rmse_exprs = (
        sqrt(avg(F.pow(col(prediction_col) - col("next_events"), 2))).alias(name)
        for name, prediction_col in prediction_cols.items()
    )
    test_rows = forecasts.filter("is_test").withColumn("earlier_mean", pre_test_mean)
    return test_rows.agg(count("*").alias("test_rows"), *rmse_exprs)


def _context_columns(series: Frame) -> dict[str, Column]:
    def range_sum(name: str, start: int, end: int) -> Column:
        return coalesce(F.sum(name).over(series.rangeBetween(start, end)), lit(0))

    return {
        "next_events": range_sum("events", 1, 1),
        "events_before": range_sum("events", -1, -1),
        "recent_events": range_sum("events", -_HISTORY_WINDOWS, 0),
        "recent_sent": range_sum("sent", -_HISTORY_WINDOWS, 0),
        "recent_windows": count("*").over(series.rangeBetween(-_HISTORY_WINDOWS, 0)),
    }


def _feature_columns(window: WindowSpec) -> dict[str, Column]:
    sent, size_ms = col("sent"), window.size_ms
    match_ratio = col("recent_events") / col("recent_sent")
    # Pad the span so that a few closely spaced events do not imply an extreme rate.
    mean_gap_ms = (col("last_ms") - col("first_ms") + size_ms / 20) / sent
    # Gaps are uniformly distributed, so one well over twice the mean implies the producer stopped.
    is_sending = (size_ms - col("last_ms") <= 2.5 * mean_gap_ms).cast("int")
    rates = {
        "now": col("events"),
        "before": col("events_before"),
        "recent": col("recent_events") / col("recent_windows"),
        "expected": match_ratio * sent,
        "projected": match_ratio * size_ms / mean_gap_ms,
    }
    return {
        "sending": is_sending,
        **{f"pace_{name}": rate for name, rate in rates.items()},
        **{f"sending_{name}": is_sending * rate for name, rate in rates.items()},
    }
