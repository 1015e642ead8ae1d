"""A classifier for faulty producer runs, trained on labelled runs.

A healthy producer has uniformly distributed values and pauses. Each feature measures one kind of
deviation from that, in standard errors, so that short runs count as weak evidence.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tallyweir.functions.labels import UNMATCHED, classify
from tallyweir.operators.producers import assign_runs

FEATURES = (
    "silent",
    "log_events",
    "out_of_range",
    "level_shift",
    "too_narrow",
    "match_shift",
    "frozen",
    "too_slow",
    "too_fast",
    "overlong",
)

# Scores are rounded to this many decimals to mask differences from floating-point summation order.
_SCORE_DECIMALS = 6


def build_run_features(
    records: DataFrame, producer_starts: DataFrame, test_start: datetime
) -> DataFrame:
    """Return one row per run with ``is_test``, the ``faulty`` label and the ``FEATURES`` columns."""
    value = col("num_value")
    pause = col("pause_ms")
    in_range = (value >= 0) & (value < col("max_value"))
    normalized_value = when(in_range, (value + 0.5) / col("max_value"))
    # Clip pauses: one far above the limit indicates an unreported start, not a slower event rate.
    relative_pause = try_divide(
        pause, when(col("max_delay_ms") > 0, col("max_delay_ms"))
    )
    clipped_pause = when(relative_pause > 0, least(relative_pause, lit(1.0)))
    is_match = (classify(value) != UNMATCHED).cast("int")
    run_stats = (
        assign_runs(
            records.select("client_name", "num_value", "event_time"), producer_starts
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("events"),
            avg((~in_range).cast("int")).alias("outside"),
            count(normalized_value).alias("levels"),
            avg(normalized_value).alias("level"),
            var_samp(normalized_value).alias("level_variance"),
            avg(is_match - _expected_match_rate()).alias("match_excess"),
            count_if(pause == 0).alias("ties"),
            count(clipped_pause).alias("pauses"),
            avg(clipped_pause).alias("pace"),
            count_if(relative_pause >= 1).alias("long_pauses"),
        )
    )
    return producer_starts.join(run_stats, "run_id", "left").select(
        "run_id",
        (col("started_at") >= lit(test_start)).alias("is_test"),
        "faulty",
        *(
            coalesce(value, lit(0.0)).alias(name)
            for name, value in _feature_columns().items()
        ),
    )


def fit_fault_model(features: DataFrame) -> PipelineModel | None:
    """Train on labelled runs before the test period. Return None unless both classes are present."""
    train_runs = _select_labelled_runs(features.filter(~col("is_test")))
    if not _has_both_classes(train_runs):
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.01)]).fit(
        train_runs
    )


def score_runs(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``fault_score``, the probability that a run is faulty, or 0.5 if there is no model."""
    if model is None:
        scored = features.withColumn("fault_score", lit(0.5))
    else:
        probability = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
        scored = model.transform(features).withColumn("fault_score", probability)
    return scored.select("run_id", "is_test", "faulty", "fault_score")


def evaluate_fault_model(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score on labelled test runs. AUC is null if a class is missing."""
    test_runs = _select_labelled_runs(scores.filter("is_test"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fault_score")
    roc_auc = evaluator.evaluate(test_runs) if _has_both_classes(test_runs) else None
    return test_runs.agg(
        count("*").alias("test_runs"),
        count_if("faulty").alias("faulty_runs"),
        lit(roc_auc).cast("double").alias("roc_area"),
        avg(F.pow(col("fault_score") - col("label"), 2)).alias("brier_score"),
    )


def _feature_columns() -> dict[str, Column]:
    def log_excess_z(deviation: Column, variance: float, count_col: str) -> Column:
        """Convert a deviation to a z-score and return ``log1p(max(z - 2, 0))``."""
        z_score = deviation * sqrt(col(count_col) / variance)
        return log1p(greatest(z_score - 2, lit(0.0)))

    # A Uniform(0, 1) variable has variance 1/12, and its squared deviation has variance 1/180.
    return {
        "silent": col("events").isNull().cast("double"),
        "log_events": log1p("events"),
        "out_of_range": col("outside"),
        "level_shift": log_excess_z(F.abs(col("level") - 0.5), 1 / 12, "levels"),
        "too_narrow": log_excess_z(1 / 12 - col("level_variance"), 1 / 180, "levels"),
        "match_shift": log_excess_z(F.abs("match_excess"), 1 / 4, "events"),
        "frozen": col("ties") / (col("events") + 2),
        "too_slow": log_excess_z(col("pace") - 0.5, 1 / 12, "pauses"),
        "too_fast": log_excess_z(0.5 - col("pace"), 1 / 12, "pauses"),
        "overlong": col("long_pauses") / (col("pauses") + 2),
    }


def _expected_match_rate() -> Column:
    """Return the fraction of integers in ``[0, max_value)`` that are multiples of 3 or 5."""
    bound = greatest("max_value", lit(1))
    return (ceil(bound / 3) + ceil(bound / 5) - ceil(bound / 15)) / bound


def _select_labelled_runs(runs: DataFrame) -> DataFrame:
    label = col("faulty")
    return runs.filter(label.isNotNull()).withColumn("label", label.cast("double"))


def _has_both_classes(runs: DataFrame) -> bool:
    return runs.select("faulty").distinct().count() == 2
