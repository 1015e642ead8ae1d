"""Unsupervised anomaly detection on each window's event count, label mix and delay.

The model is one log-scale histogram per aspect (based on Goldstein and Dengel, "Histogram-based
Outlier Score", 2012). It is non-parametric, so it handles fleets with several normal event rates.
A bin's ``surprise`` score is -log10 of the fraction of windows in bins with an equal or lower
count: 0 for the most frequent bin, 3 for the rarest 0.1% of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log10,
    struct,
    zeroifnull,
)

from tallyweir.functions.labels import LABELS
from tallyweir.functions.statistics import deviance, signed_log
from tallyweir.operators.records import delay_ms
from tallyweir.operators.tally import (
    CELL_KEY,
    cell_counts,
    unmatched_count,
    with_windows,
)
from tallyweir.session import materialize
from tallyweir.windows import DEFAULT_WINDOW, SECOND_MS, WindowSpec

ASPECTS = ("count", "mix", "delay")

_CLASSES = (*LABELS, "unmatched")
# On a natural-log scale, this width maps 64-bit inputs to fewer than 200 bins per aspect.
_BIN_WIDTH = 0.5
# Window count assumed for a bin not seen during training.
_UNSEEN_BIN_PSEUDOCOUNT = 0.5


def bin_windows(records: DataFrame, window: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Aggregate valid records into cells and assign each cell a bin per aspect.

    Label mix is measured as the deviance from the fleet-wide label distribution.
    """
    cells = materialize(
        with_windows(records, window)
        .groupBy(*CELL_KEY)
        .agg(*cell_counts(), avg(delay_ms()).alias("mean_delay_ms"))
        .select(*CELL_KEY, "events", *LABELS, unmatched_count(), "mean_delay_ms")
    )
    shares_expr = struct(
        *((F.sum(name) / F.sum("events")).alias(name) for name in _CLASSES)
    )
    metrics = {
        "count": col("events"),
        "mix": deviance(
            (col(name), col("events") * col("fleet")[name]) for name in _CLASSES
        ),
        "delay": col("mean_delay_ms") / SECOND_MS,
    }
    bins = {
        f"{aspect}_bin": F.round(signed_log(metric) / _BIN_WIDTH).cast("int")
        for aspect, metric in metrics.items()
    }
    fleet_shares = cells.agg(shares_expr).scalar()
    return cells.withColumn("fleet", fleet_shares).withColumns(bins).drop("fleet")


def fit_histograms(binned: DataFrame) -> DataFrame:
    """Fit one histogram per aspect, with each bin's ``windows`` count and ``surprise`` score."""
    aspect_window = Window.partitionBy("aspect")
    cumulative_count = F.sum("windows").over(aspect_window.orderBy("windows"))
    return (
        binned.select(*(col(f"{name}_bin").alias(name) for name in ASPECTS))
        .unpivot([], list(ASPECTS), "aspect", "bin")
        .groupBy("aspect", "bin")
        .agg(count("*").alias("windows"))
        .withColumn(
            "surprise", log10(F.sum("windows").over(aspect_window) / cumulative_count)
        )
    )


def score_windows(binned: DataFrame, histograms: DataFrame) -> DataFrame:
    """Add each window's per-aspect scores, total anomaly score and highest-scoring aspect.

    A bin not seen during training scores higher than any observed bin.
    """
    n_training_windows = zeroifnull(F.sum("windows")) / len(ASPECTS)
    unseen_bin_score = histograms.agg(
        log10((n_training_windows + 1) / _UNSEEN_BIN_PSEUDOCOUNT)
    ).scalar()
    scored = binned
    for aspect in ASPECTS:
        lookup = histograms.filter(col("aspect") == aspect).select(
            col("bin").alias(f"{aspect}_bin"), col("surprise").alias(f"{aspect}_score")
        )
        scored = (
            scored.join(broadcast(lookup), f"{aspect}_bin", "left")
            .withColumn(
                f"{aspect}_score", coalesce(f"{aspect}_score", unseen_bin_score)
            )
            .drop(f"{aspect}_bin")
        )
    aspect_scores = (
        struct(col(f"{aspect}_score").alias("score"), lit(aspect).alias("aspect"))
        for aspect in ASPECTS
    )
    return scored.withColumns(
        {
            "anomaly_score": sum(col(f"{aspect}_score") for aspect in ASPECTS),
            "main_aspect": greatest(*aspect_scores)["aspect"],
        }
    )
