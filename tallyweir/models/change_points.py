"""Segmentation of each client's time series at change points in event rate or label mix.

Each window is a candidate: likelihood-ratio tests compare the preceding windows with those starting
at it, and local maxima above a threshold become change points. This moving-sum method
(Eichinger and Kirch, "A MOSUM procedure for the estimation of multiple random change points", 2018)
needs only a fixed neighbourhood, so a series of any length can be partitioned across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import WindowSpec as Frame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, when

from tallyweir.functions.labels import LABELS
from tallyweir.functions.statistics import deviance
from tallyweir.operators.scan import RunningSum, running, with_bounded_window_columns
from tallyweir.operators.series import series_block
from tallyweir.operators.tally import CELL_KEY, unmatched_count
from tallyweir.session import materialize
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec

_CLASSES = (*LABELS, "unmatched")
_SIDES = ("before", "after")


def segment_series(
    cells: DataFrame,
    window: WindowSpec = DEFAULT_WINDOW,
    bandwidth: int = 6,
    threshold: float = 25.0,
) -> DataFrame:
    """Return one row per client and segment. ``cells`` must include unmatched records.

    ``change`` identifies what changed from the previous segment: ``pace``, ``mix`` or ``both``.
    Every window except a client's first is tested, using up to ``bandwidth`` windows on each side.
    Empty windows are skipped, since settings mostly change while a producer is stopped. Under the
    null hypothesis the score is approximately chi-square with four degrees of freedom, so the
    default threshold gives about one false positive per 20,000 windows.
    """

    def with_running_sums(df: DataFrame, **aggregates: RunningSum) -> DataFrame:
        blocks = [series_block(window)]
        return running(
            materialize(df), ["client_name"], ["window_start"], aggregates, blocks, True
        )

    def with_rolling(df: DataFrame, build_columns) -> DataFrame:
        return with_bounded_window_columns(
            df, ["client_name"], col("step"), bandwidth, build_columns
        )

    counts = cells.select(*CELL_KEY, *LABELS, unmatched_count(), "events")
    sums = with_rolling(
        with_running_sums(counts, step=RunningSum(lit(1))),
        lambda w: _before_after_sums(w, bandwidth),
    )
    is_candidate = col("step") > 1
    rate_score = col("pace")
    mix_score = col("mix")
    score = col("pace") + col("mix")
    scored = sums.select(
        *counts.columns,
        "step",
        when(is_candidate, _rate_change_score()).otherwise(0.0).alias("pace"),
        when(is_candidate, _mix_change_score()).otherwise(0.0).alias("mix"),
    )

    def flag_peaks(series_window: Frame) -> dict[str, Column]:
        max_before = F.max(score).over(series_window.rowsBetween(-bandwidth, -1))
        max_after = F.max(score).over(series_window.rowsBetween(0, bandwidth))
        return {
            "is_change": (score > threshold)
            & (score > max_before)
            & (score >= max_after)
        }

    change_type = (
        when(least(rate_score, mix_score) > threshold, "both")
        .when(rate_score > mix_score, "pace")
        .otherwise("mix")
    )
    changes = with_rolling(scored, flag_peaks).select(
        *counts.columns,
        when(col("is_change"), change_type).alias("change"),
        when(col("is_change"), score).alias("change_score"),
    )
    return (
        with_running_sums(
            changes, changes_so_far=RunningSum(col("change").isNotNull().cast("int"))
        )
        .groupBy("client_name", (col("changes_so_far") + 1).alias("segment_no"))
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            count("*").alias("windows"),
            F.sum("events").alias("events"),
            avg("events").alias("events_per_window"),
            *(
                (F.sum(label) / F.sum("events")).alias(f"share_{label}")
                for label in LABELS
            ),
            F.max("change").alias("change"),
            F.max("change_score").alias("change_score"),
        )
    )


def _before_after_sums(series_window: Frame, bandwidth: int) -> dict[str, Column]:
    frames = (
        series_window.rowsBetween(-bandwidth, -1),
        series_window.rowsBetween(0, bandwidth - 1),
    )
    values = {name: col(name) for name in (*_CLASSES, "events")}
    values |= {"squares": F.pow("events", 2), "windows": lit(1)}
    return {
        f"{name}_{side}": F.sum(value).over(frame)
        for side, frame in zip(_SIDES, frames)
        for name, value in values.items()
    }


def _rate_change_score() -> Column:
    """Return the likelihood-ratio statistic for equal event rates, corrected for overdispersion.

    The correction keeps partial windows at either end of a run from causing false positives. A side
    with a single window has no variance estimate, so it can signal a higher rate but not a lower one.
    """
    events, windows, squares = (
        [col(f"{name}_{side}") for side in _SIDES]
        for name in ("events", "windows", "squares")
    )
    expected = [sum(events) * n / sum(windows) for n in windows]
    pearson_chi2 = sum(
        sum_sq * n / obs - obs for sum_sq, n, obs in zip(squares, windows, events)
    )
    dispersion = greatest(pearson_chi2 / greatest(sum(windows) - 2, lit(1)), lit(1.0))
    partial_before, partial_after = (
        (n == 1) & (obs < exp) for n, obs, exp in zip(windows, events, expected)
    )
    return when(partial_before | partial_after, 0.0).otherwise(
        deviance(zip(events, expected)) / dispersion
    )


def _mix_change_score() -> Column:
    """Return the likelihood-ratio statistic for equal label distributions on both sides."""

    def pooled_count(name: str) -> Column:
        return col(f"{name}_before") + col(f"{name}_after")

    return deviance(
        (
            col(f"{name}_{side}"),
            pooled_count(name) / pooled_count("events") * col(f"events_{side}"),
        )
        for name in _CLASSES
        for side in _SIDES
    )
