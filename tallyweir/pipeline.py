"""The counting pipeline as a single transformation for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweir.functions.labels import DEFAULT_RULES, LABELS, Rule
from tallyweir.functions.times import epoch
from tallyweir.operators.records import labelled, filter_matched, filter_has_client
from tallyweir.operators.tally import (
    CELL_KEY,
    format_results,
    cell_counts,
    tally,
    with_windows,
)
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec


def build_pipeline(
    records_df: DataFrame,
    window: WindowSpec = DEFAULT_WINDOW,
    *,
    rules: Sequence[Rule] = DEFAULT_RULES,
    drop_unmatched: bool = True,
    drop_no_client: bool = True,
) -> DataFrame:
    """Label records by their integer value and count labels per client and event-time window.

    ``records_df`` must contain ``client_name``, ``num_value`` and ``event_time``. The result has
    the client, the window bounds as UTC strings, one counter per label and ``record_time``, the
    maximum event time counted. Streaming results should be written in update output mode.
    """
    if unknown_labels := {rule.label for rule in rules} - set(LABELS):
        raise ValueError(
            f"no counter for {sorted(unknown_labels)}; tally_by_rules takes any labels"
        )
    labelled_df = labelled(records_df.filter(col("event_time") >= epoch()), rules)
    if drop_no_client:
        labelled_df = filter_has_client(labelled_df)
    if drop_unmatched:
        labelled_df = filter_matched(labelled_df)
    if labelled_df.isStreaming:
        cells_df = (
            with_windows(labelled_df, window).groupBy(*CELL_KEY).agg(*cell_counts())
        )
    else:
        cells_df = tally(labelled_df, window)
    return format_results(cells_df, window, ["record_time"])
