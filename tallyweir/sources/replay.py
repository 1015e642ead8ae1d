"""Split an archived log into consecutive slices for replay.

Boundaries are approximate quantiles, so outlier timestamps and offset gaps do not skew slice sizes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, percentile_approx, unix_millis

from tallyweir.operators.logs import with_bucket_index
from tallyweir.operators.skew import broadcast_if_small

SLICE_COLUMN = "slice_no"

# Each micro-batch is cached during processing, so size this to fit in cluster memory.
SLICE_ROWS_SETTING = "spark.tallyweir.replaySliceRows"
DEFAULT_SLICE_ROWS = 100_000_000

# The error of a boundary is at most 1 / _BOUNDARY_ACCURACY of a slice.
_BOUNDARY_ACCURACY = 100


class SlicedLog(NamedTuple):
    """All rows of a log, each with a ``SLICE_COLUMN`` index in ``[0, slices)``."""

    rows: DataFrame
    slices: int


def slice_count(archive: DataFrame, at_least: int) -> int:
    """Return the number of micro-batches to split an archive into."""
    rows_per_slice = int(
        archive.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    return max(at_least, math.ceil(archive.count() / rows_per_slice))


def slice_by_offset(archive: DataFrame, num_slices: int) -> SlicedLog:
    """Slice an archive in offset order, giving each slice a share of every partition."""
    boundaries = archive.groupBy("partition_no").agg(
        _quantile_boundaries(col("offset_no"), num_slices).alias("cuts")
    )
    joined = archive.join(broadcast_if_small(boundaries), "partition_no")
    sliced = with_bucket_index(
        joined, SLICE_COLUMN, col("offset_no"), col("cuts"), num_slices - 1
    )
    return SlicedLog(sliced.select(*archive.columns, SLICE_COLUMN), num_slices)


def slice_by_arrival(archive: DataFrame, boundaries_ms: Sequence[int]) -> SlicedLog:
    """Slice an archive by ``appended_at``, starting a new slice at each boundary (epoch ms)."""
    boundaries = from_json(lit(str(sorted(boundaries_ms))), "array<long>")
    sliced = with_bucket_index(
        archive,
        SLICE_COLUMN,
        unix_millis("appended_at"),
        boundaries,
        len(boundaries_ms),
    )
    return SlicedLog(sliced, len(boundaries_ms) + 1)


def compute_arrival_boundaries(archive: DataFrame, num_slices: int) -> list[int]:
    """Return the boundaries (epoch ms) that split an archive into slices of similar row counts."""
    return (
        archive.agg(
            _quantile_boundaries(unix_millis("appended_at"), num_slices)
        ).first()[0]
        or []
    )


def _quantile_boundaries(column: Column, num_slices: int) -> Column:
    quantiles = [i / num_slices for i in range(1, num_slices + 1)]
    return F.slice(
        percentile_approx(column, quantiles, _BOUNDARY_ACCURACY * num_slices),
        1,
        num_slices - 1,
    )
