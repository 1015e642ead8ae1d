"""Running aggregates over ordered groups of any size.

A plain window function sorts a whole group in one task. Here a large group is split into ordered
blocks. Each block is scanned independently, and one summary row per block carries the running
value into later blocks. This is the blocked prefix scan of Blelloch, "Prefix Sums and Their
Applications" (1990).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    max_by,
    shiftright,
    struct,
    zeroifnull,
)

from tallyweir.functions.times import floor_to
from tallyweir.operators.skew import fits_one_task, split_skewed_groups
from tallyweir.session import materialize

_OFFSET_BLOCK_BITS = 17
_NEIGHBOUR_BLOCK_ROWS = 4000


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A running aggregate of ``value`` that includes the current row only if ``inclusive``."""

    value: Column | str
    inclusive: bool = True

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Return the running value within the row's block, ignoring earlier blocks."""

    @abstractmethod
    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression that summarizes a whole block."""

    @abstractmethod
    def combined(self, carried: str, within_block: str) -> Column:
        """Combine the carry from earlier blocks with the within-block value; both may be null."""

    def _so_far(self, window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )


class RunningSum(RunningAggregate):
    """Running sum of a non-null value."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(self._so_far(window))

    def summary(self, order: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combined(self, carried: str, within_block: str) -> Column:
        return zeroifnull(carried) + zeroifnull(within_block)


class RunningMax(RunningAggregate):
    """Running maximum, ignoring nulls."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(self._so_far(window))

    def summary(self, order: Sequence[str]) -> Column:
        return F.max(self.value)

    def combined(self, carried: str, within_block: str) -> Column:
        return greatest(carried, within_block)


class RunningMin(RunningAggregate):
    """Running minimum, ignoring nulls."""

    def over(self, window: WindowSpec) -> Column:
        return F.min(self.value).over(self._so_far(window))

    def summary(self, order: Sequence[str]) -> Column:
        return F.min(self.value)

    def combined(self, carried: str, within_block: str) -> Column:
        return least(carried, within_block)


class Lag(RunningAggregate):
    """The previous row's value of a non-null column; null for a group's first row."""

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def summary(self, order: Sequence[str]) -> Column:
        return max_by(self.value, struct(*order))

    def combined(self, carried: str, within_block: str) -> Column:
        return coalesce(within_block, carried)


def offset_blocks(bits: int = _OFFSET_BLOCK_BITS) -> list[Column]:
    """Return blocks for a scan in offset order: ranges of ``2**bits`` offsets within wider ranges."""
    return [shiftright("offset_no", 2 * bits), shiftright("offset_no", bits)]


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    blocks: Sequence[Column | str] = (),
    bounded: bool = False,
    group_rows: int | None = None,
) -> DataFrame:
    """Add one column per measure, computed per group of ``keys`` in ascending ``order``.

    Args:
        df: The input DataFrame. Its keys and blocks must not be null.
        keys: The columns to group by.
        order: The columns to sort by within each group.
        measures: The running aggregates to add, keyed by output column name.
        blocks: Expressions, from coarse to fine, that together are non-decreasing in sort order,
            such as a timestamp truncated to the hour. They are used only if some group is too
            large for one task, and a block that is still too large is split further.
        bounded: Whether every block is known to fit in one task, which skips the size checks.
        group_rows: An upper bound on rows per group, if known. A low bound also skips the checks.
    """
    block_exprs = {
        block if isinstance(block, str) else f"_block_{index}": block
        for index, block in enumerate(blocks)
    }
    output_columns = dict.fromkeys([*df.columns, *measures])
    df = df.withColumns(
        {name: expr for name, expr in block_exprs.items() if isinstance(expr, Column)}
    )
    block_columns = list(block_exprs)
    summaries = None
    block_sizes = None
    if not bounded:
        if block_columns and not fits_one_task(df, group_rows):
            # Count rows while summarizing the blocks to avoid a separate pass.
            row_count = count("*").alias("rows")
            block_stats = materialize(
                _summarize_blocks(
                    df, [*block_columns, *keys], order, measures, row_count
                )
            )
            summaries = block_stats.drop("rows")
            block_sizes = block_stats.select(*keys, *block_columns, "rows")
        df, block_columns = split_skewed_groups(
            df, keys, order, block_columns, group_rows, block_sizes
        )
    if block_columns:
        df = filter_non_null_keys(df, *keys, *block_columns)
    summaries = summaries if block_columns == list(block_exprs) else None
    return _prefix_scan(df, keys, block_columns, order, measures, summaries).select(
        *output_columns
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    max_distance: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look at most ``max_distance`` positions back or ahead in a group.

    ``position`` is an integer that is unique within the group. The group is split into blocks by
    position, and rows near a boundary are replicated to the adjacent block, so no task has to
    process the whole group.
    """
    block_size = max(_NEIGHBOUR_BLOCK_ROWS, 16 * max_distance)
    blocks = array(
        floor_to(position - max_distance, block_size),
        floor_to(position + max_distance, block_size),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")
    return (
        df.withColumn("_position", position)
        .withColumn("_block", explode(array_distinct(blocks)))
        .withColumns(dict(build_columns(block_window)))
        .filter(col("_block") == floor_to(col("_position"), block_size))
        .drop("_position", "_block")
    )


def filter_non_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Filter out null join keys before ``df`` is joined to its own summary.

    Spark would otherwise infer this filter for just one side of the join. The two plans would then
    differ, and each side would read and shuffle the input separately.
    """
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    block_columns: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    summaries: DataFrame | None = None,
) -> DataFrame:
    block_window = Window.partitionBy(*block_columns, *keys).orderBy(*order)
    scanned = df.withColumns(
        {name: measure.over(block_window) for name, measure in measures.items()}
    )
    if not block_columns:
        return scanned

    # Compute each block's carry-in by recursively scanning the summaries, split by the coarser blocks.
    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    if summaries is None:
        summaries = _summarize_blocks(df, [*block_columns, *keys], order, measures)
    exclusive_measures = {
        name: type(measure)(name, inclusive=False)
        for name, measure in carry_measures.items()
    }
    carries = _prefix_scan(
        summaries, keys, block_columns[:-1], block_columns[-1:], exclusive_measures
    )
    return scanned.join(carries, [*block_columns, *keys]).withColumns(
        {
            name: measure.combined(f"_carried_{name}", name)
            for name, measure in measures.items()
        }
    )


def _summarize_blocks(
    df: DataFrame,
    block_keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    *extra_aggs: Column,
) -> DataFrame:
    summary_aggs = (
        measure.summary(order).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return df.groupBy(*block_keys).agg(*summary_aggs, *extra_aggs)
