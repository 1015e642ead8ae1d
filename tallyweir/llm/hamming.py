"""Fingerprint aggregation and Hamming-distance bucketing, shared by both SimHash variants.

Only built-in Spark SQL functions are used. A fingerprint is a signed 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    col,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from tallyweir.llm.storage import materialize_narrow

FINGERPRINT_BITS = 64
BUCKET_KEY = ("mask", "masked")


def aggregate_fingerprints(
    weighted_hashes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate rows with a ``hash`` and a ``weight`` into one ``fingerprint`` per group.

    Each bit is set by a weighted majority vote over the hashes. Ties and groups with only null
    hashes leave it unset. Weights are partially aggregated map-side, so only one row of sums is
    shuffled per document.
    """
    bit_sums = [
        f"sum((shiftright(hash, {bit}) & 1) * weight)"
        for bit in range(FINGERPRINT_BITS)
    ]
    totals = weighted_hashes.groupBy(*keys).agg(
        expr(f"array({', '.join(reversed(bit_sums))})").alias("in_favour"),
        F.sum("weight").alias("all_votes"),
    )

    def append_bit(acc: Column, bit_sum: Column) -> Column:
        return shiftleft(acc, 1) + when(
            bit_sum > col("all_votes") - bit_sum, 1
        ).otherwise(0)

    fingerprint = aggregate("in_favour", lit(0).cast("long"), append_bit)
    return totals.select(*keys, fingerprint.alias("fingerprint"))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def build_block_masks(blocks: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into ``blocks``, of which at most ``radius`` can differ. Each combination of
    ``blocks - radius`` blocks corresponds to a permuted table in Manku, Jain and Das Sarma,
    "Detecting Near-Duplicates for Web Crawling" (2007): the mask selects the table's sort prefix.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"a radius of {radius} cannot be searched with {blocks} blocks"
        )
    bounds = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    masks = (sum(subset) for subset in combinations(block_masks, blocks - radius))
    return [
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def assign_tiled_buckets(
    fingerprints: DataFrame, masks: Sequence[int], tile_rows: int
) -> DataFrame:
    """Assign rows with distinct fingerprints to one bucket per mask, dropping singleton buckets.

    Adds the ``BUCKET_KEY`` columns and a ``tile`` index in ``[0, tiles)``. Each bucket is split into
    tiles of about ``tile_rows`` rows, so that a task can search one pair of tiles at a time.
    """
    entries = fingerprints.withColumn(
        "mask", explode(lit(list(masks)).cast("array<long>"))
    )
    entries = entries.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))
    candidate_buckets = (
        entries.groupBy(*BUCKET_KEY)
        .count()
        .filter(col("count") > 1)
        .select(*BUCKET_KEY, ceil(col("count") / tile_rows).alias("tiles"))
    )
    # Materialize the aggregate before the join so that AQE can split skewed buckets.
    bucketed = entries.join(materialize_narrow(candidate_buckets), list(BUCKET_KEY))
    return bucketed.withColumn("tile", pmod(xxhash64("fingerprint"), col("tiles")))


def explode_tiles() -> Column:
    """Explode each row into one row per tile in its bucket."""
    return explode(sequence(lit(0), col("tiles") - 1))
