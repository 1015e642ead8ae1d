"""SimHash document fingerprints and neighbour search by Hamming distance.

Only built-in Spark SQL functions are used. The fingerprint follows Charikar, "Similarity
Estimation Techniques from Rounding Algorithms" (2002).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    least,
    length,
    lit,
    lower,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from tallyweir.llm.hamming import (
    FINGERPRINT_BITS,
    BUCKET_KEY,
    build_block_masks,
    hamming_distance,
    explode_tiles,
    aggregate_fingerprints,
    assign_tiled_buckets,
)

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_MAX_TERM_WEIGHT = 12


def length_weight(term: Column) -> Column:
    """Weight a term by its length, capped at 12.

    Long words are rare, so this approximates inverse document frequency (IDF). Unlike IDF, it needs
    no corpus statistics, so fingerprints are comparable across runs.
    """
    return least(length(term), lit(_MAX_TERM_WEIGHT))


def simhash(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    weight_fn: Callable[[Column], Column] = length_weight,
) -> DataFrame:
    """Return the ``keys`` and 64-bit ``fingerprint`` of each document, ignoring other columns.

    Terms are lowercased alphanumeric tokens from the untruncated text. Each distinct term counts
    once, weighted by ``weight_fn``, so common words cannot dominate. Ties leave a bit unset, and a
    null text or one without terms has fingerprint zero. Keys may be null. Rows with the same keys
    and text are deduplicated, and an empty input returns no rows.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = array_distinct(split(lower(text_col), _TERM_SEPARATOR_PATTERN))
    term_hashes = (
        docs.select(*keys, xxhash64(text_col), terms)
        .toDF(*key_aliases, "version", "terms")
        .select(*key_aliases, "version", explode_outer("terms").alias("term"))
        .withColumn("hash", xxhash64("term"))
        .withColumn(
            "weight", when(col("term") != "", weight_fn(col("term"))).otherwise(0)
        )
    )
    return (
        aggregate_fingerprints(term_hashes, [*key_aliases, "version"])
        .drop("version")
        .toDF(*keys, "fingerprint")
    )


def simhash_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 if identical, about 0.5 if unrelated."""
    left, right = (
        col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tile_rows: int = 512
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``neighbours`` within Hamming ``radius``.

    Fingerprints without neighbours are omitted. Only those that share a bucket in one of the block
    tables are compared. The defaults give 20 tables with keys of about 32 bits, which suits roughly
    ten billion distinct fingerprints; add a block beyond that. Duplicates and nulls are dropped, so
    each list is bounded by the size of a Hamming ball for any corpus. The input is scanned more
    than once.
    """
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    tiles = (
        assign_tiled_buckets(distinct, build_block_masks(blocks, radius), tile_rows)
        .groupBy(*BUCKET_KEY, "tile", "tiles")
        .agg(collect_list("fingerprint").alias("members"))
        .select(*BUCKET_KEY, "tile", explode_tiles().alias("partner"), "members")
    )
    partner_tiles = tiles.toDF(*BUCKET_KEY, "partner", "tile", "others")

    def is_within_radius(candidate: Column) -> Column:
        return hamming_distance(col("fingerprint"), candidate) <= radius

    tile_neighbours = array_remove(
        F.filter("others", is_within_radius), col("fingerprint")
    )
    all_neighbours = array_distinct(flatten(collect_list("found")))
    return (
        tiles.join(partner_tiles, [*BUCKET_KEY, "tile", "partner"])
        .select(explode("members").alias("fingerprint"), "others")
        .select("fingerprint", tile_neighbours.alias("found"))
        .groupBy("fingerprint")
        .agg(sort_array(all_neighbours).alias("neighbours"))
        .filter(size("neighbours") > 0)
    )
