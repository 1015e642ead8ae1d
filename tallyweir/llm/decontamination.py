"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0s
(Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to benchmark item seeds. Each
match aligns a document with an item, and the alignment is then verified word by word.

The corpus is scanned once and is not shuffled: a bounded-size Bloom filter of the item seeds
selects candidate documents before the join. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyweir.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tallyweir.llm.batches import (
    iter_chunks,
    flatten_lists,
    list_array,
    map_batches,
    with_computed_columns,
)
from tallyweir.llm.bloom import BloomFilter
from tallyweir.llm.identity import DOCUMENT_KEY, select_key_and_text, exclude_documents
from tallyweir.llm.storage import materialize_narrow
from tallyweir.llm.words import Words
from tallyweir.operators.skew import broadcast_if_small
from tallyweir.session import materialize

_SEEDED_SCHEMA = "words array<long>, seeds array<struct<seed: long, position: int>>"


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a benchmark item in a document. Case and punctuation are ignored.

    An item word matches if it lies in ``window`` aligned words with at most ``substitutions``
    mismatches, or in an exact run as long as the mask without zeros. A document is contaminated
    if ``window - substitutions`` item words match, contiguously or not, or if all words of a
    shorter item match. Items shorter than every mask are too short to indicate contamination.

    The masks are validated to be lossless: at least one matches wherever the substitutions occur.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if all("0" in mask for mask in self.masks):
            raise ValueError("one mask must have no zeros")
        placements = [
            {shift + position for position, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def exact_run(self) -> int:
        return min(len(mask) for mask in self.masks if "0" not in mask)


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output has the document key, ``item_id``, ``item_words``, ``matched_words``, and the match's
    ``first_word`` and ``last_word`` indices in the document. Items with identical words are
    deduplicated, keeping the lowest id. Null and empty texts never match, on either side.
    """
    seeded_items = materialize_narrow(
        items.select("item_id", "text")
        .transform(_with_seeds, rule, None)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"), any_value("seeds").alias("seeds"))
        .withColumn("item", xxhash64("words"))
    )
    item_seeds = seeded_items.select("item", inline("seeds")).toDF(
        "item", "seed", "in_item"
    )
    item_seeds = broadcast_if_small(item_seeds, stored=True)
    seed_filter = BloomFilter.of(item_seeds.select("seed"))
    candidates = materialize(_with_seeds(select_key_and_text(docs), rule, seed_filter))

    alignments = (
        candidates.select(*DOCUMENT_KEY, inline("seeds"))
        .join(item_seeds, "seed")
        .select(
            _document_key(), "item", (col("position") - col("in_item")).alias("shift")
        )
        .distinct()
    )
    # Item word i aligns with document word i + shift; out-of-bounds positions never match.
    shift = col("shift")
    min_matches = lit(rule.window - rule.substitutions)
    is_equal = transform(
        "item_text", lambda word, i: word.eqNullSafe(get("words", i + shift))
    )
    item_texts = seeded_items.select("item", "item_id", col("words").alias("item_text"))
    comparisons = (
        alignments.join(broadcast_if_small(item_texts, stored=True), "item")
        .join(candidates.select(_document_key(), "words"), "document")
        .select("document.*", "item", "item_id", "shift", is_equal.alias("equal"))
    )
    return (
        with_computed_columns(
            comparisons,
            "equal",
            "found array<int>",
            partial(_find_matched_positions, rule),
        )
        .groupBy(*DOCUMENT_KEY, "item", "item_id", size("equal").alias("item_words"))
        .agg(
            size(array_distinct(flatten(collect_set("found")))).alias("matched_words"),
            F.min(array_min("found") + shift).alias("first_word"),
            F.max(array_max("found") + shift).alias("last_word"),
        )
        .filter(col("matched_words") >= least("item_words", min_matches))
        .drop("item")
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``item_share`` for each input row.

    ``item_share`` is the highest matched fraction of any item found in the document, or 0. Texts
    are not truncated. Ids may be null or duplicated, since each row is evaluated on its own text.
    Other columns are ignored. If ``items`` is empty, no document is contaminated.
    """
    contamination_stats = (
        find_contamination(docs, items, rule)
        .groupBy(_document_key())
        .agg(
            count("*").alias("n_items"),
            F.max(col("matched_words") / col("item_words")).alias("item_share"),
        )
    )
    return (
        select_key_and_text(docs)
        .select(_document_key())
        .join(contamination_stats, "document", "left")
        .select(
            "document.doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("item_share").alias("item_share"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving other rows unchanged."""
    return exclude_documents(docs, find_contamination(docs, items, rule))


def _document_key() -> Column:
    """Wrap the document key columns in a struct to form a null-safe join key."""
    return struct(*DOCUMENT_KEY).alias("document")


def _with_seeds(
    rows: DataFrame, rule: OverlapRule, known: BloomFilter | None
) -> DataFrame:
    """Replace ``text`` with word hashes and seeds, keeping rows with a candidate seed."""

    def add_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            words = Words(chunk["text"])
            hashes = words.hashes()
            seeds = _compute_seeds(hashes, words.offsets, rule.masks, known)
            chunk = chunk.drop_columns("text")
            chunk = chunk.append_column(
                "words", list_array(hashes.view(np.int64), words.offsets)
            )
            yield chunk.append_column("seeds", seeds).filter(
                seeds.value_lengths().to_numpy() > 0
            )

    return map_batches(
        rows, add_seeds, f"{rows.drop('text').schema.toDDL()}, {_SEEDED_SCHEMA}"
    )


def _compute_seeds(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    masks: Iterable[str],
    known: BloomFilter | None,
) -> pa.Array:
    rows = offsets_to_row_indices(offsets)
    all_seeds = []
    all_starts = []
    for mask_index, mask in enumerate(masks):
        seeds = np.full(max(0, len(word_hashes) - len(mask) + 1), mask_index, np.uint64)
        for position in (position for position, bit in enumerate(mask) if bit == "1"):
            seeds *= GOLDEN_GAMMA
            seeds += word_hashes[position : position + len(seeds)]
        starts = np.arange(len(seeds)) if known is None else known.possible(seeds)
        starts = starts[rows[starts] == rows[starts + len(mask) - 1]]
        all_seeds.append(seeds[starts].view(np.int64))
        all_starts.append(starts)
    order = np.argsort(starts := np.concatenate(all_starts))
    seeds = np.concatenate(all_seeds)[order]
    starts = starts[order]
    positions = (starts - offsets[rows[starts]]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([seeds, positions], ["seed", "position"])
    return list_array(pairs, np.searchsorted(starts, offsets))


def _find_matched_positions(rule: OverlapRule, comparisons: pa.Array) -> list[pa.Array]:
    """Return, per alignment, the positions of matching words in windows that satisfy ``rule``."""
    is_equal, offsets = flatten_lists(comparisons)
    rows = offsets_to_row_indices(offsets)
    prefix_sums = lengths_to_offsets(is_equal)
    coverage_deltas = np.zeros(len(is_equal) + 1, np.int64)
    for width, max_errors in ((rule.window, rule.substitutions), (rule.exact_run, 0)):
        starts = np.flatnonzero(
            prefix_sums[width:] - prefix_sums[:-width] >= width - max_errors
        )
        starts = starts[rows[starts] == rows[starts + width - 1]]
        coverage_deltas[starts] += 1
        coverage_deltas[starts + width] -= 1
    matched = np.flatnonzero(is_equal & (np.cumsum(coverage_deltas[:-1]) > 0))
    positions = (matched - offsets[rows[matched]]).astype(np.int32)
    return [list_array(positions, np.searchsorted(matched, offsets))]
