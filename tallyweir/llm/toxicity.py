"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a latent factor vector, and each pair of terms in a text contributes the
dot product of their vectors. This captures interactions that a linear model cannot: an insult and
a mention of a group can be toxic together even if neither is toxic alone at any frequency.

Terms are words and their stems. Spark computes their document frequencies in the labelled texts
for feature selection. The model is trained on a bounded sample, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyweir.llm.arrays import offsets_to_row_indices, run_offsets
from tallyweir.llm.batches import (
    iter_chunks,
    flatten_lists,
    list_array,
    map_batches,
    with_computed_columns,
)
from tallyweir.llm.factorization import FactorizationMachine, SparseRows
from tallyweir.llm.words import Words
from tallyweir.session import cached

STEM_LENGTHS = (4, 5, 6)

# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83

# Pseudocount for smoothing a term's log odds, and the feature scale of a term with zero log odds.
_PRIOR_TEXTS = 2
_BASE_SCALE = 0.3

_TERM_BITS = 32
_COUNT_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Selected term hashes and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(_extract_features(texts, self.terms))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_predictive_terms: int = 3_000,
    max_frequent_terms: int = 500,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels other than 0 and 1 are ignored. Ids are deduplicated by taking the maximum
    label and text. Unless both classes are present, the model scores every text 0.5.

    Args:
        docs: Input documents. A null text is treated as an example with no terms.
        labels: Binary labels for a subset of the documents.
        max_examples: Maximum sample size, split evenly between classes and sampled by id hash.
        max_predictive_terms: Maximum number of terms selected by association with the label.
        max_frequent_terms: Maximum number of terms selected by frequency, since some terms may
            matter only through interactions.
    """
    doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    max_per_class = max_examples // 2
    non_toxic, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    with cached(sample):
        terms, scales = _select_terms(sample, max_predictive_terms, max_frequent_terms)
        if not len(terms):
            return ToxicityModel(
                terms, FactorizationMachine(0.0, np.zeros(0), np.zeros((0, 1)))
            )
        return ToxicityModel(
            terms, FactorizationMachine.fit(*_collect_examples(sample, terms), scales)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Only ``text`` is read, without truncation. Null or empty texts are scored on the bias alone.
    Existing columns with those names are replaced; duplicate rows and other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.scores(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_computed_columns(
        docs, "text", "score double, predicted int", score_batch
    )


def _select_terms(
    sample: DataFrame, max_predictive: int, max_frequent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their feature scales, which grow with absolute log odds."""
    counts = (
        map_batches(
            sample, _count_document_frequencies, "term long, texts long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    with cached(counts):
        toxic_rate = counts.agg(try_divide(F.sum("toxic"), F.sum("texts"))).first()[0]
        if toxic_rate in (None, 0, 1):
            return np.zeros(0, np.int64), np.zeros(0)
        toxic = col("toxic")
        non_toxic = col("texts") - col("toxic")

        def g_contribution(observed: Column, expected_rate: float) -> Column:
            return zeroifnull(
                2 * observed * log(observed / (col("texts") * expected_rate))
            )

        g_statistic = g_contribution(toxic, toxic_rate) + g_contribution(
            non_toxic, 1 - toxic_rate
        )
        log_odds = log(
            (toxic / toxic_rate + _PRIOR_TEXTS)
            / (non_toxic / (1 - toxic_rate) + _PRIOR_TEXTS)
        )
        selected = (
            counts.filter(g_statistic >= _SIGNIFICANCE_THRESHOLD)
            .orderBy(g_statistic.desc(), "term")
            .limit(max_predictive)
            .union(counts.orderBy(desc("texts"), "term").limit(max_frequent))
            .select("term", (F.abs(log_odds) + _BASE_SCALE).alias("scale"))
            .toArrow()
        )
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["scale"].to_numpy()[first_indices]


def _collect_examples(
    sample: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver. Each row has at most ``len(terms)`` entries."""

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        features = _extract_features(texts, terms)
        arrays = features.columns.astype(np.int32), features.values.astype(np.float32)
        return [list_array(array, features.offsets) for array in arrays]

    examples = with_computed_columns(
        sample, "text", "columns array<int>, values array<float>", featurize_batch
    )
    table = examples.drop("text").toArrow().sort_by("doc_id")
    columns, offsets = flatten_lists(table["columns"].combine_chunks())
    values, _ = flatten_lists(table["values"].combine_chunks())
    return SparseRows(columns, values, offsets), table["toxic"].to_numpy()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _COUNT_CHUNK_BYTES):
        rows, hashes, _ = _extract_terms(chunk["text"])
        rows, hashes, _ = _count_pairs(rows, hashes)
        terms, term_indices, doc_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            term_indices, chunk["toxic"].to_numpy()[rows]
        ).astype(np.int64)
        yield pa.record_batch(
            {"term": terms, "texts": doc_counts, "toxic": toxic_counts}
        )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build one sparse row per text, with ``sqrt(term count / word count)`` for each selected term."""
    rows, hashes, n_words = _extract_terms(texts)
    columns = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    in_vocab = columns >= 0
    rows, columns, counts = _count_pairs(rows[in_vocab], columns[in_vocab])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(columns, np.sqrt(counts / n_words[rows]), offsets)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text."""
    words = Words(texts)
    word_rows = offsets_to_row_indices(words.offsets)
    rows, hashes = [word_rows], [words.hashes()]
    for stem_length in STEM_LENGTHS:
        has_stem = words.lengths >= stem_length
        rows.append(word_rows[has_stem])
        hashes.append(~words.hashes(stem_length)[has_stem])
    hashes = (np.concatenate(hashes) >> (64 - _TERM_BITS)).view(np.int64)
    return np.concatenate(rows), hashes, np.diff(words.offsets)


def _count_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs in ascending order, with their counts."""
    pairs = np.sort(rows << _TERM_BITS | terms)
    offsets = run_offsets(pairs)
    return *np.divmod(pairs[offsets[:-1]], 1 << _TERM_BITS), np.diff(offsets)
