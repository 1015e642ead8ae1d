"""Language identification by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams in rank order. The out-of-place distance between a document and a language is the
sum of the rank differences of the document's n-grams, and the nearest language is predicted.

N-grams are extracted from the lowercased, boundary-padded words of the full text and identified by
a 32-bit hash. Ties in frequency are broken by that hash, so results do not depend on row order.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from tallyweir.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tallyweir.llm.batches import (
    CHUNK_SIZE,
    iter_chunks,
    flatten_code_points,
    map_batches,
    sanitize_utf8,
    with_computed_columns,
)
from tallyweir.llm.words import map_code_points

UNDETERMINED = "und"

# Exceeds the number of ISO 639 codes. More labels cannot be languages, or fit on one machine.
MAX_LANGUAGES = 10_000

NGRAM_HASH_MULTIPLIER = 0x9E3779B1
WORD_BOUNDARY = ord(" ")

_COUNTS_SCHEMA = "lang string, gram long, count long"
_NGRAM_BITS = 32
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_MAX_BUFFERED_COUNTS = 1 << 20


class LanguageProfiles:
    """The n-gram hashes of each language, most frequent first.

    Args:
        profiles: At most ``size`` hashes per language.
        size: The maximum profile length, and the penalty for an n-gram missing from a profile.
        longest: The maximum n-gram length in characters. The minimum is 1.
        document_size: How many of a document's most frequent n-grams are compared.
    """

    def __init__(
        self,
        profiles: Mapping[str, Sequence[int]],
        size: int = 1000,
        longest: int = 3,
        document_size: int = 300,
    ):
        self.profiles = {
            language: list(profiles[language]) for language in sorted(profiles)
        }
        self.size = size
        self.longest = longest
        self.document_size = min(size, document_size)
        self._grams = np.array(sorted(set().union(*self.profiles.values())), np.uint64)
        # One row per known n-gram plus a final out-of-vocabulary row; one column per language.
        self._ranks = np.full((len(self._grams) + 1, len(profiles)), 2 * size, np.int32)
        for column, ngrams in enumerate(self.profiles.values()):
            self._ranks[self._rows_of(np.array(ngrams, np.uint64)), column] = np.arange(
                len(ngrams)
            )

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's nearest language and its score, ``1 - distance / max_distance``."""
        if not self.profiles:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        ngrams, offsets = _build_document_profiles(
            texts, self.longest, self.document_size
        )
        lengths = np.diff(offsets)
        doc_ranks = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)
        rank_diffs = np.abs(self._ranks[self._rows_of(ngrams)] - doc_ranks[:, None])
        distances = row_sums(np.minimum(rank_diffs, self.size), offsets)
        nearest = np.where(lengths > 0, distances.argmin(axis=1), len(self.profiles))
        max_distances = lengths * self.size
        scores = (max_distances - distances.min(axis=1)) / np.maximum(max_distances, 1)
        return pa.array([*self.profiles, UNDETERMINED]).take(nearest), scores

    def _rows_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(ngrams, pa.array(self._grams))
            .fill_null(len(self._grams))
            .to_numpy()
        )


def fit_profiles(
    labelled: DataFrame, size: int = 1000, longest: int = 3
) -> LanguageProfiles:
    """Build a profile of the most frequent n-grams in ``text`` for each ``lang``.

    Rows with a null in either column are dropped, and duplicate rows count each time. Counts are
    pre-aggregated per task and shuffled by language and n-gram, so a dominant language does not
    become a hot key.
    """
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profiles = (
        labelled.select(col("lang").cast("string"), "text")
        .dropna()
        .transform(
            map_batches, partial(_count_ngrams_by_language, longest), _COUNTS_SCHEMA
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size, longest)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing existing columns with those names.

    Only ``text`` is read, without truncation. Scores range from 0 (no shared n-grams) to 1, and
    ties are broken by language name. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if there are no profiles. Duplicate rows are preserved.
    """
    return with_computed_columns(
        docs, "text", "lang_pred string, score double", profiles.identify
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, identified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all fitted languages. Texts without letters are always dropped.
    """
    packed = docs.select("text", struct("*").alias("row"))
    allowed_languages = list(profiles.profiles if languages is None else languages)
    score = col("score")
    is_accepted = (
        col("lang_pred").isin(allowed_languages) & (score > 0) & (score >= min_score)
    )
    return identify_languages(packed, profiles).filter(is_accepted).select("row.*")


def _count_ngrams_by_language(
    longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).to_batches()

    buffer = []
    for chunk in iter_chunks(batches, "text"):
        languages = chunk["lang"].dictionary_encode()
        keys, counts = _count_ngrams(
            chunk["text"], languages.indices.to_numpy(), longest
        )
        labels = languages.dictionary.take(keys >> _NGRAM_BITS)
        ngrams = keys & _NGRAM_MASK
        buffer.append(
            pa.record_batch(
                {"lang": labels, "gram": ngrams.view(np.int64), "count": counts}
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _build_document_profiles(
    texts: pa.Array, longest: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most frequent n-grams in rank order, with the row offsets."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)), longest)
    rows = (keys >> _NGRAM_BITS).view(np.int64)
    max_count = counts.max(initial=0)
    if len(texts) * int(max_count) > _NGRAM_MASK:
        raise ValueError("too many texts for one chunk")
    sort_prefixes = (rows * max_count + max_count - counts).view(np.uint64)
    sorted_keys = np.sort(sort_prefixes << _NGRAM_BITS | keys & _NGRAM_MASK)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    lengths = np.minimum(np.diff(offsets), size)
    return sorted_keys[
        concat_ranges(offsets[:-1], lengths)
    ] & _NGRAM_MASK, lengths_to_offsets(lengths)


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted composite (group, n-gram hash) keys and their counts."""
    code_points, offsets = flatten_code_points(sanitize_utf8(texts))
    letters = map_code_points(code_points, _normalize_letter)
    has_letter = row_sums(map_code_points(code_points, str.isalpha), offsets) > 0
    letters[concat_ranges(offsets[:-1][~has_letter], np.diff(offsets)[~has_letter])] = (
        WORD_BOUNDARY
    )
    letters = np.insert(letters, np.pad(offsets, (0, longest), "edge"), WORD_BOUNDARY)
    group_ids = groups.astype(np.uint32)[
        offsets_to_row_indices(offsets + np.arange(len(offsets)))
    ]

    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for start in range(0, len(group_ids), CHUNK_SIZE):
        chunk_keys = np.sort(
            _compute_ngram_keys(
                letters[start:], group_ids[start : start + CHUNK_SIZE], longest
            )
        )
        bounds = run_offsets(chunk_keys)
        keys = np.append(keys, chunk_keys[bounds[:-1]])
        counts = np.append(counts, np.diff(bounds))
        if start:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
    return keys, counts


def _compute_ngram_keys(
    letters: np.ndarray, group_ids: np.ndarray, longest: int
) -> np.ndarray:
    """Return a key for each within-word n-gram that starts at a position with a group id."""
    size = len(group_ids)
    key_prefixes = group_ids.astype(np.uint64) << _NGRAM_BITS
    hashes, keys = np.zeros(size, np.uint32), []
    has_letter = np.zeros(size, bool)
    within_word = np.ones(size, bool)
    for offset in range(longest):
        last_chars = letters[offset : offset + size]
        hashes = (hashes + last_chars) * np.uint32(NGRAM_HASH_MULTIPLIER)
        has_letter |= last_chars != WORD_BOUNDARY
        keys.append((key_prefixes | hashes)[has_letter & within_word])
        if offset:
            within_word &= last_chars != WORD_BOUNDARY
    return np.concatenate(keys)


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else WORD_BOUNDARY
    )
