"""Split texts into fragments so that identical fixed-length substrings shuffle to the same task.

Each substring is routed by its minimizer (the minimum hash of its 16-grams), which depends only on
its content. Adjacent substrings usually share a minimizer and are shuffled as a single fragment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tallyweir.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from tallyweir.llm.batches import CHUNK_SIZE, binary_array, flatten_bytes
from tallyweir.llm.suffix_buckets import (
    eight_grams,
    flag_duplicate_starts,
    sliding_minimum,
)

ROUTING_BYTES = 16

# A fragment's source document and offset, and the offset of its routing 16-gram in the fragment.
ORIGIN = np.dtype(
    [("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("anchor", "<u2")]
)

# Sentinel anchor for fragments routed by their full content; also an upper bound on other anchors.
NO_ANCHOR = np.iinfo(np.uint16).max

SPAN_SCHEMA = pa.schema(
    {"doc_id": "int64", "version": "int64", "start": "int32", "end": "int32"}
)

_NO_STRING = 0

# Only the high bits of a routing hash select its part, so each part still spreads over all shards.
_PART_SHIFT = 48

# On text this level compresses as well as the default one, and faster.
_COMPRESSION_LEVEL = 2


@dataclass(frozen=True)
class Fragments:
    """Text fragments with their ``ORIGIN`` metadata. A fragment may be a whole document."""

    origins: np.ndarray
    texts: pa.Array

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch) -> Fragments:
        origins = np.zeros(len(batch), ORIGIN)
        origins["doc_id"], origins["version"] = batch["doc_id"], batch["version"]
        return cls(origins, binary_array(*flatten_bytes(batch["text"])))

    @classmethod
    def concat(cls, parts: Sequence[Fragments]) -> Fragments:
        origins = np.concatenate([part.origins for part in parts])
        return cls(origins, pa.concat_arrays([part.texts for part in parts]))

    @classmethod
    def unpack(cls, header: bytes, body: bytes) -> Fragments:
        planes = np.frombuffer(zstandard.decompress(header), np.uint8)
        records = planes.reshape(ORIGIN.itemsize + 4, -1).T
        origins = records[:, :-4].copy().view(ORIGIN)
        sizes = records[:, -4:].copy().view("<i4")
        data = np.frombuffer(zstandard.decompress(body), np.uint8)
        return cls(
            origins.ravel(), binary_array(data, lengths_to_offsets(sizes.ravel()))
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Compress for a shuffle. Metadata is stored as byte planes, since most are constant."""
        data, offsets = flatten_bytes(self.texts)
        fields = self.origins, np.diff(offsets).astype("<i4")
        planes = np.hstack(
            [field.view(np.uint8).reshape(len(field), -1) for field in fields]
        ).T
        header = np.ascontiguousarray(planes).ravel()
        return zstandard.compress(header, _COMPRESSION_LEVEL), zstandard.compress(
            data, _COMPRESSION_LEVEL
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(flatten_bytes(self.texts)[1])

    def take(self, rows: np.ndarray) -> Fragments:
        return Fragments(self.origins.take(rows), self.texts.take(rows))

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> Fragments:
        """Extract ranges of the flattened bytes. Ranges must not cross fragment boundaries."""
        data, _ = flatten_bytes(self.texts)
        slices = bounded_slices(sizes, CHUNK_SIZE)
        parts = [
            data[:0],
            *(data[concat_ranges(starts[rows], sizes[rows])] for rows in slices),
        ]
        texts = binary_array(np.concatenate(parts), lengths_to_offsets(sizes))
        return Fragments(self._origins_at(starts), texts)

    def split_long(self, max_substrings: int, length: int) -> Fragments:
        """Split long fragments into overlapping chunks of at most ``max_substrings`` substrings.

        Every substring of ``length`` bytes falls in exactly one chunk.
        """
        data, offsets = flatten_bytes(self.texts)
        if np.diff(offsets).max(initial=0) <= max_substrings:
            return self
        ranges = [
            (start, min(end, start + max_substrings + length - 1))
            for begin, end in zip(offsets, offsets[1:])
            for start in range(begin, end, max_substrings)
        ]
        texts = pa.array([data[start:end].tobytes() for start, end in ranges])
        return Fragments(self._origins_at(np.array(ranges)[:, 0]), texts)

    def by_least_gram(
        self, length: int, part: int = 0, num_parts: int = 1
    ) -> Fragments:
        """Return one fragment per run of consecutive substrings that share a minimizer.

        Minimizers are hash-partitioned into ``num_parts``; only the runs in ``part`` are returned.
        """
        ngrams = eight_grams(flatten_bytes(self.texts)[0]).copy()
        hashes = _hash_ngrams(ngrams[:-8], ngrams[8:])
        # Store each hash's position in its low bits, so the minimum also encodes its location.
        hashes.view("<u2")[::4] = np.arange(len(hashes))
        minimizers = sliding_minimum(hashes, length - ROUTING_BYTES + 1)
        keys = np.where(
            self._string_starts(length)[: len(minimizers)],
            minimizers | NO_ANCHOR,
            _NO_STRING,
        )
        bounds = run_offsets(keys)
        run_keys = keys[bounds[:-1]]
        in_part = (run_keys != _NO_STRING) & (
            (mix64(run_keys) >> _PART_SHIFT) % num_parts == part
        )
        starts = bounds[:-1][in_part]
        fragments = self.cut(starts, np.diff(bounds)[in_part] + length - 1)
        fragments.origins["anchor"] = minimizers[starts].astype(
            np.uint16
        ) - starts.astype(np.uint16)
        return fragments

    def by_whole_string(self, length: int, skipped: np.ndarray) -> Fragments:
        """Return one fragment per substring, excluding those flagged in ``skipped``."""
        starts = np.flatnonzero(self._string_starts(length) & ~skipped)
        fragments = self.cut(starts, np.full(len(starts), length))
        fragments.origins["anchor"] = NO_ANCHOR
        return fragments

    def routes(self, length: int) -> np.ndarray:
        """Return the routing hash of each fragment.

        Fragments of the same kind (anchored or not) that share a substring get the same hash.
        """
        data, offsets = flatten_bytes(self.texts)
        ngrams = eight_grams(data)
        unanchored = self.origins["anchor"] == NO_ANCHOR
        anchors = offsets[:-1] + np.where(unanchored, 0, self.origins["anchor"])
        hashes = _hash_ngrams(ngrams[anchors], ngrams[anchors + 8]) | NO_ANCHOR
        unanchored = np.flatnonzero(unanchored)
        for offset in (*range(ROUTING_BYTES, length - 8, 8), length - 8):
            hashes[unanchored] = _hash_ngrams(
                hashes[unanchored], ngrams[anchors[unanchored] + offset]
            )
        return mix64(hashes)

    def split_copies(self) -> tuple[Fragments, Fragments]:
        """Split into fragments to search and their exact duplicates with a higher ``doc_id``."""
        buckets = self.texts.dictionary_encode().indices
        doc_ids = self.origins["doc_id"].copy()
        min_doc_ids = np.full(len(buckets), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, buckets, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[buckets]
        return self.take(np.flatnonzero(~is_duplicate)), self.take(
            np.flatnonzero(is_duplicate)
        )

    def repeated(self, length: int) -> np.ndarray:
        """Flag substrings that also occur in these fragments under a lower ``doc_id``."""
        return flag_duplicate_starts(
            *flatten_bytes(self.texts), self.origins["doc_id"], length
        )

    def spans(self) -> pa.RecordBatch:
        """Return the document byte ranges covered by the fragments."""
        return _to_span_batch(self.origins, self.sizes)

    def flagged_spans(self, flagged: np.ndarray, length: int) -> pa.RecordBatch:
        """Return the document byte ranges covered by the flagged substrings."""
        starts, ends = find_true_runs(flagged)
        return _to_span_batch(self._origins_at(starts), ends - starts + length - 1)

    def _origins_at(self, positions: np.ndarray) -> np.ndarray:
        _, offsets = flatten_bytes(self.texts)
        rows = np.searchsorted(offsets, positions, "right") - 1
        origins = self.origins.take(rows)
        origins["start"] += positions - offsets[rows]
        return origins

    def _string_starts(self, length: int) -> np.ndarray:
        data, offsets = flatten_bytes(self.texts)
        tail_lengths = np.minimum(np.diff(offsets), length - 1)
        is_start = np.ones(len(data), bool)
        is_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        return is_start


class FragmentBuffer:
    """A task-local, in-memory buffer of fragments."""

    def __init__(self) -> None:
        self._parts: list[Fragments] = []
        self.size = 0

    def add(self, fragments: Fragments) -> None:
        if len(fragments.texts):
            self._parts.append(fragments)
            self.size += fragments.texts.nbytes

    def take_all(self) -> Fragments:
        parts, self._parts, self.size = self._parts, [], 0
        return Fragments.concat(parts)

    def settle_strings(self) -> Fragments:
        """Remove and return single substrings that are also buffered under a lower ``doc_id``.

        Each is a single suffix bucketed by its full content, so no bucket refinement is needed.
        """
        originals, duplicates = self.take_all().split_copies()
        self.add(originals)
        return duplicates


def _hash_ngrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * GOLDEN_GAMMA
    return ((mixed ^ mixed >> 29) + second) * GOLDEN_GAMMA


def _to_span_batch(origins: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    columns = [origins[name].copy() for name in ("doc_id", "version", "start")]
    return pa.record_batch(
        [*columns, (origins["start"] + sizes).astype(np.int32)], SPAN_SCHEMA
    )
