"""Vectorized byte-pair merging of many short sequences using padded matrices."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cache

import numpy as np

from tallyweir.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges

# Each sequence is padded to the smallest of these widths that fits it.
WIDTHS = (1, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024, 4096)

_NO_MERGE_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_MATRIX_CELLS = 1 << 17


class MergeTable:
    """Open-addressing hash table that maps adjacent symbol pairs to their merged symbol.

    Args:
        token_to_id: Symbol id of each vocabulary token. Two symbols can merge if the
            concatenation of their tokens is also in the vocabulary.
        ranks: Merge rank, indexed by the id of the merged symbol. The lowest rank merges first,
            and ties go to the leftmost pair.
    """

    def __init__(
        self, token_to_id: Mapping[bytes, int] | Mapping[str, int], ranks: np.ndarray
    ):
        self.padding = len(ranks)
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        merges = [
            (token_to_id[token[:split]], token_to_id[token[split:]], token_id)
            for token, token_id in token_to_id.items()
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._pairs = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._merged = np.full(1 << self._bits, self.padding, np.int32)

        pairs, slots = self._address(left, right)
        while len(pairs):
            free = self._pairs[slots] == _EMPTY_SLOT
            self._pairs[slots[free]] = pairs[free]
            inserted = self._pairs[slots] == pairs
            self._merged[slots[inserted]] = merged[inserted]
            pairs = pairs[~inserted]
            merged = merged[~inserted]
            slots = self._after(slots[~inserted])

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to each row and return the resulting symbols and offsets.

        Matrix merging is quadratic in the width, so rows longer than the maximum width fall back
        to a heap, which applies the same merges in the same order.
        """
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        buckets = np.searchsorted(WIDTHS, lengths)
        for bucket, width in enumerate(WIDTHS[1:], start=1):
            bucket_rows = np.flatnonzero(buckets == bucket)
            batch_size = _MATRIX_CELLS // width
            for start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[start : start + batch_size]
                positions = concat_ranges(offsets[rows], lengths[rows])
                filled = np.arange(width) < lengths[rows, None]
                matrix = np.full((len(rows), width + 2), self.padding, np.int32)
                matrix[:, 1:-1][filled] = symbols[positions]
                symbols[positions] = self._merge_matrix(matrix)[:, 1:-1][filled]
        for row in np.flatnonzero(buckets == len(WIDTHS)):
            positions = slice(offsets[row], offsets[row + 1])
            symbols[positions] = self._merge_long_row(symbols[positions].tolist())
        keep_mask = symbols != self.padding
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged symbol for each pair, or the padding symbol if it cannot merge."""
        pairs, slots = self._address(left.ravel(), right.ravel())
        stored_pairs = self._pairs[slots]
        probing = np.flatnonzero(
            (stored_pairs != pairs) & (stored_pairs != _EMPTY_SLOT)
        )
        while len(probing):
            slots[probing] = self._after(slots[probing])
            stored_pairs = self._pairs[slots[probing]]
            probing = probing[
                (stored_pairs != pairs[probing]) & (stored_pairs != _EMPTY_SLOT)
            ]
        return self._merged[slots].reshape(left.shape)

    def _merge_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Merge one pair per row and drop a column each round. Rows must be padded at both ends."""
        result = np.full_like(matrix, self.padding)
        rows = np.arange(len(matrix))
        ranks = self._ranks[self.lookup(matrix[:, :-1], matrix[:, 1:])]
        while True:
            best = ranks.argmin(axis=1)
            active = ranks[np.arange(len(rows)), best] != _NO_MERGE_RANK
            if not active.all():
                result[rows[~active], : matrix.shape[1]] = matrix[~active]
                rows = rows[active]
                matrix = matrix[active]
                ranks = ranks[active]
                best = best[active]
            if not len(rows):
                return result
            row_idx = np.arange(len(rows))
            merged = self.lookup(matrix[row_idx, best], matrix[row_idx, best + 1])
            before_merge = np.arange(matrix.shape[1] - 1) < best[:, None]
            matrix = np.where(before_merge, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[row_idx, best] = merged
            ranks[row_idx, best - 1] = self._ranks[
                self.lookup(matrix[row_idx, best - 1], merged)
            ]
            ranks[row_idx, best] = self._ranks[
                self.lookup(merged, matrix[row_idx, best + 1])
            ]

    def _merge_long_row(self, row: list[int]) -> list[int]:
        """Merge a single row using a heap, replacing each consumed symbol with padding."""
        row = [self.padding, *row, self.padding]
        prev_pos = list(range(-1, len(row) - 1))
        next_pos = list(range(1, len(row) + 1))
        heap: list[tuple[int, int]] = []

        @cache
        def lookup_merge(left: int, right: int) -> tuple[int, int]:
            merged = self.lookup(np.array([left]), np.array([right])).item()
            return int(self._ranks[merged]), merged

        def push_candidate(pos: int) -> None:
            rank, _ = lookup_merge(row[pos], row[next_pos[pos]])
            if rank != _NO_MERGE_RANK:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(row) - 1):
            push_candidate(pos)
        while heap:
            queued_rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            rank, merged = lookup_merge(row[pos], row[right_pos])
            if rank == queued_rank:
                row[pos], row[right_pos] = merged, self.padding
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return row[1:-1]

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = left.astype(np.int64) << 32 | right
        return pairs, (pairs.view(np.uint64) * GOLDEN_GAMMA >> (64 - self._bits)).view(
            np.int64
        )

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._pairs) - 1)
