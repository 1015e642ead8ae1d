"""Suffix sorting by bucket-pointer refinement, limited to the depth needed to find duplicates.

After Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
Suffixes are first bucketed by their leading q-gram, and each points to its bucket. A bucket is
refined by sorting on the pointers of the suffixes a fixed offset later. This implementation refines
all buckets at once, so the prefix length that the pointers represent doubles at each step.
"""

from __future__ import annotations

import numpy as np

from tallyweir.llm.arrays import concat_ranges, run_offsets, find_true_runs

_RESOLVED = 0


def eight_grams(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a sliding-window view of the eight bytes at each position, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def find_shared_prefix_suffixes(
    data: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes that share their first ``depth`` bytes with another suffix.

    Returns their positions, sorted by that prefix, and the bucket id of each.
    """
    position_bits = len(data).bit_length()
    q = min(depth, (64 - position_bits) // 8)
    # Pack each q-gram and its position into one integer, since plain integers sort fastest.
    entries = eight_grams(data, ">")[: max(0, len(data) - q + 1)].astype(np.uint64)
    entries >>= 64 - 8 * q
    entries <<= position_bits
    entries |= np.arange(len(entries), dtype=np.uint64)
    entries.sort()
    suffixes = (entries & ((1 << position_bits) - 1)).view(np.int64)
    return _refine_buckets(suffixes, entries >> position_bits, q, depth, len(data))


def _refine_buckets(
    suffixes: np.ndarray, keys: np.ndarray, sorted_depth: int, depth: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine suffix buckets, given ascending ``keys`` for their first ``sorted_depth`` bytes."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    is_shared = ~(is_boundary[1:] & is_boundary[:-1])
    buckets = np.cumsum(is_boundary[:-1], dtype=np.uint32)
    if sorted_depth == depth or not is_shared.any():
        return suffixes[is_shared], buckets[is_shared]

    pointers = np.full(size, _RESOLVED, np.uint32)
    pointers[suffixes] = buckets * is_shared
    offset = min(sorted_depth, depth - sorted_depth)

    # Every substring of a duplicate is also a duplicate, so a singleton bucket rules out any suffix
    # whose first ``depth`` bytes contain its prefix. Only long unresolved runs need more sorting.
    min_run_length = depth - sorted_depth + 1
    starts, ends = find_true_runs(_is_run_start(pointers != _RESOLVED, min_run_length))
    suffixes = concat_ranges(starts, ends - starts + min_run_length - 1 - offset)

    keys = pointers[suffixes].astype(np.uint64) << 32 | pointers[suffixes + offset]
    order = np.argsort(keys)
    return _refine_buckets(
        suffixes[order], keys[order], sorted_depth + offset, depth, size
    )


def _is_run_start(flags: np.ndarray, length: int) -> np.ndarray:
    return sliding_minimum(flags.view(np.uint8), length).view(bool)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def flag_duplicate_starts(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions whose next ``length`` bytes also occur in a row with a smaller document id.

    Substrings that cross a row boundary are ignored on both sides of a match.
    """
    suffixes, buckets = find_shared_prefix_suffixes(data, length)
    rows = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.diff(offsets))[
        suffixes
    ]
    in_row = suffixes + length <= offsets[1:][rows]
    suffixes = suffixes[in_row]
    doc_ids = doc_ids[rows[in_row]]
    bounds = run_offsets(buckets[in_row])
    min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds))
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[doc_ids > min_doc_ids]] = True
    return is_duplicate
