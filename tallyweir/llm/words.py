"""Vectorized word tokenization and 64-bit hashing, ignoring case and punctuation."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyweir.llm.arrays import GOLDEN_GAMMA, mix64
from tallyweir.llm.batches import flatten_code_points, sanitize_utf8

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

# Flags characters that form single-character words. This bit is above the Unicode code point range.
_STANDALONE_FLAG = 1 << 21


def map_code_points(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map code points through ``func``, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    seen = np.zeros(code_points.max(initial=0) + 1, bool)
    seen[code_points] = True
    lookup = np.zeros(len(seen), np.uint32)
    lookup[seen] = [func(chr(code_point)) for code_point in np.flatnonzero(seen)]
    return lookup[code_points]


class Words:
    """A text column tokenized into words. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    A word is a run of letters, marks and digits. Each ideograph or other wide letter is a separate
    word, since those scripts do not delimit words with spaces. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        code_points, text_offsets = flatten_code_points(sanitize_utf8(texts))
        casefolded = map_code_points(code_points, _encode_word_character)
        is_word_char = casefolded > 0
        is_joinable = is_word_char & (casefolded < _STANDALONE_FLAG)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(is_joinable[1:] & is_joinable[:-1])
        is_boundary[text_offsets] = True

        self.starts = np.flatnonzero(is_word_char & is_boundary[:-1])
        self.lengths = np.flatnonzero(is_word_char & is_boundary[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, text_offsets)

        # Prefix sums give the polynomial hash of any substring with a single subtraction.
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            _powers(GOLDEN_GAMMA, len(code_points)) * casefolded, out=self._sums[1:]
        )
        self._shifts = _powers(_GOLDEN_GAMMA_INVERSE, len(code_points))[self.starts]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first ``prefix_length`` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return mix64(
            (self._sums[self.starts + lengths] - self._sums[self.starts]) * self._shifts
        )


def _encode_word_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return 0
    is_standalone = category == "Lo" and unicodedata.east_asian_width(character) == "W"
    return ord(character.casefold()[0]) | (_STANDALONE_FLAG if is_standalone else 0)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))
