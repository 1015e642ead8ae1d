"""Exact token counts for a SentencePiece BPE model, skipping merges wherever possible.

Two properties are verified when the model is loaded. First, no piece has a space after a non-space
character, so merges never cross word boundaries and words can be counted independently. Second,
certain pieces encode to a single token in isolation. A word equal to such a piece counts as one
token; BPE merging runs only on the remaining words, once per distinct word per chunk.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyweir.llm.arrays import row_sums
from tallyweir.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_code_points,
    sanitize_utf8,
    with_computed_columns,
)
from tallyweir.llm.merges import MergeTable
from tallyweir.llm.words import map_code_points

# SentencePiece's whitespace marker. It is also treated as a space when it occurs in input text.
SPACE_MARK = "▁"

_CHUNK_BYTES = 1 << 22
_UTF8_LENGTHS = (1, 2, 3, 4)


class PieceCounter:
    """Token counter for a BPE model with byte fallback.

    Args:
        scores: The score of each normal piece. Higher scores merge first.
        leading_space: Whether the model prepends a space to every non-empty text.
    """

    def __init__(self, scores: Mapping[str, float], leading_space: bool = True):
        pieces = [piece.replace(SPACE_MARK, " ") for piece in scores]
        vocab = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("the model has pieces that span words")
        if not set("".join(pieces)) <= vocab.keys():
            raise ValueError("the model has pieces with characters that are not pieces")

        self._prefix = " " if leading_space else ""
        self._characters = {
            piece: piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        # Four extra symbols after the vocabulary represent unknown characters, at one token per byte.
        self._n_pieces = len(pieces)
        self._costs = np.array([1] * len(pieces) + list(_UTF8_LENGTHS))
        _, ranks = np.unique([-score for score in scores.values()], return_inverse=True)
        self._merges = MergeTable(vocab, np.pad(ranks, (0, len(_UTF8_LENGTHS))))

        candidates = pa.array(pieces, pa.string())
        self.whole_tokens = candidates.filter(self._count_by_merging(candidates) == 1)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, offsets = self._words(sanitize_utf8(texts))
        encoded = words.dictionary_encode()
        needs_merge = ~pc.is_in(encoded.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(needs_merge), np.int64)
        counts[needs_merge] = self._count_by_merging(
            encoded.dictionary.filter(needs_merge)
        )
        return row_sums(counts[encoded.indices.to_numpy()], offsets)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the words and per-text offsets."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(prefixes, normalized, "")
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def _count_by_merging(self, words: pa.Array) -> np.ndarray:
        code_points, offsets = flatten_code_points(words)
        symbols, offsets = self._merges.merge(
            map_code_points(code_points, self._symbol), offsets
        )
        return row_sums(self._costs[symbols], offsets)

    def _symbol(self, character: str) -> int:
        return self._characters.get(
            character, self._n_pieces + len(character.encode()) - 1
        )


def read_piece_model(path: str | Path) -> PieceCounter:
    """Load a SentencePiece ``.model`` file, rejecting models that would give incorrect counts."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type != TrainerSpec.BPE or not trainer.byte_fallback:
        raise ValueError(f"{path} is not a BPE model with byte fallback")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(f"{path} rewrites texts before it splits them")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError(f"{path} has user-defined or unused pieces")
    scores = {
        piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL
    }
    return PieceCounter(scores, normalizer.add_dummy_prefix)


def count_tokens(
    docs: DataFrame, counter: PieceCounter, limit: int = 4096, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``over_limit`` columns, replacing existing columns with those names.

    BOS and EOS tokens are not counted, and strings like ``<s>`` are treated as plain text. Null or
    empty texts have zero tokens, and long texts are never truncated. Merges with equal scores are
    applied leftmost first. Duplicate rows and nulls in other columns are preserved.
    """

    def count_batch(texts: pa.Array) -> list:
        counts = counter.count(texts)
        return [counts, counts > limit]

    return with_computed_columns(
        docs, text_col, "n_tokens long, over_limit boolean", count_batch, _CHUNK_BYTES
    )
