"""Byte-level BPE: encode text to token ids using a rank file, and decode ids back to bytes.

Both are narrow transformations. Pre-tokenized pieces are deduplicated within each chunk, so each
is merged once, in the length-bucketed matrices of ``merges``. Letter and digit classes follow the
Unicode version of the installed ``regex`` package.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallyweir.llm.arrays import lengths_to_offsets, concat_ranges
from tallyweir.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    sanitize_utf8,
    with_computed_columns,
)
from tallyweir.llm.merges import MergeTable

# The pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger chunks deduplicate better, but each piece is briefly held in memory as a Python object.
CHUNK_BYTES = 1 << 20


class ByteBpe:
    """A byte-level BPE tokenizer. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self._byte_ids = np.array(byte_ids, np.int32)
        self._merges = MergeTable(ranks, np.arange(self.size))
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one Base64 token and rank per line. Executors do not need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        pieces, piece_counts = [], []
        for text in sanitize_utf8(texts).to_pylist():
            matches = self._pattern.findall(text, concurrent=False)
            pieces += matches
            piece_counts.append(len(matches))
        dict_encoded = pa.array(pieces, pa.binary()).dictionary_encode()
        ids, starts, lengths = self._encode_pieces(dict_encoded.dictionary)
        piece_indices = dict_encoded.indices.to_numpy()
        lengths = lengths[piece_indices]
        return (
            ids[concat_ranges(starts[piece_indices], lengths)],
            lengths_to_offsets(lengths)[lengths_to_offsets(piece_counts)],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes. A null list or one with an unknown id decodes to null."""
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        unknown_counts = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                row_offsets
            ]
        )
        data, byte_offsets = flatten_bytes(tokens)
        is_decodable = pc.and_(ids.is_valid(), pa.array(unknown_counts == 0))
        return pc.if_else(
            is_decodable, binary_array(data, byte_offsets[row_offsets]), None
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each piece's start offset and length in it."""
        data, offsets = flatten_bytes(pieces)
        ids, offsets = self._merges.merge(self._byte_ids[data], offsets)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece that is in the vocabulary encodes to that token, even if no merges produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[starts[in_vocab]], lengths[in_vocab] = vocab_ids[in_vocab], 1
        return ids, starts, lengths


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, replacing any existing ones.

    Each match of the split pattern is encoded separately, and there are no special tokens. Null
    or empty text produces no ids, and text is never truncated. Rows are processed independently,
    so duplicate rows and nulls in other columns pass through.
    """

    def encode(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts)
        return [list_array(ids, offsets), np.diff(offsets)]

    return with_computed_columns(
        docs, text_col, "token_ids array<int>, n_tokens long", encode, CHUNK_BYTES
    )


def decode_tokens(
    df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, replacing any existing one.

    The column is binary because a slice of ids may end mid-character. An empty list decodes to
    empty bytes. A null list, a null id or an out-of-vocabulary id produces null.
    """
    return with_computed_columns(
        df, ids_col, "decoded binary", lambda id_lists: [tokenizer.decode(id_lists)]
    )


def encode_and_verify(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Encode like ``encode_texts`` and add ``round_trip``: whether the ids decode to the input.

    The check compares bytes and fails for invalid UTF-8. Null text is treated as empty.
    """

    def encode(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts)
        id_lists = list_array(ids, offsets)
        round_trip_ok = pc.equal(
            tokenizer.decode(id_lists), binary_array(*flatten_bytes(texts))
        )
        return [id_lists, np.diff(offsets), round_trip_ok]

    output_ddl = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_computed_columns(docs, text_col, output_ddl, encode, CHUNK_BYTES)
