"""Tests for byte-level BPE and token counts against tiktoken and SentencePiece."""

import base64
import hashlib
import struct
from unicodedata import category

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tallyweir.llm import queries
from tallyweir.llm.batches import list_array
from tallyweir.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    encode_texts,
    encode_and_verify,
)
from tallyweir.llm.merges import WIDTHS
from tallyweir.llm.token_counts import PieceCounter, count_tokens, read_piece_model
from tests.compare import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

LONG_TEXTS = (
    generate_text(1, 450_000),
    "a" * 30_001,
    " " * 9_000,
    generate_text(2, 3_000).replace(" ", ""),
    " ".join(
        "ab" * (width // 2) + suffix for width in WIDTHS[:-1] for suffix in ("", "c")
    ),
)
TRICKY_TEXTS = st.lists(
    st.text("aeinrst 'S\n\r\t019.é▁漢\U0001f600", max_size=60), max_size=6
)


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, queries.resolve_tokenizer_path(name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encode():
    return build_tiktoken_encoding(queries.BYTE_BPE_FILE).encode_ordinary


@pytest.fixture(scope="module")
def pieces():
    model_path = str(queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
    return sentencepiece.SentencePieceProcessor(model_file=model_path).encode


@pytest.fixture(scope="module")
def counter():
    return read_piece_model(queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE))


def own_ids(vocabulary, texts):
    return list_array(*vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()


@given(TRICKY_TEXTS)
@settings(deadline=None)
def test_random_text_tokenization_matches_reference_libraries(
    vocabulary, encode, counter, pieces, texts
):
    assert own_ids(vocabulary, texts) == list(map(encode, texts))
    counts = counter.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(pieces(text)) for text in texts]


def test_unicode_character_classes_match_tiktoken(vocabulary, encode):
    characters = (
        c for c in map(chr, range(0xF0000)) if category(c) not in ("Cn", "Cs")
    )
    texts = [
        f"a{character}'s 1{character}'s \n\n{character}" for character in characters
    ]
    assert [
        t for t, ids in zip(texts, own_ids(vocabulary, texts)) if ids != encode(t)
    ] == []


def test_alternate_vocabulary_matches_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    texts = EDGE_CASE_TEXTS[1:]
    expected = list(map(build_tiktoken_encoding(name).encode_ordinary, texts))
    assert (
        own_ids(ByteBpe.from_file(queries.resolve_tokenizer_path(name)), texts)
        == expected
    )


def test_exact_vocabulary_match_needs_no_merge_path():
    vocabulary = ByteBpe(
        {bytes([value]): value for value in range(256)} | {b"abc": 300}
    )
    assert own_ids(vocabulary, ["abc", "abcd"]) == [[300], [97, 98, 99, 100]]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, encode):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
        (None, "same"),
        (None, "same"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, input_rows), "token_ids", "N_TOKENS", "decoded"
    )
    result = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert result.columns == [
        "doc_id",
        "text",
        "odd.name",
        "token_ids",
        "n_tokens",
        "decoded",
    ]
    assert rows(result, "doc_id", "token_ids", "decoded") == sort_rows(
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in input_rows
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64], [64, None], [-1], [vocabulary.size], [127]]
    encoded = table(spark, enumerate(token_id_lists), "n int, token_ids array<int>")
    decoded = decode_tokens(encoded, vocabulary)
    expected = [None, b"", b"a", None, None, None, b"\xc3"]
    assert rows(decoded, "n", "decoded") == list(enumerate(expected))


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, encode):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    encoded = encode_and_verify(docs, vocabulary)
    assert rows(encoded, "token_ids", "round_trip") == [(encode("a\ufffdb"), False)]


def test_counts_tokens_in_edge_case_and_long_texts(spark, counter, pieces):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
        (None, "same"),
        (None, "same"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, input_rows), "n_tokens", "over_limit"
    )
    expected_counts = [(doc_id, len(pieces(text or ""))) for doc_id, text in input_rows]
    counts_df = count_tokens(docs, counter, limit=2)
    expected = sort_rows((doc_id, n, n > 2) for doc_id, n in expected_counts)
    assert rows(counts_df, "doc_id", "n_tokens", "over_limit") == expected


def test_fast_path_excludes_pieces_unreachable_by_merges():
    scores = {"bc": -1, "ab": -2, "cd": -3, "abcd": -4} | dict.fromkeys("abcd", -9)
    counter = PieceCounter(scores, leading_space=False)
    assert set(scores) - set(counter.whole_tokens.to_pylist()) == {"abcd"}
    assert counter.count(pa.array(["abcd", "ab", "é"])).tolist() == [3, 1, 2]


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        PieceCounter({"a": -2, "▁": -2, "a▁": -1})


def test_empty_input(spark, vocabulary, counter):
    docs = create_documents_df(spark, [])
    assert rows(decode_tokens(encode_texts(docs, vocabulary), vocabulary)) == []
    assert rows(count_tokens(docs, counter)) == []


def test_reports_match_reference_libraries(spark, small_data, encode, pieces):
    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    expected_round_trips, expected_counts = [], []
    for doc in read_parquet_rows(small_data, "documents"):
        ids = encode(doc["text"])
        raw = doc["text"].encode()
        n_tokens = len(pieces(doc["text"]))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected_round_trips.append(
            (doc["doc_id"], len(ids), sha256(packed), sha256(raw))
        )
        expected_counts.append((doc["doc_id"], len(raw), n_tokens, n_tokens > 4096))
    assert rows(queries.bpe_round_trip(spark, small_data)) == sorted(
        expected_round_trips
    )
    assert rows(queries.document_token_counts(spark, small_data)) == sorted(
        expected_counts
    )
