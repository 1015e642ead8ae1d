"""Tests for substring deduplication against a brute-force index of all substrings."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import queries, queries_sql, repeats
from tallyweir.llm.fragments import ROUTING_BYTES, Fragments
from tallyweir.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from tallyweir.llm.suffix_buckets import find_shared_prefix_suffixes
from tests.compare import assert_matches_sql, sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def compute_expected_repeats(input_rows: list[tuple], length: int) -> list[tuple]:
    def iter_substrings(doc_id, text):
        raw = b"" if doc_id is None else (text or "").encode()
        return (raw[start : start + length] for start in range(len(raw) - length + 1))

    min_doc_ids = {}
    for doc_id, text in input_rows:
        for substring in iter_substrings(doc_id, text):
            min_doc_ids[substring] = min(doc_id, min_doc_ids.get(substring, doc_id))
    results = []
    for doc_id, text in input_rows:
        raw = (text or "").encode()
        removal_mask = bytearray(len(raw))
        for start, substring in enumerate(iter_substrings(doc_id, text)):
            if min_doc_ids[substring] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                kept_bytes,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
            )
        )
    return sort_rows(results)


def assert_matches_reference(spark, input_rows, length=50, **options):
    docs = with_conflicting_columns(
        create_documents_df(spark, input_rows),
        "kept",
        "removed",
        "spans",
        "version",
        "docs",
    )
    result = (
        remove_duplicate_spans(docs, length, **options)
        .select("doc_id", "kept", "removed")
        .collect()
    )
    actual = sort_rows(
        (doc_id, bytes(kept_bytes), list(map(tuple, spans)))
        for doc_id, kept_bytes, spans in result
    )
    assert actual == compute_expected_repeats(input_rows, length)


@given(
    st.lists(st.sampled_from(b"\x00\x00\x00ab\xff"), max_size=300), st.integers(1, 30)
)
@settings(deadline=None)
def test_suffix_buckets_match_sorted_suffixes(values, depth):
    data = bytes(values + values[: len(values) // 2])
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    counts = Counter(prefixes)
    suffixes, buckets = find_shared_prefix_suffixes(
        np.frombuffer(data, np.uint8), depth
    )
    actual = [prefixes[start] for start in suffixes]
    assert len(set(suffixes)) == len(suffixes)
    assert actual == sorted(prefix for prefix in prefixes if counts[prefix] > 1)
    assert len(set(zip(actual, buckets))) == len(set(actual)) == len(set(buckets))


@pytest.mark.parametrize(
    "length, shard_bytes, passes", [(50, 1 << 20, 2), (16, 20_000, 1), (77, 30_000, 3)]
)
def test_deduplicates_random_shared_passages(spark, length, shard_bytes, passes):
    rng = random.Random(length)
    source = generate_text(0, 1500, "abcé漢")

    def generate_segment():
        shared = source[rng.randrange(len(source)) :][: rng.randint(1, 90)]
        return shared + generate_text(rng.random(), rng.randint(0, 9))

    texts = [
        "".join(generate_segment() for _ in range(rng.randint(0, 12)))
        for _ in range(150)
    ]
    ids = rng.sample(range(-(1 << 61), 1 << 61), len(texts))
    assert_matches_reference(
        spark, list(zip(ids, texts)), length, shard_bytes=shard_bytes, passes=passes
    )


def test_fragments_are_balanced_across_passes():
    batch = pa.record_batch(
        {"doc_id": [1], "version": [0], "text": [generate_text(0, 20_000)]}
    )
    fragments = Fragments.of_documents(batch)
    starts = [
        fragments.by_least_gram(50, pass_index, 3).origins["start"]
        for pass_index in range(3)
    ]
    assert sorted(np.concatenate(starts)) == list(
        fragments.by_least_gram(50).origins["start"]
    )
    assert max(map(len, starts)) < 1.2 * min(map(len, starts))


def test_edge_case_rows(spark):
    passage = generate_text(1, 40)
    other_passage = generate_text(2, 40)
    assert_matches_reference(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS * 2, start=100),
            (None, passage),
            (1, passage[:49]),
            (2, passage[49:]),
            (3, passage + passage),
            (3, passage + passage),
            (3, other_passage),
            (4, passage[:50]),
            (5, other_passage[:50] + other_passage[100:150] + "-" + other_passage[:49]),
            (5, "unrelated " * 30),
        ],
    )


def test_finds_duplicates_across_chunks_of_long_texts(spark):
    long_text = generate_text(3, 110_000)
    texts = [long_text, "start " + long_text[200_000:600_000]]
    texts += ["a" * 600_000, "b" + "a" * 300_000, "ab" * 9000]
    assert_matches_reference(spark, list(enumerate(texts)))


def test_frequent_passage_is_deduplicated_with_bounded_skew(spark):
    passage = generate_text("common", 25)
    input_rows = [
        (n, f"{generate_text(n, 8)} {passage} {generate_text(-n - 1, 8)}")
        for n in range(3000)
    ]
    assert_matches_reference(spark, input_rows)

    corpus = create_documents_df(spark, input_rows).selectExpr(
        "doc_id", "0L AS version", "text"
    )
    partitioner = repeats._FragmentPartitioner(
        50, 64, repeats._estimate_hot_slots(corpus, 50, crowded_from=1000)
    )
    messages = pa.Table.from_batches(
        partitioner.messages(corpus.toArrow().to_batches())
    ).to_pylist()
    sizes = [
        Fragments.unpack(m["header"], m["body"]).sizes.sum()
        for m in messages
        if m["body"]
    ]
    max_fragment_bytes = 2 * 50 - ROUTING_BYTES
    assert max(sizes) < sum(sizes) / len(sizes) + 1000 * max_fragment_bytes


def test_short_phrase_repeated_within_many_documents(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_BUFFER_BYTES", 2000)
    assert_matches_reference(
        spark,
        [(n, f"{generate_text(n, 3)} {'to be ' * (n % 40)}") for n in range(3000)],
    )


def test_deduplication_preserves_schema_and_valid_utf8(spark):
    passage = generate_text(1, 30)
    texts = [f"é{passage}é", f"aĩ{passage}èb", f" {passage}\n", None, "", " "]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "kept", "removed", "others"
    )
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(0, texts[0]), (1, "ab"), (3, None), (4, ""), (5, " ")]
    assert rows(deduplicated_df, "doc_id", "text", "kept") == [
        (*row, "extra") for row in expected
    ]


def test_empty_input(spark):
    assert rows(remove_duplicate_spans(create_documents_df(spark, []))) == []


def test_repeated_bytes_report_matches_sql(spark, small_data):
    report = queries.repeated_bytes(spark, small_data)
    assert_matches_sql(report, small_data, queries_sql.REPEATED_BYTES_SQL)
