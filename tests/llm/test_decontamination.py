"""Test benchmark overlap detection against a brute-force reference, using synthetic texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallyweir.llm import queries
from tallyweir.llm.bloom import BloomFilter
from tallyweir.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.compare import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)


def create_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


def count_matches_at_any_offset(doc_words: list[str], item_words: list[str]) -> int:
    matched_positions = set()
    for offset in range(-len(item_words), len(doc_words)):
        is_match = [
            0 <= i + offset < len(doc_words) and doc_words[i + offset] == w
            for i, w in enumerate(item_words)
        ]
        for width, min_matches in ((13, 11), (7, 7)):
            for start in range(len(item_words) - width + 1):
                if sum(is_match[start : start + width]) >= min_matches:
                    matched_positions |= {
                        i for i in range(start, start + width) if is_match[i]
                    }
    return len(matched_positions)


def test_seed_matching_finds_all_overlaps(spark, tight_limits):
    rng = random.Random(0)
    items = [generate_text(f"item {n}", rng.randint(5, 40)).split() for n in range(12)]

    def generate_noisy_excerpt():
        words = rng.choice(items)[rng.choice([0, 0, 4]) :][: rng.randint(5, 40)]
        noisy_words = [word if rng.random() > 0.12 else "zz" for word in words]
        return noisy_words + generate_text(rng.random(), rng.choice([0, 1, 9])).split()

    texts = [generate_noisy_excerpt() + generate_noisy_excerpt() for _ in range(120)]
    overlaps_df = find_contamination(
        create_documents_df(spark, enumerate(map(" ".join, texts))),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    expected = [
        (doc_id, item_id, n_matches)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if set(text) & set(item)
        and (n_matches := count_matches_at_any_offset(text, item)) >= min(11, len(item))
    ]
    assert len(expected) > 50
    assert rows(overlaps_df, "doc_id", "item_id", "matched_words") == expected


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13).split()
    substitutions = [*combinations(range(13), 2), (0, 1, 2), (3, 6, 9)]
    texts = [
        " ".join("zz" if i in positions else w for i, w in enumerate(item))
        for positions in substitutions
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(1, " ".join(item))]),
    )
    assert rows(clean_df, "doc_id") == [
        (len(substitutions) - 2,),
        (len(substitutions) - 1,),
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 16).split()
    cjk_text = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    halves = " ".join(item[:8]), " ".join(item[8:])
    items = [
        (None, " ".join(item)),
        (2, cjk_text),
        (3, cjk_text),
        (4, None),
        (5, "two words"),
    ]
    contaminated_rows = [
        (20, f"{generate_text(1, 150_000)} {' '.join(item)}"),
        (21, ",\n".join(item).upper()),
        (22, " interrupted ".join(halves)),
        (23, f"前言{cjk_text}。"),
        (None, " ".join(item)),
        (None, " ".join(item)),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, generate_text(2, 40)),
        (30, halves[0]),
        (31, halves[1]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, contaminated_rows + clean_rows),
        "words",
        "version",
        "n_items",
        "docs",
    )
    items = with_conflicting_columns(
        create_benchmark_df(spark, items), "doc_id", "seeds"
    )
    assert rows(build_contamination_report(docs_df, items)) == sort_rows(
        [(n, True, 1, 1.0) for n, _ in contaminated_rows]
        + [(n, False, 0, 0.0) for n, _ in clean_rows]
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns and rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_handles_empty_inputs(spark):
    input_rows = [(1, generate_text(1, 30))]
    assert (
        rows(
            build_contamination_report(
                create_documents_df(spark, []), create_benchmark_df(spark, input_rows)
            )
        )
        == []
    )
    report_df = build_contamination_report(
        create_documents_df(spark, input_rows), create_benchmark_df(spark, [])
    )
    assert rows(report_df) == [(1, False, 0, 0.0)]


def test_rejects_masks_that_would_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("1111111",))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 100_000, np.uint64)
    bloom_filter = BloomFilter.of(
        table(spark, zip(hashes[:2000].view(np.int64).tolist()), "h long")
    )
    candidate_indices = bloom_filter.possible(hashes).tolist()
    assert (
        candidate_indices[:2000] == list(range(2000)) and len(candidate_indices) < 2003
    )


def test_report_flags_verbatim_matches_but_not_unrelated_documents(spark, medium_data):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(7))))

    items = [item["text"] for item in read_parquet_rows(medium_data, "benchmark")]
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    docs = read_parquet_rows(medium_data, "documents")
    verbatim_ids = {
        (doc["doc_id"],) for doc in docs if any(item in doc["text"] for item in items)
    }
    overlapping_ids = {
        (doc["doc_id"],)
        for doc in docs
        if extract_ngrams(doc["text"]) & benchmark_ngrams
    }
    flagged_df = queries.benchmark_contamination(spark, medium_data).filter(
        "contaminated"
    )
    assert (
        verbatim_ids
        and verbatim_ids <= set(rows(flagged_df, "doc_id")) <= overlapping_ids
    )
