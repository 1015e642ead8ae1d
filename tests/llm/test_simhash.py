"""Tests for SimHash and near-duplicate grouping against an all-pairs Python reference."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import regex
import xxhash

from tallyweir.llm import queries
from tallyweir.llm.fingerprints import simhash_similarity, find_neighbours, simhash
from tallyweir.llm.hamming import to_hex, build_block_masks
from tallyweir.llm.linkage import propagate_min_labels
from tallyweir.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tallyweir.llm.trie import TrieForest
from tallyweir.session import session_defaults
from tests.compare import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

# Force many tasks, multiple batches per task and shuffle joins, even on small inputs.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def compute_weighted_simhash(terms: list[bytes], weights: list[int]) -> int:
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in terms], np.uint64)
    sums = [
        np.where(hashes >> bit & 1, 1, -1) @ np.array(weights, int) for bit in range(64)
    ]
    return signed(sum(1 << bit for bit, total in enumerate(sums) if total > 0))


def compute_term_fingerprint(text: str | None) -> int:
    terms = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    return compute_weighted_simhash(
        [term.encode() for term in terms], [min(len(term), 12) for term in terms]
    )


def shingle_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    return compute_weighted_simhash(shingles, [1] * len(shingles))


def find_connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left_id], fingerprints[right_id]) <= radius:
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return {doc_id: min(component) for doc_id, component in components.items()}


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Use random walks to generate duplicates, chains and pairs within and beyond a small radius."""
    rng = random.Random(count)
    fingerprints = [0, (1 << 64) - 1]
    while len(fingerprints) < count:
        bits = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        fingerprints.append(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return list(map(signed, fingerprints))


def test_weighted_simhash_matches_reference(spark):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 150_000), "ab cd"]),
        (None, "x"),
        (3, "other text"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, input_rows + input_rows[:6]),
        "fingerprint",
        "hash",
        "weight",
    )
    assert rows(simhash(docs)) == sort_rows(
        (doc_id, compute_term_fingerprint(t)) for doc_id, t in input_rows
    )


def test_similarity_decreases_as_more_words_change(spark):
    words = generate_text(1, 600).split()
    replacements = generate_text(2, 600).split()
    edited_rows = [
        (n, " ".join(replacements[:n] + words[n:])) for n in (0, 10, 200, 600)
    ]
    fingerprints = [
        fingerprint
        for _, fingerprint in rows(simhash(create_documents_df(spark, edited_rows)))
    ]
    pairs = table(
        spark,
        [(n, fingerprints[0], b) for n, b in enumerate(fingerprints)],
        "n int, a long, b long",
    )
    similarities = [
        value for _, value in rows(pairs.select("n", simhash_similarity("a", "b")))
    ]
    assert (
        1
        == similarities[0]
        >= similarities[1]
        > 0.88
        > similarities[2]
        > similarities[3]
    )


@pytest.mark.parametrize(
    "radius, blocks, tile_rows", [(3, 6, 512), (3, 4, 7), (5, 7, 30)]
)
def test_block_tables_find_every_neighbour(spark, radius, blocks, tile_rows):
    values = generate_clustered_fingerprints(400)
    fingerprints = table(spark, zip([*values, None]), "fingerprint long")
    neighbours_by_value = {
        a: sorted({b for b in values if 0 < hamming_distance(a, b) <= radius})
        for a in values
    }
    expected = sorted(
        (value, neighbours)
        for value, neighbours in neighbours_by_value.items()
        if neighbours
    )
    assert rows(find_neighbours(fingerprints, radius, blocks, tile_rows)) == expected


def test_neighbour_search_avoids_python_udfs_and_cross_joins(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents")
    plan = (
        find_neighbours(simhash(docs))._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_rejects_too_few_blocks():
    with pytest.raises(ValueError, match="radius"):
        build_block_masks(3, 3)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_trie_join_returns_each_pair_within_radius_once(radius):
    keys = np.unique(np.array(generate_clustered_fingerprints(500)).view(np.uint64))
    forest = TrieForest(
        np.concatenate([keys, keys[:1]]), np.array([0, len(keys), len(keys) + 1])
    )
    actual = [
        tuple(sorted(pair))
        for pairs in forest.close_pairs(radius)
        for pair in zip(*pairs)
    ]
    all_pairs = combinations(enumerate(keys.tolist()), 2)
    assert sorted(actual) == [
        (i, j) for (i, a), (j, b) in all_pairs if hamming_distance(a, b) <= radius
    ]


@pytest.mark.parametrize("tile_rows", [100_000, 10])
def test_connected_components_are_independent_of_tile_size(spark, tile_rows):
    fingerprints = dict(
        zip(
            random.Random(0).sample(range(-999, 999), 400),
            generate_clustered_fingerprints(400),
        )
    )
    components_df = cluster_fingerprints(
        table(spark, fingerprints.items(), "doc_id long, fingerprint long"),
        tile_rows=tile_rows,
    )
    assert dict(
        rows(components_df, "doc_id", "component_id")
    ) == find_connected_components(fingerprints)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_labels_propagate_through_chain_and_star_graphs(spark, settings):
    chain = random.Random(1).sample(range(500), 500)
    pairs = [*pairwise(chain), *((999, leaf) for leaf in range(600, 999))]
    nodes = table(
        spark, [(key, -key // 2) for key in range(1000)], "key long, label long"
    )
    endpoint_exprs = (
        f"struct({e} AS key, floor(-{e} / 2) AS label) AS {e}" for e in ("one", "other")
    )
    edges = table(spark, pairs, "one long, other long").selectExpr(*endpoint_exprs)
    expected = [-250] * 500 + [-key // 2 for key in range(500, 600)] + [-500] * 400
    with session_defaults(spark, settings):
        assert rows(propagate_min_labels(nodes, edges)) == list(enumerate(expected))


def test_groups_edge_case_and_long_texts(spark):
    long_text = generate_text(3, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        "TWO\nWords",
        "a b c d",
        "x y " * 50,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "fingerprint", "version", "words"
    )
    fingerprints = dict(enumerate(map(shingle_fingerprint, texts)))
    groups = find_connected_components(fingerprints)
    assert groups[3] == 0 and groups[len(EDGE_CASE_TEXTS) + 1] == len(EDGE_CASE_TEXTS)
    assert rows(find_near_duplicate_groups(docs)) == [
        (n, fingerprints[n], groups[n]) for n in groups
    ]


def test_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    input_rows = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
        (None, text_a),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, input_rows), "component_id", "version"
    )
    groups = rows(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [(1, 1), (2, 2), (3, 1), (3, 2), (None, None)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "version") == [
        (n, "extra") for n in (1, 2, None)
    ]


@pytest.mark.usefixtures("tight_limits")
def test_deduplication_is_independent_of_row_order(spark):
    input_rows = [
        (doc_id, generate_text(1, 50), f"site {n}")
        for doc_id in (None, 1, 2)
        for n in range(20)
    ]
    schema = "doc_id long, text string, row string"
    forward, backward = (
        rows(drop_near_duplicates(table(spark, ordered_rows, schema)), "doc_id", "row")
        for ordered_rows in (input_rows, input_rows[::-1])
    )
    assert forward == backward
    assert [doc_id for doc_id, _ in forward] == [1, None]


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        rows(find_neighbours(simhash(docs)))
        == rows(find_near_duplicate_groups(docs))
        == []
    )


def test_near_duplicate_report_matches_reference(spark, small_data):
    fingerprints = {
        d["doc_id"]: shingle_fingerprint(d["text"])
        for d in read_parquet_rows(small_data, "documents")
    }
    expected = [
        (n, f"{fingerprints[n] % (1 << 64):016x}", root)
        for n, root in find_connected_components(fingerprints).items()
    ]
    assert rows(queries.near_duplicate_components(spark, small_data)) == sorted(
        expected
    )
    assert rows(spark.range(1).select(to_hex("id"))) == [("0" * 16,)]
