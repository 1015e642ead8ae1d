"""Test block-wise scans, bounded windows and graph operators against plain Python references."""

from collections import defaultdict
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

from tallyweir.operators.components import connected_components
from tallyweir.operators.mirrors import find_mirrored_groups
from tallyweir.operators.scan import (
    RunningMax,
    Lag,
    RunningSum,
    running,
    with_bounded_window_columns,
)
from tallyweir.operators.series import compute_rate_baseline
from tallyweir.operators.skew import split_skewed_groups
from tallyweir.session import materialize
from tests.compare import sort_rows, rows
from tests.tables import DAY_SECONDS, timestamp_at, create_df


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (key, step, value) rows, with half of the hot key's rows duplicating one row."""
    random = Random(1)
    steps = [("hot", step) for step in range(-150, 150)] + [
        (f"k{n % 9}", n) for n in range(60)
    ]
    distinct = [
        (key, step, random.choice((None, *range(-9, 9)))) for key, step in steps
    ]
    return random.sample(distinct + [distinct[70]] * 300, 660)


@pytest.mark.parametrize("block_bits", [(), (4,), (6, 3)])
@pytest.mark.parametrize("bounded", [False, True])
def test_running_values_are_independent_of_group_partitioning(
    spark, tight_limits, lopsided, block_bits, bounded
):
    expected = []
    for _, group in groupby(sort_rows(lopsided), key=lambda row: row[0]):
        seen = []
        for key, step, value in group:
            previous = seen[-1] if seen else None
            seen.append(value)
            non_null = [x for x in seen if x is not None]
            expected.append(
                (key, step, value, sum(non_null), max(non_null, default=None), previous)
            )

    measures = {
        "total": RunningSum(coalesce("value", lit(0))),
        "greatest": RunningMax("value"),
        "previous": Lag(struct("value")),
    }
    blocks = [shiftright("step", bits) for bits in block_bits]
    df = create_df(spark, "key string, step int, value int", lopsided)
    result_df = running(df, ["key"], ["step"], measures, blocks, bounded)
    assert rows(result_df.withColumn("previous", col("previous.value"))) == sort_rows(
        expected
    )


def test_skew_split_distributes_duplicate_rows(spark, tight_limits, lopsided):
    df = create_df(spark, "key string, step int, value int", lopsided).repartition(16)
    split_df, split_columns = split_skewed_groups(df, ["key"], ["step"])
    sizes = [row[-1] for row in rows(split_df.groupBy("key", *split_columns).count())]
    assert sum(sizes) == len(lopsided)
    assert max(sizes) <= 75


def test_balanced_groups_are_not_split(spark):
    df = spark.range(5000).withColumn("key", col("id") % 2)
    assert split_skewed_groups(df, ["key"], ["id"]) == (df, [])


def test_bounded_window_spans_block_boundaries(spark):
    positions = [
        p for p in range(-4010, 8010) if p % 7 and abs((p + 2000) % 4000 - 2000) < 12
    ]
    df = create_df(spark, "key int, position bigint", [(0, p) for p in positions])
    sums_df = with_bounded_window_columns(
        df,
        ["key"],
        col("position"),
        3,
        lambda window: {"near": F.sum("position").over(window.rangeBetween(-3, 3))},
    )
    assert rows(sums_df) == [
        (0, p, sum(q for q in positions if abs(q - p) <= 3)) for p in positions
    ]


def test_baseline_matches_ewma_across_dense_and_sparse_blocks(spark):
    random = Random(2)
    seconds = [
        *range(0, 100_000, 20),
        *range(2 * DAY_SECONDS, 600 * DAY_SECONDS, DAY_SECONDS),
    ]
    window_counts = [
        ("c", timestamp_at(second), random.choice((1, 2, 30, 10**9)))
        for second in seconds
    ]
    expected = [None, window_counts[0][2]]
    for _, _, event_count in window_counts[1:-1]:
        expected.append(0.8 * expected[-1] + 0.2 * event_count)
    df = create_df(
        spark,
        "client_name string, window_start timestamp, events bigint",
        window_counts,
    )
    baselines = [
        baseline
        for _, baseline in rows(compute_rate_baseline(df), "window_start", "baseline")
    ]
    assert baselines[0] is None
    assert baselines[1:] == pytest.approx(expected[1:], rel=1e-11)


def find_connected_components(edges):
    component_by_node = defaultdict(set)
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(3).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 160))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300)]
    components_df = connected_components(create_df(spark, "a int, b int", edges))
    assert rows(components_df) == sorted(
        (node, min(component))
        for node, component in find_connected_components(edges).items()
    )


def assert_mirrored_groups(spark, events_by_client, min_shared, max_rare):
    """Assert that mirrored groups match a brute-force pairwise comparison of client event sets."""
    edges = [
        (a, b)
        for a, b in combinations(events_by_client, 2)
        if len(events_by_client[a] & events_by_client[b]) >= min_shared
    ]
    expected = sorted(
        (name, min(component), len(component), sum(name in edge for edge in edges))
        for name, component in find_connected_components(edges).items()
    )
    records = [
        (name, event, timestamp_at(event % 2))
        for name, events in events_by_client.items()
        for event in events
    ]
    records += records[::3] + [
        (name, None, timestamp_at(0)) for name in events_by_client
    ]
    df = create_df(
        spark, "client_name string, num_value int, event_time timestamp", records
    )
    assert len({row[-1] for row in expected}) > 1
    assert rows(find_mirrored_groups(df, min_shared, max_rare)) == expected


@pytest.mark.parametrize("max_rare", [1, 3, 100])
def test_mirrored_groups_are_exact_for_any_rare_event_threshold(spark, max_rare):
    random = Random(4)
    events_by_client = {f"copy-{n}": set(range(6)) | {99} for n in range(12)}
    events_by_client |= {
        f"lossy-{n}": set(random.sample(range(3, 14), 5)) | {99} for n in range(10)
    }
    events_by_client |= {
        f"other-{n}": set(random.sample(range(20, 45), 6)) | {98, 99} for n in range(14)
    }
    events_by_client["copy-3"] |= {50, 51}
    events_by_client["bridge"] = {0, 50, 51, 99}
    assert_mirrored_groups(spark, events_by_client, min_shared=4, max_rare=max_rare)


def test_long_lossy_relays_are_compared_across_bitmap_words(spark):
    random = Random(10)
    events_by_client = {
        f"relay-{n}": set(random.sample(range(400), 200)) for n in range(25)
    }
    assert_mirrored_groups(spark, events_by_client, min_shared=107, max_rare=9)


def test_overlapping_lossy_relays_are_linked_by_class_and_pairwise_comparison(spark):
    random = Random(11)
    event_ranges = [range(60), range(50, 90), range(200, 240)]
    events_by_client = {
        f"name-{n}": {
            e
            for event_range in client_ranges
            for e in event_range
            if random.random() < sample_rate
        }
        for n in range(60)
        for client_ranges in [
            random.choice(
                (
                    event_ranges[:1],
                    event_ranges[:2],
                    event_ranges[1:2],
                    event_ranges[2:],
                )
            )
        ]
        for sample_rate in [random.choice((1, 0.95, 0.9, 0.6, 0.3))]
    }
    assert_mirrored_groups(spark, events_by_client, min_shared=10, max_rare=4)


def test_materialized_rows_for_lossy_relay_scale_linearly_with_clients(
    spark, monkeypatch
):
    row_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("tallyweir.operators.mirrors.materialize", spy_materialize)
    num_clients, num_events = 3000, 60
    events_df = (
        spark.range(num_clients * num_events)
        .filter("pmod(xxhash64(id), 20) != 0")
        .selectExpr(
            f"string(id div {num_events}) AS client_name",
            f"int(id % {num_events}) AS num_value",
            "timestamp_seconds(0) AS event_time",
        )
    )
    groups_df = find_mirrored_groups(events_df)
    assert rows(groups_df.groupBy("group_size", "links").count()) == [
        (num_clients, num_clients - 1, num_clients)
    ]
    assert max(row_counts) <= num_clients * num_events
