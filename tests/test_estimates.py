"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from random import Random

import pytest

from tallyweir.operators.sketches import (
    HEAVY_HITTER_SCHEMA,
    get_heavy_hitters,
    merge_heavy_hitters,
)
from tallyweir.plans import reports, streams
from tallyweir.plans.reports_sql import EXACT_ACTIVE_CLIENTS, SORTED_DELAYS
from tallyweir.plans.streams_sql import DAILY_ROWS
from tallyweir.session import empty_dataframe, materialize
from tests.compare import rows, get_sql_rows
from tests.tables import create_df


@pytest.fixture(params=["hostile_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_active_clients_within_relative_error(spark, data):
    estimates = rows(reports.approx_active_clients(spark, data))
    exact = get_sql_rows(data, EXACT_ACTIVE_CLIENTS)
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_approx_delay_quantiles_within_rank_error(spark, data):
    estimates = rows(reports.approx_delay_quantiles(spark, data))
    exact = get_sql_rows(data, SORTED_DELAYS)
    for estimate, (exact_day, delays) in zip(estimates, exact, strict=True):
        day, event_count, *quantiles, max_delay = estimate
        assert (day, event_count, max_delay) == (exact_day, len(delays), delays[-1])
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            tolerance = event_count / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * event_count
                <= max_rank + tolerance
            )


def assert_heavy_clients(heavy_hitters, exact_counts, resolution):
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    estimates = {(day, name): estimate for day, name, estimate, _ in heavy_hitters}
    assert all(day_rows == daily_totals[day] for day, _, _, day_rows in heavy_hitters)
    for key, count in exact_counts.items():
        error_bound = daily_totals[key[0]] / resolution
        if key in estimates:
            assert count >= error_bound and abs(estimates[key] - count) <= error_bound
        else:
            assert count < 2 * error_bound


def test_stream_heavy_clients_within_error_bound(spark, large_data):
    exact_counts = {
        (day, name): count for day, name, count in get_sql_rows(large_data, DAILY_ROWS)
    }
    assert_heavy_clients(
        rows(streams.stream_heavy_clients(spark, large_data)), exact_counts, 1000
    )


def test_sketch_stays_bounded_and_finds_heavy_hitter_that_never_ranks_first_in_batch(
    spark,
):
    rng = Random(7)
    day = date(2025, 1, 1)
    exact_counts = Counter()
    sketches_df = empty_dataframe(spark, HEAVY_HITTER_SCHEMA)
    for batch_id in range(4):
        counts = {"steady": 130, f"burst-{batch_id}": 200}
        counts |= {f"tail-{batch_id}-{n}": rng.randint(1, 20) for n in range(25)}
        exact_counts.update({(day, name): count for name, count in counts.items()})
        batch_rows = [(day, name, count) for name, count in counts.items()]
        batch_df = create_df(
            spark, "log_date date, client_name string, rows bigint", batch_rows
        )
        sketches_df = materialize(
            merge_heavy_hitters(sketches_df, batch_df, resolution=10)
        )
        assert len(sketches_df.first().counters) < 10
    heavy_hitters = rows(get_heavy_hitters(sketches_df, 10))
    assert "steady" in {name for _, name, *_ in heavy_hitters}
    assert_heavy_clients(heavy_hitters, exact_counts, 10)
