"""Tests for the load generator and the live feed."""

import time
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, timestamp_seconds, unix_millis

from tallyweir import schemas
from tallyweir.jobs.counting import backfill
from tallyweir.jobs.load import generate_load
from tallyweir.operators.lateness import find_late_records
from tallyweir.operators.log_health import audit_partitions
from tallyweir.plans import formats, streams
from tallyweir.plans.formats_sql import VALID_PRODUCERS
from tallyweir.plans.inputs import table_path
from tallyweir.sources import generator
from tallyweir.sources.files import read_countable, read_files
from tallyweir.sources.formats import get_format
from tallyweir.streaming.feed import start_feed
from tallyweir.streaming.job import stopping
from tests.compare import rows, get_sql_rows
from tests.tables import timestamp_at, create_df


def create_producer_starts_df(spark, run_ids, max_value=None, max_delay_ms=None):
    start_rows = [
        (run_id, None, timestamp_at(0), max_value, max_delay_ms, None)
        for run_id in run_ids
    ]
    return create_df(spark, schemas.PRODUCER_STARTS, start_rows)


def test_each_valid_producer_follows_its_settings(spark, hostile_data):
    runs = groupby(
        rows(formats.load_generate(spark, hostile_data)), key=lambda row: row[0]
    )
    events_by_run = {run_id: list(run_events) for run_id, run_events in runs}
    producers = get_sql_rows(hostile_data, VALID_PRODUCERS)
    assert list(events_by_run) == [run_id for run_id, *_ in producers]
    for run_id, expected_time, max_value, max_delay_ms in producers:
        assert [row[1] for row in events_by_run[run_id]] == list(range(1, 101))
        for _, _, name, value, delay_ms, event_time in events_by_run[run_id]:
            expected_time = timestamp_at(delay_ms / 1000, expected_time)
            assert (name, event_time) == (f"client-{run_id}", expected_time)
            assert 0 <= value < max_value and 0 <= delay_ms < max_delay_ms


def test_random_values_depend_only_on_seed_and_producer(spark, monkeypatch):
    single_producer_rows = rows(
        generator.generate_events(create_producer_starts_df(spark, [7]), 50, seed=1)
    )
    assert (
        rows(
            generator.generate_events(create_producer_starts_df(spark, [7]), 50, seed=2)
        )
        != single_producer_rows
    )
    monkeypatch.setattr(generator, "_EVENTS_PER_BLOCK", 8)
    multi_producer_df = generator.generate_events(
        create_producer_starts_df(spark, range(20)).repartition(3), 50, seed=1
    )
    assert rows(multi_producer_df.filter("run_id = 7")) == single_producer_rows


def test_random_values_are_uniform_and_independent(spark):
    events = rows(
        generator.generate_events(
            create_producer_starts_df(spark, range(400), 10, 10), 100, seed=0
        )
    )
    values, delays = (np.array([row[column] for row in events]) for column in (3, 4))
    for other in (delays, np.roll(values, 1), np.roll(values, 100)):
        joint_counts = np.bincount(values * 10 + other, minlength=100)
        # 148.2 is the chi-square critical value at 0.1% significance with 99 degrees of freedom.
        assert ((joint_counts - 400) ** 2 / 400).sum() < 148.2


def test_generated_log_is_valid_input(spark, hostile_data, tmp_path):
    generate_load(
        spark, table_path(hostile_data, "producer_starts"), str(tmp_path), partitions=3
    )
    audit_df = audit_partitions(read_files(spark, f"{tmp_path}/log", schemas.INPUT_LOG))
    duplicate_count = expr("rows_in - distinct_offsets")
    assert (
        rows(audit_df.select("first_offset", "gaps", duplicate_count))
        == [(0, 0, 0)] * 3
    )
    assert find_late_records(read_countable(spark, f"{tmp_path}/log")).isEmpty()
    invalid_producers = rows(
        read_files(spark, f"{tmp_path}/invalid_producers", "run_id bigint")
    )
    invalid_producers_sql = f"SELECT run_id FROM producer_starts ANTI JOIN ({VALID_PRODUCERS}) USING (run_id)"
    assert invalid_producers == get_sql_rows(hostile_data, invalid_producers_sql)


def test_all_record_formats_produce_same_counts(spark, small_data, tmp_path):
    def generate_and_count(record_format):
        output_path = str(tmp_path / record_format.partition(":")[0])
        producers_path = table_path(small_data, "producer_starts")
        generate_load(
            spark,
            producers_path,
            output_path,
            events_each=20,
            record_format=record_format,
        )
        return rows(
            backfill(
                spark, f"{output_path}/log", output_path, record_format=record_format
            )
        )

    typed_counts = generate_and_count("typed")
    assert (
        typed_counts
        and generate_and_count("json")
        == generate_and_count("wire:1,2,3,4")
        == typed_counts
    )
    assert [
        row for row in generate_and_count("labelled") if any(row[3:6])
    ] == typed_counts


def test_live_feed_supports_wire_format(spark, small_data, tmp_path):
    paths = (
        table_path(small_data, "producer_starts"),
        f"{tmp_path}/log",
        f"{tmp_path}/state",
    )
    with stopping(start_feed(spark, *paths, record_format="wire")) as query:
        while not any(progress.numInputRows for progress in query.recentProgress):
            assert not query.awaitTermination(1)
    records_df = get_format("wire").decode(
        read_files(spark, paths[1], schemas.WIRE_LOG)
    )
    assert set(rows(records_df, "key_status", "value_status", "reason")) == {
        ("ok", "ok", None)
    }


def test_live_producers_emit_at_configured_rates(spark):
    producers_df = (
        create_producer_starts_df(spark, [5], 10, 201)
        .union(create_producer_starts_df(spark, [9]))
        .union(create_producer_starts_df(spark, [7], 0))
    )
    ticks_df = spark.range(4000).select(
        col("id").alias("value"), timestamp_seconds("id").alias("timestamp")
    )
    log_df = generator.generate_live_events(
        ticks_df, generator.assign_feed_slots(producers_df), 2, partitions=1, seed=0
    )
    events = rows(log_df, "offset_no", "client_name", "payload.num_value")
    assert len({offset for offset, *_ in events}) == len(events)
    assert Counter(name for _, name, _ in events) == {
        "client-5": pytest.approx(20_000, abs=2),
        "client-9": pytest.approx(1334, abs=80),
    }
    assert {value for _, name, value in events if name == "client-5"} == set(range(10))


def test_live_producer_delays_are_uniform_at_any_rate(spark):
    producers_df = create_producer_starts_df(spark, [1], 10, 2).union(
        create_producer_starts_df(spark, [2], 10, 10)
    )
    ticks_df = spark.range(40).selectExpr(
        "id AS value", "timestamp_millis(id * 500) AS timestamp"
    )
    log_df = generator.generate_live_events(
        ticks_df, generator.assign_feed_slots(producers_df), 2, partitions=1, seed=0
    )
    events = rows(
        log_df.select("client_name", "offset_no", unix_millis("payload.event_time"))
    )
    for (_, client_events), max_delay_ms in zip(
        groupby(events, lambda event: event[0]), (2, 10)
    ):
        delays = np.diff([millis for *_, millis in client_events])
        assert len(delays) == pytest.approx(20_000 / ((max_delay_ms - 1) / 2), abs=3)
        assert np.bincount(delays) / len(delays) == pytest.approx(
            [1 / max_delay_ms] * max_delay_ms, rel=0.15
        )


def test_live_feed_is_counted_in_current_windows(spark, small_data):
    start_time = timestamp_at(time.time() - 1)
    published_df = streams.load_live_feed(spark, small_data)
    assert published_df.filter("updates != by3 + by5 + by15").isEmpty()
    published_rows = rows(published_df, "client_name", "record_time")
    client_names = {
        f"client-{run_id}" for run_id, *_ in get_sql_rows(small_data, VALID_PRODUCERS)
    }
    assert len(published_rows) > len(client_names) / 3
    assert all(
        name in client_names and start_time <= record_time <= timestamp_at(time.time())
        for name, record_time in published_rows
    )
    assert spark.streams.active == []
