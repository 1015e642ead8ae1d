"""Tests for the counting rules, using inputs small enough to verify by hand."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit, timestamp_millis

from tallyweir import Rule, WindowSpec, build_pipeline, flatten_input, records_from
from tallyweir.functions.labels import LABELS, int32_counter
from tallyweir.functions.times import utc_date, format_utc_millis
from tallyweir.operators import lateness
from tallyweir.operators.changelog import with_running_counts, build_update_log
from tallyweir.operators.records import (
    filter_countable,
    labelled,
    filter_matched,
    filter_usable,
    filter_has_client,
)
from tallyweir.operators.tally import RESULT_KEY, with_windows
from tallyweir.schemas import INPUT_LOG, POSITION_COLUMNS
from tallyweir.session import session_defaults
from tallyweir.windows import parse_duration
from tests.compare import rows
from tests.tables import DAY_SECONDS, timestamp_at, create_df, build_input_rows

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)


def create_records_df(spark, events, partition=0):
    return flatten_input(
        create_df(spark, INPUT_LOG, build_input_rows(events, partition))
    )


def run_pipeline(spark, events, window=WindowSpec(), **options):
    return rows(
        build_pipeline(create_records_df(spark, events), window, **options),
        *RESULT_KEY,
        *LABELS,
    )


def get_running_counts(spark, events):
    counts_df = with_running_counts(
        with_windows(filter_usable(create_records_df(spark, events))), POSITION_COLUMNS
    )
    return [row[1:] for row in rows(counts_df, "offset_no", *LABELS)]


def test_first_matching_rule_assigns_label(spark):
    expected = {
        1: "None",
        3: "by3",
        5: "by5",
        15: "by15",
        0: "by15",
        -9: "by3",
        None: "None",
    }
    values_df = create_df(spark, "num_value int", [(value,) for value in expected])
    assert dict(rows(labelled(values_df))) == expected


def test_client_filter_drops_only_null_and_exact_sentinel(spark):
    names_df = create_df(
        spark, "client_name string", zip([None, "None", "none", "None ", "", "c"])
    )
    assert rows(filter_has_client(names_df)) == [("",), ("None ",), ("c",), ("none",)]


def test_unmatched_items_are_dropped_regardless_of_key(spark):
    items = [(None, label) for label in (*LABELS, "None")]
    matched_df = filter_matched(
        create_df(spark, "client_name string, item_type string", items)
    )
    assert {label for _, label in rows(matched_df)} == set(LABELS)


def test_counts_each_label_in_single_window(spark):
    events = [
        ("c", value, timestamp_at(second, NOON))
        for second, value in enumerate([3, 5, 15] * 2)
    ]
    assert run_pipeline(spark, events) == [
        ("c", "2024-05-06T12:00:00Z", "2024-05-06T12:00:20Z", 2, 2, 2)
    ]


def test_counts_are_grouped_by_client(spark):
    events = [
        (name, value, timestamp_at(5, NOON))
        for name, value in zip("aabbb", [3, 3, 5, 5, 8])
    ]
    counts = [(row[0], *row[3:]) for row in run_pipeline(spark, events)]
    assert counts == [("a", 2, 0, 0), ("b", 0, 2, 0)]


def test_counts_are_grouped_by_window(spark):
    events = [
        ("c", 3, timestamp_at(5, NOON)),
        ("c", 5, timestamp_at(25, NOON)),
        ("c", 15, timestamp_at(45, NOON)),
    ]
    assert run_pipeline(spark, events) == [
        ("c", "2024-05-06T12:00:00Z", "2024-05-06T12:00:20Z", 1, 0, 0),
        ("c", "2024-05-06T12:00:20Z", "2024-05-06T12:00:40Z", 0, 1, 0),
        ("c", "2024-05-06T12:00:40Z", "2024-05-06T12:01:00Z", 0, 0, 1),
    ]


def test_emits_one_update_per_record(spark):
    events = [("c", value, NOON) for value in (3, 5, 15)]
    assert get_running_counts(spark, events) == [(1, 0, 0), (1, 1, 0), (1, 1, 1)]


def test_interleaved_clients_have_independent_running_counts(spark):
    values = [3, 3, 3, 3, 5, 5, 5, 5, 15, 15, 15, 15]
    events = [(name, value, NOON) for name, value in zip("abbcccabcaba", values)]
    latest_counts = dict(zip("abbcccabcaba", get_running_counts(spark, events)))
    assert latest_counts == {"a": (1, 1, 2), "b": (2, 1, 1), "c": (1, 2, 1)}


def test_record_on_boundary_belongs_to_next_window(spark):
    events = [
        ("c", 15, timestamp_at(second, NOON)) for second in (0, 5, 15, 30, 40, 115)
    ]
    assert [by15 for _, _, by15 in get_running_counts(spark, events)] == [
        1,
        2,
        3,
        1,
        1,
        1,
    ]


def test_unfiltered_unmatched_record_emits_unchanged_counts(spark):
    events = [("c", value, NOON) for value in (1, 15, 1, 2)]
    assert get_running_counts(spark, events) == [
        (0, 0, 0),
        (0, 0, 1),
        (0, 0, 1),
        (0, 0, 1),
    ]


def test_filters_and_rules_are_configurable(spark):
    events = [(None, 7, NOON), ("c", 1, NOON)]
    options = {
        "rules": [Rule(7, "by5")],
        "drop_unmatched": False,
        "drop_no_client": False,
    }
    counts = [(row[0], *row[3:]) for row in run_pipeline(spark, events, **options)]
    assert counts == [("c", 0, 0, 0), (None, 0, 1, 0)]
    with pytest.raises(ValueError, match="by7"):
        run_pipeline(spark, events, rules=[Rule(7, "by7")])


def test_no_overlapping_window_starts_before_epoch(spark):
    window_starts = [
        row[1]
        for row in run_pipeline(
            spark, [("c", 3, timestamp_at(25))], WindowSpec.parse("1m", "20s")
        )
    ]
    assert window_starts == ["1970-01-01T00:00:00Z", "1970-01-01T00:00:20Z"]


def test_updates_per_key_are_ordered_by_offset_in_one_partition(spark, tight_limits):
    events = [
        ("hot" if n % 3 else f"c{n}", 3, timestamp_at(n % 50, NOON)) for n in range(300)
    ]
    window = WindowSpec.parse("40s", "20s")
    windowed_df = with_windows(
        filter_countable(create_records_df(spark, events)), window
    )
    log_rows = rows(
        build_update_log(windowed_df, POSITION_COLUMNS, window, partitions=4),
        *POSITION_COLUMNS,
        *RESULT_KEY,
        "update_no",
    )
    assert len(log_rows) == 600
    next_offset, latest_by_key = {}, {}
    for partition, offset, *key, update_no in log_rows:
        assert offset == next_offset.get(partition, 0)
        assert (partition, update_no - 1) == latest_by_key.get(
            tuple(key), (partition, 0)
        )
        next_offset[partition], latest_by_key[tuple(key)] = offset + 1, (
            partition,
            update_no,
        )


def test_lateness_is_evaluated_per_record(spark):
    seconds = (100, 79, 80, 70, 300, 101, 270, 290)
    countable_df = filter_countable(
        create_records_df(spark, [("c", 3, timestamp_at(second)) for second in seconds])
    )
    on_time_df = lateness.filter_on_time(countable_df, WindowSpec.parse(grace="20s"))
    assert rows(on_time_df, "event_time") == [
        (timestamp_at(second),) for second in (80, 100, 290, 300)
    ]


def test_only_countable_records_in_same_partition_advance_stream_time(spark):
    later_time = timestamp_at(9 * DAY_SECONDS)
    partition_0_df = create_records_df(
        spark, [("c", 1, later_time), (None, 3, later_time), ("c", 3, timestamp_at(0))]
    )
    partition_1_df = create_records_df(
        spark, [("c", 3, later_time), ("c", 3, timestamp_at(0))], partition=1
    )
    late_df = lateness.find_late_records(
        filter_countable(partition_0_df.union(partition_1_df))
    )
    assert rows(late_df, *POSITION_COLUMNS, "stream_time", "pushed_by_offset") == [
        (1, 1, later_time, 0)
    ]


@pytest.mark.parametrize(
    ("millis", "text"),
    [
        (1_743_301_800_000, "2025-03-30T02:30:00Z"),
        (1_743_301_800_050, "2025-03-30T02:30:00.050Z"),
        (-1, "1969-12-31T23:59:59.999Z"),
        (253_402_300_800_000, "+10000-01-01T00:00:00Z"),
    ],
)
def test_window_bounds_and_dates_use_utc(spark, millis, text):
    date_col = utc_date(timestamp_millis(lit(millis))).cast("string")
    formatted_df = spark.range(millis, millis + 1).select(
        format_utc_millis("id").alias("text"), date_col.alias("date")
    )
    assert rows(formatted_df) == [(text, text.split("T")[0])]


def test_records_from_accepts_epoch_milliseconds(spark):
    source_df = create_df(
        spark, "who int, what double, at bigint", [(7, -2.5, 1500), (8, 3e9, 0)]
    )
    records_df = records_from(source_df, "who", "what", "at")
    assert rows(records_df) == [
        ("7", -3, timestamp_at(1.5)),
        ("8", None, timestamp_at(0)),
    ]


def test_counter_overflow_raises_even_without_ansi_mode(spark):
    with session_defaults(spark, {"spark.sql.ansi.enabled": "false"}):
        assert rows(spark.range(2**31 - 1, 2**31).select(int32_counter("id"))) == [
            (2**31 - 1,)
        ]
        with pytest.raises(Exception, match="does not fit into 32 bits"):
            spark.range(2**31, 2**31 + 1).select(int32_counter("id")).collect()


@pytest.mark.parametrize(
    ("text", "millis"),
    [("1500", 1500), (" 20 s ", 20_000), ("1 minute", 60_000), ("2d", 172_800_000)],
)
def test_parse_duration_returns_milliseconds(text, millis):
    assert parse_duration(text) == millis


@pytest.mark.parametrize(
    ("size", "step"),
    [
        ("0s", "0s"),
        ("20s", "-5s"),
        ("20s", "1m"),
        ("5s", None),
        ("2 MINUTES", "1m"),
        ("366d", "1d"),
    ],
)
def test_rejects_invalid_window_specs(size, step):
    with pytest.raises(ValueError):
        WindowSpec.parse(size, step)
