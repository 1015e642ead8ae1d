"""Test streaming jobs under shutdowns, crashes, redeliveries and out-of-order arrival."""

import pytest

from tallyweir import WindowSpec, build_pipeline, flatten_input, schemas
from tallyweir.functions.labels import LABELS
from tallyweir.operators.tally import RESULT_KEY
from tallyweir.operators.updates import audit_updates, compact, get_latest_per_client
from tallyweir.plans import streams, tallies
from tallyweir.plans.inputs import table, table_path
from tallyweir.plans.streams_sql import WATERMARK_BOUNDS
from tallyweir.session import session_defaults
from tallyweir.sources import replay
from tallyweir.sources.files import read_file_stream
from tallyweir.streaming import counts, monitors
from tallyweir.streaming.consumer import OutputTotals
from tallyweir.streaming.job import stopping
from tallyweir.streaming.service import ChangelogService, TallyService
from tests.compare import rows, get_sql_rows
from tests.frames import encode_frame
from tests.harness import Harness
from tests.tables import DAY_SECONDS, timestamp_at, create_df, build_input_rows


def test_streaming_pipeline_matches_batch_counts(spark, hostile_data, tmp_path):
    options = {"maxFilesPerTrigger": "1"}
    log_df = read_file_stream(
        spark, table_path(hostile_data), schemas.INPUT_LOG, options=options
    )
    latest_by_key = {}
    (
        build_pipeline(flatten_input(log_df), WindowSpec.parse("50s", "20s"))
        .writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, _: latest_by_key.update(
                {row[:3]: row for row in rows(batch_df)}
            )
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path))
        .awaitTermination()
    )
    assert sorted(latest_by_key.values()) == rows(
        tallies.tally_hopping(spark, hostile_data)
    )


def test_replay_slice_count_scales_with_archive_size(spark, hostile_data):
    archive_df = table(spark, hostile_data, "input_log")
    assert replay.slice_count(archive_df, at_least=3) == 3
    with session_defaults(
        spark, {replay.SLICE_ROWS_SETTING: str(int(archive_df.count() / 8.5))}
    ):
        assert replay.slice_count(archive_df, at_least=3) == 9
        streamed_df = streams.tally_table_upsert(spark, hostile_data)
    assert rows(streamed_df) == rows(tallies.tally_tumbling(spark, hostile_data))


def test_slices_stay_balanced_with_outlier_timestamp_and_offset_gap(spark):
    log = [
        (n % 2, n, timestamp_at(20_000 * DAY_SECONDS + n), "a", None)
        for n in range(3000)
    ]
    log += [
        (0, -1, timestamp_at(0), "a", None),
        (1, 2**40, timestamp_at(20_001 * DAY_SECONDS), "a", None),
    ]
    archive_df = create_df(spark, schemas.INPUT_LOG, log)
    by_arrival = replay.slice_by_arrival(
        archive_df, replay.compute_arrival_boundaries(archive_df, 5)
    )
    for sliced in (by_arrival, replay.slice_by_offset(archive_df, 5)):
        sizes = rows(sliced.rows.groupBy(replay.SLICE_COLUMN).count())
        assert sizes == [
            (slice_id, pytest.approx(600, abs=20)) for slice_id in range(5)
        ]


def test_service_recovers_from_crash_after_each_write(spark, tmp_path, monkeypatch):
    service = Harness(spark, tmp_path, TallyService, app_id="Edge-Tally")
    service.add(("a", 3, timestamp_at(2 * DAY_SECONDS + 9)), ("a", 5, None)).run()
    service.add(
        ("a", 5, timestamp_at(2 * DAY_SECONDS + 1)),
        ("a", 3, timestamp_at(0)),
        ("a", 15, timestamp_at(4 * DAY_SECONDS)),
        ("a", 3, timestamp_at(-1)),
    )
    for _ in range(4):
        service.crash(monkeypatch, after_writes=1)
    assert service.run("source_offset_no", *LABELS, "record_time") == [
        (0, 1, 0, 0, timestamp_at(2 * DAY_SECONDS + 9)),
        (2, 1, 1, 0, timestamp_at(2 * DAY_SECONDS + 9)),
        (4, 0, 0, 1, timestamp_at(4 * DAY_SECONDS)),
    ]
    quarantine_df = service.job.quarantine.read()
    assert rows(quarantine_df, "offset_no", "reason") == [
        (1, "no_event_time"),
        (5, "before_epoch"),
    ]
    assert service.query.name == "edge-tally-aggregation"
    assert (tmp_path / "state" / "edge-tally-aggregation" / "windows").is_dir()


def test_graceful_shutdown_completes_running_batch(spark, tmp_path):
    service = (
        Harness(spark, tmp_path, TallyService)
        .add(("a", 3, timestamp_at(0)), ("a", 5, timestamp_at(1)))
        .job
    )
    with stopping(service.start()) as query:
        while not query.status["isDataAvailable"] and not query.lastProgress:
            assert not query.awaitTermination(0.01)
    assert not query.isActive and query.exception() is None
    assert rows(service.result(), *LABELS) == [(1, 0, 0), (1, 1, 0)]


def test_downstream_consumers_can_read_service_output(spark, tmp_path):
    # The truncated frame is synthetic test data.
    truncated_frame = encode_frame(12, 3, 500)[:-1]
    service = Harness(spark, tmp_path / "service", TallyService, record_format="wire")
    for first_offset in (0, 10):
        values = [
            encode_frame(12, value, 1000 + first_offset) for value in (3, 5, 15)
        ] + [truncated_frame]
        service.add_rows(
            [
                (0, n, timestamp_at(n), encode_frame(11, "a"), v)
                for n, v in enumerate(values, first_offset)
            ]
        ).run()
    assert rows(
        get_latest_per_client(service.job.result()), "client_name", *LABELS
    ) == [("a", 2, 2, 2)]
    assert rows(
        audit_updates(service.job.result()), "single_steps", "broken_windows"
    ) == [(6, 0)]
    assert (
        rows(service.job.quarantine.read(), "value_bytes", "reason")
        == [(truncated_frame, "value_bad_body")] * 2
    )

    updates_path = service.job.updates.root.path
    totals = Harness(
        spark,
        tmp_path / "totals",
        OutputTotals,
        input=updates_path,
        record_format="wire",
    )
    assert totals.run() == [("a", 1, 2, 2, 2)]

    restored = Harness(
        spark,
        tmp_path / "restored",
        counts.RestoredCounts,
        updates_path,
        record_format="wire",
    )
    assert restored.run(*LABELS, "origin") == [(2, 2, 2, "restored")]
    restored.add_rows(
        [(0, 20, timestamp_at(20), encode_frame(11, "a"), encode_frame(12, 3, 0))]
    )
    assert restored.run(*LABELS, "origin") == [(3, 2, 2, "both")]


@pytest.mark.parametrize(("partitions", "windows_kept"), [(None, 1), (2, 1), (3, 2)])
def test_window_is_evicted_once_closed_in_every_partition(
    spark, tmp_path, partitions, windows_kept
):
    stream = Harness(spark, tmp_path, TallyService, input_partitions=partitions)
    stream.add(("a", 3, timestamp_at(0)), ("a", 3, timestamp_at(2 * DAY_SECONDS))).run()
    stream.add(
        ("a", 5, timestamp_at(1)), ("a", 5, timestamp_at(2 * DAY_SECONDS)), partition=1
    ).run()
    assert rows(compact(stream.job.result()), *LABELS) == [(1, 1, 0), (1, 1, 0)]
    assert stream.job.cells.read().count() == windows_kept


def test_unknown_labels_and_invalid_timestamps_are_quarantined(spark, tmp_path):
    items = [
        (timestamp_at(0), "None"),
        (timestamp_at(0), "BY3"),
        (None, "by3"),
        (timestamp_at(1), "by5"),
    ]
    stage = Harness(spark, tmp_path, ChangelogService, record_format="labelled")
    stage.add_rows(
        [
            (0, n, timestamp_at(n), event_time, ("None",), (label,))
            for n, (event_time, label) in enumerate(items)
        ]
    )
    assert stage.run("update_no", *LABELS) == [(1, 0, 0, 0), (2, 0, 1, 0)]
    assert rows(stage.job.quarantine.read(), "reason") == [
        ("no_event_time",),
        ("unknown_label",),
    ]


@pytest.mark.parametrize(
    ("job_type", "columns", "expected"),
    [
        (counts.CountsTable, ("by3",), [(3,)]),
        (monitors.HourlyPeaks, ("cells", "events", "peak_events"), [(1, 3, 3)]),
        (monitors.HeavyHitters, ("est_rows", "day_rows"), [(3, 3)]),
    ],
)
def test_crash_between_write_and_checkpoint_does_not_double_count(
    spark, tmp_path, monkeypatch, job_type, columns, expected
):
    stream = Harness(spark, tmp_path, job_type)
    event = ("a", 3, timestamp_at(0))
    stream.add(event).run()
    stream.add(event).crash(monkeypatch, after_writes=1)
    assert stream.add(event).run(*columns) == expected


def test_latest_start_position_skips_existing_data_only_on_first_start(spark, tmp_path):
    stream = Harness(spark, tmp_path, counts.CountsTable, start_position="latest")
    assert stream.add(("a", 3, timestamp_at(0))).run() == []
    stream.add(("a", 5, timestamp_at(0))).add_rows(
        build_input_rows([("a", 15, timestamp_at(0))], partition=1)
    )
    assert stream.run(*LABELS) == [(0, 1, 1)]


def test_rejects_mismatched_state_and_output(spark, tmp_path):
    Harness(spark, tmp_path, counts.CountsTable, app_id="one").add(
        ("a", 3, timestamp_at(0))
    ).run()
    with pytest.raises(ValueError, match="holds no state"):
        Harness(spark, tmp_path, counts.CountsTable, app_id="two").run()
    for overrides in (
        {"app_id": "ONE"},
        {"app_id": "one", "window": WindowSpec.parse("1m")},
    ):
        with pytest.raises(ValueError, match="belongs to an application"):
            Harness(spark, tmp_path, counts.CountsTable, **overrides).run()


def test_redelivered_offsets_are_deduplicated_after_restart(spark, tmp_path):
    log = build_input_rows([("a", 3, timestamp_at(0))] * 30, first_offset=1)
    stream = Harness(spark, tmp_path, counts.RedeliverySafeCounts)
    assert stream.add_rows(log[:20] + log[:3]).run("by3") == [(20,)]
    assert stream.add_rows(log[5:]).run("by3") == [(30,)]


def test_first_delivery_is_counted_regardless_of_lateness(spark, tmp_path, monkeypatch):
    log = [
        (0, n, timestamp_at(n // 50 * DAY_SECONDS), "a", (3, timestamp_at(25)))
        for n in range(-70, 130)
    ]
    window = WindowSpec.parse("40s", "20s")
    stream = Harness(spark, tmp_path, counts.RedeliverySafeCounts, window=window)
    assert stream.add_rows(log[1::2]).run("by3") == [(100,), (100,)]
    stream.add_rows(log)
    for _ in range(2):
        stream.crash(monkeypatch, after_writes=1)
    assert stream.add(("a", 1, timestamp_at(0))).run("by3") == [(200,), (200,)]


def test_max_lead_prevents_future_timestamps_from_closing_windows(spark, tmp_path):
    stream = Harness(spark, tmp_path, TallyService, max_lead_ms=60_000)
    stream.add(("ahead", 3, timestamp_at(9 * DAY_SECONDS)), ("a", 3, timestamp_at(61)))
    assert stream.run("client_name", "by3") == [("a", 1)]
    assert rows(stream.job.quarantine.read(), "offset_no", "reason") == [
        (0, "from_future")
    ]


def test_batch_can_span_any_number_of_days(spark, tmp_path):
    events = [("a", 3, timestamp_at(day * DAY_SECONDS)) for day in range(80)]
    stream = Harness(
        spark, tmp_path, ChangelogService, source_options={"maxFilesPerTrigger": "1"}
    )
    assert stream.add(*events).add(*events).run("by3") == [(1,)] * 80 + [(2,)] * 80


def test_burst_alert_fires_once_on_record_that_reaches_threshold(
    spark, tmp_path, monkeypatch
):
    stream = Harness(spark, tmp_path, monitors.BurstAlerts, 3)
    assert stream.add(("a", 3, timestamp_at(0)), ("a", 5, timestamp_at(1))).run() == []
    stream.add(("a", 15, timestamp_at(2)), ("a", 3, timestamp_at(3))).crash(
        monkeypatch, after_writes=1
    )
    assert stream.add(("a", 3, timestamp_at(4))).run("offset_no", *LABELS) == [
        (2, 1, 1, 1)
    ]


def test_late_records_split_and_remove_inactivity_gaps(spark, tmp_path):
    stream = Harness(spark, tmp_path, monitors.ClientSilences, 10_000)
    assert stream.add(("a", 1, timestamp_at(0)), ("a", 1, timestamp_at(30))).run() == [
        ("a", timestamp_at(0), timestamp_at(30))
    ]
    assert stream.add(("a", 1, timestamp_at(15))).run() == [
        ("a", timestamp_at(0), timestamp_at(15)),
        ("a", timestamp_at(15), timestamp_at(30)),
    ]
    stream.add(("a", 1, timestamp_at(10)), ("a", 1, timestamp_at(16))).add_rows(
        [(1, 0, timestamp_at(41), None, None)]
    )
    assert stream.run() == [
        ("a", timestamp_at(16), timestamp_at(30)),
        ("a", timestamp_at(30), None),
    ]


def test_totals_use_offset_order_not_arrival_order(spark, tmp_path):
    def build_update(offset, client, counters):
        return (
            0,
            offset,
            timestamp_at(0),
            timestamp_at(0),
            (client, "start", "stop"),
            counters,
        )

    stream = Harness(spark, tmp_path, OutputTotals)
    stream.add_rows(
        [
            build_update(5, "a", (4, 0, 0)),
            build_update(6, "b", (1, 0, 0)),
            build_update(7, "c", None),
        ]
    ).run()
    stream.add_rows(
        [
            build_update(8, "a", (2, None, 0)),
            build_update(9, "b", None),
            build_update(1, "c", (9, 9, 9)),
        ]
    )
    assert stream.run() == [("a", 1, 2, 0, 0)]


@pytest.mark.parametrize(
    ("plan", "closed_only"),
    [(streams.stream_grace_tally, False), (streams.stream_closed_windows, True)],
)
def test_watermark_drops_only_late_records(spark, hostile_data, plan, closed_only):
    published = rows(plan(spark, hostile_data), *RESULT_KEY, *LABELS)
    counts_by_key = {row[:3]: row[3:] for row in published}
    bounds = [
        row
        for row in get_sql_rows(hostile_data, WATERMARK_BOUNDS)
        if row[3] or not closed_only
    ]
    assert len(counts_by_key) == len(published)
    assert set(counts_by_key) <= {row[:3] for row in bounds}
    for row in bounds:
        actual = counts_by_key.get(row[:3], (0, 0, 0))
        assert all(
            low <= count <= high for low, count, high in zip(row[4:7], actual, row[7:])
        )


def test_watermark_evicts_state_of_closed_windows(spark, tmp_path):
    stream = Harness(spark, tmp_path, counts.GraceCounts)
    stream.add(
        ("a", 3, timestamp_at(0)),
        ("a", 3, timestamp_at(20)),
        ("a", 3, timestamp_at(DAY_SECONDS)),
        ("a", 1, timestamp_at(9 * DAY_SECONDS)),
    )
    assert len(stream.run()) == 3
    assert stream.state_rows() == [2]
