"""Test streaming state retention, reads and eviction, plus two-log joins and two-stage jobs."""

import pytest
from pyspark.sql.functions import count

from tallyweir import WindowSpec, schemas
from tallyweir.functions.labels import LABELS
from tallyweir.operators.reconciliation import missed_deadlines
from tallyweir.operators.skew import MAX_GROUP_ROWS_SETTING
from tallyweir.operators.updates import compact
from tallyweir.plans import streams
from tallyweir.plans.inputs_sql import INPUT_CTES
from tallyweir.session import materialize, session_defaults
from tallyweir.sinks.tables import AggregateTable, PartitionedTable, read_table
from tallyweir.streaming.deadlines import PublishDeadlines
from tallyweir.streaming.open_windows import ExpiringWindows
from tallyweir.streaming.service import ChangelogService, TallyService
from tallyweir.streaming.stages import CountingStage, LabellingStage
from tests.compare import rows, get_sql_rows
from tests.frames import encode_frame
from tests.harness import Harness
from tests.tables import DAY_SECONDS, timestamp_at, build_input_rows, write_parquet_file


def test_small_batch_reads_only_its_hourly_state_partition(
    spark, tmp_path, monkeypatch
):
    stream = Harness(spark, tmp_path, ChangelogService)
    stream.add(
        *((name, 3, timestamp_at(3600 * hour)) for hour in range(100) for name in "abc")
    ).run()
    original_read = PartitionedTable.read
    files_read = set()

    def spy_read(*args):
        state_df = original_read(*args)
        files_read.update(state_df.inputFiles())
        return state_df

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    assert stream.add(("a", 5, timestamp_at(3600 * 50))).run(*LABELS)[-1] == (1, 1, 0)
    assert spark.read.parquet(*files_read).count() == 3


def test_idle_hours_expire_and_counts_are_restored_for_late_partition(spark, tmp_path):
    def build_message(partition, offset, seconds):
        return (
            partition,
            offset,
            timestamp_at(0),
            encode_frame(11, "a"),
            encode_frame(12, 3, seconds * 1000),
        )

    stream = Harness(spark, tmp_path, TallyService, record_format="wire")
    stream.add_rows(
        [build_message(0, 0, 9), build_message(0, 1, 5), build_message(0, 2, 7200)]
    ).run()
    stream.add_rows([build_message(0, 3, 3 * DAY_SECONDS)]).run()
    assert rows(stream.job.cells.read(), "window_start") == [
        (timestamp_at(3 * DAY_SECONDS),)
    ]

    stream.add_rows([build_message(1, 0, 2)]).run()
    stream.add_rows(
        [build_message(1, 1, 3), build_message(1, 2, 7201), build_message(0, 4, 1)]
    ).run()
    published = rows(compact(stream.job.result()), "record_time", "by3")
    assert published == [
        (timestamp_at(9), 4),
        (timestamp_at(7201), 2),
        (timestamp_at(3 * DAY_SECONDS), 1),
    ]


@pytest.mark.parametrize(("group_rows", "summaries"), [(4, 0), (3, 1)])
def test_batch_is_aggregated_in_blocks_only_if_partition_exceeds_row_limit(
    spark, tmp_path, monkeypatch, group_rows, summaries
):
    events = [
        ("a", 3, timestamp_at(0)),
        ("a", 5, timestamp_at(DAY_SECONDS)),
        ("a", 3, timestamp_at(1)),
        (None, 3, timestamp_at(0)),
        ("a", 3, None),
    ]
    stream = Harness(spark, tmp_path, TallyService)
    materialize_calls = []
    for partition in range(2):
        log = build_input_rows(events, partition)
        stream.add_rows([*log, log[0]])

    def spy_materialize(blocks_df):
        materialize_calls.append(blocks_df)
        return materialize(blocks_df)

    monkeypatch.setattr("tallyweir.operators.scan.materialize", spy_materialize)
    with session_defaults(spark, {MAX_GROUP_ROWS_SETTING: str(group_rows)}):
        updates = stream.run("by3", "by5")
        assert stream.add_rows([]).run("by3", "by5") == updates
    assert updates == [(0, 1), (0, 2), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert len(materialize_calls) == summaries


def test_state_is_saved_in_one_pass_that_skips_closed_hours(
    spark, tmp_path, monkeypatch, capsys
):
    stream = Harness(spark, tmp_path, TallyService)
    stream.add(*(("a", 3, timestamp_at(seconds)) for seconds in (0, 7200, 7220))).run()
    original_write = stream.job.cells._write_once

    def explain_and_write(state_df, *args):
        state_df.explain("formatted")
        original_write(state_df, *args)

    monkeypatch.setattr(stream.job.cells, "_write_once", explain_and_write)
    stream.add(
        ("a", 3, timestamp_at(7201)),
        ("a", 3, timestamp_at(7221)),
        ("a", 3, timestamp_at(DAY_SECONDS + 7200)),
    ).run()
    state_rows = rows(stream.job.cells.read(), "window_start", "by3")
    assert state_rows == [
        (timestamp_at(7220), 2),
        (timestamp_at(DAY_SECONDS + 7200), 1),
    ]
    plan = capsys.readouterr().out
    assert "GreaterThan(window_start," in plan
    assert "rangepartitioning" not in plan


def test_each_partition_expires_its_own_windows_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyweir.streaming.open_windows.STATES_KEPT", 2)
    stream = Harness(spark, tmp_path, ExpiringWindows)
    assert (
        stream.add(("a", 3, timestamp_at(0)))
        .add(("a", 5, timestamp_at(0)), partition=1)
        .run()
        == []
    )
    stream.add(
        ("a", 15, timestamp_at(1)),
        ("b", 3, timestamp_at(DAY_SECONDS)),
        ("a", 3, timestamp_at(2)),
        ("b", 3, timestamp_at(DAY_SECONDS + 1)),
    )
    for _ in range(3):
        stream.crash(monkeypatch, after_writes=1)
    expired = [(0, "a", timestamp_at(0), 1, 0, 1, 3, timestamp_at(3))]
    for _ in range(3):
        stream.job = ExpiringWindows(spark, stream.job.settings)
        assert (
            stream.add(
                ("a", 3, timestamp_at(3)), ("b", 3, timestamp_at(DAY_SECONDS))
            ).run()
            == expired
        )

    state = stream.job.windows
    assert rows(state.read(), "partition_no", "client_name", "by3") == [
        (0, "b", 5),
        (1, "a", 0),
    ]
    assert len(state.root.names("parts-*/part=*")) == 3


def test_deadline_miss_is_retracted_when_later_batch_has_on_time_update(
    spark, tmp_path, monkeypatch
):
    published_dir = tmp_path / "published"
    published_dir.mkdir()

    def publish(offset, seconds, by3):
        key = ("a", "1970-01-01T00:00:00Z", "1970-01-01T00:00:20Z")
        update = (0, offset, timestamp_at(seconds), None, key, (by3, None, 0))
        write_parquet_file(
            published_dir / f"{offset}.parquet", schemas.OUTPUT_LOG, [update]
        )

    stream = Harness(spark, tmp_path, PublishDeadlines, str(published_dir))
    event = ("a", 3, timestamp_at(0))
    assert stream.add(event, event).run("update_no", "published_at") == [
        (1, None),
        (2, None),
    ]
    publish(0, 30, 1)
    publish(1, 32, 3)
    stream.crash(monkeypatch, after_writes=2)
    assert stream.add(event, event).run("update_no", "published_at") == [
        (2, timestamp_at(32)),
        (4, None),
    ]


def test_late_record_reevaluates_and_writes_only_its_key(spark, tmp_path, monkeypatch):
    (tmp_path / "published").mkdir()
    stream = Harness(spark, tmp_path, PublishDeadlines, str(tmp_path / "published"))
    initial_misses = stream.add(*((name, 3, timestamp_at(0)) for name in "abcde")).run(
        "client_name", "update_no"
    )
    initial_files = set(stream.job.facts.read().inputFiles())
    evaluated_keys = []

    def spy_missed_deadlines(facts_df, *args):
        evaluated_keys.extend(rows(facts_df, "client_name"))
        return missed_deadlines(facts_df, *args)

    monkeypatch.setattr(
        "tallyweir.streaming.deadlines.missed_deadlines", spy_missed_deadlines
    )
    assert stream.add(("e", 3, timestamp_at(1))).run("client_name", "update_no") == [
        *initial_misses,
        ("e", 2),
    ]
    assert evaluated_keys == [("e",), ("e",)]
    assert (
        spark.read.parquet(
            *set(stream.job.facts.read().inputFiles()) - initial_files
        ).count()
        == 1
    )


def test_facts_for_key_are_preserved_when_layer_is_rewritten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyweir.streaming.deadlines._LAYERS", 2)
    (tmp_path / "published").mkdir()
    stream = Harness(spark, tmp_path, PublishDeadlines, str(tmp_path / "published"))
    for offset in range(4):
        stream.add_rows(
            [(0, offset, timestamp_at(4 - offset), "a", (3, timestamp_at(0)))]
        )
        misses = stream.run("update_no", "arrived_at")
    assert misses == [(update_no, timestamp_at(update_no)) for update_no in range(1, 5)]


@pytest.mark.parametrize(
    "limits", [{}, {MAX_GROUP_ROWS_SETTING: "3"}], ids=["whole", "split"]
)
def test_update_only_batch_is_evaluated_without_reading_stored_facts(
    spark, tmp_path, monkeypatch, limits
):
    def publish(offset, *updates):
        bounds = ("1970-01-01T00:00:00Z", "1970-01-01T00:00:20Z")
        log = [
            (
                0,
                offset + n,
                timestamp_at(seconds),
                None,
                (name, *bounds),
                by3 and (by3, 0, None),
            )
            for n, (name, by3, seconds) in enumerate(updates)
        ]
        write_parquet_file(
            tmp_path / "published" / f"{offset}.parquet", schemas.OUTPUT_LOG, log * 2
        )

    stream = Harness(spark, tmp_path, PublishDeadlines, str(tmp_path / "published"))
    stream.add(
        *[("a", 3, timestamp_at(0))] * 5,
        ("b", 3, timestamp_at(0)),
        (None, 3, timestamp_at(0)),
    )
    stream.add_rows([(1, 0, None, "c", (3, timestamp_at(0)))] * 2)
    publish(0, ("a", 1, 1), ("a", 3, 50))
    assert len(stream.run()) == 7

    original_read = stream.job.facts.read
    files_read = []

    def spy_read(*args):
        files_read.extend(original_read(*args).inputFiles())
        return original_read(*args)

    monkeypatch.setattr(stream.job.facts, "read", spy_read)
    publish(
        10,
        ("a", 2, 31),
        ("a", 4, 60),
        ("a", None, 2),
        (None, 9, 2),
        ("c", 1, 2),
        ("d", 1, 2),
    )
    with session_defaults(spark, limits):
        assert stream.run("client_name", "update_no", "arrived_at", "published_at") == [
            ("a", 3, timestamp_at(2), timestamp_at(50)),
            ("a", 4, timestamp_at(3), timestamp_at(60)),
            ("a", 5, timestamp_at(4), None),
            ("b", 1, timestamp_at(5), None),
            ("c", 1, None, timestamp_at(2)),
            ("c", 2, None, None),
        ]
    assert files_read == []

    stream.add(("d", 3, timestamp_at(0))).add_rows(
        [(2, 0, timestamp_at(0.5), "a", (3, timestamp_at(0)))]
    )
    assert stream.run() == rows(
        missed_deadlines(original_read().drop("layer"), stream.job.deadline_ms)
    )


def test_two_stage_counts_match_single_stage_counts(spark, hostile_data):
    counts_sql = f"""
        WITH {INPUT_CTES}
        SELECT make_timestamp(start_us), client_name, item_type, count(*),
            make_timestamp(max(event_us) // 1000 * 1000)
        FROM usable GROUP BY start_us, client_name, item_type"""
    label_codes = {"by3": 0, "by5": 1, "by15": 2, "None": 3}
    expected = (
        (
            encode_frame(11, row[1]).hex().upper(),
            encode_frame(15, label_codes[row[2]]).hex().upper(),
            *row,
        )
        for row in get_sql_rows(hostile_data, counts_sql)
    )
    assert rows(streams.label_wire_service(spark, hostile_data)) == sorted(expected)


def test_each_stage_quarantines_invalid_records(spark, tmp_path, monkeypatch):
    labelling_stage = Harness(spark, tmp_path / "first", LabellingStage)
    labelling_stage.add(
        ("a", 7, timestamp_at(1.0009)),
        ("a", 3, None),
        ("None", 3, timestamp_at(0)),
        ("a", 3, timestamp_at(-1)),
    )
    assert labelling_stage.run("value_bytes", "record_time") == [
        (encode_frame(15, 3), timestamp_at(1))
    ]
    assert rows(labelling_stage.job.rejects.result(), "reason") == [
        ("before_epoch",),
        ("no_event_time",),
    ]

    # The invalid frames are synthetic test data.
    values = [
        encode_frame(15, 1),
        encode_frame(15, 4),
        encode_frame(15, -1),
        encode_frame(15),
        encode_frame(12, 3, 0),
        encode_frame(15, 1),
    ]
    counting_stage = Harness(
        spark, tmp_path / "second", CountingStage, record_format="labelled-wire"
    )
    messages = [
        (0, n, timestamp_at(0), encode_frame(11, "a"), value, timestamp_at(n))
        for n, value in enumerate(values)
    ]
    counting_stage.add_rows(messages[:1]).run()
    counting_stage.add_rows(messages[1:])
    for _ in range(2):
        counting_stage.crash(monkeypatch, after_writes=1)
    assert counting_stage.run("item_type", "events", "record_time") == [
        ("by5", 2, timestamp_at(5))
    ]
    reason_counts_df = (
        counting_stage.job.quarantine.read().groupBy("reason").agg(count("*"))
    )
    assert dict(rows(reason_counts_df)) == {
        "unknown_label": 2,
        "value_bad_body": 1,
        "value_wrong_schema": 1,
    }


def test_counting_stage_reads_each_message_once(spark, tmp_path):
    settings = {"window": WindowSpec.parse("40s", "20s"), "max_lead_ms": 60_000}
    stage = Harness(
        spark, tmp_path, CountingStage, record_format="labelled-wire", **settings
    )
    key = encode_frame(11, "a")
    value = encode_frame(15, 1)
    # The invalid frames are synthetic test data.
    invalid_messages = [
        (b"?", value, timestamp_at(30)),
        (key, None, timestamp_at(30)),
        (key, value, None),
        (key, value, timestamp_at(61)),
    ]
    other_messages = [
        (key, value, timestamp_at(30)),
        (key, value, timestamp_at(45)),
        (None, value, timestamp_at(30)),
    ]
    log = [
        (0, offset, timestamp_at(0), *message)
        for offset, message in enumerate(invalid_messages + other_messages)
    ]
    for batch in (log * 2, log, []):
        counts = stage.add_rows(batch).run("window_start", "events", "record_time")
        assert stage.query.lastProgress.numInputRows == len(batch)

    assert counts == [
        (timestamp_at(0), 3, timestamp_at(30)),
        (timestamp_at(20), 6, timestamp_at(45)),
        (timestamp_at(40), 3, timestamp_at(45)),
    ]
    reasons = ["key_bad_header", "value_missing", "no_event_time", "from_future"]
    quarantined = [
        (*row, reason) for row, reason in zip(log, reasons) for _ in range(3)
    ]
    assert rows(stage.job.quarantine.read()) == quarantined


def test_counting_stage_preserves_totals_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AggregateTable, "FAN_IN", 2)
    stage = Harness(spark, tmp_path, CountingStage, record_format="labelled-wire")
    for offset in range(5):
        stage.add_rows(
            [
                (
                    0,
                    offset,
                    timestamp_at(0),
                    encode_frame(11, ""),
                    encode_frame(15, 3),
                    timestamp_at(9 - offset),
                )
            ]
        )
        if offset == 3:
            stage.crash(monkeypatch, after_writes=2)
        assert stage.run("client_name", "events", "record_time") == [
            ("", offset + 1, timestamp_at(9))
        ]
    assert rows(read_table(spark, stage.job.counts.root.path)) == rows(
        stage.job.result()
    )
