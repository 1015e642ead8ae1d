"""Tests for the side outputs and rerun behaviour of batch jobs."""

import json
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, count_distinct, input_file_name

from tallyweir import read_table, schemas
from tallyweir.folders import Folder
from tallyweir.functions.labels import LABELS
from tallyweir.jobs import catching_up, conversions, counting, maintenance
from tallyweir.operators.log_health import audit_partitions
from tallyweir.operators.sketches import active_clients
from tallyweir.operators.tally import CELL_KEY, RESULT_KEY, RESULT_SCHEMA, tally
from tallyweir.plans import formats, tallies
from tallyweir.plans.inputs import load_countable_records, table_path
from tallyweir.sources import settings_tables
from tallyweir.sources.files import read_files
from tests.compare import rows, get_sql_rows
from tests.tables import DAY_SECONDS, timestamp_at, build_input_rows, write_parquet_file


def read_stored_rows(spark, path, schema):
    return rows(read_files(spark, str(path), schema))


def fail_commits_to(monkeypatch, table_name):
    """Make commits to the given table fail after its data files are written."""
    original_write_json = Folder.write_json

    def failing_write_json(folder, name, content):
        if f"/{table_name}/" in folder.path:
            raise OSError("injected failure")
        original_write_json(folder, name, content)

    monkeypatch.setattr(Folder, "write_json", failing_write_json)


def test_backfill_overwrites_previous_output(spark, tmp_path):
    output = tmp_path / "out"
    first_rows = build_input_rows(
        [("a", 3, timestamp_at(0)), ("a", 3, timestamp_at(DAY_SECONDS))]
    )
    counting.backfill(
        spark,
        write_parquet_file(tmp_path / "first", schemas.INPUT_LOG, first_rows),
        str(output),
    )
    partition_dirs = sorted(path.name for path in output.glob("counts/*/window_date=*"))
    assert partition_dirs == ["window_date=1970-01-01", "window_date=1970-01-02"]

    second_rows = build_input_rows(
        [("b", 5, timestamp_at(0)), (None, 1, timestamp_at(-1)), ("b", 5, None)]
    )
    second_rows.append((0, 9, timestamp_at(0), "b", None))
    counting.backfill(
        spark,
        write_parquet_file(tmp_path / "second", schemas.INPUT_LOG, second_rows),
        str(output),
    )
    assert read_stored_rows(spark, output / "counts", RESULT_SCHEMA) == [
        ("b", "1970-01-01T00:00:00Z", "1970-01-01T00:00:20Z", 0, 1, 0, date(1970, 1, 1))
    ]
    assert read_stored_rows(
        spark, output / "quarantine", "offset_no bigint, reason string"
    ) == [
        (1, "before_epoch"),
        (2, "no_event_time"),
        (9, "no_payload"),
    ]


def test_json_results_and_quarantine(spark, tmp_path):
    # The malformed JSON records are synthetic test data.
    key = '{"name":"a"}'
    value = '{"value":3,"timestamp":0}'
    pre_epoch_value = value.replace("0", "-1")
    pairs = [
        (key, value),
        (None, value),
        ("{", value),
        (key, "{}"),
        (key, pre_epoch_value),
    ]
    log_rows = [
        (0, offset, timestamp_at(0), *pair) for offset, pair in enumerate(pairs)
    ]
    counting.count_json(
        spark,
        write_parquet_file(tmp_path / "log", schemas.JSON_LOG, log_rows),
        str(tmp_path),
    )
    lines = "".join(
        path.read_text() for path in tmp_path.glob("counts/*/part-*.json")
    ).splitlines()
    bounds = {
        "window_start": "1970-01-01T00:00:00Z",
        "window_stop": "1970-01-01T00:00:20Z",
    }
    assert list(map(json.loads, lines)) == [
        {"key": {"name": "a", **bounds}, "value": {"by3": 1, "by5": 0, "by15": 0}}
    ]
    quarantine_schema = "reason string, key_json string, value_json string"
    assert read_stored_rows(spark, tmp_path / "quarantine", quarantine_schema) == [
        ("bad_time", *pairs[4]),
        ("key_malformed", *pairs[2]),
        ("value_bad_field", *pairs[3]),
    ]


def test_every_input_row_is_valid_or_quarantined(spark, hostile_data, tmp_path):
    quarantine_df = conversions.split_input(
        spark, table_path(hostile_data), str(tmp_path)
    )
    valid_rows = read_stored_rows(
        spark, tmp_path / "valid", "partition_no bigint, offset_no bigint"
    )
    input_rows = get_sql_rows(
        hostile_data, "SELECT partition_no, offset_no FROM input_log"
    )
    assert (
        sorted(valid_rows + rows(quarantine_df, *schemas.POSITION_COLUMNS))
        == input_rows
    )


def test_unknown_labels_are_quarantined(spark, hostile_data, tmp_path):
    valid_df = conversions.clean_labels(
        spark, table_path(hostile_data, "label_log"), str(tmp_path)
    )
    invalid_rows = read_stored_rows(spark, tmp_path / "quarantine", "reason string")
    expected_count_sql = (
        "SELECT count(*) FROM label_log WHERE payload.item_type IS DISTINCT FROM 'None'"
    )
    assert [(valid_df.count() + len(invalid_rows),)] == get_sql_rows(
        hostile_data, expected_count_sql
    )


def test_compacting_rebuilt_updates_matches_tumbling_counts(
    spark, hostile_data, tmp_path
):
    counting.rebuild_updates(spark, table_path(hostile_data), str(tmp_path))
    expected = rows(tallies.tally_tumbling(spark, hostile_data))
    for _ in range(2):
        compacted_df = conversions.compact_updates(
            spark, f"{tmp_path}/updates", str(tmp_path)
        )
        assert rows(compacted_df, *RESULT_KEY, *LABELS, "record_time") == expected


def test_multi_pass_count_matches_single_pass_and_reports_rejected_deployments(
    spark, hostile_data, tmp_path, monkeypatch
):
    single_pass_rows = rows(tallies.tally_by_deployment(spark, hostile_data))
    monkeypatch.setattr(settings_tables, "SETTINGS_PER_PASS", 2)
    paths = (
        table_path(hostile_data),
        table_path(hostile_data, "deployments"),
        str(tmp_path),
    )
    assert rows(counting.count_deployments(spark, *paths)) == single_pass_rows
    reasons = dict(
        read_stored_rows(spark, tmp_path / "rejected", "app_id string, reason string")
    )
    assert set(reasons) == {"too-long", "huge", "line-break", "wide-step"}
    assert "step must not exceed" in reasons["wide-step"]
    assert len(list(tmp_path.glob("counts/*/app=*"))) == 5


def test_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys.modules[tally.__module__], "WINDOWS_PER_TASK", 1000, raising=False
    )
    events = [
        (f"client-{number}", 3, timestamp_at(DAY_SECONDS)) for number in range(10_000)
    ]
    log_path = write_parquet_file(
        tmp_path / "log.parquet", schemas.INPUT_LOG, build_input_rows(events)
    )
    deployments_path = write_parquet_file(
        tmp_path / "apps.parquet", schemas.DEPLOYMENTS, [("a", "1h", "15m", None)]
    )
    counts_df = counting.count_deployments(
        spark, log_path, deployments_path, str(tmp_path / "out")
    )
    windows_per_task = [
        windows for _, windows in rows(counts_df.groupBy(input_file_name()).count())
    ]
    assert sum(windows_per_task) == 40_000
    assert max(windows_per_task) < 1500


def test_offsets_are_committed_only_after_counts(
    spark, hostile_data, tmp_path, monkeypatch
):
    paths = [
        table_path(hostile_data, name)
        for name in ("input_log", "offset_commits", "deployments")
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="injected"):
        fail_commits_to(patch, "counts")
        catching_up.catch_up(spark, *paths, str(tmp_path))
    assert not (tmp_path / "positions").exists()

    assert catching_up.catch_up(spark, *paths, str(tmp_path)).count() > 0
    end_offsets_sql = """
        SELECT app_id, partition_no, max(offset_no) + 1 FROM input_log, deployments GROUP BY ALL"""
    offsets_df = read_files(spark, f"{tmp_path}/positions", schemas.OFFSET_COMMITS)
    assert rows(offsets_df, "app_id", "partition_no", "next_offset") == get_sql_rows(
        hostile_data, end_offsets_sql
    )
    paths[1] = f"{tmp_path}/positions"
    assert catching_up.catch_up(spark, *paths, str(tmp_path)).count() == 0


def test_daily_load_is_idempotent_after_partial_failure(spark, tmp_path, monkeypatch):
    log_rows = [
        (0, day, timestamp_at(day * DAY_SECONDS), "a", (3, timestamp_at(1)))
        for day in range(2)
    ]
    paths = (
        write_parquet_file(tmp_path / "log", schemas.INPUT_LOG, log_rows),
        str(tmp_path / "out"),
    )
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    maintenance.load_day(spark, *paths, second_day)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="injected"):
        fail_commits_to(patch, "counts")
        maintenance.load_day(spark, *paths, first_day)
    for day in (first_day, first_day, second_day):
        counts_df = maintenance.load_day(spark, *paths, day)
        assert rows(counts_df, "by3", "first_load", "last_load") == [
            (2, first_day, second_day)
        ]


def test_late_data_repair_completes_counts_and_is_idempotent(
    spark, hostile_data, tmp_path
):
    paths = (table_path(hostile_data), str(tmp_path))
    expected = rows(
        tally(load_countable_records(spark, hostile_data)), *CELL_KEY, *LABELS
    )
    assert (
        rows(maintenance.publish_on_time(spark, *paths), *CELL_KEY, *LABELS) != expected
    )
    assert maintenance.repair_late(spark, *paths).count() > 0
    assert maintenance.repair_late(spark, *paths).count() == 0
    assert (
        rows(maintenance.publish_on_time(spark, *paths), *CELL_KEY, *LABELS) == expected
    )


def test_repartitioning_colocates_client_records_and_preserves_order(
    spark, hostile_data
):
    repartitioned_rows = rows(formats.log_repartition(spark, hostile_data))
    expected_sql = "SELECT DISTINCT partition_no, offset_no, client_name FROM input_log"
    assert [row[:3] for row in repartitioned_rows] == get_sql_rows(
        hostile_data, expected_sql
    )
    partition_by_client = {}
    next_offsets = dict.fromkeys(range(32), 0)
    for _, _, client, partition, offset in repartitioned_rows:
        assert (
            client is None
            or partition_by_client.setdefault(client, partition) == partition
        )
        assert offset == next_offsets[partition]
        next_offsets[partition] += 1
    assert rows(formats.log_repartition(spark, hostile_data)) == repartitioned_rows


def test_repartitioning_balances_clients_and_preserves_payloads(
    spark, medium_data, tmp_path
):
    log_df = conversions.repartition(
        spark, table_path(medium_data), str(tmp_path), partitions=4
    )
    client_counts = [
        n
        for _, n in rows(
            log_df.groupBy("new_partition").agg(count_distinct("client_name"))
        )
    ]
    assert len(client_counts) == len(list(tmp_path.glob("log/*/new_partition=*"))) == 4
    assert max(client_counts) < 1.6 * min(client_counts)
    original_df = read_files(spark, table_path(medium_data), schemas.INPUT_LOG)
    restored_df = log_df.select(
        "source_partition_no", "source_offset_no", *original_df.columns[2:]
    )
    assert original_df.subtract(restored_df).isEmpty()


def test_repartitioned_log_is_valid_input_without_gaps_or_split_clients(
    spark, hostile_data, tmp_path
):
    conversions.repartition(
        spark, table_path(hostile_data), str(tmp_path), partitions=3
    )
    audit_df = audit_partitions(read_files(spark, f"{tmp_path}/log", schemas.INPUT_LOG))
    assert rows(audit_df, "partition_no", "first_offset", "gaps", "split_clients") == [
        (partition, 0, 0, 0) for partition in range(3)
    ]


def test_incremental_catch_up_matches_full_recompute(spark, tmp_path, monkeypatch):
    events = [
        ("a", value, timestamp_at(value % 2 * DAY_SECONDS)) for value in range(60)
    ]
    log_path = tmp_path / "log"
    output = str(tmp_path / "out")
    app_id = "x" * 300
    commits_path = write_parquet_file(tmp_path / "commits", schemas.OFFSET_COMMITS, [])
    deployment = (app_id, None, None, "earliest")
    deployments_path = write_parquet_file(
        tmp_path / "apps", schemas.DEPLOYMENTS, [deployment]
    )

    def append_and_catch_up(first_offset, commits_path):
        new_rows = build_input_rows(
            events[first_offset : first_offset + 20], first_offset=first_offset
        )
        write_parquet_file(
            log_path / f"{first_offset}.parquet", schemas.INPUT_LOG, new_rows
        )
        return catching_up.catch_up(
            spark, str(log_path), commits_path, deployments_path, output
        )

    append_and_catch_up(0, commits_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="injected"):
        fail_commits_to(patch, "positions")
        append_and_catch_up(20, f"{output}/positions")
    assert rows(append_and_catch_up(40, f"{output}/positions"), "by15") == [(1,), (1,)]

    expected_df = counting.count_deployments(
        spark, str(log_path), deployments_path, str(tmp_path / "once")
    )
    stored_counts_df = read_table(spark, f"{output}/counts")
    assert rows(stored_counts_df, "app_id", *LABELS) == rows(
        expected_df, "app_id", *LABELS
    )
    assert rows(stored_counts_df, "app_id", "by15") == [(app_id, 2)] * 2
    assert rows(
        read_table(spark, f"{output}/positions"), "commit_id", "next_offset"
    ) == [(1, 60)]


def test_unencodable_payloads_are_quarantined(spark, hostile_data, tmp_path):
    conversions.encode_wire(spark, table_path(hostile_data), str(tmp_path))
    expected_sql = """
        SELECT partition_no, offset_no, 'null_field' FROM input_log
        WHERE payload IS NOT NULL AND (payload.num_value IS NULL OR payload.event_time IS NULL)"""
    actual = rows(
        read_table(spark, f"{tmp_path}/quarantine"), *schemas.POSITION_COLUMNS, "reason"
    )
    assert actual and actual == get_sql_rows(hostile_data, expected_sql)


def test_rollup_is_partitioned_by_grain(spark, hostile_data, tmp_path):
    rollup_df = counting.roll_up_counts(spark, table_path(hostile_data), str(tmp_path))
    for grain in ("minute", "hour", "day"):
        (partition_dir,) = tmp_path.glob(f"rollup/*/grain={grain}")
        expected_df = rollup_df.filter(col("grain") == grain).drop("grain")
        assert rows(spark.read.parquet(str(partition_dir))) == rows(expected_df)


def test_stored_sketches_reproduce_estimates(spark, hostile_data, tmp_path):
    estimates_df = counting.estimate_active_clients(
        spark, table_path(hostile_data), str(tmp_path)
    )
    assert (
        rows(active_clients(read_table(spark, f"{tmp_path}/sketches")))
        == rows(estimates_df)
        != []
    )
