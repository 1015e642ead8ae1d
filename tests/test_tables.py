"""Test reads of stored tables after repeated writes, failed writes and compaction."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyweir.folders import Folder, scratch_folder
from tallyweir.session import get_shared_folder
from tallyweir.sinks.tables import (
    DELETED_COLUMN,
    AppendLog,
    KeyedTable,
    PartitionedTable,
    Snapshots,
    publish_table,
    read_table,
    superseded_folders,
)
from tallyweir.sources.files import read_files
from tests.compare import rows
from tests.tables import create_df


class LowFanInTable(KeyedTable):
    FAN_IN = 2


def test_publish_replaces_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    first_df = publish_table(spark.range(3), str(tmp_path))
    publish_table(spark.range(5, 7), str(tmp_path))
    assert rows(read_files(spark, str(tmp_path), "id bigint")) == [(5,), (6,)]
    assert first_df.count() == 3
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="broken row"):
        failing_column = when(col("id") < 99, col("id")).otherwise(
            raise_error("broken row")
        )
        publish_table(
            spark.range(100).select(failing_column.alias("id")), str(tmp_path)
        )
    assert rows(read_files(spark, str(tmp_path), "id bigint")) == [(0,), (1,)]


def test_batch_append_is_idempotent(spark, tmp_path):
    log = AppendLog(Folder(spark, tmp_path / "log"), "id bigint")
    assert rows(log.read()) == []
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        rows(log.read())
        == rows(read_files(spark, log.root.path, "id bigint"))
        == [(0,), (1,)]
    )


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    table = LowFanInTable(Folder(spark, tmp_path), "key int, value int", ["key"])
    random, expected_states = Random(6), [{}]
    for batch_id in range(9):
        changes = [
            (key, random.choice((None, batch_id)), random.random() < 0.3)
            for key in random.sample(range(8), 4)
        ]
        table.upsert(
            create_df(spark, f"key int, value int, {DELETED_COLUMN} boolean", changes),
            batch_id,
        )
        merged_state = expected_states[-1] | {key: value for key, value, _ in changes}
        deleted_keys = {key for key, _, is_deleted in changes if is_deleted}
        expected_states.append(
            {
                key: value
                for key, value in merged_state.items()
                if key not in deleted_keys
            }
        )
    for before_batch_id, state in enumerate(expected_states):
        assert rows(table.read(before_batch_id)) == sorted(state.items())
        assert len(table.live_writes(0, before_batch_id)) == before_batch_id.bit_count()
    lookup_keys_df = create_df(spark, "key int", zip(range(4)))
    assert rows(table.read(keys=lookup_keys_df)) == sorted(
        item for item in expected_states[-1].items() if item[0] < 4
    )


def test_reading_long_log_opens_few_commit_markers(spark, tmp_path, monkeypatch):
    for batch_id in range(13):
        log = AppendLog(Folder(spark, tmp_path), "id bigint")
        assert log.next_number() == batch_id
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    read_json, read_calls = Folder.read_json, []
    monkeypatch.setattr(
        Folder, "read_json", lambda *args: read_calls.append(args) or read_json(*args)
    )
    assert rows(AppendLog(Folder(spark, tmp_path), "id bigint").read()) == list(
        zip(range(13))
    )
    assert len(read_calls) == 3


def test_partitioned_table_overwrites_reads_and_cleans_up_individual_partitions(
    spark, tmp_path
):
    table = PartitionedTable(Folder(spark, tmp_path), "id bigint", "id % 3", keep=2)
    table.replace(spark.range(6), 0, {0, 1, 2})
    table.replace(spark.range(7, 8), 1, {1, 2})
    table.replace(spark.range(100), 1, {0, 1, 2})
    assert rows(table.read(1)) == list(zip(range(6)))
    assert rows(read_table(spark, str(tmp_path))) == [(0,), (3,), (7,)]
    assert all("part=1" in path for path in table.read(parts={1, 2}).inputFiles())
    assert [path[-6:] for path in superseded_folders(spark, str(tmp_path))] == [
        "part=1",
        "part=2",
    ]

    table.replace(spark.range(0), 2, set())
    assert rows(table.read(2)) == rows(table.read()) == [(0,), (3,), (7,)]
    assert sorted(path.name for path in tmp_path.glob("parts-*/part=*")) == [
        "part=0",
        "part=1",
    ]


def test_read_table_loads_any_table_type_by_path(spark, tmp_path):
    first_df, second_df = (
        create_df(spark, "key int, value int", [(1, value)]) for value in (7, 8)
    )
    keyed_table = KeyedTable(
        Folder(spark, tmp_path / "keyed"), first_df.schema, ["key"]
    )
    log = AppendLog(Folder(spark, tmp_path / "log"), first_df.schema)
    for batch_id, batch_df in enumerate((first_df, second_df)):
        keyed_table.upsert(batch_df, batch_id)
        log.append(batch_df, batch_id)
        publish_table(batch_df, f"{tmp_path}/lines", ["key"], "json")
    stored_rows = [
        rows(read_table(spark, f"{tmp_path}/{name}"))
        for name in ("keyed", "log", "lines")
    ]
    assert stored_rows == [[(1, 8)], [(1, 7), (1, 8)], [(1, 8)]]
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_process_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as earlier_process:
        earlier_process.setattr("tallyweir.sinks.commits._own_writes", {})
        Snapshots(Folder(spark, tmp_path), "id bigint", keep=2).write(spark.range(1))
    for size in range(2, 6):
        table = Snapshots(Folder(spark, tmp_path), "id bigint", keep=2)
        table.write(spark.range(size))
    assert sorted(
        int(path.name.split("-")[1]) for path in tmp_path.glob("version-*")
    ) == [0, 3, 4]
    assert [table.read(before_version).count() for before_version in (4, 5)] == [4, 5]


def test_cleanup_of_compacted_changes_preserves_recent_versions(spark, tmp_path):
    table = LowFanInTable(Folder(spark, tmp_path), "id bigint", ["id"], keep=2)
    for batch_id in range(9):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
        assert [table.read(batch_id).count(), table.read().count()] == [
            batch_id,
            batch_id + 1,
        ]
    assert len(list(tmp_path.glob("changes-*"))) == 2


def test_scratch_folder_is_created_in_shared_folder_and_removed_on_exit(spark):
    with scratch_folder(spark, "trial") as scratch:
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert scratch.exists()
    assert not scratch.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
