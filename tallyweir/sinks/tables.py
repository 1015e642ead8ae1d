"""Output tables with exactly-once overwrite, append and upsert semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, collect_set, expr, lit, max_by
from pyspark.sql.types import StructType

from tallyweir.folders import Folder
from tallyweir.session import (
    WRITE_DEFAULTS,
    empty_dataframe,
    session_defaults,
    get_shuffle_partitions,
)
from tallyweir.sinks.commits import CommitLog
from tallyweir.windows import HOUR_MS

DELETED_COLUMN = "_deleted"
_WRITE_ID_COLUMN = "_written_in"

# Maximum partitions per table. Hourly partition IDs wrap around after about 683 days.
MAX_PARTS = 1 << 14
_PARTITION_COLUMN = "part"


class StoredTable(ABC):
    """A fixed-schema table backed by a commit log. Rewriting an existing commit ID is a no-op.

    If ``keep`` is set, the process deletes any of its own writes that the last ``keep`` table
    versions do not reference. Otherwise, all earlier versions remain readable.
    """

    kind: str

    def __init__(
        self,
        root: Folder,
        schema: StructType | str,
        file_format: str = "parquet",
        keep: int | None = None,
    ):
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.keep = keep
        self.commits = CommitLog(root, self.kind, frees=keep is not None)

    @abstractmethod
    def live_writes(self, first: int, before: int) -> list[int]:
        """Return the minimal list of commit IDs covering all changes in ``[first, before)``."""

    def next_number(self) -> int:
        return self.commits.next_number()

    def definition(self) -> dict:
        """Return the arguments needed to reopen this table, which are stored with every commit."""
        return {"schema": self.schema.toDDL(), "file_format": self.file_format}

    def superseded(self) -> list[str]:
        """List folders from past writes that the current table version no longer references."""
        next_id = self.next_number()
        live_folders = set(self._folder_names(next_id))
        all_folders = self.root.names(f"{self.kind}-*")
        past_folders = (
            name for name in all_folders if self.commits.number_of(name) < next_id
        )
        return [
            f"{self.root}/{name}" for name in past_folders if name not in live_folders
        ]

    def _folder_names(self, before: int, first: int = 0) -> list[str]:
        return list(map(self.commits.folder_name, self.live_writes(first, before)))

    def _layout(self, data_folder: Folder, note: dict) -> dict:
        """Return extra commit metadata to record after the data files are written."""
        return {}

    def _write_once(
        self,
        df: DataFrame,
        commit_id: int,
        partition_by: Sequence[str] = (),
        note: dict | None = None,
    ) -> None:
        if commit_id in self.commits:
            return
        writer = df.write.format(self.file_format).option("ignoreNullFields", False)
        note = {"table": self.definition(), **(note or {})}
        with (
            session_defaults(df.sparkSession, WRITE_DEFAULTS),
            self.commits.writing(commit_id, note) as folder,
        ):
            writer.save(folder.path, partitionBy=list(partition_by) or None)
            note.update(self._layout(folder, note))
        if self.keep is not None:
            recent_ids = range(max(commit_id + 2 - self.keep, 0), commit_id + 1)
            self.commits.remove_own_except(
                {*self.live_writes(0, recent_ids.start), *recent_ids}
            )

    def _load(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        spark = self.root.spark
        schema = schema or self.schema
        if not folders:
            return empty_dataframe(spark, schema)
        return spark.read.load(
            [f"{self.root}/{f}" for f in folders], self.file_format, schema
        )


class Snapshots(StoredTable):
    """A versioned table in which every write is a full overwrite."""

    kind = "version"

    def write(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as version ``commit_id`` (the next one by default) and read it back."""
        commit_id = self.next_number() if commit_id is None else commit_id
        self._write_once(df.select(*self.schema.names), commit_id, partition_by)
        return self.read(before=commit_id + 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding commit ``before``."""
        before = self.next_number() if before is None else before
        return self._load(self._folder_names(before)).select(*self.schema.names)

    def live_writes(self, first: int, before: int) -> list[int]:
        return [before - 1] if first < before else []


class AppendLog(StoredTable):
    """An append-only table with one commit per micro-batch.

    Every second commit marker also lists the previous data folder, every fourth lists the previous
    three, and so on. Readers therefore open only a few markers, even for long-running streams.
    """

    kind = "batch"

    def append(self, df: DataFrame, commit_id: int) -> None:
        earlier_folders = self._folder_names(
            commit_id, first=commit_id & (commit_id + 1)
        )
        self._write_once(
            df.select(*self.schema.names), commit_id, note={"earlier": earlier_folders}
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those preceding commit ``before``."""
        return self._load(
            self._folder_names(self.next_number() if before is None else before)
        )

    def read_batch(self, commit_id: int) -> DataFrame:
        return self._load([self.commits.folder_name(commit_id)])

    def live_writes(self, first: int, before: int) -> list[int]:
        return list(range(first, before))

    def _folder_names(self, before: int, first: int = 0) -> list[str]:
        names: list[str] = []
        while (commit_id := before - len(names) - 1) >= first:
            earlier_folders = self.commits.note(commit_id).get("earlier", ())
            names[:0] = [*earlier_folders, self.commits.folder_name(commit_id)]
        return names


class PartitionedTable(StoredTable):
    """A Parquet table with one folder per partition and atomic partition overwrites.

    Each commit marker records the current location of every partition. ``part`` is the SQL
    partition expression, e.g. from ``hour_partition_sql`` or ``bucket_partition_sql``.
    """

    kind = "parts"

    def __init__(
        self, root: Folder, schema: StructType | str, part: str, keep: int | None = None
    ):
        super().__init__(root, schema, keep=keep)
        self.part = part

    def definition(self) -> dict:
        return {"schema": self.schema.toDDL(), "part": self.part}

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition IDs of the rows in ``df`` (at most ``MAX_PARTS``)."""
        return set(df.agg(collect_set(expr(self.part))).first()[0])

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest version, or the one preceding commit ``before``.

        If ``parts`` is given, read only those partitions.
        """
        locations = self._locations(self.next_number() if before is None else before)
        selected_parts = locations if parts is None else locations.keys() & parts
        return self._load(
            [
                f"{locations[part]}/{_PARTITION_COLUMN}={part}"
                for part in sorted(selected_parts)
            ]
        )

    def replace(
        self,
        df: DataFrame,
        commit_id: int,
        parts: Collection[int],
        note: dict | None = None,
        one_pass: bool = False,
    ) -> None:
        """Overwrite the partitions in ``parts`` with ``df``, storing ``note`` as commit metadata.

        Range partitioning evaluates ``df`` a second time to sample range boundaries. ``one_pass``
        instead relies on adaptive query execution (AQE) to split large partitions, but AQE is not
        available in stateful streaming queries.
        """
        unchanged_locations = {
            p: folder
            for p, folder in self._locations(commit_id).items()
            if p not in parts
        }
        partitioned_df = df.select(
            expr(self.part).alias(_PARTITION_COLUMN), *self.schema.names
        )
        if one_pass:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        else:
            # Range partitioning splits large partitions across tasks and writes small ones as one file.
            partitioned_df = partitioned_df.repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *partitioned_df.columns
            )
        self._write_once(
            partitioned_df,
            commit_id,
            [_PARTITION_COLUMN],
            {**(note or {}), "parts": unchanged_locations},
        )
        if self.keep is not None and commit_id >= self.keep:
            expired, oldest_retained = (
                self._locations(commit_id - self.keep + step) for step in (1, 2)
            )
            for part, folder in expired.items() - oldest_retained.items():
                self.commits.remove_from_own(
                    self.commits.number_of(folder), f"{_PARTITION_COLUMN}={part}"
                )

    def live_writes(self, first: int, before: int) -> list[int]:
        commit_ids = set(map(self.commits.number_of, self._locations(before).values()))
        return sorted(commit_id for commit_id in commit_ids if commit_id >= first)

    def superseded(self) -> list[str]:
        locations = self._locations(self.next_number())
        overwritten_paths = (
            f"{self.root}/{folder}/{_PARTITION_COLUMN}={part}"
            for folder in set(locations.values())
            for part in self._parts_in(self.root / folder)
            if locations.get(part) != folder
        )
        return sorted([*super().superseded(), *overwritten_paths])

    def _layout(self, data_folder: Folder, note: dict) -> dict:
        return {
            "parts": note["parts"]
            | dict.fromkeys(self._parts_in(data_folder), data_folder.name)
        }

    def _locations(self, before: int) -> dict[int, str]:
        stored_locations = self.commits.note(before - 1)["parts"] if before else {}
        return {int(part): folder for part, folder in stored_locations.items()}

    @staticmethod
    def _parts_in(folder: Folder) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in folder.names(f"{_PARTITION_COLUMN}=*")
        ]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each commit stores only its changes, and reads return the latest row per key. Every
    ``FAN_IN``-th commit also compacts the commits since the last compaction, every ``FAN_IN``-th
    compaction merges those compactions, and so on. This tiered compaction keeps the number of
    folders to read small, even for long-running streams.
    """

    kind = "changes"
    FAN_IN = 8

    def __init__(
        self,
        root: Folder,
        schema: StructType | str,
        key: Sequence[str],
        keep: int | None = None,
    ):
        super().__init__(root, schema, keep=keep)
        self.key = list(key)

    def definition(self) -> dict:
        return {"schema": self.schema.toDDL(), "key": self.key}

    def upsert(self, changes_df: DataFrame, commit_id: int) -> None:
        """Upsert ``changes_df``, which must have at most one row per key.

        A row whose ``DELETED_COLUMN`` is true is a tombstone that deletes its key.
        """
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes_df.columns else lit(False)
        )
        write_id = lit(commit_id).cast("long")
        df = changes_df.select(
            *self.schema.names,
            is_deleted.alias(DELETED_COLUMN),
            write_id.alias(_WRITE_ID_COLUMN),
        )
        first = self._first_covered(commit_id)
        if first < commit_id:
            df = self._newest(self._changes(first, commit_id).unionByName(df))
            if first == 0:
                df = df.filter(~col(DELETED_COLUMN))
            df = df.sortWithinPartitions(*self.key)
        self._write_once(df, commit_id)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or the one preceding commit ``before``.

        If ``keys`` is given, return only matching rows. It may contain some or all key columns.
        """
        before = self.next_number() if before is None else before
        df = self._changes(0, before)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        if len(self.live_writes(0, before)) > 1:
            df = self._newest(df)
        return df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)

    def live_writes(self, first: int, before: int) -> list[int]:
        commit_ids = []
        while before > first:
            commit_ids.append(before - 1)
            before = self._first_covered(before - 1)
        return commit_ids

    def _first_covered(self, commit_id: int) -> int:
        span = 1
        while (commit_id + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return commit_id + 1 - span

    def _changes(self, first: int, before: int) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add(DELETED_COLUMN, "boolean")
            .add(_WRITE_ID_COLUMN, "long")
        )
        return self._load(self._folder_names(before, first), storage_schema)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = (name for name in changes_df.columns if name not in self.key)
        return changes_df.groupBy(*self.key).agg(
            *(max_by(name, _WRITE_ID_COLUMN).alias(name) for name in value_columns)
        )


class AggregateTable(KeyedTable):
    """A keyed table that aggregates writes into each key's row instead of replacing or deleting it.

    ``aggregates`` maps each value column to the SQL aggregate function, such as ``sum`` or ``max``,
    that merges it during reads and compaction. The remaining columns form the key.
    """

    kind = "increments"

    def __init__(
        self, root: Folder, schema: StructType | str, aggregates: Mapping[str, str]
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        super().__init__(
            root, fields, [name for name in fields.names if name not in aggregates]
        )
        self.aggregates = dict(aggregates)

    def definition(self) -> dict:
        return {"schema": self.schema.toDDL(), "aggregates": self.aggregates}

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        agg_funcs = self.aggregates | {_WRITE_ID_COLUMN: "max"}
        agg_exprs = (
            call_function(func, col(name)).alias(name)
            for name, func in agg_funcs.items()
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(*agg_exprs)
            .withColumn(DELETED_COLUMN, lit(False))
        )


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the committed snapshot."""
    table = Snapshots(Folder(df.sparkSession, path), df.schema, file_format)
    return table.write(df, partition_by=partition_by)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest committed version of the table or log at path ``table``."""
    return _open_table(spark, table).read()


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the folders that a table no longer references, without deleting them.

    A job only cleans up data written by its own process. Folders left by earlier runs are safe to
    delete once the job has stopped cleanly and no reader is using an older version.
    """
    return _open_table(spark, table).superseded()


def hour_partition_sql(epoch_ms_sql: str) -> str:
    """Build an hourly partition expression from a SQL expression in epoch milliseconds."""
    return f"pmod(floor({epoch_ms_sql} / {HOUR_MS}), {MAX_PARTS})"


def text_hour_partition_sql(column: str) -> str:
    """Build an hourly partition expression for a column of ISO 8601 UTC timestamp strings.

    Strings in any other format share a single partition.
    """
    return bucket_partition_sql(
        f"regexp_extract({column}, '^[0-9-]{{10}}T[0-9]{{2}}', 0)", MAX_PARTS
    )


def bucket_partition_sql(key: str, num_buckets: int) -> str:
    """Build a partition expression that hashes ``key`` evenly into ``num_buckets`` buckets."""
    if not 0 < num_buckets <= MAX_PARTS:
        raise ValueError(f"a table has from 1 to {MAX_PARTS} buckets")
    return f"pmod(xxhash64({key}), {num_buckets})"


def hour_partitions_between(first_ms: int, last_ms: int) -> set[int]:
    """Return the ``hour_partition_sql`` partition IDs for an inclusive epoch millisecond range."""
    hours = range(first_ms // HOUR_MS, last_ms // HOUR_MS + 1)
    return {hour % MAX_PARTS for hour in hours[:MAX_PARTS]}


def _open_table(spark: SparkSession, path: str) -> StoredTable:
    root = Folder(spark, path)
    for table_type in (
        Snapshots,
        AppendLog,
        KeyedTable,
        PartitionedTable,
        AggregateTable,
    ):
        commits = CommitLog(root, table_type.kind)
        if commit_count := commits.next_number():
            return table_type(root, **commits.note(commit_count - 1)["table"])
    raise FileNotFoundError(f"no job has committed a table to {path}")
