"""Batch and streaming file readers that always use an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.folders import Folder
from tallyweir.operators.records import filter_countable, flatten_input
from tallyweir.operators.updates import flatten_updates
from tallyweir.sinks.commits import CommitLog
from tallyweir.sinks.tables import AppendLog, Snapshots
from tallyweir.sources.formats import get_format


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory in full as a batch DataFrame.

    For a table published by a batch job, return the latest version. For an append log written
    by a streaming job, return all batches.
    """
    log = AppendLog(Folder(spark, path), schema, file_format)
    if 0 in log.commits:
        return log.read()
    return spark.read.load(get_latest_version_path(spark, path), file_format, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a typed input log as flattened records."""
    return flatten_input(read_files(spark, path, schemas.INPUT_LOG))


def read_countable(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed input log and return its countable records with their labels."""
    return filter_countable(read_records(spark, path))


def read_updates(
    spark: SparkSession, path: str, record_format: str = "typed"
) -> DataFrame:
    """Read all rows of an output log as flattened updates."""
    log_format = get_format(record_format)
    log = read_files(spark, path, log_format.output_schema)
    return flatten_updates(log_format.decode_updates(log))


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream files as they arrive in a directory or its subdirectories.

    Files are picked up whether or not they are committed. Streaming a job's output log can
    therefore deliver a batch twice after a crash, with the same offsets.
    """
    return (
        spark.readStream.option("recursiveFileLookup", True)
        .options(**(options or {}))
        .load(get_latest_version_path(spark, path), file_format, schema)
    )


def read_available_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Batch-read the rows currently visible to ``read_file_stream``."""
    reader = spark.read.option("recursiveFileLookup", True)
    return reader.load(get_latest_version_path(spark, path), file_format, schema)


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest snapshot directory at ``path``, or ``path`` itself if unversioned."""
    commit_log = CommitLog(Folder(spark, path), Snapshots.kind)
    num_versions = commit_log.next_number()
    return commit_log.path(num_versions - 1) if num_versions else str(path)
