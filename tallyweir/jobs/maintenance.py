"""Jobs that keep a stored table of window counts up to date."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyweir.folders import Folder
from tallyweir.operators.lateness import count_on_time
from tallyweir.operators.tally import (
    CELL_KEY,
    CELL_KEY_BY_TIME,
    CELL_SCHEMA,
    cell_sums,
    tally,
)
from tallyweir.session import cached
from tallyweir.sinks.tables import (
    MAX_PARTS,
    KeyedTable,
    PartitionedTable,
    publish_table,
)
from tallyweir.sources.files import read_countable
from tallyweir.windows import DAY_MS, DEFAULT_WINDOW, WindowSpec

logger = logging.getLogger(__name__)

WINDOW_DAY = f"pmod(unix_millis(window_start) div {DAY_MS}, {MAX_PARTS})"


def get_daily_counts_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table maintained by ``load_day``."""
    schema = f"{CELL_SCHEMA}, first_load date, last_load date"
    return PartitionedTable(Folder(spark, output) / "counts", schema, WINDOW_DAY)


def get_repairable_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table created by ``publish_on_time`` and corrected by ``repair_late``."""
    return KeyedTable(Folder(spark, output) / "counts", CELL_SCHEMA, CELL_KEY_BY_TIME)


def load_day(
    spark: SparkSession,
    input: str,
    output: str,
    day: date,
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Incrementally load the records appended on one UTC date into the ``counts`` table.

    The load is idempotent. The list of loaded dates is committed atomically with the changed
    rows, so an interrupted load leaves the table unchanged and is safe to retry.
    """
    table = get_daily_counts_table(spark, output)
    commit_number = table.next_number()
    loaded_dates = (
        table.commits.note(commit_number - 1)["loaded_dates"] if commit_number else []
    )
    if day.isoformat() in loaded_dates:
        logger.info("%s is already loaded", day)
        return table.read()

    day_start = datetime.combine(day, time(), UTC)
    appended_at = col("appended_at")
    new_records = read_countable(spark, input).filter(
        (appended_at >= lit(day_start))
        & (appended_at < lit(day_start + timedelta(days=1)))
    )
    new_counts = tally(new_records, window).withColumns(
        {"first_load": lit(day), "last_load": lit(day)}
    )
    with cached(new_counts):
        affected_partitions = table.parts_of(new_counts)
        merged_counts = (
            new_counts.unionByName(table.read(commit_number, affected_partitions))
            .groupBy(*CELL_KEY)
            .agg(
                *cell_sums(),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )
        table.replace(
            merged_counts,
            commit_number,
            affected_partitions,
            {"loaded_dates": sorted([*loaded_dates, day.isoformat()])},
        )
    return table.read()


def publish_on_time(
    spark: SparkSession, input: str, output: str, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Create the ``counts`` table with the live application's on-time counts, unless it exists."""
    table = get_repairable_counts_table(spark, output)
    if table.next_number() == 0:
        table.upsert(count_on_time(read_countable(spark, input), window), 0)
    return table.read()


def repair_late(
    spark: SparkSession, input: str, output: str, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert the ``counts`` table to include missing records, and write the ``corrections``.

    Corrections are absolute counts rather than deltas, so the repair is idempotent.
    """
    table = get_repairable_counts_table(spark, output)
    commit_number = table.next_number()
    stored_counts = table.read(commit_number).select(
        *CELL_KEY, col("events").alias("stored")
    )
    differences = (
        tally(read_countable(spark, input), window)
        .join(stored_counts, list(CELL_KEY), "left")
        .withColumn("added", col("events") - coalesce("stored", lit(0)))
        .filter(col("added") > 0)
        .withColumn(
            "change_type", when(col("stored").isNull(), "insert").otherwise("update")
        )
        .drop("stored")
    )
    corrections = publish_table(differences, f"{output}/corrections")
    if not corrections.isEmpty():
        table.upsert(corrections, commit_number)
    return corrections
