"""Deduplicate log redeliveries and producer retries so that each event is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_distinct,
    unix_millis,
    zeroifnull,
)

from tallyweir.functions.bitmaps import bitmap_agg, word_index
from tallyweir.functions.labels import LABELS, label_counts
from tallyweir.functions.times import floor_to
from tallyweir.operators.records import labelled
from tallyweir.operators.tally import CELL_KEY, cell_sums, with_windows
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.windows import DEFAULT_WINDOW, HOUR_MS, WindowSpec

# Bitmaps of the offsets already counted. All deliveries of a record have the same arrival time,
# so a batch only needs to be checked against the bitmaps for its own arrival hours.
SEEN_KEY = ("arrival_hour_ms", "partition_no", "word")
SEEN_SCHEMA = "arrival_hour_ms bigint, partition_no bigint, word bigint, seen bigint"


def count_distinct_events(
    records: DataFrame, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Count labels per cell after deduplicating on client, value and event time.

    Duplicates are reported as ``redelivered`` (same log position) or ``resent`` (a new position).
    """
    events = records.groupBy("client_name", "num_value", "event_time").agg(
        count("*").alias("deliveries"),
        count_distinct(*POSITION_COLUMNS).alias("positions"),
    )
    return (
        with_windows(labelled(events), window)
        .groupBy(*CELL_KEY)
        .agg(
            *label_counts(),
            F.sum(col("deliveries") - col("positions")).alias("redelivered"),
            F.sum(col("positions") - 1).alias("resent"),
        )
    )


def build_offset_bitmaps(
    records: DataFrame, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Build offset bitmaps per cell and ``SEEN_KEY``: one per label and one for all records."""
    arrival_hour = floor_to(unix_millis("appended_at"), HOUR_MS).alias(
        "arrival_hour_ms"
    )
    return (
        with_windows(records, window)
        .groupBy(arrival_hour, "partition_no", word_index("offset_no"), *CELL_KEY)
        .agg(
            *(
                bitmap_agg("offset_no", col("item_type") == label).alias(label)
                for label in LABELS
            ),
            bitmap_agg("offset_no").alias("delivered"),
            F.max("event_time").alias("record_time"),
        )
    )


def count_unseen_records(
    batch_bitmaps: DataFrame, seen_bitmaps: DataFrame
) -> DataFrame:
    """Aggregate ``build_offset_bitmaps`` output per cell, excluding offsets in ``seen_bitmaps``."""
    unseen_mask = bitwise_not(zeroifnull("seen"))
    bitmap_cols = {
        **{label: col(label) for label in LABELS},
        "events": col("delivered"),
    }
    return (
        batch_bitmaps.join(seen_bitmaps, list(SEEN_KEY), "left")
        .withColumns(
            {
                name: bit_count(bits.bitwiseAND(unseen_mask))
                for name, bits in bitmap_cols.items()
            }
        )
        .filter(col("events") > 0)
        .groupBy(*CELL_KEY)
        .agg(*cell_sums())
    )


def mark_seen(batch_bitmaps: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    """Return ``seen_bitmaps`` merged with the offsets from ``build_offset_bitmaps``."""
    new_bitmaps = batch_bitmaps.select(*SEEN_KEY, col("delivered").alias("seen"))
    return (
        new_bitmaps.unionByName(seen_bitmaps)
        .groupBy(*SEEN_KEY)
        .agg(bit_or("seen").alias("seen"))
    )
