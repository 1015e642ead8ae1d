"""Synthetic input generation for a set of producers, each with its own settings.

Every random value is a hash of the seed, the producer and the event's sequence number. The same
seed therefore yields the same events regardless of partitioning, and task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tallyweir.functions.times import floor_to, period_start, add_millis
from tallyweir.operators.logs import partition_for_key, with_offsets
from tallyweir.operators.producers import with_default_settings
from tallyweir.operators.scan import RunningSum, running
from tallyweir.session import get_shuffle_partitions
from tallyweir.windows import HOUR_MS

SLOT_SCHEMA = "slot bigint, run_id bigint, max_value int, max_delay_ms int"

_EVENTS_PER_BLOCK = 1 << 16

# Duration of an event pair for a live producer with no delay. This bounds its offsets per tick.
_FASTEST_PAIR_MICROS = 100
_TICK_MICROS = 1_000_000
_OFFSETS_PER_TICK = 2 * (_TICK_MICROS // _FASTEST_PAIR_MICROS + 1)


def validate_producers(producers: DataFrame) -> DataFrame:
    """Apply default settings to producers and add a rejection ``reason`` (null if valid)."""
    reason = when(col("max_value") < 1, "max_value_below_1").when(
        col("max_delay_ms") < 1, "max_delay_below_1"
    )
    return with_default_settings(producers).select(
        "run_id", "started_at", "max_value", "max_delay_ms", reason.alias("reason")
    )


def generate_events(producers: DataFrame, events_each: int, seed: int) -> DataFrame:
    """Generate ``events_each`` events per valid producer, with uniform random values and delays."""
    if events_each < 1:
        raise ValueError("each producer must make at least one event")
    first_seq_no = col("first_seq_no")
    last_seq_no = least(first_seq_no + (_EVENTS_PER_BLOCK - 1), lit(events_each))
    block_keys = ["first_seq_no"] if events_each > _EVENTS_PER_BLOCK else []
    # Repartition producers before exploding them into events to avoid shuffling the events.
    events = (
        _filter_valid_producers(producers)
        .withColumn(
            "first_seq_no",
            explode(sequence(lit(1), lit(events_each), lit(_EVENTS_PER_BLOCK))),
        )
        .repartition(
            get_shuffle_partitions(producers.sparkSession), "run_id", *block_keys
        )
        .withColumn("seq_no", explode(sequence(first_seq_no, last_seq_no)))
        .withColumn(
            "num_value", _uniform_int(seed, "value", "max_value", "run_id", "seq_no")
        )
        .withColumn(
            "delay_ms", _uniform_int(seed, "delay", "max_delay_ms", "run_id", "seq_no")
        )
    )
    with_elapsed = running(
        events,
        ["run_id"],
        ["seq_no"],
        {"elapsed_ms": RunningSum("delay_ms")},
        block_keys,
        bounded=True,
    )
    return with_elapsed.select(
        "run_id",
        "seq_no",
        _client_name(),
        "num_value",
        "delay_ms",
        add_millis("started_at", col("elapsed_ms")).alias("event_time"),
    )


def as_input_log(events: DataFrame, partitions: int) -> DataFrame:
    """Convert events to an input log, using event time as the append time."""
    partitioned = events.withColumn(
        "partition_no", partition_for_key(["client_name"], partitions)
    )
    log = with_offsets(
        partitioned,
        "partition_no",
        "offset_no",
        order=["event_time", "run_id", "seq_no"],
        blocks=[period_start("event_time", HOUR_MS)],
    )
    return log.withColumns(
        {"appended_at": col("event_time"), "payload": struct("num_value", "event_time")}
    ).drop("num_value", "event_time")


def assign_feed_slots(producers: DataFrame) -> DataFrame:
    """Return the valid producers, each with a zero-based ``slot`` index."""
    valid_producers = _filter_valid_producers(producers).withColumn("fleet", lit(0))
    return with_offsets(valid_producers, "fleet", "slot", order=["run_id"]).drop(
        "fleet", "started_at"
    )


def generate_live_events(
    ticks: DataFrame, slots: DataFrame, num_producers: int, partitions: int, seed: int
) -> DataFrame:
    """Generate an input log from Spark's rate source running at ``num_producers`` rows per second.

    Ticks are assigned to producers round-robin. Each emits that producer's events for the past
    second, with individual timestamps. Delays are uniform in ``[0, max_delay_ms)``. Every other
    delay is the complement of the previous one, so each pair has a fixed duration and a tick's
    events can be computed statelessly.
    """
    max_delay_micros = (col("max_delay_ms") - 1).cast("long") * 1000
    producer_ticks = ticks.select(
        col("value").alias("tick"),
        "timestamp",
        (col("value") % num_producers).alias("slot"),
        (expr(f"value div {num_producers}") * _TICK_MICROS).alias("elapsed"),
    ).join(
        slots.withColumn("pair", greatest(max_delay_micros, lit(_FASTEST_PAIR_MICROS))),
        "slot",
    )

    # Times are in microseconds on a per-producer timeline that starts at a random phase offset.
    start, pair_micros = col("start"), col("pair")
    phase = _uniform_int(seed, "phase", "max_delay_ms", "run_id").cast("long") * 1000
    delay = (
        _uniform_int(seed, "delay", "max_delay_ms", "run_id", "pair_start").cast("long")
        * 1000
    )
    pair_starts = sequence(
        floor_to(start, pair_micros),
        floor_to(start + _TICK_MICROS, pair_micros),
        pair_micros,
    )
    pair_start = col("pair_start")
    events = (
        producer_ticks.withColumn("start", col("elapsed") + phase)
        .select("*", posexplode(pair_starts).alias("pair_no", "pair_start"))
        .select(
            "*",
            posexplode(array(pair_start, pair_start + delay)).alias("in_pair", "at"),
        )
        .filter((col("at") > start) & (col("at") <= start + _TICK_MICROS))
        .select(
            "*", _client_name(), (2 * col("pair_no") + col("in_pair")).alias("seq_no")
        )
    )
    event_time = timestamp_micros(
        unix_micros("timestamp") - _TICK_MICROS + col("at") - start
    )
    payload = struct(
        _uniform_int(seed, "value", "max_value", "tick", "seq_no").alias("num_value"),
        event_time.alias("event_time"),
    )
    return events.select(
        partition_for_key(["client_name"], partitions).alias("partition_no"),
        (col("tick") * _OFFSETS_PER_TICK + col("seq_no")).alias("offset_no"),
        col("timestamp").alias("appended_at"),
        "client_name",
        payload.alias("payload"),
    )


def _filter_valid_producers(producers: DataFrame) -> DataFrame:
    return validate_producers(producers).filter(col("reason").isNull()).drop("reason")


def _client_name() -> Column:
    return concat(lit("client-"), col("run_id").cast("string")).alias("client_name")


def _uniform_int(
    seed: int, salt: str, bound: Column | str, *key_columns: str
) -> Column:
    """Return a deterministic, uniformly distributed integer in ``[0, bound)``."""
    hash_value = xxhash64(lit(seed).cast("long"), lit(salt), *key_columns)
    return pmod(hash_value, bound).cast("int")
