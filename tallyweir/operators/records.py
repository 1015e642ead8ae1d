"""Flatten log rows into records, then validate, label and filter them before counting.

A record has ``client_name``, ``num_value`` and ``event_time``. All transformations are stateless
and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, timestamp_millis, when
from pyspark.sql.types import IntegralType, TimestampNTZType

from tallyweir.functions.labels import (
    DEFAULT_RULES,
    INT32_MAX,
    LABELS,
    UNMATCHED,
    Rule,
    classify,
    has_client,
)
from tallyweir.functions.times import epoch, millis_between, ntz_to_utc


def flatten_input(input_log: DataFrame) -> DataFrame:
    """Flatten the payload and add a rejection ``reason`` for rows without a usable event time.

    Event time always comes from the payload and never falls back to ``appended_at``.
    """
    event_time = col("payload.event_time")
    reason = when(col("payload").isNull(), "no_payload").otherwise(
        invalid_time_reason(event_time)
    )
    return input_log.withColumns(
        {
            "num_value": col("payload.num_value"),
            "event_time": event_time,
            "reason": reason,
        }
    )


def flatten_labelled(label_log: DataFrame) -> DataFrame:
    """Flatten records labelled upstream and add a rejection ``reason`` for invalid ones."""
    label = col("payload.item_type")
    reason = when(
        label.isin(*LABELS, UNMATCHED), invalid_time_reason(col("record_time"))
    )
    return label_log.withColumns(
        {
            "client_name": col("msg_key.client_name"),
            "item_type": label,
            "event_time": col("record_time"),
            "reason": reason.otherwise("unknown_label"),
        }
    )


def records_from(
    df: DataFrame, client: Column | str, value: Column | str, time: Column | str
) -> DataFrame:
    """Map an arbitrary table to the record schema, given three columns or expressions.

    Values are rounded down; those that are not finite or exceed 32 bits become null. A timestamp
    without a time zone is read as UTC, and an integer as epoch milliseconds.
    """
    mapped = df.select(client, value, time).toDF("client_name", "value", "time")
    time_type = mapped.schema["time"].dataType
    if isinstance(time_type, TimestampNTZType):
        event_time = ntz_to_utc("time")
    elif isinstance(time_type, IntegralType):
        event_time = timestamp_millis("time")
    else:
        event_time = col("time").cast("timestamp")
    fits_int32 = (col("value") >= -INT32_MAX - 1) & (col("value") < INT32_MAX + 1)
    return mapped.select(
        col("client_name").cast("string"),
        when(fits_int32, floor("value").cast("int")).alias("num_value"),
        event_time.alias("event_time"),
    )


def invalid_time_reason(time: Column) -> Column:
    """Return the reason an event time cannot be assigned to a window, or null if it is valid."""
    return when(time.isNull(), "no_event_time").when(time < epoch(), "before_epoch")


def nullify_future_event_times(records: DataFrame, max_lead_ms: int) -> DataFrame:
    """Set event times more than ``max_lead_ms`` after the record's arrival to null."""
    is_future = -delay_ms() > max_lead_ms
    return records.withColumns(
        {
            "reason": coalesce("reason", when(is_future, "from_future")),
            "event_time": when(~is_future, col("event_time")),
        }
    )


def labelled(records: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add each record's label as ``item_type``."""
    return records.withColumn("item_type", classify(col("num_value"), rules))


def filter_has_client(records: DataFrame) -> DataFrame:
    """Drop records without a client."""
    return records.filter(has_client(col("client_name")))


def filter_matched(labelled_records: DataFrame) -> DataFrame:
    """Drop labelled records that matched no rule, regardless of key."""
    return labelled_records.filter(col("item_type") != UNMATCHED)


def is_usable() -> Column:
    """Return whether a record has a client and an event time at or after the Unix epoch."""
    return has_client(col("client_name")) & (col("event_time") >= epoch())


def is_countable() -> Column:
    """Return whether a labelled record is usable and matched a rule, and so should be counted."""
    return is_usable() & (col("item_type") != UNMATCHED)


def filter_usable(
    records: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Label the records and keep the usable ones."""
    return labelled(records, rules).filter(is_usable())


def filter_countable(
    records: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Label the records and keep those that should be counted."""
    return labelled(records, rules).filter(is_countable())


def delay_ms() -> Column:
    """Return the delay from event time to log append time; negative if the producer clock is ahead."""
    return millis_between("event_time", "appended_at")
