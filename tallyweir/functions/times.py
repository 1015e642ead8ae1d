"""Timestamp arithmetic on epoch values, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    day,
    expr,
    greatest,
    hour,
    lit,
    make_timestamp_ltz,
    minute,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    year,
)

from tallyweir.windows import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS


def epoch() -> Column:
    """The instant 1970-01-01T00:00:00Z."""
    return timestamp_millis(lit(0))


def floor_to(value: Column, width: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return value - pmod(value, lit(width))


def period_start(ts: Column | str, width_ms: Column | int) -> Column:
    """Return the start of the epoch-aligned period of ``width_ms`` that contains ``ts``."""
    return timestamp_millis(floor_to(unix_millis(ts), width_ms))


def add_millis(ts: Column | str, millis: Column | int) -> Column:
    """Add a fixed duration to ``ts``. Unlike a day interval, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(ts) + millis * 1000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` after truncating each timestamp to epoch milliseconds."""
    return unix_millis(end) - unix_millis(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date((floor_to(unix_millis(ts), DAY_MS) / DAY_MS).cast("int"))


def ntz_to_utc(ts_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` value to a timestamp, interpreting it as UTC."""
    fields = (extract(ts_ntz) for extract in (year, month, day, hour, minute))
    return make_timestamp_ltz(*fields, F.extract(lit("SECOND"), ts_ntz), lit("UTC"))


def format_utc_millis(millis: str) -> Column:
    """Format epoch milliseconds as ``2025-03-28T10:00:20Z``, with three decimals if non-zero.

    ``millis`` is a column name or SQL expression. Time fields are formatted by array lookup because
    ``date_format`` would apply the session time zone.
    """

    def time_field_sql(unit_ms: int, cycle_ms: int) -> str:
        literals = ", ".join(f"'{value:02}'" for value in range(cycle_ms // unit_ms))
        return f"array({literals})[pmod({millis}, {cycle_ms}) div {unit_ms}]"

    epoch_day = f"({millis} - pmod({millis}, {DAY_MS})) div {DAY_MS}"
    fraction = f"pmod({millis}, {SECOND_MS})"
    return expr(
        f"""concat(
            string(date_from_unix_date(int({epoch_day}))),
            'T', {time_field_sql(HOUR_MS, DAY_MS)},
            ':', {time_field_sql(MINUTE_MS, HOUR_MS)},
            ':', {time_field_sql(SECOND_MS, MINUTE_MS)},
            if({fraction} = 0, 'Z', concat('.', lpad(string({fraction}), 3, '0'), 'Z')))"""
    )


def window_start_range(
    ts: Column | str, size_ms: Column | int, step_ms: Column | int
) -> tuple[Column, Column]:
    """Return the first and last start, in epoch milliseconds, of the windows containing ``ts``.

    Assumes ``ts`` is at or after the Unix epoch.
    """
    millis = unix_millis(ts)
    first_start = greatest(floor_to(millis - size_ms, step_ms) + step_ms, lit(0))
    return first_start, floor_to(millis, step_ms)
