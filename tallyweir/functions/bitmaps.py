"""Bitmaps of 64-bit words that represent integer sets, such as a partition's offsets.

Duplicate values set the same bit, so aggregating rows into words deduplicates them before the
shuffle and produces one row per 64 consecutive integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright


def word_index(col_name: str) -> Column:
    """Return the index of the bitmap word containing the value, aliased as ``word``."""
    return shiftright(col_name, 6).alias("word")


def bit_position(col_name: str) -> Column:
    """Return the value's bit position within its word."""
    return col(col_name).bitwiseAND(63).cast("int")


def bitmap_agg(col_name: str, where: Column | bool = True) -> Column:
    """Aggregate the values of rows matching ``where`` into a bitmap. Group rows by word first."""
    return bit_or(
        call_function("shiftleft", lit(where).cast("long"), bit_position(col_name))
    )
