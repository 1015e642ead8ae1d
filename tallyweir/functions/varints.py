"""Encode and decode Avro zigzag varints: seven bits per byte, least significant bits first.

The functions take column names or SQL expressions. Their expressions are deliberately small: the
JVM does not JIT-compile generated methods over 8,000 bytes, which then run many times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Varints are processed as five-byte big-endian words, which fit in a signed 64-bit integer.
_WORD_BYTES = 5


def max_varint_bytes(bits: int) -> int:
    """Return the maximum varint length in bytes for an integer of the given bit width."""
    return -(-bits // 7)


def varint_length(data: str, bits: int) -> Column:
    """Return the byte length of the varint at the start of ``data``.

    Returns null if the varint is truncated, or too long or too large for the given bit width.
    """
    max_bytes = max_varint_bytes(bits)

    def when_clause(length: int) -> str:
        limit = 1 << min(bits - 7 * (length - 1), 7)
        is_last_byte = f"substring({data}, {length}, 1) < X'{limit:02X}'"
        return f"WHEN {is_last_byte} AND length({data}) >= {length} THEN {length}"

    return expr(f"CASE {' '.join(map(when_clause, range(1, max_bytes + 1)))} END")


def varint_words(data: str, length: str, bits: int) -> Column:
    """Split the first ``length`` bytes of ``data`` into an array of zero-padded words."""

    def word_sql(offset: int) -> str:
        word_bytes = (
            f"substring(substring({data}, 1, {length}), {offset + 1}, {_WORD_BYTES})"
        )
        return f"bigint(conv(rpad(hex({word_bytes}), {2 * _WORD_BYTES}, '0'), 16, 10))"

    return expr(f"array({', '.join(map(word_sql, _word_starts(bits)))})")


def varint_value(words: str, bits: int) -> Column:
    """Decode the output of ``varint_words`` to a signed integer."""

    def payload_sql(index: int) -> str:
        return f"((({words}[{index // _WORD_BYTES}] >> {_byte_shift(index)}) & 127) << {7 * index})"

    zigzag = " | ".join(map(payload_sql, range(max_varint_bytes(bits))))
    return expr(f"(({zigzag}) >>> 1) ^ -({payload_sql(0)} & 1)")


def encode_varint(value: str, bits: int) -> Column:
    """Encode a signed integer of the given bit width as the shortest varint. Preserves nulls."""
    # Non-nullable input lets codegen skip the null check at every arithmetic step.
    non_null_value = f"coalesce(bigint({value}), 0L)"
    zigzag = f"(({non_null_value} << 1) ^ ({non_null_value} >> 63))"

    def byte_sql(index: int) -> str:
        shifted = f"({zigzag} >>> {7 * index})"
        return f"((({shifted} & 127) | (int(({shifted} >>> 7) != 0) << 7)) << {_byte_shift(index)})"

    def word_sql(offset: int) -> str:
        packed = " | ".join(map(byte_sql, range(offset, offset + _WORD_BYTES)))
        return f"lpad(hex({packed}), {2 * _WORD_BYTES}, '0')"

    padded = f"unhex(concat({', '.join(map(word_sql, _word_starts(bits)))}))"
    length = f"if(({value}) IS NULL, NULL, int((length(bin({zigzag})) + 6) div 7))"
    return expr(f"substring({padded}, 1, {length})")


def _word_starts(bits: int) -> range:
    return range(0, max_varint_bytes(bits), _WORD_BYTES)


def _byte_shift(index: int) -> int:
    """Return the bit offset, within its word, of the varint byte at ``index``."""
    return 8 * (_WORD_BYTES - 1 - index % _WORD_BYTES)
