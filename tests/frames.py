"""Pure-Python reference implementation of the wire format, for testing the column expressions."""

from __future__ import annotations


def encode_varint(number: int) -> bytes:
    remaining = number * 2 if number >= 0 else -number * 2 - 1
    varint_bytes = []
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, remaining])


def encode_frame(schema_id: int, *fields: int | str) -> bytes:
    body = (
        (
            encode_varint(len(field.encode())) + field.encode()
            if isinstance(field, str)
            else encode_varint(field)
        )
        for field in fields
    )
    return b"\x00" + schema_id.to_bytes(4, "big") + b"".join(body)


def decode_frame(data: bytes | None, schema_id: int, *field_types: str) -> tuple:
    """Decode a frame and return its fields followed by the decode status."""
    null_fields = (None,) * len(field_types)
    if data is None:
        return (*null_fields, "missing")
    if len(data) < 5 or data[0] != 0:
        return (*null_fields, "bad_header")
    if int.from_bytes(data[1:5], "big") != schema_id:
        return (*null_fields, "wrong_schema")
    body = bytearray(data[5:])
    try:
        return (*[_read_field(body, field_type) for field_type in field_types], "ok")
    except (IndexError, ValueError):
        return (*null_fields, "bad_body")


def _read_field(body: bytearray, field_type: str) -> int | str:
    bits, max_bytes = (64, 10) if field_type == "bigint" else (32, 5)
    varint_bytes = [body.pop(0)]
    while varint_bytes[-1] >= 128:
        varint_bytes.append(body.pop(0))
    zigzag = sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes))
    if len(varint_bytes) > max_bytes or zigzag >= 2**bits:
        raise ValueError("varint does not fit its type")
    number = -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    if field_type != "string":
        return number
    if not 0 <= number <= len(body):
        raise ValueError("impossible length")
    text = body[:number].decode()
    del body[:number]
    return text
