"""Fixed-schema codecs that serialize record keys and values as binary frames or JSON.

Decoding errors never fail a job. Each key or value gets a decode status, and its fields are null
unless that status is ``ok``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from tallyweir.functions.json_outline import MIN_REJECTED_LENGTH, shallow_json
from tallyweir.functions.varints import (
    encode_varint,
    varint_length,
    varint_value,
    varint_words,
)

STATUS_OK = "ok"
STATUS_MISSING = "missing"

# _LONE_SURROGATE matches everything up to and including the next unpaired surrogate escape.
_SURROGATE = r"u[dD][89a-fA-F][0-9a-fA-F]{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)


class Field(NamedTuple):
    """A record field's JSON member name, Spark SQL type and column name."""

    member: str
    type: str
    column: str


class RecordSchema(NamedTuple):
    """A record's default schema ID and its fields in serialization order."""

    schema_id: int
    fields: tuple[Field, ...]


# The four record schemas shared by producers, the application and its consumers.
INPUT_KEY = RecordSchema(11, (Field("name", "string", "client_name"),))
INPUT_VALUE = RecordSchema(
    12, (Field("value", "int", "num_value"), Field("timestamp", "bigint", "event_ms"))
)
OUTPUT_KEY = RecordSchema(
    13,
    (
        Field("name", "string", "client_name"),
        Field("window_start", "string", "window_start"),
        Field("window_stop", "string", "window_stop"),
    ),
)
OUTPUT_VALUE = RecordSchema(
    14,
    (
        Field("by3", "int", "by3"),
        Field("by5", "int", "by5"),
        Field("by15", "int", "by15"),
    ),
)
SCHEMAS = (INPUT_KEY, INPUT_VALUE, OUTPUT_KEY, OUTPUT_VALUE)

# Input value schema for a standalone counting stage: a numeric label ID.
LABEL_VALUE = RecordSchema(15, (Field("type", "int", "label_no"),))


@dataclass(frozen=True)
class WireCodec:
    """Codec for binary frames: magic byte 0, a four-byte big-endian schema ID and an Avro payload.

    Statuses are ``missing``, ``bad_header``, ``wrong_schema``, ``bad_body`` and ``ok``. Trailing
    bytes are ignored. ``schema_ids`` maps a schema to the IDs of its compatible versions, the first
    of which is used for encoding. Unlisted schemas use only their default ID.
    """

    schema_ids: Mapping[RecordSchema, Sequence[int]]
    key_column: str = "key_bytes"
    value_column: str = "value_bytes"
    column_type: str = "binary"

    def encode(self, schema: RecordSchema) -> Column:
        """Encode the schema's columns as a minimal-length frame, or null if any column is null."""
        parts = [lit(self._headers(schema)[0])]
        for field in schema.fields:
            if field.type == "string":
                parts.append(encode_varint(f"octet_length({field.column})", 32))
                parts.append(col(field.column).cast("binary"))
            else:
                parts.append(encode_varint(field.column, self._bits(field)))
        return concat(*parts)

    def decode(
        self,
        df: DataFrame,
        source_column: str,
        schema: RecordSchema,
        status_column: str,
    ) -> DataFrame:
        """Decode frames in ``source_column``, adding the schema's columns and ``status_column``."""
        frame = col(source_column)
        headers = self._headers(schema)
        header = headers[0]
        parsed_df = df.withColumn("_rest", substr(frame, lit(len(header) + 1)))
        for field in schema.fields:
            parsed_df = self._take_field(parsed_df, field)
        fields = {field.column: col(field.column) for field in schema.fields}
        has_bad_header = (F.length(frame) < len(header)) | (
            substring(frame, 1, 1) != lit(header[:1])
        )
        error_status = (
            when(frame.isNull(), STATUS_MISSING)
            .when(has_bad_header, "bad_header")
            .when(
                ~substring(frame, 1, len(header)).isin(*map(lit, headers)),
                "wrong_schema",
            )
            .when(~_all_not_null(fields), "bad_body")
        )
        return _with_decode_result(
            parsed_df, df.columns, fields, status_column, error_status
        )

    def _take_field(self, df: DataFrame, field: Field) -> DataFrame:
        """Consume the next field from ``_rest`` and decode it into its column (null if malformed)."""
        remaining = col("_rest")
        length = col("_length")
        number = col("_number")
        bits = self._bits(field)
        df = (
            df.withColumn("_length", varint_length("_rest", bits))
            .withColumn("_words", varint_words("_rest", "_length", bits))
            .withColumn("_number", varint_value("_words", bits))
            .withColumn("_rest", substr(remaining, length + 1))
        )
        if field.type != "string":
            return df.withColumn(field.column, number.cast(field.type))
        text_length = when(number.between(0, F.length(remaining)), number.cast("int"))
        text = try_validate_utf8(substring(remaining, 1, length).cast("string"))
        return (
            df.withColumn("_length", text_length)
            .withColumn(field.column, text)
            .withColumn("_rest", substr(remaining, length + 1))
        )

    def _headers(self, schema: RecordSchema) -> list[bytes]:
        ids = self.schema_ids.get(schema) or [schema.schema_id]
        return [b"\x00" + schema_id.to_bytes(4, "big") for schema_id in ids]

    @staticmethod
    def _bits(field: Field) -> int:
        return 64 if field.type == "bigint" else 32


@dataclass(frozen=True)
class JsonCodec:
    """Codec for one strict JSON object per key or value. Members outside the schema are ignored.

    Statuses are ``missing``, ``malformed`` (not exactly one object), ``bad_field`` (a member is
    absent, null, of the wrong type or out of range) and ``ok``. Types are never coerced: ``"3"`` and
    ``3.0`` are not integers. A string containing an unpaired surrogate is also a ``bad_field``.
    """

    key_column: str = "key_json"
    value_column: str = "value_json"
    column_type: str = "string"

    def encode(self, schema: RecordSchema) -> Column:
        """Encode the schema's columns as a JSON string."""
        return to_json(columns_to_struct(schema), {"ignoreNullFields": "false"})

    def decode(
        self,
        df: DataFrame,
        source_column: str,
        schema: RecordSchema,
        status_column: str,
    ) -> DataFrame:
        """Decode JSON in ``source_column``, adding the schema's columns and ``status_column``.

        Nearly all input is in the compact form that encoders produce, which a regex parses several
        times faster than the JSON parser. Only the remaining input falls back to the parser.
        """
        text = col(source_column)
        is_compact = col("_is_compact")
        pattern = self._compact_form(schema)
        parsed_df = (
            df.withColumn("_is_compact", text.rlike(pattern))
            .withColumn("_text", when(~is_compact, text))
            .withColumn("_seal", xxhash64("_text").cast("string"))
        )
        parsed_df = parsed_df.withColumn("_object", self._object(schema)).withColumns(
            {
                field.column: when(
                    is_compact,
                    regexp_extract(text, pattern, group).try_cast(field.type),
                ).otherwise(self._typed(col("_object")[field.member], field))
                for group, field in enumerate(schema.fields, 1)
            }
        )
        fields = {field.column: col(field.column) for field in schema.fields}
        error_status = (
            when(text.isNull(), STATUS_MISSING)
            .when(~is_compact & col("_object").isNull(), "malformed")
            .when(~_all_not_null(fields), "bad_field")
        )
        return _with_decode_result(
            parsed_df, df.columns, fields, status_column, error_status
        )

    @staticmethod
    def _compact_form(schema: RecordSchema) -> str:
        """Build a regex for exactly the schema's members, in order, without spacing or escapes."""
        string_pattern = r'"([^"\\\x00-\x1f]*+)"'
        int_pattern = r"(-?(?:0|[1-9][0-9]*+))"
        member_patterns = (
            f'"{field.member}":{string_pattern if field.type == "string" else int_pattern}'
            for field in schema.fields
        )
        return r"\A\{" + ",".join(member_patterns) + r"\}\z"

    @staticmethod
    def _object(schema: RecordSchema) -> Column:
        """Parse the schema's members from ``_text``, or return null if it is not exactly one object."""
        members_ddl = ", ".join(f"`{field.member}`: variant" for field in schema.fields)
        strict_options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        }
        sentinel = col("_seal")

        def parse_object(text: Column) -> Column:
            # Spark would replace unpaired surrogates with '?', so mark them with a sentinel
            # (the hash of the input) to detect them later.
            marked_json = regexp_replace(
                text, _LONE_SURROGATE, concat(lit(r"$1\\t"), sentinel)
            )
            # Spark's parser stops after the first value. To detect trailing content, wrap the
            # input in an array and check that the second element holds the sentinel.
            wrapped_json = concat(
                lit("["), marked_json, lit(',{"_seal":"'), sentinel, lit('"}]')
            )
            elements = from_json(
                wrapped_json,
                f"array<struct<{members_ddl}, _seal: string>>",
                strict_options,
            )
            return transform(
                array(elements),
                lambda pair: when(get(pair, 1)["_seal"] == sentinel, pair[0]),
            )[0]

        shallow_text = when(
            F.length("_text") >= MIN_REJECTED_LENGTH, shallow_json("_text")
        )
        return when(
            isnotnull("_text"),
            coalesce(parse_object(col("_text")), parse_object(shallow_text)),
        )

    @staticmethod
    def _typed(member: Column, field: Field) -> Column:
        json_type = "STRING" if field.type == "string" else "BIGINT"
        value = try_variant_get(member, "$", field.type)
        is_valid_unicode = (
            ~value.contains(col("_seal")) if field.type == "string" else lit(True)
        )
        return when((schema_of_variant(member) == json_type) & is_valid_unicode, value)


Codec = WireCodec | JsonCodec
WIRE = WireCodec({})
JSON = JsonCodec()


def frame_schema_id(frame_column: str) -> Column:
    """Extract the schema ID from the header of a valid frame."""
    return conv(F.hex(substring(frame_column, 2, 4)), 16, 10).try_cast("int")


def columns_to_struct(schema: RecordSchema) -> Column:
    """Pack the schema's columns into a struct, using their JSON member names as field names."""
    return struct(*(col(field.column).alias(field.member) for field in schema.fields))


def struct_to_columns(struct_column: str, schema: RecordSchema) -> list[Column]:
    """Unpack a struct into the schema's columns. The inverse of ``columns_to_struct``."""
    return [
        col(struct_column)[field.member].alias(field.column) for field in schema.fields
    ]


def decode_key_values(
    log_df: DataFrame,
    codec: Codec,
    key: RecordSchema = INPUT_KEY,
    value: RecordSchema = INPUT_VALUE,
) -> DataFrame:
    """Decode each row's key and value, adding their fields, ``key_status`` and ``value_status``."""
    decoded_keys_df = codec.decode(log_df, codec.key_column, key, "key_status")
    return codec.decode(decoded_keys_df, codec.value_column, value, "value_status")


def _all_not_null(fields: Mapping[str, Column]) -> Column:
    return reduce(and_, (value.isNotNull() for value in fields.values()))


def _with_decode_result(
    parsed_df: DataFrame,
    input_columns: list[str],
    fields: Mapping[str, Column],
    status_column: str,
    error_status: Column,
) -> DataFrame:
    decoded_fields = (
        when(col(status_column) == STATUS_OK, value).alias(name)
        for name, value in fields.items()
    )
    # The inline generator blocks predicate pushdown, which would repeat decoding for each filter.
    result_columns = inline(array(struct(*decoded_fields, status_column)))
    return parsed_df.withColumn(
        status_column, error_status.otherwise(STATUS_OK)
    ).select(*input_columns, result_columns)
