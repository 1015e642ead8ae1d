"""Record formats for the application's input and published updates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tallyweir import schemas
from tallyweir.functions.labels import LABELS, UNMATCHED, classify
from tallyweir.functions.times import period_start
from tallyweir.operators.records import (
    flatten_input,
    flatten_labelled,
    is_countable,
    labelled,
    invalid_time_reason,
)
from tallyweir.operators.tally import RESULT_KEY
from tallyweir.sources import codecs

COUNTED_COLUMNS = (*schemas.LOG_COLUMNS, "client_name", "event_time", "item_type")

# Encoded event times are valid from the Unix epoch up to the start of year 9999 (exclusive).
_EVENT_TIME_LIMIT_MS = 253_370_764_800_000

# Labels indexed by their ordinal in the wire format.
_NUMBERED_LABELS = [*LABELS, UNMATCHED]

_IDS = r"([0-9]{1,9}(?:\+[0-9]{1,9})*)"
_WIRE_WITH_IDS = re.compile(
    "(labelled-)?wire:" + ",".join([_IDS] * len(codecs.SCHEMAS))
)


class TypedFormat:
    """Base format, with keys and values as typed columns. Subclasses override as needed."""

    input_schema = schemas.INPUT_LOG
    output_schema = schemas.OUTPUT_LOG

    def encode(self, input_log: DataFrame) -> DataFrame:
        """Encode a typed input log with no null fields as a producer of this format would."""
        return input_log

    def decode(self, log: DataFrame) -> DataFrame:
        """Add ``client_name``, ``event_time``, ``item_type`` and the quarantine ``reason``."""
        return labelled(flatten_input(log))

    def is_counted(self) -> Column:
        """Return a predicate matching the decoded records that should be counted."""
        return is_countable()

    def sift(
        self, records: DataFrame, columns: Sequence[str] = COUNTED_COLUMNS
    ) -> DataFrame:
        """Select only the data to cache for ``filter_accepted`` and ``filter_rejected``."""
        is_invalid = col("reason").isNotNull()
        quarantine_record = struct(
            *StructType.fromDDL(self.input_schema).names, "reason"
        )
        return records.filter(is_invalid | self.is_counted()).select(
            *columns, when(is_invalid, quarantine_record).alias("rejected")
        )

    def encode_updates(self, updates: DataFrame) -> DataFrame:
        """Encode the key and counters of flattened results as ``output_schema`` columns."""
        return updates.withColumns(self._key_and_value()).drop(*RESULT_KEY, *LABELS)

    def decode_updates(self, log: DataFrame) -> DataFrame:
        """Decode an ``output_schema`` log into typed ``msg_key`` and ``payload`` for consumers."""
        return log

    def _key_and_value(self) -> dict[str, Column]:
        return {"msg_key": struct(*RESULT_KEY), "payload": struct(*LABELS)}


class LabelledFormat(TypedFormat):
    """Format for records labelled upstream, which go directly to the aggregation stage.

    These records bypass the input filters, so ``None`` is a valid client name and an unmatched
    record is counted as a no-op update.
    """

    input_schema = schemas.LABEL_LOG

    def encode(self, input_log: DataFrame) -> DataFrame:
        labelled_columns = {
            "record_time": col("payload.event_time"),
            "msg_key": struct("client_name"),
            "payload": struct(classify(col("payload.num_value")).alias("item_type")),
        }
        return input_log.withColumns(labelled_columns).drop("client_name")

    def decode(self, log: DataFrame) -> DataFrame:
        return flatten_labelled(log)

    def is_counted(self) -> Column:
        return col("reason").isNull() & col("client_name").isNotNull()


class EncodedFormat(TypedFormat):
    """Format with keys and values serialized to binary or text by a codec."""

    def __init__(self, codec: codecs.Codec, schema: str):
        self.codec = codec
        self.input_schema = schema
        self.output_schema = f"{schema}, record_time timestamp"

    def encode(self, input_log: DataFrame) -> DataFrame:
        records = flatten_input(input_log).withColumn(
            "event_ms", unix_millis("event_time")
        )
        return records.select(
            *input_log.drop("client_name", "payload").columns,
            self.codec.encode(codecs.INPUT_KEY).alias(self.codec.key_column),
            self.codec.encode(codecs.INPUT_VALUE).alias(self.codec.value_column),
        )

    def decode(self, log: DataFrame) -> DataFrame:
        event_ms = col("event_ms")
        is_valid_time = (event_ms >= 0) & (event_ms < _EVENT_TIME_LIMIT_MS)
        reason = _decode_failure_reason().when(~is_valid_time, "bad_time")
        return labelled(codecs.decode_key_values(log, self.codec)).withColumns(
            {
                "event_time": timestamp_millis(when(is_valid_time, event_ms)),
                "reason": reason,
            }
        )

    def encode_updates(self, updates: DataFrame) -> DataFrame:
        # The inline generator makes codegen emit a separate encoding method, small enough to compile.
        return super().encode_updates(updates.select(inline(array(struct("*")))))

    def decode_updates(self, log: DataFrame) -> DataFrame:
        decoded = codecs.decode_key_values(
            log, self.codec, codecs.OUTPUT_KEY, codecs.OUTPUT_VALUE
        )
        key_status = col("key_status")
        value_status = col("value_status")
        # Only a missing value is a tombstone. A malformed value gets a null key, so it is ignored.
        is_valid = (key_status == codecs.STATUS_OK) & value_status.isin(
            codecs.STATUS_OK, codecs.STATUS_MISSING
        )
        return decoded.select(
            *log.columns,
            when(is_valid, struct(*RESULT_KEY)).alias("msg_key"),
            when(value_status == codecs.STATUS_OK, struct(*LABELS)).alias("payload"),
        )

    def _key_and_value(self) -> dict[str, Column]:
        return {
            self.codec.key_column: self.codec.encode(codecs.OUTPUT_KEY),
            self.codec.value_column: self.codec.encode(codecs.OUTPUT_VALUE),
        }


class LabelledWireFormat(EncodedFormat):
    """Binary wire format for records labelled upstream, with a separate ``record_time`` column."""

    is_counted = LabelledFormat.is_counted

    def __init__(self, codec: codecs.WireCodec):
        super().__init__(codec, schemas.WIRE_LOG)
        self.input_schema = self.output_schema

    def encode(self, input_log: DataFrame) -> DataFrame:
        passthrough_columns = input_log.drop("client_name", "payload").columns
        return self.encode_labelled(
            labelled(flatten_input(input_log)), passthrough_columns
        )

    def encode_labelled(
        self,
        records: DataFrame,
        passthrough_columns: Sequence[str] = schemas.LOG_COLUMNS,
    ) -> DataFrame:
        """Encode labelled records as messages, flooring event time to milliseconds."""
        label_no = array_position(lit(_NUMBERED_LABELS), col("item_type")) - 1
        return records.withColumn("label_no", label_no).select(
            *passthrough_columns,
            self.codec.encode(codecs.INPUT_KEY).alias(self.codec.key_column),
            self.codec.encode(codecs.LABEL_VALUE).alias(self.codec.value_column),
            period_start("event_time", 1).alias("record_time"),
        )

    def decode(self, log: DataFrame) -> DataFrame:
        label = get(lit(_NUMBERED_LABELS), "label_no")
        record_time = col("record_time")
        reason = (
            _decode_failure_reason()
            .when(label.isNull(), "unknown_label")
            .otherwise(invalid_time_reason(record_time))
        )
        decoded = codecs.decode_key_values(log, self.codec, value=codecs.LABEL_VALUE)
        return decoded.withColumns(
            {"item_type": label, "event_time": record_time, "reason": reason}
        )


def _decode_failure_reason() -> Column:
    """Return the key or value decode error, if any. A missing key is valid and means no client."""
    key_status = col("key_status")
    value_status = col("value_status")
    key_error = when(
        ~key_status.isin(codecs.STATUS_OK, codecs.STATUS_MISSING),
        concat(lit("key_"), key_status),
    )
    return key_error.when(
        value_status != codecs.STATUS_OK, concat(lit("value_"), value_status)
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records accepted for counting."""
    return records.filter(col("rejected").isNull()).drop("rejected")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the original log rows to quarantine, each with its rejection ``reason``."""
    return records.filter(col("rejected").isNotNull()).select("rejected.*")


LABELLED_WIRE_FORMAT = LabelledWireFormat(codecs.WIRE)

_FORMATS = {
    "typed": TypedFormat(),
    "labelled": LabelledFormat(),
    "labelled-wire": LABELLED_WIRE_FORMAT,
    "wire": EncodedFormat(codecs.WIRE, schemas.WIRE_LOG),
    "json": EncodedFormat(codecs.JSON, schemas.JSON_LOG),
}


def get_format(name: str) -> TypedFormat:
    """The format ``typed``, ``labelled``, ``wire``, ``labelled-wire`` or ``json``.

    Frames with other schema ids than the default ones are named like ``wire:1,2,3,4``, by the ids
    of the input key, the input value, the output key and the output value. A list like ``2+7``
    accepts compatible versions too, and writes the first.
    """
    if id_match := _WIRE_WITH_IDS.fullmatch(name):
        is_labelled, *id_groups = id_match.groups()
        value_schema = codecs.LABEL_VALUE if is_labelled else codecs.INPUT_VALUE
        record_schemas = (
            codecs.INPUT_KEY,
            value_schema,
            codecs.OUTPUT_KEY,
            codecs.OUTPUT_VALUE,
        )
        schema_ids = (
            [int(schema_id) for schema_id in group.split("+")] for group in id_groups
        )
        codec = codecs.WireCodec(dict(zip(record_schemas, schema_ids)))
        return (
            LabelledWireFormat(codec)
            if is_labelled
            else EncodedFormat(codec, schemas.WIRE_LOG)
        )
    if name not in _FORMATS:
        raise ValueError(
            f"record format must be one of {tuple(_FORMATS)}, or like 'wire:1,2,3,4'"
        )
    return _FORMATS[name]


def get_topic_codec(format_name: str) -> codecs.Codec:
    """Return the codec that serializes records of the named format for a Kafka topic."""
    record_format = get_format(format_name)
    if not isinstance(record_format, EncodedFormat):
        raise ValueError(
            "for a topic, the record format must be wire, labelled-wire or json"
        )
    return record_format.codec
