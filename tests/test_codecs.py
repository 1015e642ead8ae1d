"""Tests for the wire and JSON codecs. All corrupted bytes and strings are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import format_string, unhex, unix_millis

from tallyweir.jobs.conversions import migrate_schemas
from tallyweir.jobs.counting import backfill
from tallyweir.plans import formats, streams
from tallyweir.schemas import POSITION_COLUMNS, WIRE_LOG
from tallyweir.sources.codecs import INPUT_KEY, INPUT_VALUE, JSON, SCHEMAS, WIRE
from tests.compare import sort_rows, rows, get_sql_rows
from tests.frames import encode_frame, decode_frame
from tests.hostile_data import NAMES
from tests.tables import timestamp_at, create_df, write_parquet_file


def generate_edge_values(field_type):
    if field_type == "string":
        return [*NAMES, "x" * 63, "x" * 64, "é" * 9000]
    bits = 64 if field_type == "bigint" else 32
    boundary_values = (
        sign * 2**power + delta
        for power in range(bits)
        for sign in (1, -1)
        for delta in (-1, 0)
    )
    return [
        number
        for number in boundary_values
        if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
    ]


def generate_edge_records(schema):
    values_by_field = [generate_edge_values(field.type) for field in schema.fields]
    return [
        tuple(
            values[(n + 5 * field_index) % len(values)]
            for field_index, values in enumerate(values_by_field)
        )
        for n in range(max(map(len, values_by_field)))
    ]


def create_records_df(spark, schema, records):
    return create_df(
        spark, ", ".join(f"{f.column} {f.type}" for f in schema.fields), records
    )


def test_frames_match_documented_byte_layout():
    assert encode_frame(11, "a").hex() == "000000000b0261"
    assert encode_frame(12, -2, 64).hex() == "000000000c038001"


@pytest.mark.parametrize("schema", SCHEMAS)
def test_wire_encode_produces_shortest_frame(spark, schema):
    records = generate_edge_records(schema)
    encoded_df = create_records_df(spark, schema, records).select(
        WIRE.encode(schema).alias("frame")
    )
    assert rows(encoded_df) == sorted(
        (encode_frame(schema.schema_id, *record),) for record in records
    )


@pytest.mark.parametrize("codec", [WIRE, JSON])
@pytest.mark.parametrize("schema", SCHEMAS)
def test_encode_decode_round_trip(spark, codec, schema):
    records = generate_edge_records(schema)
    encoded_df = create_records_df(spark, schema, records).select(
        codec.encode(schema).alias("data")
    )
    decoded_df = codec.decode(encoded_df, "data", schema, "status").drop("data")
    assert rows(decoded_df) == sorted((*record, "ok") for record in records)


@pytest.mark.parametrize("schema", SCHEMAS)
def test_decoding_random_bytes_matches_reference_decoder(spark, schema):
    rng = Random(5)
    header = encode_frame(schema.schema_id)
    edge_bytes = bytes.fromhex(
        "00000102020406" "0f107f" "808081ffffffff" "c3a9eda0f490"
    )
    frames = [
        header + bytes(rng.choices(edge_bytes, k=rng.randrange(14)))
        for _ in range(6000)
    ]
    frames += [
        header + prefix + b"\xff" * run_length + bytes([last_byte]) + b"\x00\x00"
        for prefix in (b"", b"\x06")
        for run_length in range(12)
        for last_byte in (0, 1, 2, 15, 16, 127)
    ]
    frames += [None, b"", header[:4], b"\x01" + header[1:], encode_frame(99, 1)]
    frames.append(header + b"\xfe\xff\xff\xff\x0f")
    field_types = [field.type for field in schema.fields]
    frames_df = create_df(spark, "data binary", zip(frames)).repartition(2)
    assert rows(WIRE.decode(frames_df, "data", schema, "status")) == sort_rows(
        (frame, *decode_frame(frame, schema.schema_id, *field_types))
        for frame in frames
    )


def test_json_requires_single_object_with_integer_literals(spark):
    valid_json = '{"value":3,"timestamp":7}'
    expected = {
        None: "missing",
        valid_json: "ok",
        ' {"timestamp" : 7, "x":{"value":"no","x":1,"x":2}, "_seal":1, "value":3}\n': "ok",
        **dict.fromkeys(
            ("", " ", "null", "3", f"[{valid_json}]", valid_json[:-1], "{'value':3}"),
            "malformed",
        ),
        **dict.fromkeys(
            (
                valid_json + suffix
                for suffix in ("x", "]", ",", valid_json, f",{valid_json}]")
            ),
            "malformed",
        ),
        **dict.fromkeys(
            (valid_json.replace("3", invalid) for invalid in ("03", "+3", "NaN", "3,")),
            "malformed",
        ),
        **dict.fromkeys(
            (
                valid_json.replace("3", invalid)
                for invalid in ('"3"', "3.0", "3e0", "null", "true", "[3]", str(2**31))
            ),
            "bad_field",
        ),
        **dict.fromkeys(
            (
                "{}",
                valid_json.replace("value", "Value"),
                valid_json.replace("7", str(2**63)),
            ),
            "bad_field",
        ),
    }
    decoded_df = JSON.decode(
        create_df(spark, "text string", zip(expected)), "text", INPUT_VALUE, "status"
    )
    assert rows(decoded_df) == sort_rows(
        (text, *((3, 7) if status == "ok" else (None, None)), status)
        for text, status in expected.items()
    )


def test_json_name_must_be_string(spark):
    texts = ['{"name":12}', '{"name":{"a":"b"}}', '{"n\\u0061me":"\\u00e9\\n"}']
    decoded_df = JSON.decode(
        create_df(spark, "text string", zip(texts)), "text", INPUT_KEY, "status"
    )
    assert rows(decoded_df, "client_name", "status") == [
        ("é\n", "ok"),
        *[(None, "bad_field")] * 2,
    ]


def test_extra_json_fields_of_any_depth_or_length_are_validated_and_ignored(spark):
    nested_array = "[" * 1100 + '1,{"k" : [ ],"]":"\\""}' + "]" * 1100
    digits = "9" * 1200
    nested_object = '{"a":' * 1100 + "null" + "}" * 1100
    malformed = (
        nested_array[:-1],
        nested_array + "]",
        nested_array.replace("1,", "01,"),
        nested_array.replace("1,", '"k":1,'),
    )
    malformed += (
        nested_array.replace('"}', '"]'),
        nested_object.replace("null", "1,2"),
        digits + ".",
        f"{nested_array} 1",
    )
    valid_extras = dict.fromkeys(
        (
            nested_array,
            nested_object,
            digits,
            f"-1.{digits}e5",
            f'1,"{"n" * 60_000}":2',
        ),
        "ok",
    )
    expected = {
        f'{{"value":3, "x":{extra}, "timestamp":7}}': status
        for extra, status in (
            valid_extras | dict.fromkeys(malformed, "malformed")
        ).items()
    }
    for value in (digits, f" {digits}", nested_array):
        expected[f'{{"value":{value},"timestamp":7}}'] = "bad_field"
    expected |= dict.fromkeys(
        (nested_array, digits, f'{{"x":{nested_array}}},"value":3}}'), "malformed"
    )
    json_df = create_df(spark, "text string", zip(expected))
    assert rows(JSON.decode(json_df, "text", INPUT_VALUE, "status")) == sort_rows(
        (text, *((3, 7) if status == "ok" else (None, None)), status)
        for text, status in expected.items()
    )


def test_json_name_with_unpaired_surrogate_is_bad_field(spark):
    expected_names = {
        r"\ud800": None,
        r"a\uDC00\ud83d\ude00": None,
        r"\ud83d\ude00": "\U0001f600",
        r"\\ud800": r"\ud800",
        r'?","extra":"\ud801': "?",
    }
    json_df = create_df(spark, "name string", zip(expected_names))
    json_df = json_df.withColumn("text", format_string('{"name":"%s"}', "name"))
    assert rows(
        JSON.decode(json_df, "text", INPUT_KEY, "status").drop("text")
    ) == sort_rows(
        (text, name, "ok" if name else "bad_field")
        for text, name in expected_names.items()
    )


def test_migrates_frames_with_compatible_schema_versions(spark, tmp_path):
    key = encode_frame(11, "é")
    value = encode_frame(12, -3, 2**40)
    cases = [
        ((key, value), (11, 12, "current", key, value)),
        ((encode_frame(267, "é") + b"extra", None), (267, None, "migrated", key, None)),
        ((None, encode_frame(268, -3, 2**40)), (None, 268, "migrated", None, value)),
        ((None, None), (None, None, "current", None, None)),
        (
            (encode_frame(267, "a"), value[:-1]),
            (267, None, "quarantined", encode_frame(267, "a"), value[:-1]),
        ),
        (
            (encode_frame(12, "a"), value),
            (None, 12, "quarantined", encode_frame(12, "a"), value),
        ),
    ]
    log_rows = [(0, n, timestamp_at(0), *frames) for n, (frames, _) in enumerate(cases)]
    paths = (
        write_parquet_file(tmp_path / "wire_log.parquet", WIRE_LOG, log_rows),
        str(tmp_path / "out"),
    )
    migrated_df = migrate_schemas(spark, *paths, key_ids=[11, 267], value_ids=[12, 268])
    columns = (
        "offset_no",
        "key_schema",
        "value_schema",
        "status",
        "key_bytes",
        "value_bytes",
    )
    assert rows(migrated_df, *columns) == [
        (n, *expected) for n, (_, expected) in enumerate(cases)
    ]
    counts_df = backfill(
        spark, f"{paths[1]}/frames", str(tmp_path / "counts"), record_format="wire"
    )
    assert rows(counts_df, "client_name", "by3") == [("é", 1)]
    assert rows(
        migrate_schemas(spark, *paths).filter("status != 'quarantined'"), "offset_no"
    ) == [
        (0,),
        (3,),
    ]
    hex_keys = rows(
        formats.wire_schema_migrate(spark, tmp_path), "offset_no", "key_hex"
    )
    assert hex_keys == list(enumerate([key.hex().upper()] * 2 + [None] * 4))


def test_relayed_updates_round_trip_with_record_time(spark, hostile_data):
    query = """
        SELECT DISTINCT partition_no, offset_no, msg_key, payload, epoch_us(record_time)
        FROM output_log"""
    expected = []
    for *position, key, payload, micros in get_sql_rows(hostile_data, query):
        key_fields = list(key.values()) if key else [None] * 3
        counters = [count or 0 for count in payload.values()] if payload else [None] * 3
        if not key or None not in key_fields:
            frames = key and encode_frame(13, *key_fields), payload and encode_frame(
                14, *counters
            )
            hex_frames = (frame and frame.hex().upper() for frame in frames)
            record_time = (
                None if micros is None else timestamp_at(micros // 1000 / 1000)
            )
            expected.append(
                (*position, *hex_frames, *key_fields, *counters, record_time)
            )
    assert rows(formats.output_wire_relay(spark, hostile_data)) == expected


def decode_expected_rows(data_dir):
    log_rows = get_sql_rows(
        data_dir, "SELECT partition_no, offset_no, key_bytes, value_bytes FROM wire_log"
    )
    for *position, key, value in log_rows:
        name, key_status = decode_frame(key, 11, "string")
        number, millis, value_status = decode_frame(value, 12, "int", "bigint")
        yield *position, name, number, millis, key_status, value_status


def test_wire_decode_matches_reference_decoder(spark, medium_data):
    assert rows(formats.wire_decode(spark, medium_data)) == sort_rows(
        decode_expected_rows(medium_data)
    )


def test_wire_encode_matches_reference_encoder(spark, hostile_data):
    records_df = formats.json_export(spark, hostile_data).withColumn(
        "ms", unix_millis("event_time")
    )
    expected = [
        (
            *position,
            None if name is None else encode_frame(11, name),
            encode_frame(12, value, millis) if has_payload else None,
        )
        for *position, name, has_payload, value, millis in rows(
            records_df.drop("event_time")
        )
        if not has_payload or None not in (value, millis)
    ]
    encoded_df = formats.wire_encode(spark, hostile_data)
    frames_df = encoded_df.select(
        *POSITION_COLUMNS, unhex("key_hex"), unhex("value_hex")
    )
    assert rows(frames_df) == sort_rows(expected)


def test_wire_tally_service_matches_reference_counts(spark, hostile_data):
    stream_times, counts = {}, {}
    for partition, _, name, value, millis, *statuses in decode_expected_rows(
        hostile_data
    ):
        if (
            statuses != ["ok", "ok"]
            or name == "None"
            or not 0 <= millis < 253_370_764_800_000
        ):
            continue
        if value % 3 and value % 5:
            continue
        stream_times[partition] = max(millis, stream_times.get(partition, 0))
        window_start = millis // 20_000 * 20
        if (window_start + 86_400) * 1000 > stream_times[partition]:
            counts.setdefault((name, window_start), [0, 0, 0])[
                (value % 5 == 0) + (value % 15 == 0)
            ] += 1
    expected = (
        (
            encode_frame(
                13,
                name,
                *(
                    f"{timestamp_at(window_start + s):%Y-%m-%dT%H:%M:%SZ}"
                    for s in (0, 20)
                ),
            ),
            encode_frame(14, *label_counts),
        )
        for (name, window_start), label_counts in counts.items()
    )
    assert rows(streams.wire_tally_service(spark, hostile_data)) == sorted(
        (key.hex().upper(), value.hex().upper()) for key, value in expected
    )
