"""What goes to and comes from Spark's Kafka connector. No broker is involved."""

import pytest
from pyspark.sql.functions import lit

from tallyweir.operators.tally import RESULT_SCHEMA
from tallyweir.schemas import INPUT_LOG, PRODUCER_STARTS, WIRE_LOG
from tallyweir.session import session_defaults
from tallyweir.sinks.topics import log_as_messages
from tallyweir.sources.formats import COUNTED_COLUMNS, get_format
from tallyweir.sources.topics import messages_as_log
from tallyweir.streaming.consumer import OutputTotals
from tallyweir.streaming.feed import start_feed
from tallyweir.streaming.job import stopping
from tallyweir.streaming.service import TallyService
from tallyweir.streaming.settings import StreamSettings
from tests.compare import rows
from tests.frames import encode_frame, decode_frame
from tests.harness import Harness
from tests.tables import timestamp_at, create_df, build_input_rows, write_parquet_file

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
MESSAGE_SCHEMA = f"""
    key binary, value binary, headers {HEADERS_TYPE},
    partition int, offset bigint, timestamp timestamp"""


def with_broker_metadata(messages):
    """Sent messages with what a broker adds to them."""
    placed = {
        "partition": lit(4),
        "offset": lit(2**40),
        "timestamp": lit(timestamp_at(3)),
    }
    if "headers" not in messages.columns:
        placed["headers"] = lit(None).cast(HEADERS_TYPE)
    return messages.withColumns(placed)


@pytest.mark.parametrize(
    ("name", "key", "value"),
    [
        ("wire", encode_frame(11, "é"), encode_frame(12, 15, 2000)),
        ("wire:1,100002,3,4", encode_frame(1, "é"), encode_frame(100_002, 15, 2000)),
        ("labelled-wire", encode_frame(11, "é"), encode_frame(15, 2)),
        ("labelled-wire:1,2+9,3,4", encode_frame(1, "é"), encode_frame(2, 2)),
        ("json", '{"name":"é"}'.encode(), b'{"value":15,"timestamp":2000}'),
    ],
)
def test_a_produced_message_is_read_as_the_record_it_was(spark, name, key, value):
    log_format = get_format(name)
    produced = log_format.encode(
        create_df(spark, INPUT_LOG, build_input_rows([("é", 15, timestamp_at(2))]))
    )
    messages = log_as_messages(produced, log_format.codec)
    assert rows(messages, "key", "value") == [(key, value)]

    records = log_format.decode(
        messages_as_log(with_broker_metadata(messages), log_format.codec)
    )
    assert rows(records, *COUNTED_COLUMNS) == [
        (4, 2**40, timestamp_at(3), "é", timestamp_at(2), "by15")
    ]


def test_record_time_survives_a_topic(spark):
    log_format = get_format("wire")
    times = [timestamp_at(-1.5), timestamp_at(1_743_120_001.234), None]
    log = create_df(
        spark,
        log_format.output_schema,
        [(0, 0, timestamp_at(9), b"", b"", t) for t in times],
    )
    received = messages_as_log(
        with_broker_metadata(log_as_messages(log, log_format.codec)), log_format.codec
    )
    assert rows(received, "record_time", "appended_at") == [
        (time, timestamp_at(3)) for time in times
    ]


def test_compatible_versions_are_read_from_one_log(spark):
    log = [
        (0, n, timestamp_at(0), encode_frame(11, "a"), encode_frame(n, 3, 0))
        for n in (12, 13, 268)
    ]
    wrong = "value_wrong_schema"
    expected = {"wire": [None, wrong, wrong], "wire:11,12+268,3,4": [None, wrong, None]}
    for name, reasons in expected.items():
        records = get_format(name).decode(create_df(spark, WIRE_LOG, log))
        assert [reason for _, reason in rows(records, "offset_no", "reason")] == reasons


def test_the_service_and_a_consumer_run_from_topic_to_topic(
    spark, tmp_path, monkeypatch
):
    # Parquet folders with the connector's columns stand in for the topics.
    monkeypatch.setattr("tallyweir.sources.topics.KAFKA", "parquet")
    monkeypatch.setattr("tallyweir.sinks.topics.KAFKA", "parquet")

    def run(job_type, pairs, **settings):
        folder = tmp_path / job_type.__name__
        messages = [
            (*pair, 0, offset, timestamp_at(offset))
            for offset, pair in enumerate(pairs)
        ]
        write_parquet_file(folder / "topic" / "0.parquet", MESSAGE_SCHEMA, messages)
        settings |= {
            "source_format": "kafka",
            "source_options": {"path": f"{folder}/topic"},
        }
        with session_defaults(spark, {"spark.sql.streaming.schemaInference": "true"}):
            return Harness(
                spark, folder, job_type, record_format="wire", **settings
            ).run()

    produced = [
        (encode_frame(11, "a"), encode_frame(12, value, 1000), None)
        for value in (3, 7, 5, 3)
    ]
    run(
        TallyService,
        produced,
        output_topic="counts",
        sink_options={"path": f"{tmp_path}/sent"},
    )
    messages = spark.read.parquet(f"{tmp_path}/sent").collect()
    sent = [(key, value, list(map(tuple, headers))) for key, value, headers in messages]
    key = encode_frame(13, "a", "1970-01-01T00:00:00Z", "1970-01-01T00:00:20Z")
    values = (encode_frame(14, *counts) for counts in ((1, 0, 0), (1, 1, 0), (2, 1, 0)))
    assert sent == [(key, value, [("record_time", b"1000")]) for value in values]
    assert run(OutputTotals, sent) == [("a", 1, 2, 1, 0)]


def test_the_live_feed_sends_frames_to_a_topic(spark, tmp_path, monkeypatch):
    # A Parquet folder stands in for the topic.
    monkeypatch.setattr("tallyweir.streaming.feed.KAFKA", "parquet")
    producers = write_parquet_file(
        tmp_path / "fleet", PRODUCER_STARTS, [(7, None, timestamp_at(0), 1, 201, None)]
    )
    settings = {"record_format": "wire", "sink_options": {"path": f"{tmp_path}/sent"}}
    with stopping(
        start_feed(spark, producers, "numbers", f"{tmp_path}/state", **settings)
    ) as feed:
        while not any(progress.numInputRows for progress in feed.recentProgress):
            assert not feed.awaitTermination(1)
    sent = rows(spark.read.parquet(f"{tmp_path}/sent"))
    numbers = {
        (key, decode_frame(value, 12, "int", "bigint")[0]) for key, value in sent
    }
    assert numbers == {(encode_frame(11, "client-7"), 0)}


def test_updates_are_sent_with_the_given_schema_ids(spark):
    log_format = get_format("wire:1,2,3,4")
    updates = log_format.encode_updates(
        create_df(spark, RESULT_SCHEMA, [("a", "b", "c", 1, 0, 70)])
    )
    messages = log_as_messages(updates, log_format.codec)
    assert rows(messages) == [
        (encode_frame(3, "a", "b", "c"), encode_frame(4, 1, 0, 70))
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"source_format": "kafka"},
        {"output_topic": "counts"},
        {"record_format": "wire:1,2"},
    ],
)
def test_formats_that_cannot_work_are_refused(settings):
    with pytest.raises(ValueError, match="record format must be"):
        StreamSettings("app", "in", "out", **settings)
