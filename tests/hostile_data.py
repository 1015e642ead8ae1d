"""A small synthetic dataset covering the edge cases that the schemas allow.

Arrival order differs from offset order, timestamps have microsecond precision and fall into a DST
gap, and offsets cross block boundaries. One constant timestamp and one heavily duplicated record
create skew, and some keys and values are deliberately corrupted.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tallyweir.schemas import TABLES
from tests.frames import encode_frame
from tests.tables import DAY_SECONDS, EPOCH, timestamp_at, write_parquet_file

START = datetime(2025, 3, 28, tzinfo=UTC)
NAMES = ("a", "A", "a ", "b", "", "none", "None ", 'q"\t\n', "é", "é", "ｃ", "🛰")
MISSING_NAMES = (None, "None")
VALUES = (*range(-6, 31), None, 2**31 - 1, -(2**31), 2**31 - 8)
FIRST_OFFSETS = {0: 2**17 - 90, 1: -40, 7: 2**33 - 30, 2**40: 2**20 - 100}


def write_adversarial_data(output_dir: Path, seed: int = 0) -> Path:
    rng = Random(seed)
    records = _generate_log_rows(rng, _generate_events(rng))
    tables = {
        "input_log": records,
        "wire_log": [(*row[:3], *_encode_as_frames(*row)) for row in records],
        "json_log": [(*row[:3], *_encode_as_json(*row)) for row in records],
        "label_log": _generate_log_rows(
            rng, [_random_labelled_record(rng) for _ in range(300)]
        ),
        "output_log": _generate_log_rows(
            rng, [_random_update(rng) for _ in range(400)]
        ),
        "producer_starts": [
            _random_producer_start(rng, run_id) for run_id in range(-3, 60)
        ],
        "offset_commits": [
            _random_commit(rng, commit_id, records) for commit_id in range(60)
        ],
        "deployments": [
            ("Hop", " 50s", "20 seconds ", "earliest"),
            ("hop", "1500", "700ms", "latest"),
            ("", None, None, "earliest"),
            ("a/b=%c", "2 days", "36h", None),
            ("007", "365d", "365 days", "Earliest"),
            ("too-long", "366d", "1d", "earliest"),
            ("huge", "9" * 30, "1s", "latest"),
            ("line-break", "20s\n", "20s", "latest"),
            ("wide-step", "5s", None, "latest"),
        ],
        "label_rules": [
            (1, "s", 2, -1, "rest"),
            (2, "s", 1, -(2**31), "extreme"),
            (3, "s", 1, 4, "None"),
            (4, "S", 1, 0, "never"),
            (5, "S", None, 2, "unranked"),
            (6, "S", -5, 7, ""),
            (7, "empty", 1, None, "x"),
        ],
        "events": [_random_other_event(rng, event_id // 2) for event_id in range(200)],
    }
    tables["published_log"] = _generate_published_records(Random(seed), records)
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_parquet_file(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                TABLES[name],
                rows[part::3],
            )
    return output_dir


def _random_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.06:
        return rng.choice(
            (
                None,
                EPOCH,
                timestamp_at(-0.0005),
                timestamp_at(-DAY_SECONDS),
                timestamp_at(5),
                timestamp_at(19.999999),
                timestamp_at(3000),
            )
        )
    hour = rng.choice((0, 23.99, 24, 50.5, 71.99, 72, 95))
    seconds = rng.choice(
        (0, 20, 60, 60.000001, 320, 340, 600, 660, rng.uniform(0, 2000))
    )
    return timestamp_at(hour * 3600 + seconds, START)


def _generate_events(rng: Random) -> list[tuple]:
    events = [
        (
            rng.choice(NAMES + MISSING_NAMES),
            (rng.choice(VALUES), _random_timestamp(rng)),
        )
        for _ in range(600)
    ]
    events += [(rng.choice(NAMES + MISSING_NAMES), None) for _ in range(5)]
    events += [
        ("frozen", (rng.choice(VALUES), timestamp_at(95 * 3600 + 7, START)))
        for _ in range(300)
    ]
    events += [("steady", (3, timestamp_at(step * 1000, START))) for step in range(150)]
    for link in range(4):
        shared_events = [
            (value, timestamp_at(3 * DAY_SECONDS + link * 50 + value, START))
            for value in range(9 + link % 3)
        ]
        events += [
            (f"relay-{link + side}", event)
            for event in shared_events
            for side in (0, 1)
        ]
    return events + rng.sample(events, 30)


def _generate_log_rows(rng: Random, messages: list[tuple]) -> list[tuple]:
    offsets, rows = dict(FIRST_OFFSETS), []
    for i, message in enumerate(rng.sample(messages, len(messages))):
        partition = rng.choice((0, *offsets))
        offsets[partition] += rng.choice((1,) * 30 + (2, 64, 65, 2**17))
        hours = round(96 * i / len(messages)) + rng.choice((0,) * 20 + (-30, 30))
        rows.append(
            (partition, offsets[partition], timestamp_at(hours * 3600, START), *message)
        )
    steady_rows = (row for row in rows if row[3] == "steady")
    return rows + rng.sample(rows, 25) + [next(steady_rows, rows[0])] * (len(rows) // 4)


def _to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def _encode_as_frames(partition, offset, appended_at, name, payload) -> tuple:
    key = None if name is None else encode_frame(11, name)
    value = (
        None
        if not payload or None in payload
        else encode_frame(12, payload[0], _to_epoch_millis(payload[1]))
    )
    corruption_case = offset % 41
    if corruption_case == 0:
        return key and key[:-1], value
    if corruption_case == 1:
        return key, encode_frame(12, 3, 253_370_764_800_000)
    return key, value and (
        value[:-1] if corruption_case == 2 else value + b"\xff" * (corruption_case == 3)
    )


def _encode_as_json(partition, offset, appended_at, name, payload) -> tuple:
    key = (
        None
        if name is None
        else json.dumps({"name": name}, ensure_ascii=offset % 2 == 0)
    )
    if payload is None:
        return key, None
    value = json.dumps(
        {"timestamp": payload[1] and _to_epoch_millis(payload[1]), "value": payload[0]}
    )
    corrupt_values = (
        value[:-1],
        f"{value} x",
        f"[{value}]",
        f'{{"value":3,"timestamp":{2**63 - 1}}}',
    )
    return key, (
        corrupt_values[offset % 41] if offset % 41 < len(corrupt_values) else value
    )


def _random_labelled_record(rng: Random) -> tuple:
    key = rng.choice((None, (None,), ("None",), ("a",), ("a",), ("A",), ("",)))
    label = rng.choice(("by3", "by5", "by15", "None") * 4 + ("BY3", "by5 ", "", None))
    return _random_timestamp(rng), key, rng.choice(((label,),) * 20 + (None,))


def _random_update(rng: Random) -> tuple:
    window_start = rng.choice(
        ("2025-03-28T00:00:00Z",) * 4 + ("2025-03-27T23:59:59.500Z", "17", None)
    )
    window_end = rng.choice(
        ("2025-03-28T00:00:20Z",) * 4 + ("2025-03-28T00:01:00Z", None)
    )
    key = (rng.choice(("a",) * 8 + NAMES + MISSING_NAMES), window_start, window_end)
    counters = tuple(rng.choice((0, 0, 0, 1, 1, 2, None)) for _ in range(3))
    return (
        _random_timestamp(rng),
        rng.choice((key,) * 30 + (None,)),
        rng.choice((counters,) * 4 + (None,)),
    )


def _generate_published_records(rng: Random, records: list[tuple]) -> list[tuple]:
    """Simulate the output of an app that ignores lateness, with data loss, delays and errors."""
    counts, rows = {}, []
    for _, _, appended_at, name, payload in sorted(records, key=lambda row: row[2]):
        value, event_time = payload or (None, None)
        if value is None or event_time is None or (value % 3 and value % 5):
            continue
        window_start = timestamp_at(_to_epoch_millis(event_time) // 20_000 * 20)
        key = (
            name,
            *(
                f"{timestamp_at(seconds, window_start):%Y-%m-%dT%H:%M:%SZ}"
                for seconds in (0, 20)
            ),
        )
        label_index = (value % 5 == 0) + (value % 15 == 0) if rng.random() < 0.9 else 0
        counts.setdefault(key, [0, 0, 0])[label_index] += 1
        counters = tuple(count or rng.choice((0, None)) for count in counts[key])
        faulty_updates = (
            (key, None),
            (None, counters),
            ((name, "0", "20000"), counters),
        )
        update = rng.choice(((key, counters),) * 20 + faulty_updates)
        delay = rng.choice((0, 1, 1, 30, 30.000001, 1200, -5))
        rows.append(
            (
                rng.randrange(3),
                len(rows),
                timestamp_at(delay, appended_at),
                event_time,
                *update,
            )
        )
    return rows + rows[::40]


def _random_producer_start(rng: Random, run_id: int) -> tuple:
    return (
        run_id,
        rng.choice((*NAMES[:5], *MISSING_NAMES, "frozen", "steady")),
        _random_timestamp(rng) or START,
        rng.choice((None, None, 1, 10, 0, -1, 2**31 - 1)),
        rng.choice((None, None, 1, 20_000, 0, -1, 2**31 - 1)),
        rng.choice((True, False, None)),
    )


def _random_commit(rng: Random, commit_id: int, records: list[tuple]) -> tuple:
    partition, offset, *_ = rng.choice(records)
    return (
        commit_id,
        rng.choice(("Hop", "hop", "HOP", "", "007")),
        rng.choice((partition,) * 10 + (99,)),
        offset + rng.choice((0, 0, 0, 1, 63, 2**40, -(2**40))),
        timestamp_at(rng.choice((-40, 0, 10, 48, 48, 90, 200)) * 3600, START),
    )


def _random_other_event(rng: Random, event_id: int) -> tuple:
    event_time = _random_timestamp(rng)
    boundary_values = (2.0**31 + 1, 2.0**31 - 1.5, -(2.0**31) - 0.5)
    edge_cases = (None, float("nan"), float("inf"), -0.5, -2.5, *boundary_values)
    value = rng.choice((*edge_cases, *(rng.uniform(0, 30) for _ in range(8))))
    user_id = rng.choice((1, -2, None, 2**40))
    return event_id, event_time and event_time.replace(tzinfo=None), user_id, "x", value
