"""Command options from CLI flags, environment variables and a TOML file, in order of precedence."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any, NamedTuple

from tallyweir.windows import parse_duration

ENVIRONMENT_PREFIX = "TALLYWEIR_"


class Option(NamedTuple):
    """Help text and parser for a job parameter."""

    help: str
    parse: Callable[[Any], Any] = str


def flatten_options(options: Mapping[str, Any] | str) -> dict[str, str]:
    """Flatten a nested mapping or TOML string into dotted keys and string values for Spark."""
    flattened = {}
    for name, value in (
        tomllib.loads(options) if isinstance(options, str) else options
    ).items():
        if isinstance(value, Mapping):
            flattened |= {
                f"{name}.{subkey}": subvalue
                for subkey, subvalue in flatten_options(value).items()
            }
        else:
            flattened[name] = (
                str(value).lower() if isinstance(value, bool) else str(value)
            )
    return flattened


def _parse_duration_option(value: str | int) -> int:
    return parse_duration(str(value))


def _parse_int_list(value: str | list[int]) -> list[int]:
    return list(map(int, value.split(",") if isinstance(value, str) else value))


def _parse_date(value: str | date) -> date:
    return date.fromisoformat(str(value))


def _parse_timestamp(value: str | date) -> datetime:
    timestamp = datetime.fromisoformat(str(value))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "input": Option("file, folder or topic of the log to read"),
    "output": Option("folder below which the job writes its tables"),
    "window_size": Option(
        "length of a window, like '20 seconds', '1h' or '1500' (default 20s)"
    ),
    "window_step": Option("time between the starts of two windows (default 20s)"),
    "window_grace": Option(
        "time a window stays open after its end (default 24h less its size)"
    ),
    "record_format": Option(
        "typed, labelled, json, wire, labelled-wire, or like wire:1,2+7,3,4"
    ),
    "app_id": Option("the application's name, which also names its state"),
    "start_position": Option("where to begin at the first start: latest or earliest"),
    "source_format": Option(
        "Spark data source that reads the input: a file format, or kafka"
    ),
    "source_options": Option(
        "its options as TOML, like 'maxFilesPerTrigger=100'", flatten_options
    ),
    "output_topic": Option("topic to which the service also sends its updates"),
    "sink_format": Option(
        "Spark data source that takes the feed: a file format, or kafka"
    ),
    "sink_options": Option(
        "options of the topic's or the feed's sink, as TOML", flatten_options
    ),
    "max_lead_ms": Option(
        "reject records dated further than this after their arrival",
        _parse_duration_option,
    ),
    "state": Option("folder that holds the state of streaming jobs"),
    "input_partitions": Option(
        "no window expires until this many partitions are seen", int
    ),
    "output_partitions": Option("partitions of the output log", int),
    "partitions": Option("partitions of the log to write", int),
    "published": Option("output log that an application has published"),
    "commits": Option("table of saved read positions"),
    "deployments": Option("table of the applications' settings"),
    "producers": Option("table of producer starts"),
    "day": Option("UTC arrival date to load, like 2025-03-28", _parse_date),
    "test_from": Option(
        "start of the test period, in UTC unless it has an offset", _parse_timestamp
    ),
    "seed": Option("seed of the random draws", int),
    "events_each": Option("events per producer", int),
    "interval": Option("time between micro-batches, like '10 seconds'"),
    "limit": Option("count in one window that raises an alert", int),
    "deadline_ms": Option(
        "time within which a record's result must be published", _parse_duration_option
    ),
    "buckets": Option("parts into which a table of clients is hashed", int),
    "key_ids": Option(
        "accepted schema ids of keys, like 11,267; the first is written",
        _parse_int_list,
    ),
    "value_ids": Option("accepted schema ids of values, likewise", _parse_int_list),
    "gap_ms": Option("pause that counts as a silence", _parse_duration_option),
    "resolution": Option("report clients above about one part in this many", int),
    "table": Option("folder of a table or log that a job wrote"),
    "data": Option("folder that holds the data set's tables"),
}


def setting_name(parameter: str) -> str:
    """Return a parameter's user-facing name, dropping ``_ms`` since durations include a unit."""
    return parameter.removesuffix("_ms")


def resolve_options(
    parameters: Iterable[str],
    flags: Mapping[str, Any],
    environment: Mapping[str, str],
    config_file: str | None = None,
) -> dict[str, Any]:
    """Parse each parameter from its highest-precedence source, omitting unset parameters."""
    file_config = (
        tomllib.loads(Path(config_file).read_text("utf-8")) if config_file else {}
    )
    if unknown_keys := set(file_config) - {
        setting_name(parameter) for parameter in OPTIONS
    }:
        raise ValueError(
            f"unknown settings in {config_file}: {', '.join(sorted(unknown_keys))}"
        )
    resolved = {}
    for parameter in parameters:
        name = setting_name(parameter)
        env_var = ENVIRONMENT_PREFIX + name.upper()
        candidates = (flags.get(name), environment.get(env_var), file_config.get(name))
        raw_value = next((value for value in candidates if value is not None), None)
        if raw_value is not None:
            resolved[parameter] = OPTIONS[parameter].parse(raw_value)
    return resolved
