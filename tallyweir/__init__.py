"""Batch and streaming Spark jobs for keyed event-time window counts over partitioned logs."""

from tallyweir.functions.labels import Rule
from tallyweir.operators.records import flatten_input, records_from
from tallyweir.pipeline import build_pipeline
from tallyweir.session import build_session
from tallyweir.sinks.tables import read_table
from tallyweir.windows import WindowSpec

__all__ = [
    "Rule",
    "WindowSpec",
    "build_pipeline",
    "build_session",
    "flatten_input",
    "read_table",
    "records_from",
]
