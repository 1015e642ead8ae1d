"""A job that generates input for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir import schemas
from tallyweir.sinks.tables import publish_table
from tallyweir.sources.files import read_files
from tallyweir.sources.formats import get_format
from tallyweir.sources.generator import (
    as_input_log,
    validate_producers,
    generate_events,
)


def generate_load(
    spark: SparkSession,
    producers: str,
    output: str,
    seed: int = 0,
    events_each: int = 100,
    partitions: int = 32,
    record_format: str = "typed",
) -> DataFrame:
    """Generate a deterministic input log for the given producers and write it to ``log``.

    Producers whose settings cannot generate events are written to ``invalid_producers``.
    """
    producers_df = read_files(spark, producers, schemas.PRODUCER_STARTS)
    log_df = as_input_log(generate_events(producers_df, events_each, seed), partitions)
    invalid_df = validate_producers(producers_df).filter(col("reason").isNotNull())
    publish_table(invalid_df, f"{output}/invalid_producers")
    return publish_table(get_format(record_format).encode(log_df), f"{output}/log")
