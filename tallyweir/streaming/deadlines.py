"""Monitor publish deadlines by reconciling an application's input and output streams."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyweir.operators.reconciliation import (
    FACT_SCHEMA,
    keep_first_publications,
    missed_deadlines,
    to_publication_facts,
)
from tallyweir.operators.tally import RESULT_KEY, window_bounds
from tallyweir.operators.updates import flatten_updates
from tallyweir.schemas import LOG_COLUMNS
from tallyweir.session import cached, materialize
from tallyweir.sinks.tables import MAX_PARTS, PartitionedTable, text_hour_partition_sql
from tallyweir.streaming.job import MicroBatchJob
from tallyweir.streaming.settings import StreamSettings
from tallyweir.streaming.state import STATES_KEPT, PartitionStreamTimes
from tallyweir.windows import SECOND_MS

_MISS_SCHEMA = """
    client_name string, window_start string, window_stop string,
    update_no bigint, arrived_at timestamp, published_at timestamp"""

# Number of fact partitions per hour. Each batch rewrites only one of them, chosen round-robin.
_LAYERS = 4


class PublishDeadlines(MicroBatchJob):
    """Maintain ``misses``: counted records with no result in the ``published`` log by the deadline.

    Either stream may lag the other. Both are reduced to facts partitioned by window hour, and each
    batch re-evaluates the keys it affects, retracting misses that turn out to be false positives.
    Late records affect most hours, so a batch avoids re-evaluating or rewriting whole hours. Stored
    facts are read only for keys with new records; keys with only new updates are checked against
    the stored misses.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        published: str,
        deadline_ms: int = 30 * SECOND_MS,
    ):
        super().__init__(spark, settings)
        self.published = published
        self.deadline_ms = deadline_ms
        self.clocks = PartitionStreamTimes(self.state / "clocks", self.window)
        hour_sql = text_hour_partition_sql("window_start")
        schema = f"{FACT_SCHEMA}, layer int"
        partition_sql = f"layer * {MAX_PARTS} + {hour_sql}"
        self.facts = PartitionedTable(
            self.state / "facts", schema, partition_sql, STATES_KEPT
        )
        self.misses = PartitionedTable(
            self.output / "misses", _MISS_SCHEMA, hour_sql, STATES_KEPT
        )

    def fixed_settings(self) -> dict:
        return {**super().fixed_settings(), "deadline_ms": self.deadline_ms}

    def transform(self, log: DataFrame) -> DataFrame:
        output_log = self.follow(self.published, self.format.output_schema, "earliest")
        facts = to_publication_facts(
            flatten_updates(self.format.decode_updates(output_log))
        )
        records = self.counted(log).select(*LOG_COLUMNS, "client_name", "event_time")
        fact_structs = facts.select(struct("*").alias("fact"))
        return records.unionByName(fact_structs, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(self._new_facts(batch, batch_id)) as new_facts:
            agg_exprs = count("*").alias("count"), bool_or(isnull("total")).alias(
                "has_arrival"
            )
            keys = materialize(new_facts.groupBy(*RESULT_KEY).agg(*agg_exprs))
            hours = self.misses.parts_of(keys)
            self._add_facts(new_facts, batch_id, hours)
            misses = self._misses_after(new_facts, keys, batch_id, hours)
            self.misses.replace(misses, batch_id, hours, one_pass=True)

    def result(self) -> DataFrame:
        return self.misses.read()

    def _new_facts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        on_time_records = self.clocks.admit(
            batch.filter(isnull("fact")).drop("fact"), batch_id
        )
        bounds = window_bounds(self.window.size_ms)
        arrivals = on_time_records.select(
            "client_name", *bounds, col("appended_at").alias("at")
        )
        # total is never null here. fillna tells the optimizer, saving a scan of updates for arrivals.
        published = (
            batch.filter(isnotnull("fact")).select("fact.*").fillna({"total": 0})
        )
        facts = keep_first_publications(
            published.unionByName(arrivals, allowMissingColumns=True)
        )
        # Without this projection, Spark flattens the union into the next one, causing a cache miss.
        return facts.select(*facts.columns)

    def _add_facts(
        self, new_facts: DataFrame, batch_id: int, hours: Collection[int]
    ) -> None:
        layer = batch_id % _LAYERS
        partitions = _get_fact_partitions(hours, [layer])
        facts = new_facts.unionByName(
            self.facts.read(batch_id, partitions).drop("layer")
        )
        self.facts.replace(
            facts.withColumn("layer", lit(layer)), batch_id, partitions, one_pass=True
        )

    def _misses_after(
        self,
        new_facts: DataFrame,
        keys: DataFrame,
        batch_id: int,
        hours: Collection[int],
    ) -> DataFrame:
        """Return all misses in ``hours``, given the batch's ``keys`` with their fact ``count``."""
        arrival_hour = when(col("has_arrival"), expr(self.misses.part))
        max_new_rows, arrival_hours = keys.agg(
            F.max("count"), collect_set(arrival_hour)
        ).first()
        stored = materialize(self._needed_state(keys, batch_id, hours, arrival_hours))

        is_affected = isnotnull("has_arrival")
        is_miss = isnotnull("update_no")
        row_count = (count("*") + count_if(is_miss)).alias("count")
        max_stored_rows = _get_max_count(
            stored.filter(is_affected).groupBy(*RESULT_KEY).agg(row_count)
        )
        max_rows_per_key = (max_new_rows or 0) + max_stored_rows

        facts = new_facts.unionByName(
            stored.filter(~is_miss).select(*new_facts.columns)
        )
        misses = stored.filter(is_miss).withColumnRenamed("at", "arrived_at")
        updated_misses = missed_deadlines(
            facts, self.deadline_ms, max_rows_per_key, misses.filter(is_affected)
        )
        return updated_misses.unionByName(
            misses.filter(~is_affected).select(*updated_misses.columns)
        )

    def _needed_state(
        self,
        keys: DataFrame,
        batch_id: int,
        hours: Collection[int],
        arrival_hours: Collection[int],
    ) -> DataFrame:
        """Load stored facts for keys with new input records, and stored misses for all other keys.

        ``has_arrival`` is null for keys that are not in the batch's ``keys``.
        """
        facts = self.facts.read(
            batch_id, _get_fact_partitions(arrival_hours, range(_LAYERS))
        ).drop("layer")
        misses = self.misses.read(batch_id, hours).withColumnRenamed("arrived_at", "at")
        is_fact = isnull("update_no")
        # Use a shuffle hash join to avoid sorting the many stored rows of unaffected keys.
        return (
            facts.unionByName(misses, allowMissingColumns=True)
            .join(keys.drop("count").hint("shuffle_hash"), list(RESULT_KEY), "left")
            .filter(when(col("has_arrival"), is_fact).otherwise(~is_fact))
        )


def _get_fact_partitions(hours: Collection[int], layers: Iterable[int]) -> set[int]:
    return {layer * MAX_PARTS + hour for layer in layers for hour in hours}


def _get_max_count(key_counts: DataFrame) -> int:
    return key_counts.agg(F.max("count")).first()[0] or 0
