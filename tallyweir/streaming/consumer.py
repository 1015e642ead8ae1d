"""A streaming consumer of the published updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from tallyweir.functions.labels import LABELS
from tallyweir.operators.tally import RESULT_KEY, RESULT_SCHEMA
from tallyweir.operators.updates import (
    CLIENT_TOTAL_COLUMNS,
    contribution_to_totals,
    flatten_updates,
    get_latest_per_key,
)
from tallyweir.schemas import POSITION_COLUMNS
from tallyweir.session import cached
from tallyweir.sinks.tables import (
    PartitionedTable,
    bucket_partition_sql,
    text_hour_partition_sql,
)
from tallyweir.streaming.job import MicroBatchJob
from tallyweir.streaming.settings import StreamSettings
from tallyweir.streaming.state import CLIENT_BUCKETS, STATES_KEPT

_KEY_SCHEMA = (
    f"{RESULT_SCHEMA}, partition_no bigint, offset_no bigint, is_delete boolean"
)
_TOTALS_SCHEMA = (
    "client_name string, windows bigint, by3 bigint, by5 bigint, by15 bigint"
)


class OutputTotals(MicroBatchJob):
    """Consume an output log and maintain per-client ``totals`` over all non-deleted keys.

    Updates are upserted by key, so only the delta is applied to the totals. Deleted keys remain in
    state as tombstones with their log position, so older updates arriving late are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        buckets: int = CLIENT_BUCKETS,
    ):
        super().__init__(spark, settings)
        hour_sql = text_hour_partition_sql("window_start")
        bucket_sql = bucket_partition_sql("client_name", buckets)
        self.keys = PartitionedTable(
            self.state / "keys", _KEY_SCHEMA, hour_sql, STATES_KEPT
        )
        self.totals = PartitionedTable(
            self.output / "totals", _TOTALS_SCHEMA, bucket_sql, STATES_KEPT
        )

    def fixed_settings(self) -> dict:
        return {**super().fixed_settings(), "part": self.totals.part}

    @property
    def input_schema(self) -> str:
        return self.format.output_schema

    def transform(self, log: DataFrame) -> DataFrame:
        updates = flatten_updates(self.format.decode_updates(log))
        return updates.select(
            *RESULT_KEY, *POSITION_COLUMNS, *LABELS, "is_delete", "record_time"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        update = struct(*POSITION_COLUMNS, *LABELS, "is_delete")
        with cached(
            get_latest_per_key(batch).select(*RESULT_KEY, update.alias("arrived"))
        ) as incoming:
            partitions = self.keys.parts_of(incoming)
            stored = self.keys.read(batch_id, partitions).select(
                *RESULT_KEY, update.alias("old")
            )
            joined = incoming.join(stored, list(RESULT_KEY), "full")
            with cached(joined.withColumn("new", greatest("arrived", "old"))) as merged:
                self.keys.replace(
                    merged.select(*RESULT_KEY, "new.*"), batch_id, partitions
                )
                self._add_to_totals(
                    merged.filter(~col("new").eqNullSafe(col("old"))), batch_id
                )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _add_to_totals(self, changes: DataFrame, batch_id: int) -> None:
        new = contribution_to_totals(col("new"))
        old = contribution_to_totals(col("old"))
        partitions = self.totals.parts_of(changes)
        totals = (
            changes.select(
                "client_name",
                *((new[c] - old[c]).alias(c) for c in CLIENT_TOTAL_COLUMNS),
            )
            .unionByName(self.totals.read(batch_id, partitions))
            .groupBy("client_name")
            .agg(*(F.sum(c).alias(c) for c in CLIENT_TOTAL_COLUMNS))
        )
        self.totals.replace(totals.filter(col("windows") > 0), batch_id, partitions)
