"""Stream monitoring jobs: burst alerts, client inactivity, hourly peaks and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from tallyweir.functions.labels import int32_counters
from tallyweir.functions.times import period_start, add_millis, utc_date
from tallyweir.operators.activity import PAUSE_SCHEMA, aggregate_bursts, pauses
from tallyweir.operators.changelog import with_running_counts
from tallyweir.operators.records import is_usable, filter_has_client
from tallyweir.operators.sketches import (
    HEAVY_HITTER_SCHEMA,
    get_heavy_hitters,
    merge_heavy_hitters,
)
from tallyweir.operators.tally import (
    CELL_KEY,
    COUNTER_COLUMNS,
    cell_counts,
    with_windows,
)
from tallyweir.schemas import ARRIVAL_ORDER, LOG_COLUMNS
from tallyweir.session import cached
from tallyweir.sinks.tables import (
    AppendLog,
    KeyedTable,
    PartitionedTable,
    bucket_partition_sql,
)
from tallyweir.sources.formats import COUNTED_COLUMNS
from tallyweir.streaming.job import MicroBatchJob, drain
from tallyweir.streaming.settings import StreamSettings
from tallyweir.streaming.state import CLIENT_BUCKETS, STATES_KEPT
from tallyweir.windows import HOUR_MS, MINUTE_MS


class BurstAlerts(MicroBatchJob):
    """Append to ``alerts`` the record that brings a client's count in a window to ``limit``."""

    schema = """
        client_name string, window_start timestamp, partition_no bigint, offset_no bigint,
        appended_at timestamp, by3 int, by5 int, by15 int"""

    def __init__(self, spark: SparkSession, settings: StreamSettings, limit: int = 25):
        super().__init__(spark, settings)
        self.limit = limit
        self.alerts = AppendLog(self.output / "alerts", self.schema)

    def transform(self, log_df: DataFrame) -> DataFrame:
        records_df = with_windows(
            self.counted(log_df).select(*COUNTED_COLUMNS), self.window
        )
        totals_df = records_df.groupBy(*CELL_KEY).agg(
            struct(*cell_counts()).alias("total")
        )
        # Union the records with the new totals so each cell's previous counts can be derived.
        return records_df.unionByName(totals_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_counts = (
            (col("total")[name] - col(name)).alias(name) for name in COUNTER_COLUMNS
        )
        with cached(batch_df):
            records_df = batch_df.filter(isnull("total")).drop("total")
            limit_reached_df = batch_df.filter(
                col("total.events") >= self.limit
            ).select(*CELL_KEY, "total")
            max_events = limit_reached_df.agg(
                zeroifnull(F.max("total.events"))
            ).first()[0]
            # Only cells that first reach the limit in this batch need their records sorted.
            triggered_df = (
                records_df.groupBy(*CELL_KEY)
                .agg(*cell_counts())
                .join(limit_reached_df, list(CELL_KEY))
                .select(*CELL_KEY, *prior_counts)
                .filter(col("events") < self.limit)
            )
            candidates_df = records_df.join(triggered_df, list(CELL_KEY), "semi")
            counts_df = with_running_counts(
                candidates_df, ARRIVAL_ORDER, earlier=triggered_df, cell_rows=max_events
            )
            alerts_df = counts_df.filter(col("events") == self.limit)
            self.alerts.append(
                alerts_df.select(*CELL_KEY, *LOG_COLUMNS, *int32_counters()), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


class ClientSilences(MicroBatchJob):
    """Track each client's event-time gaps longer than ``gap_ms`` in the ``silences`` table.

    Late records can shorten, split or remove a gap. The table also serves as the job's state, since
    the gaps imply when a client was active. A batch touches only the ``buckets`` of its clients.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        gap_ms: int = 10 * MINUTE_MS,
        buckets: int = CLIENT_BUCKETS,
    ):
        super().__init__(spark, settings)
        self.gap_ms = gap_ms
        bucket_sql = bucket_partition_sql("client_name", buckets)
        self.pauses = PartitionedTable(
            self.output / "silences", PAUSE_SCHEMA, bucket_sql, STATES_KEPT
        )

    def fixed_settings(self) -> dict:
        return {
            **super().fixed_settings(),
            "gap_ms": self.gap_ms,
            "part": self.pauses.part,
        }

    def transform(self, log_df: DataFrame) -> DataFrame:
        return self.decoded(log_df).select("client_name", "event_time", "appended_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        max_append_time = greatest(
            F.max(unix_micros("appended_at")), lit(self._log_time(batch_id))
        )
        (log_time,) = batch_df.agg(max_append_time).first()
        with cached(
            aggregate_bursts(batch_df.filter(is_usable()), self.gap_ms)
        ) as bursts_df:
            clients_df = bursts_df.select("client_name").distinct()
            partitions = self.pauses.parts_of(bursts_df)
            stored_df = self.pauses.read(batch_id, partitions)
            matched_df, unmatched_df = (
                stored_df.join(clients_df, "client_name", how)
                for how in ("semi", "anti")
            )
            updated_df = pauses(bursts_df, self.gap_ms, matched_df).unionByName(
                unmatched_df
            )
            self.pauses.replace(
                updated_df, batch_id, partitions, note={"log_time_micros": log_time}
            )

    def result(self) -> DataFrame:
        """Return the inactivity gaps. Ongoing gaps have a null ``resumed_at``."""
        next_batch_id = self.pauses.next_number()
        log_time = timestamp_micros(lit(self._log_time(next_batch_id)).cast("long"))
        is_overdue = add_millis("last_seen", self.gap_ms) < log_time
        return self.pauses.read(next_batch_id).filter(
            col("last_seen").isNotNull() & (col("resumed_at").isNotNull() | is_overdue)
        )

    def _log_time(self, batch_id: int) -> int | None:
        return (
            self.pauses.commits.note(batch_id - 1)["log_time_micros"]
            if batch_id
            else None
        )


class HourlyPeaks(MicroBatchJob):
    """Track each hour's cell count, event count and peak cell in the ``hours`` table.

    The first stage is a streaming count per cell (client and window). The second merges only each
    batch's deltas, so a cell updated in several batches is counted once.
    """

    schema = """
        hour_start timestamp, cells bigint, events bigint,
        peak_events bigint, peak_window_start timestamp, peak_client string"""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.hours = KeyedTable(self.output / "hours", self.schema, ["hour_start"])

    def transform(self, log_df: DataFrame) -> DataFrame:
        records_df = with_windows(self.counted(log_df), self.window).select(*CELL_KEY)
        totals_df = records_df.groupBy(*CELL_KEY).agg(count("*").alias("size"))
        # Union the records with the new totals so each cell's delta can be derived.
        return totals_df.unionByName(records_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.hours.commits:
            drain(batch_df)
            return
        total_events = F.max("size")
        new_events = count_if(col("size").isNull())
        changed_cells_df = batch_df.groupBy(
            col("window_start").alias("peak_window_start"),
            col("client_name").alias("peak_client"),
        ).agg(
            (total_events == new_events).cast("long").alias("cells"),
            new_events.alias("events"),
            total_events.alias("peak_events"),
        )
        hour = period_start("peak_window_start", HOUR_MS)
        with cached(
            self._merged(changed_cells_df.withColumn("hour_start", hour))
        ) as changes_df:
            stored_df = self.hours.read(batch_id, keys=changes_df.select("hour_start"))
            self.hours.upsert(self._merged(changes_df.unionByName(stored_df)), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()

    @staticmethod
    def _merged(partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates by hour.

        Counts only increase, so an hour's peak is the maximum of its old peak and its changed cells.
        """
        peak = F.min(struct(-col("peak_events"), "peak_window_start", "peak_client"))
        return partials_df.groupBy("hour_start").agg(
            F.sum("cells").alias("cells"),
            F.sum("events").alias("events"),
            F.max("peak_events").alias("peak_events"),
            peak["peak_window_start"].alias("peak_window_start"),
            peak["peak_client"].alias("peak_client"),
        )


class HeavyHitters(MicroBatchJob):
    """Track each date's most frequent clients in sketches of fewer than ``resolution`` counters."""

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, resolution: int = 1000
    ):
        super().__init__(spark, settings)
        self.resolution = resolution
        self.summaries = KeyedTable(
            self.output / "summaries", HEAVY_HITTER_SCHEMA, ["log_date"]
        )

    def fixed_settings(self) -> dict:
        return {**super().fixed_settings(), "resolution": self.resolution}

    def transform(self, log_df: DataFrame) -> DataFrame:
        records_df = filter_has_client(self.decoded(log_df))
        return records_df.select(
            utc_date("appended_at").alias("log_date"), "client_name"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delta_df = batch_df.groupBy("log_date", "client_name").agg(
            count("*").alias("rows")
        )
        with cached(delta_df):
            stored_df = self.summaries.read(
                batch_id, keys=delta_df.select("log_date").distinct()
            )
            self.summaries.upsert(
                merge_heavy_hitters(stored_df, delta_df, self.resolution), batch_id
            )

    def result(self) -> DataFrame:
        return get_heavy_hitters(self.summaries.read(), self.resolution)
