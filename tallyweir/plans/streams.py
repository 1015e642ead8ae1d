"""Run the streaming jobs over a replay of the archived logs, restarting after each slice."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from tallyweir.folders import scratch_folder
from tallyweir.functions.labels import LABELS
from tallyweir.operators.changelog import key_by_source_position
from tallyweir.operators.tally import RESULT_KEY
from tallyweir.plans.inputs import table, table_path
from tallyweir.session import new_workspace
from tallyweir.sources.replay import (
    SlicedLog,
    compute_arrival_boundaries,
    slice_count,
    slice_by_arrival,
    slice_by_offset,
)
from tallyweir.streaming import counts, monitors
from tallyweir.streaming.consumer import OutputTotals
from tallyweir.streaming.deadlines import PublishDeadlines
from tallyweir.streaming.open_windows import ExpiringWindows, OpenWindows
from tallyweir.streaming.runs import Job, delivered, run_on_feed, run_replay
from tallyweir.streaming.service import ChangelogService, TallyService
from tallyweir.streaming.settings import StreamSettings
from tallyweir.streaming.stages import CountingStage, LabellingStage
from tallyweir.windows import HOUR_MS, SECOND_MS, WindowSpec

# Minimum number of micro-batches in an archive replay.
MIN_SLICES = 3
# Initial start time of the application that reads from the latest offsets.
FIRST_START = datetime(2025, 3, 30, tzinfo=UTC)


def tally_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full application and return each window's latest update and update count."""
    return _get_latest_updates(
        _replay(spark, TallyService, _load_offset_slices(spark, data_dir))
    )


def guarded_tally_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``tally_service``, quarantining records timestamped over an hour after their arrival.

    This stops a producer whose clock runs far ahead from closing every window in its partition.
    """
    slices = _load_offset_slices(spark, data_dir)
    return _get_latest_updates(
        _replay(spark, TallyService, slices, max_lead_ms=HOUR_MS)
    )


def json_tally_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``tally_service`` with JSON keys and values for both input and output."""
    slices = _load_offset_slices(spark, data_dir, "json_log")
    return _get_latest_updates(
        _replay(spark, TallyService, slices, record_format="json")
    )


def wire_tally_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application on binary records and return each window's latest frames as hex."""
    slices = _load_offset_slices(spark, data_dir, "wire_log")
    service = _replay(spark, TallyService, slices, record_format="wire")
    return (
        service.updates.read()
        .groupBy("key_bytes")
        .agg(max_by("value_bytes", "offset_no").alias("value_bytes"))
        .select(
            F.hex("key_bytes").alias("key_hex"), F.hex("value_bytes").alias("value_hex")
        )
    )


def label_tally_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update that the counting stage publishes for records labelled upstream."""
    slices = _load_arrival_slices(spark, data_dir, "label_log")
    service = _replay(spark, ChangelogService, slices, record_format="labelled")
    return service.result().select(*RESULT_KEY, *LABELS, "update_no")


def stream_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of a stream that never drops late records."""
    service = _replay(spark, ChangelogService, _load_arrival_slices(spark, data_dir))
    return key_by_source_position(service.result())


def tally_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming window counts into a keyed table and return its contents."""
    return _replay(
        spark, counts.CountsTable, _load_arrival_slices(spark, data_dir)
    ).result()


def tally_state_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore counts from the output log, then add the counts from the input log."""
    job_factory = partial(
        counts.RestoredCounts, published=table_path(data_dir, "output_log")
    )
    return _replay(spark, job_factory, _load_arrival_slices(spark, data_dir)).result()


def tally_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of an application first started at ``FIRST_START`` from the latest offsets."""
    archive = table(spark, data_dir, "input_log")
    records_since_start = archive.filter(col("appended_at") >= lit(FIRST_START))
    boundaries = compute_arrival_boundaries(
        records_since_start, slice_count(records_since_start, MIN_SLICES - 1)
    )
    slices = slice_by_arrival(
        archive, [int(FIRST_START.timestamp()) * SECOND_MS, *boundaries]
    )
    job = _replay(spark, counts.CountsTable, slices, start_position="latest")
    return job.result().drop("record_time")


def stream_hopping_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time records in one-minute hopping windows that advance every 20 seconds."""
    window = WindowSpec.parse("60s", "20s")
    job = _replay(
        spark, counts.OnTimeCounts, _load_offset_slices(spark, data_dir), window=window
    )
    return job.result().drop("record_time")


def stream_grace_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of a stream whose state is bounded by a watermark."""
    job = _replay(spark, counts.GraceCounts, _load_arrival_slices(spark, data_dir))
    return job.result().drop("record_time")


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose grace period has passed, each published once."""
    return _replay(
        spark, counts.ClosedWindows, _load_arrival_slices(spark, data_dir)
    ).result()


def stream_redelivery_safe_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of a stream deduplicated by partition and offset."""
    job = _replay(
        spark, counts.RedeliverySafeCounts, _load_arrival_slices(spark, data_dir)
    )
    return job.result().drop("record_time")


def stream_window_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows still open in the stopped application's checkpointed state."""
    return _replay(spark, OpenWindows, _load_offset_slices(spark, data_dir)).result()


def stream_window_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window evicted from a partition's state, with the record that expired it."""
    return _replay(
        spark, ExpiringWindows, _load_offset_slices(spark, data_dir)
    ).result()


def stream_publish_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counted records whose result was not published within 30 seconds."""
    make_settings = _make_settings_factory(spark)
    log_names = ("input_log", "published_log")
    archives = [table(spark, data_dir, log) for log in log_names]
    num_slices = max(slice_count(archive, MIN_SLICES) for archive in archives)
    input_replay, published_replay = (
        delivered(slice_by_offset(archive, num_slices)) for archive in archives
    )
    with input_replay as input_paths, published_replay as published_paths:
        for input_path, published_path in zip(input_paths, published_paths):
            job = PublishDeadlines(
                spark, make_settings(input=input_path), published_path, 30 * SECOND_MS
            )
            job.catch_up()
    return job.result()


def label_wire_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of a stage that consumes only a separate labelling stage's binary frames."""
    make_labelling_settings = _make_settings_factory(spark)
    make_counting_settings = _make_settings_factory(spark)
    with delivered(_load_arrival_slices(spark, data_dir)) as input_paths:
        for input_path in input_paths:
            labelling_stage = LabellingStage(
                spark, make_labelling_settings(input=input_path)
            )
            labelling_stage.catch_up()
            settings = make_counting_settings(
                input=labelling_stage.labelled, record_format="labelled-wire"
            )
            counting_stage = CountingStage(spark, settings)
            counting_stage.catch_up()
    hex_columns = (
        F.hex(f"{name}_bytes").alias(f"{name}_hex") for name in ("key", "value")
    )
    return (
        counting_stage.result()
        .select(*hex_columns, "*")
        .drop("key_bytes", "value_bytes")
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert on the 25th record for each client and window."""
    job_factory = partial(monitors.BurstAlerts, limit=25)
    return _replay(spark, job_factory, _load_arrival_slices(spark, data_dir)).result()


def stream_client_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of client inactivity longer than ten minutes."""
    return _replay(
        spark, monitors.ClientSilences, _load_arrival_slices(spark, data_dir)
    ).result()


def stream_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's activity totals and its peak window by event count."""
    return _replay(
        spark, monitors.HourlyPeaks, _load_arrival_slices(spark, data_dir)
    ).result()


def stream_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients with approximately 0.1% or more of a day's rows."""
    job_factory = partial(monitors.HeavyHitters, resolution=1000)
    return _replay(spark, job_factory, _load_arrival_slices(spark, data_dir)).result()


def stream_output_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-client totals maintained by consuming the output log."""
    return _replay(
        spark, OutputTotals, _load_arrival_slices(spark, data_dir, "output_log")
    ).result()


def load_live_feed(spark: SparkSession, data_dir: str, seconds: int = 3) -> DataFrame:
    """Run every producer live for ``seconds`` and return the application's latest updates.

    Results are nondeterministic.
    """
    with scratch_folder(spark, "feed") as input_folder:
        service = TallyService(
            spark, _make_settings_factory(spark)(input=input_folder.path)
        )
        run_on_feed(service, table_path(data_dir, "producer_starts"), seconds)
    return _get_latest_updates(service)


def _load_arrival_slices(
    spark: SparkSession, data_dir: str, log: str = "input_log"
) -> SlicedLog:
    archive = table(spark, data_dir, log)
    return slice_by_arrival(
        archive, compute_arrival_boundaries(archive, slice_count(archive, MIN_SLICES))
    )


def _load_offset_slices(
    spark: SparkSession, data_dir: str, log: str = "input_log"
) -> SlicedLog:
    archive = table(spark, data_dir, log)
    return slice_by_offset(archive, slice_count(archive, MIN_SLICES))


def _replay(
    spark: SparkSession,
    job_type: Callable[[SparkSession, StreamSettings], Job],
    archive: SlicedLog,
    **settings,
) -> Job:
    """Replay an archive through a new application and return the stopped job."""
    make_settings = _make_settings_factory(spark)
    return run_replay(
        archive, lambda path: job_type(spark, make_settings(input=path, **settings))
    )


def _make_settings_factory(spark: SparkSession) -> Callable[..., StreamSettings]:
    return partial(
        StreamSettings,
        app_id=f"replay-{uuid.uuid4().hex}",
        output=new_workspace(spark, "stream"),
        start_position="earliest",
    )


def _get_latest_updates(service: TallyService) -> DataFrame:
    """Return the latest update and the update count for each key.

    The service writes each key to one partition, so the highest offset is the latest update.
    """
    latest_columns = (
        max_by(name, "offset_no").alias(name) for name in (*LABELS, "record_time")
    )
    return (
        service.result()
        .groupBy(*RESULT_KEY)
        .agg(*latest_columns, count("*").alias("updates"))
    )
