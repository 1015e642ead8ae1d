"""Bounded runs of a streaming job: replay an archive, or consume the live feed for a set time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql.streaming import StreamingQuery

from tallyweir.folders import scratch_folder
from tallyweir.session import WRITE_DEFAULTS, session_defaults
from tallyweir.sources.replay import SLICE_COLUMN, SlicedLog
from tallyweir.streaming.feed import start_feed
from tallyweir.streaming.job import StreamJob, stopping

Job = TypeVar("Job", bound=StreamJob)

_POLL_SECONDS = 0.05

# Concurrent writers avoid a sort by letting a task keep one file open per slice.
_SLICE_WRITE_DEFAULTS = {
    **WRITE_DEFAULTS,
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def run_replay(archive: SlicedLog, job_factory: Callable[[str], Job]) -> Job:
    """Replay an archive slice by slice, calling ``job_factory`` with each input path.

    Every run after the first resumes from saved state alone. Returns the stopped job.
    """
    with delivered(archive) as input_paths:
        for path in input_paths:
            job = job_factory(path)
            job.catch_up()
    return job


@contextmanager
def delivered(archive: SlicedLog) -> Iterator[list[str]]:
    """Stage an archive in one pass, partitioned by slice, and yield the input paths for the runs.

    Each path matches one slice and the previous one, so no micro-batch sees a partial slice.
    The staged files are deleted on exit.
    """
    spark = archive.rows.sparkSession
    slice_dirs = [f"{SLICE_COLUMN}={n}" for n in range(archive.slices)]
    with scratch_folder(spark, "replay") as staging_dir:
        with session_defaults(spark, _SLICE_WRITE_DEFAULTS):
            archive.rows.write.parquet(
                staging_dir.path, mode="append", partitionBy=SLICE_COLUMN
            )
        for slice_dir in slice_dirs:
            (staging_dir / slice_dir).create()
        pairs = (slice_dirs[max(0, n - 1) : n + 1] for n in range(archive.slices))
        yield [f"{staging_dir}/{{{','.join(pair)}}}" for pair in pairs]


def run_on_feed(job: StreamJob, producers: str, seconds: int) -> None:
    """Run a job until the live feed has sent at least ``seconds`` worth of records."""
    feed = start_feed(
        job.spark, producers, job.settings.input, (job.state / "feed").path
    )
    with stopping(feed), stopping(job.start()) as query:
        while _seconds_sent(feed) < seconds and not feed.awaitTermination(
            _POLL_SECONDS
        ):
            pass
        feed.stop()
        query.processAllAvailable()


def _seconds_sent(feed: StreamingQuery) -> int:
    progress = feed.lastProgress
    return int(progress.sources[0].endOffset) if progress else 0
