"""Command-line interface with one subcommand per job. Flags are derived from job parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallyweir.jobs import (
    catching_up,
    conversions,
    counting,
    load,
    maintenance,
    training,
)
from tallyweir.options import ENVIRONMENT_PREFIX, OPTIONS, resolve_options, setting_name
from tallyweir.plans.catalog import discover_plans
from tallyweir.session import build_session
from tallyweir.sinks.tables import publish_table, read_table, superseded_folders
from tallyweir.streaming import (
    consumer,
    counts,
    deadlines,
    feed,
    monitors,
    open_windows,
    service,
    stages,
)
from tallyweir.streaming.job import StreamJob, stopping_all
from tallyweir.streaming.settings import StreamSettings
from tallyweir.windows import WindowSpec

logger = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {
    "serve": service.TallyService,
    "stream-changelog": service.ChangelogService,
    "stream-counts": counts.CountsTable,
    "stream-on-time": counts.OnTimeCounts,
    "stream-grace": counts.GraceCounts,
    "stream-closed": counts.ClosedWindows,
    "stream-redelivery-safe": counts.RedeliverySafeCounts,
    "stream-restored": counts.RestoredCounts,
    "stream-open-windows": open_windows.OpenWindows,
    "stream-expiry": open_windows.ExpiringWindows,
    "stream-label": stages.LabellingStage,
    "stream-count-labels": stages.CountingStage,
    "stream-deadlines": deadlines.PublishDeadlines,
    "stream-alerts": monitors.BurstAlerts,
    "stream-silences": monitors.ClientSilences,
    "stream-peaks": monitors.HourlyPeaks,
    "stream-heavy-clients": monitors.HeavyHitters,
    "stream-totals": consumer.OutputTotals,
    "feed": feed.start_feed,
    "generate": load.generate_load,
    "backfill": counting.backfill,
    "count-json": counting.count_json,
    "count-deployments": counting.count_deployments,
    "catch-up": catching_up.catch_up,
    "rebuild-updates": counting.rebuild_updates,
    "list-late": counting.list_late_records,
    "reconcile": counting.reconcile_output,
    "roll-up": counting.roll_up_counts,
    "active-clients": counting.estimate_active_clients,
    "load-day": maintenance.load_day,
    "publish-on-time": maintenance.publish_on_time,
    "repair-late": maintenance.repair_late,
    "split-input": conversions.split_input,
    "clean-labels": conversions.clean_labels,
    "decode-wire": conversions.decode_wire,
    "decode-json": conversions.decode_json,
    "encode-wire": conversions.encode_wire,
    "export-json": conversions.export_json,
    "migrate-schemas": conversions.migrate_schemas,
    "relay-updates": conversions.relay_updates,
    "repartition": conversions.repartition,
    "compact-updates": conversions.compact_updates,
    "train-forecast": training.train_forecast,
    "train-faults": training.train_fault_model,
    "score-anomalies": training.score_anomalies,
    "show": read_table,
    "superseded": superseded_folders,
}

_WINDOW_OPTIONS = ("window_size", "window_step", "window_grace")


def main(argv: Sequence[str] | None = None) -> None:
    """Validate all settings, then start Spark and run the selected job or plan."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS.get(args.command, _run_query)
    try:
        options = resolve_options(
            _get_job_options(job), vars(args), os.environ, args.config
        )
        job_kwargs = _build_job_arguments(
            job, options | {"plan": getattr(args, "plan", None)}
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyweir {args.command}"
    )
    result = job(spark, **job_kwargs)
    if isinstance(result, StreamJob) and args.show:
        result = result.result()
    if isinstance(result, StreamJob):
        _run_until_stopped(result.running(**_build_trigger_options(args)), args.explain)
    elif isinstance(result, StreamingQuery):
        _run_until_stopped(stopping_all([result]), args.explain)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif args.explain:
        result.explain("formatted")
    elif args.show or "output" not in options:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyweir",
        epilog=f"Any setting can also come from the environment, like {ENVIRONMENT_PREFIX}APP_ID.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (JOBS | {"plan": _run_query}).items():
        command = subparsers.add_parser(
            name,
            help=_get_job_summary(job),
            description=_get_job_description(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in _get_job_options(job):
            command.add_argument(_option_to_flag(option), help=OPTIONS[option].help)
        command.add_argument("--config", help="TOML file with further settings")
        command.add_argument(
            "--show", action="store_true", help="print rows of the stored result"
        )
        command.add_argument(
            "--explain", action="store_true", help="print the query plan"
        )
        if job is _run_query:
            plans = discover_plans()
            command.add_argument("plan", choices=sorted(plans), metavar="name")
            command.epilog = "\n".join(
                f"{key:30}{_get_job_summary(plan)}" for key, plan in plans.items()
            )
        if inspect.isclass(job):
            trigger = command.add_mutually_exclusive_group()
            trigger.add_argument("--interval", help=OPTIONS["interval"].help)
            trigger.add_argument(
                "--catch-up", action="store_true", help="stop at the input's end"
            )
    return parser


def _run_query(
    spark: SparkSession, plan: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named plan on a dataset, and publish or preview its result."""
    result_df = discover_plans()[plan](spark, data)
    return publish_table(result_df, output) if output else result_df


def _get_job_description(job: Callable) -> str:
    return inspect.getdoc(job).replace("``", "'")


def _get_job_summary(job: Callable) -> str:
    return _get_job_description(job).splitlines()[0]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _get_job_options(job: Callable) -> list[str]:
    options = []
    for parameter in _get_job_parameters(job):
        if parameter.name == "settings":
            options += _get_job_options(StreamSettings)
        elif parameter.name == "window":
            options += _WINDOW_OPTIONS
        elif parameter.name != "plan":
            options.append(parameter.name)
    return options


def _build_job_arguments(job: Callable, options: dict[str, Any]) -> dict[str, Any]:
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        name = parameter.name
        if name == "settings":
            job_kwargs[name] = StreamSettings(
                **_build_job_arguments(StreamSettings, options)
            )
        elif name == "window":
            job_kwargs[name] = WindowSpec.parse(*map(options.get, _WINDOW_OPTIONS))
        elif name in options:
            job_kwargs[name] = options[name]
        elif parameter.default is parameter.empty:
            raise ValueError(f"{_option_to_flag(name)} is required")
    return job_kwargs


def _option_to_flag(option: str) -> str:
    return "--" + setting_name(option).replace("_", "-")


def _build_trigger_options(args: argparse.Namespace) -> dict[str, Any]:
    if args.catch_up:
        return {"availableNow": True}
    return {"processingTime": args.interval} if args.interval else {}


def _run_until_stopped(
    job: AbstractContextManager[list[StreamingQuery]], explain: bool
) -> None:
    """Log the first query's progress until all terminate. Stop gracefully on SIGINT or SIGTERM."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        with job as queries:
            for index, progress in enumerate(_poll_batch_progress(queries, stop_event)):
                if explain and not index:
                    queries[0].explain()
                metrics = (
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration,
                )
                logger.info("batch %d read %d rows and took %d ms", *metrics)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _poll_batch_progress(
    queries: Sequence[StreamingQuery], stop_event: threading.Event
) -> Iterator[StreamingQueryProgress]:
    """Yield the first query's latest progress whenever it reports a new, non-empty micro-batch.

    Each poll waits up to one second per query, so batches between polls may be skipped.
    """
    last_batch_id, all_terminated = None, False
    while not all_terminated and not stop_event.is_set():
        all_terminated = all([query.awaitTermination(1) for query in queries])
        progress = queries[0].lastProgress
        if progress and progress.numInputRows and progress.batchId != last_batch_id:
            last_batch_id = progress.batchId
            yield progress
