"""Ingest, audit and analyse a trading venue's market data on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tickloom.ingest.backfill import backfill
from tickloom.ingest.envelopes import EnvelopeSettings
from tickloom.logs import lines
from tickloom.logs.output import LineFormatter
from tickloom.plans.catalog import PLANS, STREAMS
from tickloom.plans.markets import COMMON_CURRENCY
from tickloom.plans.stores import NEXT_SCHEMA_VERSION
from tickloom.session import build_session
from tickloom.sources.connection import ENVIRONMENTS
from tickloom.sources.streams import file_stream
from tickloom.sources.tables import FRAMES
from tickloom.storage.scratch import temporary_stages
from tickloom.storage.tables import write_table
from tickloom.store.hourly_files import DEFAULT_PREFIX
from tickloom.streaming.ingest_service import IngestService
from tickloom.streaming.job import StreamJob
from tickloom.streaming.progress import ProgressLog

logger = logging.getLogger(__name__)

# Job-specific options and their help text.
_JOB_OPTIONS = {
    "source": f"names the feed in envelopes; default: {EnvelopeSettings.source}",
    "schema_version": f"goes into every event id; default: {EnvelopeSettings.schema_version}",
    "prefix": f"names the folder of hourly files; default: {DEFAULT_PREFIX}",
    "target_version": f"the version to migrate to; default: {NEXT_SCHEMA_VERSION}",
    "currency": f"the asset to value others in; default: {COMMON_CURRENCY}",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    with _json_logging(options):
        try:
            options.command(options)
        except KeyboardInterrupt:
            logger.info(lines.STOPPED)
            raise SystemExit(128 + signal.SIGINT) from None
        except Exception as error:
            logger.exception("job failed", extra={"fields": {"error": error}})
            raise


def list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    width = max(map(len, PLANS))
    summaries = {
        name: inspect.getdoc(plan).splitlines()[0] for name, plan in PLANS.items()
    }
    sys.stdout.write(
        "".join(f"{name:{width}}  {text}\n" for name, text in summaries.items())
    )


def run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    plan = PLANS[options.job]
    job_kwargs = _get_job_arguments(plan, options)
    if "output_dir" in inspect.signature(plan).parameters:
        job_kwargs["output_dir"] = options.output
    spark = _create_session(options)
    with temporary_stages(spark):
        result_df = plan(spark, options.data, **job_kwargs)
        if options.output:
            write_table(result_df, options.output, "result")
        else:
            result_df.show(truncate=60)


def run_backfill(options: argparse.Namespace) -> None:
    """Load landed frames into deduplicated trade and quote tables and a reject table."""
    spark = _create_session(options)
    with temporary_stages(spark):
        totals_df = backfill(spark, options.input, options.output)
        written_df = write_table(totals_df, options.output, "control_totals")
    written_df.orderBy("hour_key", ascending=False).show(truncate=False)


def run_ingest(options: argparse.Namespace) -> None:
    """Validate a stream of landed frames, resuming from the checkpoint."""
    spark = _create_session(options)
    service = IngestService(
        spark,
        options.output,
        options.rejected,
        options.checkpoint,
        options.schema_version,
        options.correlation_id,
    )
    logger.info(lines.STARTING, extra={"fields": {"url": options.input}})
    frames_df = file_stream(spark, FRAMES, options.input, options.files_per_batch)
    _run_stream(
        service,
        [frames_df],
        options,
        lambda: FRAMES.read_path(spark, options.input).count(),
    )


def run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on a directory of input tables, resuming from the checkpoint."""
    job_class = STREAMS[options.job]
    job_kwargs = _get_job_arguments(job_class, options)
    job = job_class(_create_session(options), options.output, **job_kwargs)
    _run_stream(job, job.streams_in(options.data, options.files_per_batch), options)


def _get_job_arguments(job: Callable, options: argparse.Namespace) -> dict:
    """Build the job's keyword arguments from the CLI options, exiting if any are unsupported."""
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: value for name, value in vars(options).items() if name in _JOB_OPTIONS
    }
    if "settings" in job_params:
        settings = {
            name: kwargs.pop(name)
            for name in ("source", "schema_version")
            if name in kwargs
        }
        kwargs["settings"] = EnvelopeSettings(**settings)
    if unsupported := sorted(kwargs.keys() - job_params.keys()):
        raise SystemExit(
            f"{options.job} takes no {', '.join(map(_format_flag, unsupported))}"
        )
    return kwargs


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _run_stream(
    job: StreamJob,
    streams: Sequence[DataFrame],
    options: argparse.Namespace,
    count_landed: Callable[[], int] | None = None,
) -> None:
    """Run a stream until it ends or a signal stops it. An interrupted batch reruns on restart."""
    query = job.start(*streams, interval=options.interval)
    stop_requested = threading.Event()

    def handle_signal(*_) -> None:
        stop_requested.set()
        # This thread is blocked in a JVM call and cannot make another, so stop from a new thread.
        threading.Thread(target=query.stop).start()

    old_handlers = {
        sig: signal.signal(sig, handle_signal)
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        ProgressLog(job, options.correlation_id).follow(query, count_landed)
    except StreamingQueryException:
        if not stop_requested.is_set():
            raise
    finally:
        query.stop()
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
    if stop_requested.is_set():
        logger.info(lines.SHUTDOWN)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.service_name)


@contextmanager
def _json_logging(options: argparse.Namespace) -> Iterator[None]:
    handler = logging.StreamHandler(sys.stdout)
    handler.setFormatter(
        LineFormatter(
            service=options.service_name,
            environment=options.environment,
            correlation_id=options.correlation_id,
        )
    )
    package_logger = logging.getLogger(__package__)
    package_logger.setLevel(options.log_level)
    package_logger.addHandler(handler)
    try:
        yield
    finally:
        package_logger.removeHandler(handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--service-name", default="tickloom")
    parser.add_argument("--environment", choices=ENVIRONMENTS, default=ENVIRONMENTS[0])
    parser.add_argument(
        "--log-level", choices=logging.getLevelNamesMapping(), default="INFO"
    )
    parser.add_argument(
        "--correlation-id", default=str(uuid.uuid4()), help="names this start"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", list_jobs)

    run_parser = add_command("run", run_job)
    run_parser.add_argument(
        "job", choices=PLANS, metavar="JOB", help="a name that `list` prints"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="the folder for its tables and result; default: a preview"
    )

    backfill_parser = add_command("backfill", run_backfill)
    backfill_parser.add_argument(
        "--input", required=True, help="a frame file or a folder of them"
    )
    backfill_parser.add_argument(
        "--output", required=True, help="the folder for the three tables"
    )

    ingest_parser = add_command("ingest", run_ingest)
    ingest_parser.add_argument(
        "--input", required=True, help="the folder in which frame files land"
    )
    ingest_parser.add_argument(
        "--output", required=True, help="the folder for trades, quotes, counters"
    )
    ingest_parser.add_argument(
        "--rejected", required=True, help="the folder for failed frames"
    )
    ingest_parser.add_argument(
        "--checkpoint", required=True, help="the folder that keeps the progress"
    )

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for results and the checkpoint"
    )

    ingest_parser.add_argument(
        "--schema-version", default=EnvelopeSettings.schema_version
    )
    for command_parser in (run_parser, stream_parser):
        for name, help_text in _JOB_OPTIONS.items():
            command_parser.add_argument(
                _format_flag(name), default=argparse.SUPPRESS, help=help_text
            )
    for command_parser in (ingest_parser, stream_parser):
        command_parser.add_argument(
            "--interval", help="like '10 seconds'; default: stop once caught up"
        )
        command_parser.add_argument(
            "--files-per-batch", type=int, help="default: sized to the cores"
        )
    return parser
