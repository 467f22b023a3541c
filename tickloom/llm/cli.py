"""Prepare a text corpus for training language models."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickloom.llm import jobs
from tickloom.session import build_session
from tickloom.storage.folders import child
from tickloom.storage.scratch import temporary_stages
from tickloom.storage.tables import write_table

JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.secret_spans,
    jobs.token_digests,
    jobs.page_archive,
    jobs.document_languages,
    jobs.embedding_neighbours,
    jobs.url_verdicts,
    jobs.benchmark_overlap,
)

# Maps job-specific parameters to their CLI flag and help text.
_JOB_OPTIONS = {
    "tokenizer_dir": (
        "--tokenizer",
        "the folder of the rank file; default: $TOKENIZER_DIR",
    ),
    "output_dir": (
        "--archive",
        "the folder to add WARC files to; default: a new scratch folder",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job)
        help_text = summary.replace("%", "%%")
        add_job(
            subparsers.add_parser(job.__name__, help=help_text, description=summary),
            job,
        )
    run_job(parser.parse_args(argv))


def add_job(parser: argparse.ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Add the arguments that ``run_job`` needs to call ``job(spark, folder)``."""
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="gets the Parquet table `result`"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave unset under spark-submit"
    )
    for name, (flag, help_text) in _JOB_OPTIONS.items():
        if name in inspect.signature(job).parameters:
            parser.add_argument(flag, dest=name, metavar="FOLDER", help=help_text)
    parser.set_defaults(job=job)


def run_job(args: argparse.Namespace) -> None:
    """Run the job, overwrite any previous result, and clean up its temporary staging data."""
    spark = build_session("tickloom-corpus", args.master)
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    with temporary_stages(spark):
        result = args.job(spark, args.data, **job_kwargs)
        stored = write_table(result, args.output, "result")
    print(f"{stored.count()} rows in {child(args.output, 'result')}")
