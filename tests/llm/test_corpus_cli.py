"""Test the CLI for the corpus jobs. The pages and the password are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpus import documents
from tickloom.llm import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {job.__name__ for job in cli.JOBS} <= set(capsys.readouterr().out.split())


def test_rerun_overwrites_output(spark, tmp_path):
    docs = documents(spark, [(1, "password: not-a-real-one"), (2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _ in range(2):
        cli.main(
            ["secret_spans", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
    result_df = spark.read.parquet(f"{tmp_path}/out/result").select("doc_id", "spans")
    assert sorted(result_df.collect()) == [(1, "assign:0:24"), (2, "")]


def test_writes_archives_to_requested_path_and_cleans_up_staging_dirs(spark, tmp_path):
    pages = [(1, "https://example.org/", "<p>text</p>")]
    pages_df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_staging_dirs = set(checkpoint_dir.glob("stage-*"))
    output_args = ["--output", f"{tmp_path}/out", "--archive", f"{tmp_path}/warc"]
    cli.main(["page_archive", "--data", str(tmp_path), *output_args])
    assert len(list(tmp_path.glob("warc/*.warc.gz"))) == 1
    assert set(checkpoint_dir.glob("stage-*")) == initial_staging_dirs


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit):
        cli.main(
            ["secret_spans", "--data", "in", "--output", "out", "--archive", "warc"]
        )
