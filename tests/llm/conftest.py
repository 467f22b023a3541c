"""Data directory fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, sample_dir) -> str:
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(Path(sample_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)
