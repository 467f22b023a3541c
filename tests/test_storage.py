"""Tests for batch table writes and shared scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from tests.rows import values
from tickloom.storage import folders, scratch, tables
from tickloom.storage.batches import (
    BatchLog,
    PartitionedBatchLog,
    PartitionSpec,
    UpsertTable,
)


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    log = BatchLog(spark, tmp_path, "id bigint")
    assert values(log.read_all()) == values(log.read_latest()) == []
    log.write(9, spark.range(1))
    with pytest.raises(PySparkException):
        log.write(10, spark.range(5).selectExpr("1 div (id - 3) AS id"))
    # Simulate a writer that crashes after writing data files but before the commit marker.
    spark.range(50, 60).write.parquet(f"{tmp_path}/batch_id=10", mode="append")
    assert values(log.read_all()) == [(0,)]

    log.write(10, spark.range(1, 3))
    assert values(log.read_all()) == [(0,), (1,), (2,)]
    assert values(log.read_latest()) == [(1,), (2,)]
    assert values(log.read_latest(before=10)) == [(0,)]


def test_rewriting_committed_batch_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, tmp_path, "id bigint")
    log.write(0, spark.range(3))
    files = set(tmp_path.rglob("*"))
    log.write(0, spark.range(3))
    assert set(tmp_path.rglob("*")) == files


def test_finds_latest_batch_without_listing_older_directories(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, tmp_path, "id bigint")
    batch_ids = [0, 999, 1_000, 5_000, 2_000_000]
    for batch_id in batch_ids:
        log.write(batch_id, spark.range(1))
    assert (log.committed(), log.latest(before=1_000)) == (batch_ids, [999])
    listing_spy = Mock(wraps=folders.names_descending)
    monkeypatch.setattr(folders, "names_descending", listing_spy)
    assert (log.latest(), listing_spy.call_count) == ([2_000_000], 3)


def test_retry_completes_partially_published_batch_with_same_files(
    spark, tmp_path, monkeypatch
):
    log = PartitionedBatchLog(
        spark, tmp_path, "id bigint", PartitionSpec("parity", expr("string(id % 2)"))
    )
    original_move = folders.move_folder

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move_folder", move_then_fail)
        log.write(0, spark.range(4))
    published_files = set(tmp_path.glob("parity=*/*/*.parquet"))
    assert published_files and values(log.read_all()) == []
    log.write(0, spark.range(4))
    assert published_files < set(tmp_path.glob("parity=*/*/*.parquet"))
    assert values(log.read_all()) == [(0,), (1,), (2,), (3,)]
    assert values(log.read_parts(["1", "7"]), "id") == [(1,), (3,)]


def test_upserts_update_delete_and_reinsert_rows(spark, tmp_path):
    table = UpsertTable(
        spark, tmp_path, "k string, v int", ["k"], PartitionSpec("part", col("k"))
    )
    batches = [
        "('a', 1, false), ('b', 1, false), ('c', 1, false)",
        "('a', 2, false), ('b', 0, true), ('c', 0, true)",
        "('c', 3, false)",
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(
            batch_id, spark.sql(f"VALUES {batch}").toDF("k", "v", "is_withdrawn")
        )
    assert values(table.current(parts=["b", "c"])) == [("c", 3)]
    assert values(table.current()) == [("a", 2), ("c", 3)]
    assert values(table.current(before=1)) == [("a", 1), ("b", 1), ("c", 1)]


def test_write_table_minimizes_files_per_partition_within_row_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_ROWS_PER_FILE", 60)
    df = spark.range(100, numPartitions=10).selectExpr("id", "int(id % 10 = 0) AS part")
    tables.write_table(df, tmp_path, "t", ["part"])
    assert [
        len(list(tmp_path.glob(f"t/part={part}/*.parquet"))) for part in (0, 1)
    ] == [2, 1]


def test_write_table_overwrites_own_output_but_not_unmanaged_directory(spark, tmp_path):
    tables.write_table(spark.range(5), tmp_path, "own")
    assert values(tables.write_table(spark.range(1), tmp_path, "own")) == [(0,)]

    spark.range(3).write.parquet(f"{tmp_path}/foreign")
    with pytest.raises(FileExistsError):
        tables.write_table(spark.range(1), tmp_path, "foreign")
    assert spark.read.parquet(f"{tmp_path}/foreign").count() == 3


def test_temporary_stages_removes_only_data_staged_inside_context(spark):
    scratch_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    existing_df = scratch.materialize(spark.range(2))
    existing_paths = set(scratch_dir.iterdir())
    with scratch.temporary_stages(spark):
        assert scratch.materialize(existing_df).count() == 2
        assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert set(scratch_dir.iterdir()) == existing_paths
    assert existing_df.count() == 2


def test_cluster_requires_configured_scratch_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.new_scratch_path(mock_spark, "stage")
