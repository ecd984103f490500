"""Tests for table publishing, merges and scratch storage."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from edulake import scratch
from edulake.concurrency import run_concurrently
from edulake.sinks.merge import merge_into, replace_groups
from edulake.sinks.table import COMPRESSED_JSON, PARQUET, Release
from edulake.storage import Folder
from tests.support import (
    at,
    list_data_files,
    list_files,
    rows,
    stopped_before_publishing,
)


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(list(values), "part string, value int")


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_readers_see_only_latest_published_data(spark, lake, pairs, partition_by):
    def read_parquet_directly() -> list:
        return rows(spark.read.parquet(lake.path("t")), "part", "value")

    lake.table("t", partition_by=partition_by).replace(pairs(("a", 1), ("b", 1)))
    with stopped_before_publishing("t"):
        lake.table("t").replace(pairs(("a", 2)))
    assert read_parquet_directly() == rows(lake.read("t")) == [("a", 1), ("b", 1)]

    lake.table("t").replace(pairs(("a", 3))).append(pairs(("a", 4)))
    assert read_parquet_directly() == rows(lake.read("t")) == [("a", 3), ("a", 4)]
    assert rows(pq.read_table(lake.path("t")), "value") == [(3,), (4,)]


@pytest.mark.parametrize("moves_before_the_stop", range(12))
def test_release_is_atomic_when_interrupted_at_any_step(
    lake, pairs, moves_before_the_stop
):
    def build_release(value: int) -> Release:
        release = Release(lake)
        df = pairs(("a", value), ("b", value)).coalesce(1)
        partitioned_table = lake.table(
            "parted", partition_by=["part"], few_partitions=True
        )
        return release.replace(lake.table("whole"), df).replace_partitions(
            partitioned_table, df
        )

    def move_or_fail(*args):
        next(allowed_moves)
        original_move(*args)

    build_release(1).publish()
    original_move = Folder.move
    allowed_moves = iter(range(moves_before_the_stop))
    with mock.patch.object(Folder, "move", move_or_fail), pytest.raises(StopIteration):
        build_release(2).publish()
    if moves_before_the_stop:
        with pytest.raises(BlockingIOError):
            lake.read("parted")
    lake.table("whole")
    expected = 2 if moves_before_the_stop else 1
    assert (
        rows(lake.read("whole"))
        == rows(lake.read("parted"))
        == [("a", expected), ("b", expected)]
    )


def test_task_failure_during_write_leaves_table_unchanged(spark, lake, pairs):
    table = lake.table("t", partition_by=["part"], few_partitions=True).replace(
        pairs(("a", 1))
    )
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "'a' AS part", "if(id < 7, 2, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df)

    table.replace_partitions(pairs(("b", 3)))
    assert rows(lake.read("t")) == [("a", 1), ("b", 3)]


def test_concurrent_writer_is_rejected(lake, pairs):
    first_writer = lake.table("t")
    second_writer = lake.table("t")
    first_writer.replace(pairs(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs(("a", 2)))
    assert rows(lake.read("t")) == [("a", 1)]


@pytest.mark.parametrize("file_format", [PARQUET, COMPRESSED_JSON])
def test_replace_partitions_handles_special_partition_values(lake, pairs, file_format):
    special_chars = "a/b=c {e}*[1]:100%\n"
    table = lake.table("t", partition_by=["part"], file_format=file_format)
    table.replace(pairs(("007", 1), (special_chars, 1), (None, 1), ("kept", 1)))
    assert table.partitions_of(table.read()) == {
        ("007",),
        (special_chars,),
        (None,),
        ("kept",),
    }

    table.replace_partitions(pairs(("007", 2)), covering=[(special_chars,), (None,)])
    assert rows(lake.read("t")) == [("007", 2), ("kept", 1)]


def test_empty_partitioned_table_preserves_schema(lake, pairs):
    lake.table("t", partition_by=["part"]).replace(pairs())
    assert lake.read("t").dtypes == [("part", "string"), ("value", "int")]
    with pytest.raises(FileNotFoundError):
        lake.read("other")


def test_json_preserves_microsecond_timestamp_precision(spark, lake):
    timestamps = [(at("2020-01-01T00:00:00.123456"),)]
    table = lake.table("t", file_format=COMPRESSED_JSON).replace(
        spark.createDataFrame(timestamps, "at timestamp")
    )
    assert rows(table.read()) == timestamps


def test_merges_rewrite_only_affected_partitions(lake, pairs):
    table = lake.table("t", partition_by=["part"]).replace(
        pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1))
    )
    unaffected_files = list_data_files(lake, "t/part=c")

    merge_into(
        table, pairs(("b", 1), ("b", 5)), lambda combined_df: combined_df.distinct()
    )
    replace_groups(
        table, pairs(("a", 3)), ["part", "value"], groups=pairs(("a", 1), ("a", 3))
    )
    assert rows(table.read()) == [("a", 2), ("a", 3), ("b", 1), ("b", 5), ("c", 1)]
    assert list_data_files(lake, "t/part=c") == unaffected_files

    files_before = list_files(lake.folder)
    merge_into(table, pairs(), lambda combined_df: combined_df)
    replace_groups(table, pairs(), ["part"])
    assert list_files(lake.folder) == files_before


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def create_scratch_file() -> Path:
        return Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )

    outer_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, create_scratch_file)
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    assert outer_file.resolve().is_relative_to(
        Path(scratch.get_checkpoint_dir(spark).removeprefix("file:")).resolve()
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
