"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from edulake.storage import Folder

_PREFIX = "edulake"
_SCOPE_KEY = "edulake.scratch.scope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PREFIX}-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new path on shared storage that is deleted when the application or enclosing scope exits."""
    if scope_dir := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        return f"{scope_dir}/{uuid4().hex}"
    return Folder(spark, get_checkpoint_dir(spark)).folder_until_exit(_PREFIX)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they do not accumulate in a long-running stream."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_KEY)
    with Folder(spark, get_checkpoint_dir(spark)).temporary_folder(
        _PREFIX
    ) as scope_dir:
        sc.setLocalProperty(_SCOPE_KEY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope_dir)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, lets several steps reuse one result, and gives the planner accurate
    size statistics, so that it broadcasts the result only if it really is small.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    df.write.parquet(path, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
