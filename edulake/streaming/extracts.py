"""Streaming job that tracks extract run completion as pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edulake.scratch import materialize
from edulake.sinks.table import Lake, Release
from edulake.sources.extract_pages import (
    PAGE_KEY,
    RUN_KEY,
    audit_runs,
    check_pages,
    with_run_date,
)
from edulake.sources.warehouse import Warehouse
from edulake.streaming.runner import run_stream


def stream_extract_completion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one completion record per extract run as soon as all of its pages have arrived.

    Pages of incomplete runs are buffered in a pending table, without their bodies. They are removed
    in the same commit that records the run's completion, and later pages for completed runs are
    ignored. Both tables are partitioned by run date, and each micro-batch reads and writes only
    the affected partitions.
    """
    lake = Lake(spark, output_dir)
    completed_table = lake.table("live/completed_runs", partition_by=["run_date"])
    pending_table = lake.table("live/waiting_pages", partition_by=["run_date"])

    def process_batch(pages: DataFrame, _: int) -> None:
        affected_partitions = ()
        if pending_table.exists:
            pages = materialize(pages)
            affected_partitions = pending_table.partitions_of(pages)
            pages = pages.join(
                completed_table.read_partitions(affected_partitions),
                list(RUN_KEY),
                "left_anti",
            )
            pages = pending_table.read_partitions(affected_partitions).unionByName(
                pages
            )
        pages = materialize(pages.dropDuplicates(list(PAGE_KEY)))

        complete_runs = audit_runs(pages).filter("complete")
        complete_runs = complete_runs.select(
            *RUN_KEY,
            "row_count",
            col("pages_expected").alias("pages"),
            "records_received",
        )
        release = Release(lake).append(completed_table, with_run_date(complete_runs))
        release.replace_partitions(
            pending_table,
            pages.join(complete_runs, list(RUN_KEY), "left_anti"),
            affected_partitions,
        ).publish()

    checked_pages = with_run_date(
        check_pages(
            Warehouse(spark, source_dir).stream("extract_pages", files_per_batch)
        )
    )
    run_stream(checked_pages, completed_table, process_batch, every)
    return completed_table.read().drop("run_date")
