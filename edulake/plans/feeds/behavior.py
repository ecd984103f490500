"""Current state of the behaviour records after applying all updates and deletions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from edulake.concurrency import run_concurrently
from edulake.functions.calendar import week_start
from edulake.operators.rows import latest_per_key
from edulake.scratch import materialize
from edulake.sinks.merge import merge_into, with_id_bucket
from edulake.sinks.table import Lake
from edulake.sources.feed_payloads import (
    get_pull_payloads,
    read_payloads,
    parse_typed_records,
    get_written_pulls,
)
from edulake.sources.feeds import BEHAVIOR
from edulake.sources.warehouse import Warehouse

_STATE_FIELDS = ("student_number", "behavior", "points", "recorded_at")

# The latest pull takes precedence. Within a pull, prefer deletions, then the last record in payload order.
_PRECEDENCE = ("pulled_at", "deleted", "payload_id", "position")


def _parse_record_versions(payloads: DataFrame, *fields: str) -> DataFrame:
    """Parse the active and deleted records of every written pull."""
    written_payloads = get_pull_payloads(
        payloads, materialize(get_written_pulls(payloads))
    )
    return parse_typed_records(
        written_payloads, BEHAVIOR.fields("id", *fields), with_deleted=True
    ).drop("feed", "reports_deletions")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions.filter(col("id").isNotNull()), ["id"], _PRECEDENCE)


def behavior_current_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pulled_from: datetime | None = None,
    pulled_before: datetime | None = None,
) -> DataFrame:
    """Upsert behaviour pulls into the state table by id and return the active records.

    A run merges all pulls, or only those in the given time range. The table keeps the latest version
    of each id, including tombstones, so merges are idempotent and order-independent. Records
    without a valid id are quarantined.
    """
    lake = Lake(spark, output_dir)
    payloads = read_payloads(Warehouse(spark, source_dir), BEHAVIOR.name)
    if pulled_from:
        payloads = payloads.filter(col("pulled_at") >= pulled_from)
    if pulled_before:
        payloads = payloads.filter(col("pulled_at") < pulled_before)
    versions = materialize(_parse_record_versions(payloads, *_STATE_FIELDS))

    has_id = col("id").isNotNull()
    state_table = lake.table("behavior_state", partition_by=["bucket"])
    run_concurrently(
        spark,
        lambda: merge_into(
            state_table,
            with_id_bucket(versions.filter(has_id), "id"),
            _get_latest_versions,
        ),
        lambda: merge_into(
            lake.table("quarantine/behavior"),
            versions.filter(~has_id),
            lambda df: df.distinct(),
        ),
    )
    active_records = state_table.read().filter(~col("deleted"))
    return active_records.select(
        "id", "feed_date", "pulled_at", "school_name", *_STATE_FIELDS
    )


def behavior_weekly_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each student's merits and demerits by week, with a running balance."""
    payloads = read_payloads(Warehouse(spark, source_dir), BEHAVIOR.name)
    versions = _parse_record_versions(payloads, "student_number", "points").drop(
        "school_name"
    )
    cumulative_window = Window.partitionBy("student_number").orderBy("week_of_date")
    return (
        _get_latest_versions(versions)
        .filter(~col("deleted"))
        .dropna(subset=["student_number", "feed_date"])
        .groupBy("student_number", week_start("feed_date").alias("week_of_date"))
        .agg(
            count("*").alias("records"),
            F.sum(greatest("points", lit(0))).alias("merits"),
            F.sum(least("points", lit(0))).alias("demerits"),
        )
        .withColumn(
            "balance", F.sum(col("merits") + col("demerits")).over(cumulative_window)
        )
    )
