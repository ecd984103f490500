"""Streaming jobs that ingest the behaviour service's payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_trunc,
    lit,
    pmod,
    posexplode,
    trunc,
    when,
    xxhash64,
)

from edulake.concurrency import run_concurrently
from edulake.functions.names import encode_folder_name
from edulake.operators.joins import null_safe_join
from edulake.scratch import materialize
from edulake.sinks.merge import replace_groups, with_id_bucket
from edulake.sinks.table import Lake, Release, Table
from edulake.sources.feed_payloads import (
    FEED_DAY_KEY,
    PAYLOAD_KEY,
    check_payloads,
    parse_typed_records,
    parse_raw_records,
)
from edulake.sources.feeds import BEHAVIOR
from edulake.sources.warehouse import Warehouse
from edulake.streaming.runner import run_stream

_SCHOOL_DAY_KEY = (*FEED_DAY_KEY, "school_name")
_DELIVERY_KEY = (*_SCHOOL_DAY_KEY, "pulled_at")

# Full-snapshot feeds have no date to partition by, so their schools are hashed into this many buckets.
_SCHOOL_BUCKETS = 64
_PARTITION_COLUMNS = ("feed_folder", "feed_date", "school_bucket")


def _with_partition_columns(df: DataFrame) -> DataFrame:
    bucket = when(
        col("feed_date").isNull(), pmod(xxhash64("school_name"), lit(_SCHOOL_BUCKETS))
    )
    return df.withColumns(
        {
            "feed_folder": encode_folder_name(col("feed")),
            "school_bucket": bucket.otherwise(0),
        }
    )


def _get_latest_deliveries(payloads: DataFrame) -> DataFrame:
    return materialize(
        payloads.groupBy(*_SCHOOL_DAY_KEY).agg(F.max("pulled_at").alias("pulled_at"))
    )


def _parse_delivery_records(payloads: DataFrame, deliveries: DataFrame) -> DataFrame:
    matched_payloads = null_safe_join(payloads, deliveries, _DELIVERY_KEY, "left_semi")
    return _with_partition_columns(
        parse_raw_records(matched_payloads, with_deleted=True).drop("reports_deletions")
    )


def _land_payloads(table: Table, valid_payloads: DataFrame) -> None:
    """Append new payloads from the latest deliveries, rewriting only partitions with superseded records."""
    if not table.exists:
        table.replace(
            _parse_delivery_records(
                valid_payloads, _get_latest_deliveries(valid_payloads)
            )
        )
        return

    existing = table.read_partitions(
        table.partitions_of(_with_partition_columns(valid_payloads))
    )
    existing = materialize(
        existing.select(*PAYLOAD_KEY, "feed_folder", "school_bucket").distinct()
    )
    latest = _get_latest_deliveries(
        existing.select(*PAYLOAD_KEY).unionByName(valid_payloads.select(*PAYLOAD_KEY))
    )
    new_records = _parse_delivery_records(
        valid_payloads.join(existing, "payload_id", "left_anti"), latest
    )
    if new_records.isEmpty():
        return
    release = Release(table.lake)
    if stale_partitions := table.partitions_of(
        null_safe_join(existing, latest, _DELIVERY_KEY, "left_anti")
    ):
        retained_records = null_safe_join(
            table.read_partitions(stale_partitions), latest, _DELIVERY_KEY, "left_semi"
        )
        release.replace_partitions(table, retained_records, stale_partitions)
    release.append(table, new_records).publish()


def stream_feed_landing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest payloads per school as they arrive, so that an outage at one school does not block the others.

    For each feed, day and school, the table holds the records of the latest non-empty payloads.
    Malformed payloads are quarantined. Returns one row per feed, day and school.
    """
    lake = Lake(spark, output_dir)
    table = lake.table("live/feed_records", partition_by=_PARTITION_COLUMNS)
    quarantine = lake.table("quarantine/live_feed_payloads", partition_by=["bucket"])

    def write_batch(batch_df: DataFrame, _: int) -> None:
        checked = materialize(
            check_payloads(batch_df.dropDuplicates(list(PAYLOAD_KEY)))
        )
        malformed = checked.filter(col("problem").isNotNull()).select(
            *PAYLOAD_KEY, "problem", "body"
        )
        run_concurrently(
            spark,
            lambda: _land_payloads(
                table, checked.filter(col("live_rows") + col("deleted_rows") > 0)
            ),
            lambda: replace_groups(
                quarantine, with_id_bucket(malformed, "payload_id"), ["payload_id"]
            ),
        )

    run_stream(
        Warehouse(spark, source_dir).stream("feed_payloads", files_per_batch),
        table,
        write_batch,
        every,
    )
    return (
        table.read()
        .groupBy(*_DELIVERY_KEY)
        .agg(
            count_if(col("position") == 0).alias("payloads"),
            count_if(~col("deleted")).alias("live_rows"),
            count_if("deleted").alias("deleted_rows"),
        )
    )


def stream_behavior_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count distinct behaviour records per school and hour as payloads arrive.

    The deduplication state has a separate entry for each record id and student in an hour. This spreads
    the busiest school across all tasks to avoid skew, and only first occurrences reach the aggregation.
    """
    table = Lake(spark, output_dir).table(
        "live/behavior_hourly", partition_by=["month"]
    )
    payloads = Warehouse(spark, source_dir).stream("feed_payloads", files_per_batch)
    valid_payloads = check_payloads(
        payloads.filter(col("feed") == BEHAVIOR.name)
    ).filter(col("live_rows") > 0)

    keys = ["school_name", "hour_start"]
    metrics = {
        "records": col("id"),
        "negative_records": when(col("points") < 0, col("id")),
        "students": col("student_number"),
    }
    counts = (
        parse_typed_records(
            valid_payloads,
            BEHAVIOR.fields("id", "student_number", "points", "recorded_at"),
        )
        .dropna(subset=["id", "recorded_at"])
        .withColumn("hour_start", date_trunc("hour", "recorded_at"))
        .select(*keys, posexplode(array(*metrics.values())).alias("counter", "value"))
        .filter(col("value").isNotNull())
        .dropDuplicates()
        .groupBy(*keys)
        .agg(
            *[
                count_if(col("counter") == index).alias(name)
                for index, name in enumerate(metrics)
            ]
        )
        .withColumn("month", trunc("hour_start", "month"))
    )
    run_stream(
        counts, table, lambda batch_df, _: replace_groups(table, batch_df, keys), every
    )
    return table.read().drop("month")
