"""Streaming jobs for attendance marks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, posexplode, sort_array

from edulake.defaults import RUN_DATE, SCHOOL_YEAR
from edulake.functions.calendar import yearid
from edulake.functions.scoring import ABSENT_CODES
from edulake.operators.joins import skew_join
from edulake.operators.rows import latest_per_key
from edulake.plans.attendance.incremental import IncrementalSchoolTotals
from edulake.plans.attendance.inputs import (
    CODE_KEY,
    AttendanceInputs,
    resolve_mark_codes,
    filter_daily_marks,
)
from edulake.plans.extracts.mirror import MARK_VALUE_COLUMNS
from edulake.sinks.merge import merge_into, replace_groups, with_id_bucket
from edulake.sinks.table import Lake
from edulake.sources.warehouse import Warehouse
from edulake.streaming.runner import run_stream


def _read_marks_stream(
    inputs: AttendanceInputs, files_per_batch: int | None
) -> DataFrame:
    return filter_daily_marks(
        inputs.warehouse.stream("attendance", files_per_batch), inputs.min_yearid
    )


def stream_attendance_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each attendance mark, preserving its earliest sync timestamp."""
    table = Lake(spark, output_dir).table(
        "live/attendance_marks", partition_by=["bucket"]
    )
    columns = ["id", *MARK_VALUE_COLUMNS, "synced_at", "first_synced_at"]
    versions = Warehouse(spark, source_dir).stream("attendance", files_per_batch)
    versions = with_id_bucket(
        versions.withColumn("first_synced_at", col("synced_at")).select(*columns), "id"
    )

    def get_latest_marks(df: DataFrame) -> DataFrame:
        first_synced_at = F.min("first_synced_at")
        return latest_per_key(
            df,
            ["id", "bucket"],
            ["synced_at", *MARK_VALUE_COLUMNS],
            first_synced_at=first_synced_at,
        )

    run_stream(
        versions,
        table,
        lambda batch_df, _: merge_into(table, batch_df, get_latest_marks),
        every,
    )
    return table.read().select(*columns)


def stream_daily_school_rates(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each school's daily attendance rate as marks arrive.

    Marks are appended to a date-partitioned table, and each micro-batch recomputes only the affected dates.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date)
    lake = Lake(spark, output_dir)
    marks_table = lake.table("live/marks_by_day", partition_by=["date"])
    totals = IncrementalSchoolTotals(inputs, lake, "live/daily_school_rates")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicate marks are all counted, so a replayed batch can only be detected by its batch ID.
        if marks_table.notes.get("last_batch") != batch_id:
            marks_table.append(batch_df, notes={"last_batch": batch_id})
        totals.update(
            marks_table.read(), [day for (day,) in marks_table.partitions_of(batch_df)]
        )

    resolved_marks = resolve_mark_codes(
        _read_marks_stream(inputs, files_per_batch), inputs.codes
    )
    run_stream(
        resolved_marks.select("studentid", "date", "att_code"),
        totals.table,
        process_batch,
        every,
    )
    totals.update(
        marks_table.read(), touched_days=()
    )  # The run date may have advanced without any new marks.
    return totals.table.read()


def stream_absence_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    min_yearid: int = yearid(SCHOOL_YEAR),
    days_per_alert: int = 5,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert each time a student accumulates another ``days_per_alert`` days of absence.

    The streaming state is each student's set of absence dates, with at most one entry per calendar day.
    A late-arriving mark updates the dates of the student's alerts instead of creating duplicates.
    """
    inputs = AttendanceInputs(spark, source_dir, min_yearid=min_yearid)
    table = Lake(spark, output_dir).table(
        "live/absence_alerts", partition_by=["bucket"]
    )
    absence_codes = inputs.codes.filter(
        col("att_code").isin(*ABSENT_CODES)
    ).withColumnRenamed("id", "attendance_codeid")
    alerts = (
        skew_join(
            _read_marks_stream(inputs, files_per_batch),
            absence_codes,
            CODE_KEY,
            spread_by="id",
        )
        .dropna(subset=["studentid", "date"])
        .groupBy("studentid")
        .agg(sort_array(collect_set("date")).alias("dates"))
        .select("studentid", posexplode("dates").alias("days_before", "reached_on"))
        .select(
            "studentid", (col("days_before") + 1).alias("days_absent"), "reached_on"
        )
        .filter(col("days_absent") % days_per_alert == 0)
        .transform(with_id_bucket, "studentid")
    )
    run_stream(
        alerts,
        table,
        lambda batch_df, _: replace_groups(table, batch_df, ["studentid"]),
        every,
    )
    return table.read().drop("bucket")
