"""Reports on referrals, incidents and suspensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lit,
    posexplode_outer,
)

from edulake.functions.day_sets import date_range_bitmap, aggregate_day_bitmaps
from edulake.operators.intervals import trim_overlaps
from edulake.operators.joins import null_safe_join
from edulake.scratch import materialize
from edulake.sources.feed_payloads import read_current_snapshots, parse_typed_records
from edulake.sources.feeds import INCIDENTS, REFERRALS, SUSPENSIONS, Feed
from edulake.sources.warehouse import Warehouse


def _records(snapshots: DataFrame, feed: Feed, *fields: str) -> DataFrame:
    records = parse_typed_records(
        snapshots.filter(col("feed") == feed.name), feed.fields(*fields)
    )
    return records.select("school_name", *fields)


def read_suspension_records(warehouse: Warehouse, *fields: str) -> DataFrame:
    """Read the current suspensions that have a student number, with their id and the requested ``fields``."""
    snapshot = read_current_snapshots(warehouse, SUSPENSIONS.name)
    records = _records(snapshot, SUSPENSIONS, "id", "student_number", *fields)
    return records.filter(col("student_number").isNotNull()).drop("school_name")


def count_suspensions(records: DataFrame) -> DataFrame:
    return records.groupBy("student_number").agg(
        count_distinct("id").alias("suspensions")
    )


def incident_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode incidents into one row per follow-up action, keeping incidents that have no actions."""
    snapshot = read_current_snapshots(Warehouse(spark, source_dir), INCIDENTS.name)
    return (
        _records(
            snapshot, INCIDENTS, "id", "student_number", "category", "issued", "actions"
        )
        .select("*", posexplode_outer("actions").alias("position", "action"))
        .selectExpr(
            "school_name",
            "id AS incident_id",
            "student_number",
            "category",
            "issued.date AS issued_on",
            "position + 1 AS action_number",
            "action.action_id",
            "action.name AS action_name",
            "action.minutes AS action_minutes",
        )
    )


def discipline_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the referrals that escalated to incidents and to suspensions, by school and reason.

    Each funnel stage is deduplicated on its join key first, so duplicates cannot cause join fan-out.
    """
    snapshots = read_current_snapshots(
        Warehouse(spark, source_dir), REFERRALS.name, INCIDENTS.name, SUSPENSIONS.name
    )
    suspension_flags = (
        _records(snapshots, SUSPENSIONS, "incident_id")
        .select(col("incident_id").alias("id"), lit(True).alias("suspended"))
        .dropna()
        .distinct()
    )
    escalated_referrals = (
        null_safe_join(
            _records(snapshots, INCIDENTS, "id", "referral_id"),
            suspension_flags,
            ["id"],
            "left",
        )
        .groupBy(col("referral_id").alias("id"))
        .agg(bool_or(col("suspended").isNotNull()).alias("suspended"))
    )
    referrals = (
        _records(snapshots, REFERRALS, "id", "reason")
        .filter(col("id").isNotNull())
        .distinct()
    )
    return (
        null_safe_join(referrals, escalated_referrals, ["id"], "left")
        .groupBy("school_name", "reason")
        .agg(
            count("*").alias("referrals"),
            count("suspended").alias("with_incident"),
            count_if("suspended").alias("with_suspension"),
        )
        .withColumn("suspension_rate", col("with_suspension") / col("referrals"))
    )


def _get_enrolled_day_sets(
    warehouse: Warehouse, student_numbers: DataFrame
) -> DataFrame:
    """Return bitmaps of enrolled days for the given student numbers, combining students who share a number."""
    students = warehouse.table("students").selectExpr(
        "id AS studentid", "student_number"
    )
    students = null_safe_join(
        students, student_numbers, ["student_number"], "left_semi"
    )
    return (
        aggregate_day_bitmaps(
            warehouse.table("membership"), "studentid", day="calendardate"
        )
        .join(students, "studentid")
        .groupBy("student_number", "block")
        .agg(bit_or("days").alias("days"))
    )


def suspension_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the calendar and school days each student was suspended, without double-counting overlaps.

    Penalty intervals are never exploded into days, so a mistyped range spanning centuries adds no cost.
    """
    warehouse = Warehouse(spark, source_dir)
    records = materialize(read_suspension_records(warehouse, "penalties"))

    start = col("start_date")
    end = col("day_after")
    penalties = (
        records.select("student_number", inline("penalties"))
        .withColumn("day_after", date_add(coalesce("end_date", start), 1))
        .filter(start < end)
    )
    intervals = trim_overlaps(penalties, ["student_number"], "start_date", "day_after")
    calendar_day_totals = intervals.groupBy("student_number").agg(
        F.sum(datediff(end, start)).alias("calendar_days"),
        F.min(start).alias("first_day"),
        date_sub(F.max(end), 1).alias("last_day"),
    )
    missed_days_bitmap = col("days").bitwiseAND(
        date_range_bitmap(col("block"), start, end)
    )
    school_day_totals = (
        intervals.join(
            _get_enrolled_day_sets(
                warehouse, records.select("student_number").distinct()
            ),
            "student_number",
        )
        .groupBy("student_number")
        .agg(F.sum(bit_count(missed_days_bitmap)).alias("school_days"))
    )
    return (
        count_suspensions(records)
        .join(calendar_day_totals, "student_number", "left")
        .join(school_day_totals, "student_number", "left")
        .fillna(0, ["calendar_days", "school_days"])
        .select(
            "student_number",
            "suspensions",
            "calendar_days",
            "school_days",
            "first_day",
            "last_day",
        )
    )
