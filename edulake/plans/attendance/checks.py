"""Attendance data quality checks and reconciliation against other sources."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from edulake.defaults import FIRST_FEED_DAY, RUN_DATE, SCHOOL_YEAR
from edulake.functions import calendar
from edulake.functions.day_sets import (
    day_block_index,
    date_range_bitmap,
    contains_day,
    aggregate_day_bitmaps,
    single_day_bitmap,
    unpack_days,
)
from edulake.functions.scoring import (
    KNOWN_CODES,
    PRESENT_CODES,
    presence,
    normalize_code,
)
from edulake.operators.joins import null_safe_join
from edulake.operators.rows import union_all
from edulake.plans.attendance.fact import STUDENT_DAY_KEYS
from edulake.plans.attendance.inputs import (
    CODES,
    MEMBERSHIP,
    AttendanceInputs,
    filter_daily_marks,
    join_attendance_codes,
)
from edulake.plans.attendance.student_days import (
    STUDENT_SCHOOL_KEY,
    filter_to_schools,
    with_on_roll_flag,
)
from edulake.plans.feeds.daily import read_current_master_attendance
from edulake.scratch import materialize
from edulake.sinks.table import Lake
from edulake.sources import extract_pages
from edulake.sources.warehouse import Warehouse

# The behaviour service also has an explicit code for "present".
FEED_PRESENT_CODES = (*PRESENT_CODES, "P")

_ENROLLMENT_FIELDS = {
    "studentid": "bigint",
    "schoolid": "bigint",
    "entrydate": "date",
    "exitdate": "date",
}
_CALENDAR_FIELDS = {"schoolid": "bigint", "date_value": "date", "insession": "int"}


def _explode_failed_checks(
    df: DataFrame, columns: list[str], failure_counts: dict[str, Column]
) -> DataFrame:
    """Return one row per input row and failed check, with the number of source rows it represents."""
    checks = [
        struct(lit(name).alias("check_name"), count.cast("bigint").alias("row_count"))
        for name, count in failure_counts.items()
    ]
    return df.select(inline(array(*checks)), *columns).filter(col("row_count") > 0)


def _validate_membership(
    members: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Find unknown schools, unknown students and duplicates. Duplicates are grouped into one row per check."""
    row_count = col("count")
    joined_df = (
        members.groupBy(*STUDENT_SCHOOL_KEY, "date")
        .count()
        .join(
            schools.select("schoolid", lit(True).alias("has_school")),
            "schoolid",
            "left",
        )
        .join(
            students.selectExpr("id AS studentid", "true AS has_student"),
            "studentid",
            "left",
        )
    )
    failure_counts = {
        "unknown_school": when(col("has_school").isNull(), row_count),
        "unknown_student": when(col("has_student").isNull(), row_count),
        "repeated_membership": row_count - 1,
    }
    return _explode_failed_checks(
        joined_df, [*STUDENT_SCHOOL_KEY, "date"], failure_counts
    )


def _validate_marks(
    marks: DataFrame, codes: DataFrame, members: DataFrame
) -> DataFrame:
    joined_df = with_on_roll_flag(
        join_attendance_codes(marks, codes.withColumn("has_code", lit(True)), "left"),
        members,
    )
    failure_conditions = {
        "unmatched_code": col("has_code").isNull(),
        "unknown_code": ~normalize_code(col("att_code")).isin(*KNOWN_CODES),
        "no_membership": ~col("on_roll"),
    }
    columns = [
        *STUDENT_SCHOOL_KEY,
        "date",
        "attendance_id",
        "attendance_codeid",
        "att_code",
    ]
    return _explode_failed_checks(
        joined_df.withColumnRenamed("id", "attendance_id"), columns, failure_conditions
    )


def attendance_integrity_audit(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    min_yearid: int = calendar.yearid(SCHOOL_YEAR),
) -> DataFrame:
    """Publish and count the rows that the fact table silently drops, duplicates or scores as absent."""
    warehouse = Warehouse(spark, source_dir)
    members = MEMBERSHIP.read(warehouse, min_yearid)
    marks = filter_daily_marks(warehouse.table("attendance"), min_yearid)
    failures = union_all(
        [
            _validate_membership(
                members, warehouse.table("students"), warehouse.table("schools")
            ),
            _validate_marks(marks, CODES.read(warehouse, min_yearid), members),
        ]
    )
    failures_table = (
        Lake(spark, output_dir).table("attendance_check_failures").replace(failures)
    )
    return (
        failures_table.read()
        .groupBy("check_name", "schoolid")
        .agg(F.sum("row_count").alias("row_count"))
    )


def school_year_mark_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate marks by the school year of their date, and count those with a mismatched ``yearid``."""
    first_year = col("first_year")
    return (
        Warehouse(spark, source_dir)
        .table("attendance")
        .filter(col("att_date").isNotNull())
        .withColumn("first_year", calendar.school_year(col("att_date")))
        .groupBy("first_year")
        .agg(
            (first_year + 1).alias("second_year"),
            calendar.long_year_label(first_year).alias("long_label"),
            calendar.short_year_label(first_year).alias("short_label"),
            calendar.yearid(first_year).alias("yearid"),
            calendar.termid(first_year).alias("termid"),
            F.count("*").alias("marks"),
            count_distinct("studentid").alias("students"),
            count_if(~col("yearid").eqNullSafe(calendar.yearid(first_year))).alias(
                "misfiled_marks"
            ),
        )
    )


def mark_arrival_lag(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the arrival lag of daily marks per school, showing how long late data keeps changing its rates.

    A mark's lag is the number of days from its attendance date to the arrival of its latest version.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date)
    lag = col("lag")
    return (
        filter_daily_marks(inputs.warehouse.table("attendance"), inputs.min_yearid)
        .filter(col("date") <= run_date)
        .groupBy("schoolid", "id", "date")
        .agg(datediff(calendar.local_day(F.max("synced_at")), "date").alias("lag"))
        .groupBy("schoolid")
        .agg(
            F.count("*").alias("marks"),
            count_if(lag < 0).alias("in_advance"),
            count_if(lag > 1).alias("after_next_day"),
            count_if(lag > 7).alias("after_a_week"),
            percentile(lag, 0.99).alias(
                "lag_days_p99"
            ),  # Keeps one count per distinct lag value.
            F.max(lag).alias("lag_days_max"),
        )
    )


def membership_rebuild_check(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """List the student-days on which membership disagrees with the landed enrollments and calendars.

    A day is 'missing' if an enrollment and the school calendar imply it but membership lacks it, and
    'unexpected' in the opposite case. Both sides are compared as day bitmaps, and only the
    differences are unpacked into rows.
    """
    warehouse = Warehouse(spark, source_dir)
    year_start = date(
        calendar.school_year_on(run_date), calendar.SCHOOL_YEAR_START_MONTH, 1
    )
    pages = extract_pages.read_pages(warehouse, "reenrollments", "calendar_day")
    pages = extract_pages.get_record_pages(pages, extract_pages.get_current_runs(pages))

    school_days = extract_pages.parse_typed_records(
        pages, "calendar_day", _CALENDAR_FIELDS
    ).filter((col("insession") == 1) & col("date_value").between(year_start, run_date))
    enrollments = extract_pages.parse_typed_records(
        pages, "reenrollments", _ENROLLMENT_FIELDS
    ).dropna(subset=list(STUDENT_SCHOOL_KEY))
    enrollment_bitmap = date_range_bitmap(
        col("block"), col("entrydate"), col("exitdate")
    )
    expected_df = null_safe_join(
        enrollments,
        aggregate_day_bitmaps(school_days, "schoolid", day="date_value"),
        ["schoolid"],
    ).select(
        *STUDENT_SCHOOL_KEY,
        "block",
        col("days").bitwiseAND(enrollment_bitmap).alias("expected"),
    )
    actual_df = (
        warehouse.table("membership")
        .filter(col("calendardate").between(year_start, run_date))
        .select(
            *STUDENT_SCHOOL_KEY,
            day_block_index("calendardate").alias("block"),
            single_day_bitmap("calendardate").alias("listed"),
        )
    )
    return (
        union_all([expected_df, actual_df])
        .fillna(0, ["expected", "listed"])
        .groupBy(*STUDENT_SCHOOL_KEY, "block")
        .agg(bit_or("expected").alias("expected"), bit_or("listed").alias("listed"))
        .withColumn("days", col("expected").bitwiseXOR(col("listed")))
        .filter(col("days") != 0)
        .transform(unpack_days)
        .withColumn(
            "finding",
            when(contains_day("expected", "date"), "missing").otherwise("unexpected"),
        )
        .select(*STUDENT_SCHOOL_KEY, "date", "finding")
    )


def attendance_source_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = FIRST_FEED_DAY,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """List the student-days on which the master attendance feed and the warehouse disagree.

    The sources are compared on their minimum presence score per day. The feed contains mostly
    exceptions, so only its student-days are looked up in the warehouse.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date)
    join_keys = ["student_number", "date"]
    feed_presence = materialize(
        read_current_master_attendance(inputs.warehouse, first_day, run_date)
        .filter(col("student_number").isNotNull())
        .groupBy("student_number", col("feed_date").alias("date"))
        .agg(F.min(presence(col("code"), FEED_PRESENT_CODES)).alias("feed_present"))
    )

    feed_days = feed_presence.join(
        inputs.students.selectExpr("id AS studentid", "student_number"),
        "student_number",
    )
    enrolled_days = with_on_roll_flag(
        feed_days, filter_to_schools(inputs.members, inputs.schools)
    ).filter("on_roll")
    mark_presence = inputs.marks.groupBy(*STUDENT_DAY_KEYS).agg(
        F.min(presence(col("att_code"))).alias("present")
    )
    warehouse_presence = (
        enrolled_days.join(mark_presence, STUDENT_DAY_KEYS, "left")
        .fillna({"present": 1.0})
        .groupBy(*join_keys)
        .agg(F.min("present").alias("warehouse_present"))
    )

    finding = when(col("warehouse_present").isNull(), "not_enrolled").otherwise(
        "differs"
    )
    return (
        feed_presence.join(warehouse_presence, join_keys, "left")
        .filter(~col("feed_present").eqNullSafe(col("warehouse_present")))
        .withColumn("finding", finding)
    )
