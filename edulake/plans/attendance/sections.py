"""Attendance by class section."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, try_divide

from edulake.defaults import RUN_DATE
from edulake.functions.calendar import (
    dropped_in_school_year,
    in_school_year,
    school_year_on,
)
from edulake.functions.day_sets import date_range_bitmap, aggregate_day_bitmaps
from edulake.operators.joins import null_safe_join
from edulake.plans.attendance.inputs import CLASS_MODE, join_attendance_codes
from edulake.plans.attendance.student_days import STUDENT_SCHOOL_KEY
from edulake.sources.warehouse import Warehouse


def section_absence_rates(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each class section's absence rate over the days its students were enrolled in it.

    Enrolled and absent days are computed as bitmap intersections, which avoids exploding each
    enrollment into one row per day.
    """
    warehouse = Warehouse(spark, source_dir)
    year = school_year_on(run_date)
    term = col("termid")
    enrollments = (
        warehouse.table("section_enrollments")
        .filter(
            col("sectionid").isNotNull()
            & (in_school_year(term, year) | dropped_in_school_year(term, year))
        )
        .withColumnRenamed("id", "ccid")
    )
    membership = warehouse.table("membership").filter(col("calendardate") <= run_date)
    absences = join_attendance_codes(
        warehouse.table("attendance").filter(col("att_mode_code") == CLASS_MODE),
        warehouse.table("attendance_code").filter(
            col("presence_status_cd") == "Absent"
        ),
        "left_semi",
    )

    enrolled_bitmap = col("days").bitwiseAND(
        date_range_bitmap(col("block"), col("dateenrolled"), col("dateleft"))
    )
    day_counts = (
        null_safe_join(
            enrollments,
            aggregate_day_bitmaps(membership, *STUDENT_SCHOOL_KEY, day="calendardate"),
            STUDENT_SCHOOL_KEY,
        )
        .select("sectionid", "ccid", "block", enrolled_bitmap.alias("held"))
        .join(
            aggregate_day_bitmaps(absences, "ccid", day="att_date", name="missed"),
            ["ccid", "block"],
            "left",
        )
        .groupBy("sectionid")
        .agg(
            F.sum(bit_count("held")).alias("seat_days"),
            F.sum(bit_count(col("held").bitwiseAND(col("missed")))).alias(
                "missed_days"
            ),
        )
    )
    return (
        enrollments.groupBy("sectionid")
        .agg(count("*").alias("seats"))
        .join(day_counts, "sectionid", "left")
        .fillna(0, ["seat_days", "missed_days"])
        .withColumn("absence_rate", try_divide("missed_days", "seat_days"))
    )
