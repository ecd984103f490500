"""Student transfers between schools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lag

from edulake.defaults import RUN_DATE
from edulake.plans.attendance.inputs import AttendanceInputs


def school_transfer_flows(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count transfers and overlapping enrollments by origin and destination school."""
    # Each window partition holds one row per school that the student attended.
    student_window = Window.partitionBy("studentid").orderBy("first_day", "to_schoolid")
    gap_days = col("gap_days")
    return (
        AttendanceInputs(spark, source_dir, run_date)
        .members.groupBy("studentid", col("schoolid").alias("to_schoolid"))
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
        .select(
            lag("to_schoolid").over(student_window).alias("from_schoolid"),
            "to_schoolid",
            datediff("first_day", lag("last_day").over(student_window)).alias(
                "gap_days"
            ),
        )
        .filter(gap_days.isNotNull())
        .groupBy("from_schoolid", "to_schoolid")
        .agg(
            count("*").alias("transfers"),
            count_if(gap_days <= 0).alias("overlapping"),
            avg(gap_days).alias("mean_gap_days"),
        )
    )
