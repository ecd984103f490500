"""Early warning indicators based on attendance, suspensions and grades."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from edulake.defaults import RUN_DATE
from edulake.functions.calendar import school_year_on
from edulake.functions.scoring import is_chronic
from edulake.operators.joins import null_safe_join
from edulake.plans.attendance.fact import sum_scores
from edulake.plans.attendance.inputs import CURRENTLY_ENROLLED, AttendanceInputs
from edulake.plans.attendance.student_days import build_enrolled_days
from edulake.plans.feeds.discipline import count_suspensions, read_suspension_records
from edulake.plans.students.grades import summarize_grades


def student_early_warning(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each enrolled student's warning indicators: chronic absence, any suspension and any failing grade."""
    inputs = AttendanceInputs(spark, source_dir, run_date)
    warehouse = inputs.warehouse
    students = (
        warehouse.table("students")
        .filter(col("enroll_status") == CURRENTLY_ENROLLED)
        .select(col("id").alias("studentid"), "student_number", "schoolid")
    )
    grades = (
        summarize_grades(warehouse.table("stored_grades"), school_year_on(run_date))
        .groupBy("studentid")
        .agg(F.sum("failing").alias("failing_grades"))
    )
    indicators = [
        coalesce(is_chronic(col("absent"), col("enrolled")), lit(False)),
        col("suspensions") > 0,
        col("failing_grades") > 0,
    ]
    return (
        null_safe_join(
            students,
            count_suspensions(read_suspension_records(warehouse)),
            ["student_number"],
            "left",
        )
        .join(sum_scores(build_enrolled_days(inputs), "studentid"), "studentid", "left")
        .join(grades, "studentid", "left")
        .fillna(0, ["suspensions", "failing_grades"])
        .select(
            *students.columns,
            try_divide("absent", "enrolled").alias("absence_rate"),
            "suspensions",
            "failing_grades",
            sum(indicator.cast("int") for indicator in indicators).alias(
                "warning_signs"
            ),
        )
    )
