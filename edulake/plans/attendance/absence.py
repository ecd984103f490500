"""Absence reports: chronic absence, streaks, rolling attendance and absent student counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    max_by,
    median,
    row_number,
    trunc,
    when,
)

from edulake.defaults import RUN_DATE
from edulake.functions.scoring import is_chronic
from edulake.functions.sketches import distinct_sketch
from edulake.operators.joins import null_safe_join
from edulake.plans.attendance.fact import STUDENT_DAY_KEYS, sum_scores, with_scores
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.student_days import (
    STUDENT_SCHOOL_KEY,
    filter_to_schools,
    build_enrolled_days,
)
from edulake.sinks.table import Lake


def _student_date_window():
    """Return a date-ordered window per student and school. Each partition has at most one row per date."""
    return Window.partitionBy(*STUDENT_SCHOOL_KEY).orderBy("date")


def chronic_absence_rates(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the students absent for at least 10% of their enrolled days, per school and grade."""
    enrolled_days = build_enrolled_days(AttendanceInputs(spark, source_dir, run_date))
    absent = col("absent")
    enrolled = col("enrolled")
    student_count = count("*")
    chronic_count = count_if(is_chronic(absent, enrolled))
    return (
        sum_scores(enrolled_days, *STUDENT_SCHOOL_KEY, "grade_level")
        .groupBy("schoolid", "grade_level")
        .agg(
            student_count.alias("students"),
            chronic_count.alias("chronic_students"),
            (chronic_count / student_count).alias("chronic_rate"),
            # The exact median keeps one count per distinct rate, and a year's days allow few distinct rates.
            median(absent / enrolled).alias("median_absence_rate"),
        )
    )


def absence_streaks(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = RUN_DATE,
    min_days: int = 3
) -> DataFrame:
    """Find each student's streaks of full-day absences lasting at least ``min_days`` consecutive school days."""
    is_fully_absent = col("absent") == 1
    return (
        build_enrolled_days(AttendanceInputs(spark, source_dir, run_date))
        .select(
            *STUDENT_SCHOOL_KEY,
            "date",
            "absent",
            # Gaps and islands: the days in a streak share the same running count of attended days.
            count_if(~is_fully_absent)
            .over(_student_date_window().rowsBetween(Window.unboundedPreceding, 0))
            .alias("streak"),
            lead("date").over(_student_date_window()).isNull().alias("is_last_day"),
        )
        .filter(is_fully_absent)
        .groupBy(*STUDENT_SCHOOL_KEY, "streak")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("*").alias("school_days"),
            bool_or("is_last_day").alias("ongoing"),
        )
        .filter(col("school_days") >= min_days)
        .drop("streak")
    )


def student_rolling_attendance(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = RUN_DATE,
    stretch_days: int = 20
) -> DataFrame:
    """Compute each student's latest and lowest rolling attendance rate over ``stretch_days`` school days."""
    date_window = _student_date_window()
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    # Subtracting two running sums keeps the cost independent of the window size.
    rolling_present = col("present_so_far") - lag(
        "present_so_far", stretch_days, 0
    ).over(date_window)
    rolling_ada = when(
        col("day_number") >= stretch_days, rolling_present * 100 / stretch_days
    )
    return (
        build_enrolled_days(AttendanceInputs(spark, source_dir, run_date))
        .select(
            *STUDENT_SCHOOL_KEY,
            "date",
            row_number().over(date_window).alias("day_number"),
            F.sum("present").over(cumulative_window).alias("present_so_far"),
        )
        .withColumn("stretch_ada", rolling_ada)
        .withColumn(
            "lowest_ada",
            F.min("stretch_ada").over(Window.partitionBy(*STUDENT_SCHOOL_KEY)),
        )
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            count("*").alias("school_days"),
            (F.max("present_so_far") * 100 / count("*")).alias("ada"),
            max_by("stretch_ada", "date").alias("recent_ada"),
            F.min("lowest_ada").alias("lowest_ada"),
            F.min(when(col("stretch_ada") == col("lowest_ada"), col("date"))).alias(
                "lowest_end_date"
            ),
        )
    )


def summarize_absences(inputs: AttendanceInputs) -> DataFrame:
    """Aggregate absent days and a mergeable HLL sketch of absent students per school and month."""
    absences = sum_scores(
        with_scores(inputs.marks).filter(col("absent") > 0), *STUDENT_DAY_KEYS
    )
    summaries = (
        null_safe_join(inputs.members, absences, STUDENT_DAY_KEYS)
        .groupBy("schoolid", trunc("date", "month").alias("month_start"))
        .agg(
            F.sum("absent").alias("absent_days"),
            distinct_sketch("studentid").alias("student_sketch"),
        )
    )
    return filter_to_schools(summaries, inputs.schools)


def combine_absence_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate the summaries by school and month, by school, by month and overall. A null key marks a total."""
    return summaries.cube("schoolid", "month_start").agg(
        F.sum("absent_days").alias("absent_days"),
        hll_sketch_estimate(hll_union_agg("student_sketch")).alias("absent_students"),
    )


def approx_absent_students(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the number of distinct absent students from stored monthly summaries per school."""
    summaries = summarize_absences(AttendanceInputs(spark, source_dir, run_date))
    summary_table = (
        Lake(spark, output_dir).table("absence_summaries").replace(summaries)
    )
    return combine_absence_summaries(summary_table.read())
