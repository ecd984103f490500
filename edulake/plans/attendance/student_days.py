"""The deduplicated fact table: one row per student, school and day, scored by the latest mark."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc_nulls_last,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
)

from edulake.defaults import RUN_DATE
from edulake.functions.day_sets import (
    day_block_index,
    contains_day,
    aggregate_day_bitmaps,
    unpack_days,
)
from edulake.operators.joins import null_safe_join
from edulake.plans.attendance.fact import STUDENT_DAY_KEYS, with_scores
from edulake.plans.attendance.inputs import AttendanceInputs

STUDENT_SCHOOL_KEY = ("studentid", "schoolid")


def filter_to_schools(df: DataFrame, schools: DataFrame) -> DataFrame:
    return df.join(schools, "schoolid", "left_semi")


def with_on_roll_flag(df: DataFrame, membership: DataFrame) -> DataFrame:
    """Add ``on_roll``: whether ``membership`` contains the row's ``studentid`` and ``date`` pair."""
    df = df.withColumn("block", day_block_index("date"))
    return (
        null_safe_join(
            df,
            aggregate_day_bitmaps(membership, "studentid"),
            ["studentid", "block"],
            "left",
        )
        .withColumn("on_roll", contains_day("days", "date"))
        .drop("block", "days")
    )


def _get_latest_marks_by_block(inputs: AttendanceInputs) -> DataFrame:
    """Return maps from date to latest attendance code and to mark count, per student and day block."""
    latest_code = max_by("att_code", struct("synced_at", "id", "attendance_codeid"))
    date_maps = [
        map_from_entries(collect_list(struct("date", name))).alias(name)
        for name in ("att_code", "marks")
    ]
    return (
        inputs.mark_versions.groupBy(*STUDENT_DAY_KEYS)
        .agg(latest_code.alias("att_code"), count_distinct("id").alias("marks"))
        .groupBy("studentid", day_block_index("date").alias("block"))
        .agg(*date_maps)
    )


def build_student_days(inputs: AttendanceInputs) -> DataFrame:
    """Build one scored row per student, school and day, so that duplicates do not inflate totals.

    Membership is packed into day bitmaps for the shuffles and unpacked afterwards. The output is
    partitioned by student and school, so aggregations and windows on those keys need no further shuffle.
    """
    bitmaps = filter_to_schools(
        aggregate_day_bitmaps(inputs.members, *STUDENT_SCHOOL_KEY, "grade_level"),
        inputs.schools,
    )

    # If a day appears under multiple grades, keep only the highest grade.
    higher_grades_window = (
        Window.partitionBy(*STUDENT_SCHOOL_KEY, "block")
        .orderBy(desc_nulls_last("grade_level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_grade_days = coalesce(bit_or("days").over(higher_grades_window), lit(0))
    return (
        null_safe_join(
            bitmaps, _get_latest_marks_by_block(inputs), ["studentid", "block"], "left"
        )
        .repartition(*STUDENT_SCHOOL_KEY)
        .withColumn("days", col("days").bitwiseAND(bitwise_not(higher_grade_days)))
        .transform(unpack_days)
        .select(
            *STUDENT_SCHOOL_KEY,
            "date",
            "grade_level",
            coalesce(try_element_at("marks", "date"), lit(0)).alias("marks"),
            try_element_at("att_code", "date").alias("att_code"),
        )
        .transform(with_scores)
    )


def build_enrolled_days(inputs: AttendanceInputs) -> DataFrame:
    """Filter :func:`build_student_days` to days on which the student was expected at school."""
    return build_student_days(inputs).filter(col("enrolled") == 1)


def attendance_fact_deduped(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = RUN_DATE,
    min_yearid: int | None = None
) -> DataFrame:
    """Return the fact table deduplicated by student, school and day, scored by the latest mark."""
    return build_student_days(AttendanceInputs(spark, source_dir, run_date, min_yearid))
