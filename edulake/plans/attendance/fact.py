"""The scored student-day fact table: one row per membership day and attendance mark."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from edulake.defaults import RUN_DATE
from edulake.functions.scoring import SCORES, score_sums, scores
from edulake.operators.joins import broadcast_if_small
from edulake.operators.partitions import repartition_by_keys, estimate_partition_count
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.sinks.table import Lake

FACT_TABLE = "attend_student"
FACT_COLUMNS = (
    "studentid",
    "student_number",
    "lastfirst",
    "grade_level",
    "schoolid",
    "school_name",
    "school_abbrev",
    "home_room",
    "date",
    "att_code",
    "enrolled",
    "present",
    "absent",
)
STUDENT_DAY_KEYS = ["studentid", "date"]
STUDENT_DETAIL_COLUMNS = ("student_number", "lastfirst", "home_room")

# Each task sorts its membership rows, and aggregating them can produce nearly one group per row.
MEMBERS_PER_TASK = 1_000_000


def with_scores(rows: DataFrame) -> DataFrame:
    return rows.withColumns(scores(col("att_code")))


def sum_scores(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(*score_sums())


def student_details(students: DataFrame, columns: Sequence[str]) -> DataFrame:
    return students.select(col("id").alias("studentid"), *columns)


def with_student(rows: DataFrame, students: DataFrame) -> DataFrame:
    """Add the student's number, name and homeroom, or nulls if no student record matches."""
    return rows.join(
        student_details(students, STUDENT_DETAIL_COLUMNS), "studentid", "left"
    )


def with_school(rows: DataFrame, schools: DataFrame) -> DataFrame:
    """Add the school name columns, dropping rows with no match in ``schools``."""
    return rows.join(schools, "schoolid")


def _join_marks_and_details(
    membership: DataFrame, days: DataFrame, details: DataFrame | None
) -> DataFrame:
    """Add student details and the matching student-day's ``marked`` value from ``days`` to each membership row.

    Both are first combined into one row per student, with at most one map entry per calendar day,
    so membership, by far the largest table, is joined only once. Its row count sets the number of
    partitions, so a larger school network gets more tasks rather than larger ones.
    """
    marks_by_date = map_from_entries(collect_list(struct("date", "marked")))
    students = days.groupBy("studentid").agg(marks_by_date.alias("days"))
    if details is not None:
        students = students.join(details, "studentid", "full")
    num_partitions = estimate_partition_count(membership, MEMBERS_PER_TASK)
    joined = repartition_by_keys(membership, ["studentid"], num_partitions).join(
        repartition_by_keys(students, ["studentid"], num_partitions),
        "studentid",
        "left",
    )
    return joined.withColumn("marked", try_element_at("days", col("date"))).drop("days")


def build_fact(inputs: AttendanceInputs, attributes: Sequence[str] = ()) -> DataFrame:
    """Build the fact table, including any extra student columns listed in ``attributes``.

    A day with multiple marks produces one row per mark. A day with no mark counts as present.
    """
    students = inputs.warehouse.table("students") if attributes else inputs.students
    # Collapsing duplicates into counts leaves few rows per student, and the next two aggregations share one shuffle.
    code_counts = (
        inputs.marks.groupBy(*STUDENT_DAY_KEYS, "att_code")
        .count()
        .repartition("studentid")
    )
    student_days = _join_marks_and_details(
        inputs.members,
        code_counts.groupBy(*STUDENT_DAY_KEYS).agg(
            collect_list(struct("att_code", "count")).alias("marked")
        ),
        student_details(students, [*STUDENT_DETAIL_COLUMNS, *attributes]),
    )
    # Join schools last to avoid shuffling and sorting their names with every student-day row.
    student_days = with_school(student_days, broadcast_if_small(inputs.schools))
    exploded_code = explode(
        array_repeat("att_code", coalesce("count", lit(1)).cast("int"))
    )
    marks = student_days.select("*", inline_outer("marked")).withColumn(
        "att_code", exploded_code
    )
    return with_scores(marks).select(*FACT_COLUMNS, *attributes)


def score_membership(
    membership: DataFrame, marks: DataFrame, details: DataFrame | None = None
) -> DataFrame:
    """Return scored membership rows with the same totals as the fact table, for reports that only need sums.

    Marks are aggregated per student-day before the join, so duplicates cause no fan-out. ``details``
    holds extra columns keyed by ``studentid``.
    """
    daily_scores = (
        with_scores(marks)
        .groupBy(*STUDENT_DAY_KEYS)
        .agg(struct(*score_sums()).alias("marked"))
    )
    default_scores = scores(lit(None).cast("string"))
    score_columns = {
        name: coalesce(col("marked")[name], default_scores[name]) for name in SCORES
    }
    return (
        _join_marks_and_details(membership, daily_scores, details)
        .withColumns(score_columns)
        .drop("marked")
    )


def attendance_fact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    min_yearid: int | None = None,
) -> DataFrame:
    """Publish the scored student-day fact table that the attendance reports are based on."""
    fact = build_fact(AttendanceInputs(spark, source_dir, run_date, min_yearid))
    return Lake(spark, output_dir).table(FACT_TABLE).replace(fact).read()
