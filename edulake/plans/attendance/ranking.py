"""Year-to-date attendance for currently enrolled students."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, percentile_approx

from edulake.defaults import RUN_DATE
from edulake.functions.scoring import SCORES, percent
from edulake.operators.joins import null_safe_join
from edulake.operators.standings import with_rank_stats
from edulake.plans.attendance.fact import (
    score_membership,
    sum_scores,
    with_school,
    with_student,
)
from edulake.plans.attendance.inputs import CURRENTLY_ENROLLED, AttendanceInputs
from edulake.sinks.table import Lake

RANKING_TABLE = "attend_student_ytd"

_STUDENT_KEY = ["student_number", "lastfirst", "grade_level", "school_abbrev"]
_SCHOOL_GRADE_KEY = ["school_abbrev", "grade_level"]

_QUANTILES = {"ada_p05": 0.05, "ada_p25": 0.25, "ada_p50": 0.5, "ada_p75": 0.75}
_QUANTILE_ACCURACY = 1000


def aggregate_current_student_totals(fact: DataFrame, students: DataFrame) -> DataFrame:
    """Compute totals and ``ada`` per enrolled student, school and grade from raw or pre-aggregated fact rows.

    The join key is ``student_number``, so a number shared by two enrolled records is counted twice.
    """
    record_counts = (
        students.filter(col("enroll_status") == CURRENTLY_ENROLLED)
        .groupBy("student_number")
        .agg(count("*").alias("records"))
    )
    totals = sum_scores(fact.dropna(subset=_STUDENT_KEY), *_STUDENT_KEY)
    return (
        null_safe_join(totals, record_counts, ["student_number"])
        .select(
            *_STUDENT_KEY,
            *[(col(name) * col("records")).alias(name) for name in SCORES]
        )
        .withColumn("ada", percent("present", "enrolled"))
    )


def rank_students(totals: DataFrame) -> DataFrame:
    """Add and sort by ``ada_rank``, a dense rank within each school and grade where 1 is the lowest rate."""
    return (
        with_rank_stats(totals, _SCHOOL_GRADE_KEY, "ada")
        .select(*totals.columns, col("dense_rank").alias("ada_rank"))
        .orderBy(*_SCHOOL_GRADE_KEY, asc_nulls_last("ada_rank"), "student_number")
    )


def _build_student_totals(inputs: AttendanceInputs) -> DataFrame:
    totals = sum_scores(
        score_membership(inputs.members, inputs.marks),
        "studentid",
        "schoolid",
        "grade_level",
    )
    enriched_totals = with_school(with_student(totals, inputs.students), inputs.schools)
    return aggregate_current_student_totals(enriched_totals, inputs.students)


def student_ytd_rank(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Publish each enrolled student's year-to-date attendance, ranked within school and grade."""
    ranked = rank_students(
        _build_student_totals(AttendanceInputs(spark, source_dir, run_date))
    )
    return Lake(spark, output_dir).table(RANKING_TABLE).replace(ranked).read()


def approx_ada_quantiles(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute approximate quantiles of student attendance per grade, with a relative rank error of 0.001."""
    quantiles = percentile_approx("ada", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        _build_student_totals(AttendanceInputs(spark, source_dir, run_date))
        .filter(col("ada").isNotNull())
        .groupBy("grade_level")
        .agg(
            count("*").alias("students"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)]
        )
    )
