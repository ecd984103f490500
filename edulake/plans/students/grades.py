"""Stored grade summaries by student and by class section."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    trim,
    try_divide,
    when,
    xxhash64,
)

from edulake.defaults import SCHOOL_YEAR
from edulake.functions.calendar import in_school_year
from edulake.functions.values import finite
from edulake.operators.joins import null_safe_join
from edulake.operators.rows import latest_per_key
from edulake.scratch import materialize
from edulake.session import get_shuffle_partitions
from edulake.sources.warehouse import Warehouse

FAILING_GRADES = ("F", "f")

_COURSE_GRADE_KEY = ["studentid", "sectionid", "course_number", "storecode"]


def summarize_grades(stored_grades: DataFrame, school_year: int) -> DataFrame:
    """Aggregate a school year's grades by student and grading period, using the latest version of each grade."""
    points = finite(col("gpa_points"))
    credit_hours = finite(col("potentialcrhrs"))
    counts_toward_gpa = (
        points.isNotNull() & (credit_hours > 0) & ~col("excludefromgpa").eqNullSafe(1)
    )
    grades = (
        stored_grades.filter(in_school_year(col("termid"), school_year))
        .dropna(subset=["studentid", "storecode"])
        .select(
            *_COURSE_GRADE_KEY,
            "datestored",
            "dcid",
            trim("grade").isin(*FAILING_GRADES).alias("is_failing"),
            finite(col("earnedcrhrs")).alias("earned"),
            points.alias("points"),
            when(counts_toward_gpa, credit_hours).alias("weight"),
        )
    )
    return (
        latest_per_key(grades, _COURSE_GRADE_KEY, ["datestored", "dcid"])
        .groupBy("studentid", "storecode")
        .agg(
            count("*").alias("courses"),
            count_if("is_failing").alias("failing"),
            coalesce(F.sum("earned"), lit(0.0)).alias("credits_earned"),
            try_divide(F.sum(col("points") * col("weight")), F.sum("weight")).alias(
                "gpa"
            ),
        )
    )


def student_grade_review(
    spark: SparkSession, source_dir: str, *, school_year: int = SCHOOL_YEAR
) -> DataFrame:
    """Return each student's GPA, failed course count and earned credits per grading period."""
    return summarize_grades(
        Warehouse(spark, source_dir).table("stored_grades"), school_year
    )


def _with_salt_counts(
    enrollments: DataFrame, key: str, seats_per_salt: int
) -> DataFrame:
    """Add ``{key}_salts``, the number of salt buckets for each row's student or section."""
    return null_safe_join(
        enrollments,
        enrollments.groupBy(key).agg(
            ceil(count("*") / seats_per_salt).alias(f"{key}_salts")
        ),
        [key],
    )


def _repartition_and_cache(enrollments: DataFrame, key: str) -> DataFrame:
    """Salt, repartition and cache enrollments so that joins on ``key`` and ``salt`` do not reshuffle them."""
    salted = enrollments.withColumn(
        "salt", pmod(xxhash64("studentid", "sectionid"), f"{key}_salts")
    )
    return salted.repartition(
        get_shuffle_partitions(enrollments.sparkSession), key, "salt"
    ).persist()


def _compute_mean_residuals(
    enrollments: DataFrame, effects: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    """Compute the mean grade residual per ``group_key`` after subtracting each ``join_key``'s ``effect``."""
    replicated_effects = effects.select(
        join_key,
        "effect",
        explode(sequence(lit(0), col(f"{join_key}_salts") - 1)).alias("salt"),
    )
    residual_sum = F.sum(col("total") - col("grades") * col("effect"))
    return (
        enrollments.join(replicated_effects.hint("shuffle_hash"), [join_key, "salt"])
        .groupBy(group_key, f"{group_key}_salts")
        .agg((residual_sum / F.sum("grades")).alias("effect"))
    )


def section_grading_effects(
    spark: SparkSession,
    source_dir: str,
    *,
    iterations: int = 10,
    seats_per_salt: int = 100_000,
) -> DataFrame:
    """Estimate what an average student would score in each class section.

    Student and section effects are fitted by alternating least squares: each is updated to the mean
    residual after subtracting the other. Student effects absorb the overall mean, which is added to
    the section effects at the end. Enrollments are partitioned and cached once per join key, so
    each join shuffles only the effects.
    """
    enrollments = materialize(
        Warehouse(spark, source_dir)
        .table("stored_grades")
        .select("studentid", "sectionid", finite(col("grade_percent")).alias("percent"))
        .dropna()
        .groupBy("studentid", "sectionid")
        .agg(count("*").alias("grades"), F.sum("percent").alias("total"))
    )
    mean = F.sum("total") / F.sum("grades")
    (overall_mean,) = enrollments.agg(mean).first()

    sections = enrollments.groupBy("sectionid").agg(
        F.sum("grades").alias("grades"), mean.alias("mean_percent")
    )
    salted = materialize(
        _with_salt_counts(
            _with_salt_counts(enrollments, "studentid", seats_per_salt),
            "sectionid",
            seats_per_salt,
        )
    )
    by_student = _repartition_and_cache(salted, "studentid")
    by_section = _repartition_and_cache(salted, "sectionid")
    section_effects = salted.select(
        "sectionid", "sectionid_salts", lit(0.0).alias("effect")
    ).distinct()
    try:
        for _ in range(iterations):
            student_effects = _compute_mean_residuals(
                by_section, section_effects, "sectionid", "studentid"
            )
            section_effects = materialize(
                _compute_mean_residuals(
                    by_student, student_effects, "studentid", "sectionid"
                )
            )
    finally:
        by_student.unpersist()
        by_section.unpersist()

    adjusted_percent = (col("effect") + lit(overall_mean)).alias("adjusted_percent")
    return sections.join(section_effects, "sectionid").select(
        *sections.columns, adjusted_percent
    )
