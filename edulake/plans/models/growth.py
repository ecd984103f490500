"""Regression of test score growth on absence rate."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from edulake.defaults import RUN_DATE
from edulake.functions.calendar import school_year_on
from edulake.plans.assessments.results import fall_to_winter_growth
from edulake.plans.attendance.fact import (
    score_membership,
    sum_scores,
    with_school,
    with_student,
)
from edulake.plans.attendance.inputs import AttendanceInputs

# Predictors whose squared correlation is this close to 1 are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(y: str, x1: str, x2: str) -> Column:
    """Build a single-pass aggregate that regresses ``y`` on two predictors using their covariances.

    The result is a struct of intercept, first_slope, second_slope and r_squared, or null if there
    is no unique solution.
    """

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    var_x1 = var_pop(x1)
    var_x2 = var_pop(x2)
    cov_x1_x2 = covar_pop(x1, x2)
    cov_y_x1 = covar_pop(y, x1)
    cov_y_x2 = covar_pop(y, x2)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    first_slope = try_divide(cov_y_x1 * var_x2 - cov_y_x2 * cov_x1_x2, determinant)
    second_slope = try_divide(cov_y_x2 * var_x1 - cov_y_x1 * cov_x1_x2, determinant)
    explained_variance = first_slope * cov_y_x1 + second_slope * cov_y_x2
    fit = struct(
        (avg(y) - first_slope * avg(x1) - second_slope * avg(x2)).alias("intercept"),
        first_slope.alias("first_slope"),
        second_slope.alias("second_slope"),
        when(has_variance(y), try_divide(explained_variance, var_pop(y))).alias(
            "r_squared"
        ),
    )
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * var_x1 * var_x2
    return when(
        (count("*") > 2) & has_variance(x1) & has_variance(x2) & is_full_rank, fit
    )


def attendance_growth_regression(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Regress test score growth on absence rate for each subject, controlling for the fall score."""
    inputs = AttendanceInputs(spark, source_dir, run_date)
    student_school_totals = sum_scores(
        score_membership(inputs.members, inputs.marks), "studentid", "schoolid"
    )
    absence_rates = (
        sum_scores(
            with_student(
                with_school(student_school_totals, inputs.schools), inputs.students
            ),
            "student_number",
        )
        .filter(col("enrolled") > 0)
        .select(
            "student_number", (col("absent") / col("enrolled")).alias("absence_rate")
        )
    )
    return (
        fall_to_winter_growth(inputs.warehouse, school_year_on(run_date))
        .join(absence_rates, "student_number")
        .groupBy("subject")
        .agg(
            count("*").alias("students"),
            fit_least_squares("growth", "fall_score", "absence_rate").alias("fit"),
        )
        .selectExpr(
            "subject",
            "students",
            "fit.intercept",
            "fit.first_slope AS fall_score_slope",
            "fit.second_slope AS absence_slope",
            "fit.r_squared",
        )
    )
