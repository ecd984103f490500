"""Reporting views of the daily rates: drill-down, end-of-week rates, week ordering, top homerooms and subgroups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    grouping,
    row_number,
    try_divide,
    when,
)

from edulake.defaults import RUN_DATE
from edulake.functions.calendar import week_label, week_number, week_start
from edulake.functions.scoring import SCORES, percent, score_sums
from edulake.operators.standings import with_rank_stats
from edulake.plans.attendance.fact import (
    score_membership,
    student_details,
    sum_scores,
    with_school,
    with_student,
)
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.rates import (
    GRADE,
    HOMEROOM,
    LEVELS,
    build_rates,
    running_sum,
    aggregate_fact,
    with_to_date_rates,
)
from edulake.scratch import materialize


def rates_all_levels(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily totals at the school, grade and homeroom levels in one table for drill-down.

    A row is excluded from a level only if one of that level's grouping keys is null.
    """
    homeroom_totals = aggregate_fact(
        AttendanceInputs(spark, source_dir, run_date), HOMEROOM
    )
    has_grade = col("grade_level").isNotNull()
    has_homeroom = col("home_room").isNotNull()
    level_name = (
        when(col("all_grades") == 1, "school")
        .when((col("all_rooms") == 1) & has_grade, "grade")
        .when(has_grade & has_homeroom, "homeroom")
    )
    return (
        homeroom_totals.filter(col("school_abbrev").isNotNull())
        .groupingSets(
            [["date", *level.keys] for level in LEVELS], "date", *HOMEROOM.keys
        )
        .agg(
            *score_sums(),
            grouping("grade_level").alias("all_grades"),
            grouping("home_room").alias("all_rooms"),
        )
        .select(level_name.alias("level_name"), "date", *HOMEROOM.keys, *SCORES)
        .filter(col("level_name").isNotNull())
        .withColumn("pct_present", try_divide("present", "enrolled"))
    )


def week_end_rates(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return to-date rates for each school and grade as of its last school day in each week."""
    daily_rates = materialize(
        build_rates(AttendanceInputs(spark, source_dir, run_date), GRADE)
    )
    rates = with_to_date_rates(daily_rates, GRADE.keys)
    last_day = F.max("date").over(Window.partitionBy(*GRADE.keys, "week_of_date"))
    return (
        rates.withColumn("last_day", last_day)
        .filter(col("date") == col("last_day"))
        .select(
            *GRADE.keys,
            "week_of_date",
            "date",
            "week_in_sy",
            "quarter",
            "cum_weekly_present",
            "cum_weekly_enrolled",
            "weekly_ada_fixed",
            "quarterly_ada_fixed",
            "ytd_ada",
        )
    )


def week_label_order(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Assign a display order to the dashboard's week labels.

    Each school's weeks are derived from membership alone, so no marks are read.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date)
    weeks = inputs.members.select(
        "schoolid", week_start("date").alias("monday")
    ).distinct()
    weeks = (
        with_school(weeks, inputs.schools)
        .select("school_abbrev", "monday")
        .dropna()
        .distinct()
    )

    first_week_start = F.min("monday").over(Window.partitionBy("school_abbrev"))
    # An unpartitioned window is safe here because there are at most 366 labels.
    display_order = Window.orderBy("first_week_in_sy", "first_week_of_date")
    return (
        weeks.withColumn("week_in_sy", week_number(col("monday"), first_week_start))
        .groupBy(week_label(col("monday")).alias("week_of_date_short_label"))
        .agg(
            F.min("week_in_sy").alias("first_week_in_sy"),
            F.min("monday").alias("first_week_of_date"),
            count_distinct("school_abbrev").alias("schools"),
        )
        .withColumn("label_order", row_number().over(display_order))
    )


def homeroom_weekly_leaders(
    spark: SparkSession, source_dir: str, *, run_date: date = RUN_DATE, places: int = 3
) -> DataFrame:
    """Return the top homerooms by attendance for each school and week, including ties."""
    inputs = AttendanceInputs(spark, source_dir, run_date)
    week_start_date = week_start("date").alias("week_of_date")
    scored_membership = score_membership(inputs.members, inputs.marks)
    student_weeks = sum_scores(
        scored_membership, "studentid", "schoolid", "grade_level", week_start_date
    )
    enriched_totals = with_school(
        with_student(student_weeks, inputs.students), inputs.schools
    )

    keys = ["school_abbrev", "week_of_date", "grade_level", "home_room"]
    homeroom_rates = (
        sum_scores(enriched_totals.dropna(subset=keys), *keys)
        .filter(col("enrolled") > 0)
        .select(
            *keys,
            "enrolled",
            "present",
            percent("present", "enrolled").alias("weekly_ada"),
        )
    )
    rank = col("rows_in_group") - col("rows_up_to") + 1
    return (
        with_rank_stats(homeroom_rates, ["school_abbrev", "week_of_date"], "weekly_ada")
        .filter(rank <= places)
        .select(*homeroom_rates.columns, rank.cast("int").alias("place"))
    )


def subgroup_attendance_rates(
    spark: SparkSession,
    source_dir: str,
    *,
    run_date: date = RUN_DATE,
    attributes: Sequence[str] = ("lunchstatus",)
) -> DataFrame:
    """Return daily and year-to-date attendance by student subgroup, alongside the school-wide rate.

    ``attributes`` can be any columns of the students table. Nulls form their own subgroup, so subgroups
    sum to the school total. ``ytd_gap`` is the subgroup rate minus the school rate, in percentage points.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date)
    student_attributes = student_details(inputs.warehouse.table("students"), attributes)
    scored_membership = score_membership(
        inputs.members.drop(*attributes), inputs.marks, student_attributes
    )
    totals = materialize(
        with_school(
            sum_scores(scored_membership, "date", "schoolid", *attributes),
            inputs.schools,
        )
    )

    def compute_ytd_rates(rate_column: str, *keys: str) -> DataFrame:
        rate = try_divide(
            running_sum("present", *keys) * 100, running_sum("enrolled", *keys)
        )
        return sum_scores(
            totals.dropna(subset="school_abbrev"), "date", *keys
        ).withColumn(rate_column, rate)

    school_rates = compute_ytd_rates("school_ytd_ada", "school_abbrev").drop(*SCORES)
    return (
        compute_ytd_rates("ytd_ada", "school_abbrev", *attributes)
        .join(school_rates, ["date", "school_abbrev"])
        .withColumn("ytd_gap", col("ytd_ada") - col("school_ytd_ada"))
    )
