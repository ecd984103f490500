"""Daily and to-date attendance rates by school, grade and homeroom."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    try_divide,
    weekofyear,
    when,
)

from edulake.defaults import RUN_DATE
from edulake.functions.calendar import week_label, week_number, week_start
from edulake.functions.scoring import SCORES, percent
from edulake.operators.joins import null_safe_join
from edulake.operators.partitions import repartition_by_keys, estimate_partition_count
from edulake.plans.attendance.fact import (
    FACT_COLUMNS,
    build_fact,
    score_membership,
    student_details,
    sum_scores,
    with_school,
)
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.quarters import build_quarter_lookup
from edulake.scratch import materialize
from edulake.sinks.table import Lake, Release

logger = logging.getLogger(__name__)

# The attendance goals that the dashboard flags, in percent.
ADA_GOALS = (95, 96, 97, 98)

# Each task buffers its daily rates three times, sorted for the year, quarter and week windows.
RATES_PER_TASK = 200_000


@dataclass(frozen=True)
class AggregationLevel:
    """Grouping keys within a school, and the names of the level's daily and to-date tables."""

    within_school: tuple[str, ...]
    daily_table: str
    to_date_table: str

    @property
    def keys(self) -> tuple[str, ...]:
        return ("school_abbrev", *self.within_school)


SCHOOL = AggregationLevel((), "attend_date_school", "ada_weekly_school")
GRADE = AggregationLevel(
    ("grade_level",), "attend_date_school_grade", "ada_weekly_school_grade"
)
HOMEROOM = AggregationLevel(
    ("grade_level", "home_room"), "attend_date_grade_hr", "ada_weekly_grade_hr"
)
LEVELS = (SCHOOL, GRADE, HOMEROOM)


class MissingQuarterError(ValueError):
    """Raised when membership includes dates that no quarter covers."""


def aggregate_daily_totals(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum raw or pre-aggregated fact rows by date and ``keys``, dropping rows with a null key."""
    return sum_scores(fact.dropna(subset=list(keys)), "date", *keys)


def aggregate_fact(inputs: AttendanceInputs, level: AggregationLevel) -> DataFrame:
    """Return fact totals by date, school and the level's keys, including null keys."""
    student_columns = [
        key for key in level.within_school if key not in inputs.members.columns
    ]
    details = (
        student_details(inputs.students, student_columns) if student_columns else None
    )
    scored_membership = score_membership(inputs.members, inputs.marks, details)
    return with_school(
        sum_scores(scored_membership, "date", "schoolid", *level.within_school),
        inputs.schools,
    )


def _with_first_week(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_week``, the Monday of each school's earliest week in ``totals``."""
    if set(keys) <= set(GRADE.keys):
        # Window partitions stay small: a school has one row per day and grade, regardless of enrollment.
        return totals.withColumn(
            "first_week",
            week_start(F.min("date").over(Window.partitionBy("school_abbrev"))),
        )
    totals = materialize(totals)
    first_weeks = totals.groupBy("school_abbrev").agg(
        week_start(F.min("date")).alias("first_week")
    )
    # Materialize first_weeks so that Spark knows its size before shuffling the totals for the join.
    return null_safe_join(totals, materialize(first_weeks), ["school_abbrev"])


def _build_rate_columns(goals: Sequence[int]) -> dict[str, Column]:
    present_rate = try_divide("present", "enrolled")
    goal_flags = {
        f"pct_present_gte{goal}": coalesce(present_rate >= goal / 100, lit(False))
        for goal in goals
    }
    return {
        "pct_absent": try_divide("absent", "enrolled"),
        "pct_present": present_rate,
        **goal_flags,
    }


def _build_week_columns() -> dict[str, Column]:
    week_start_date = week_start("date")
    return {
        "week_in_year": weekofyear("date"),
        "week_of_date": week_start_date,
        "week_of_date_short_label": week_label(week_start_date),
    }


def with_rates(
    totals: DataFrame,
    keys: Sequence[str],
    quarter_days: DataFrame,
    goals: Sequence[int] = ADA_GOALS,
) -> DataFrame:
    """Add rates, goal flags, week columns and the quarter to daily totals.

    ``keys`` must include ``school_abbrev``, since weeks are numbered from each school's first week.
    """
    rate_columns = _build_rate_columns(goals)
    return (
        _with_first_week(totals, keys)
        .join(
            broadcast(quarter_days), "date", "left"
        )  # Safe to broadcast: one row per calendar day
        .withColumns(rate_columns | _build_week_columns())
        .select(
            "date",
            *keys,
            *SCORES,
            *rate_columns,
            "week_in_year",
            "week_of_date",
            week_number(col("week_of_date"), col("first_week")).alias("week_in_sy"),
            "week_of_date_short_label",
            "quarter",
        )
    )


def running_sum(measure: str, *keys: str) -> Column:
    """Return the cumulative sum per group through the current row. Assumes one row per group and date."""
    return F.sum(measure).over(
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_to_date_rates(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add year-, quarter- and week-to-date sums and rates for each group.

    ``quarterly_ada`` and ``weekly_ada`` hold the year-to-date rate for compatibility with existing
    dashboards; the ``_fixed`` columns hold the actual quarter- and week-to-date rates.
    The three windows share one shuffle, sized by counting ``rates``, so pass a materialized DataFrame.
    """
    rates = repartition_by_keys(
        rates, keys, estimate_partition_count(rates, RATES_PER_TASK)
    ).withColumn("week_of_date", week_start("date"))
    # Recompute columns derived from the date and totals after the windows to avoid shuffling and sorting them.
    derived_columns = _build_rate_columns(ADA_GOALS) | _build_week_columns()
    in_quarter = col("quarter").isNotNull()
    ytd_rate = percent("ytd_present", "ytd_enrolled")
    running_sums = {
        "ytd_present": running_sum("present", *keys),
        "ytd_enrolled": running_sum("enrolled", *keys),
        "cum_quarterly_present": when(
            in_quarter, running_sum("present", *keys, "quarter")
        ),
        "cum_quarterly_enrolled": when(
            in_quarter, running_sum("enrolled", *keys, "quarter")
        ),
        "cum_weekly_present": running_sum("present", *keys, "week_of_date"),
        "cum_weekly_enrolled": running_sum("enrolled", *keys, "week_of_date"),
    }
    return (
        rates.withColumns(running_sums)
        .withColumns(derived_columns)
        .select(
            *rates.columns,
            "ytd_present",
            "ytd_enrolled",
            ytd_rate.alias("ytd_ada"),
            "cum_quarterly_present",
            "cum_quarterly_enrolled",
            ytd_rate.alias("quarterly_ada"),
            "cum_weekly_present",
            "cum_weekly_enrolled",
            ytd_rate.alias("weekly_ada"),
            percent("cum_quarterly_present", "cum_quarterly_enrolled").alias(
                "quarterly_ada_fixed"
            ),
            percent("cum_weekly_present", "cum_weekly_enrolled").alias(
                "weekly_ada_fixed"
            ),
        )
    )


def build_rates(inputs: AttendanceInputs, level: AggregationLevel) -> DataFrame:
    totals = aggregate_daily_totals(aggregate_fact(inputs, level), level.keys)
    return with_rates(
        totals, level.keys, build_quarter_lookup(inputs.terms, inputs.run_date)
    )


def report_dates_without_quarter(
    rates: DataFrame, *, refuse: bool = False
) -> dict[str, list[str]]:
    """Warn about dates with no quarter and return them as table notes. With ``refuse``, raise if any exist."""
    unmatched_dates = (
        rates.filter(col("quarter").isNull())
        .select(col("date").cast("string"))
        .distinct()
    )
    dates = sorted(row.date for row in unmatched_dates.collect())
    if dates and refuse:
        raise MissingQuarterError(", ".join(dates))
    if dates:
        logger.warning(
            "%d school days lie in no quarter: %s", len(dates), ", ".join(dates)
        )
    return {"dates_without_quarter": dates}


def publish_daily_rates(
    inputs: AttendanceInputs, level: AggregationLevel, lake: Lake
) -> DataFrame:
    release = Release(lake)
    daily_rates = release.draft(level.daily_table, build_rates(inputs, level))
    return release.publish(report_dates_without_quarter(daily_rates))[
        level.daily_table
    ].read()


def publish_to_date_rates(
    inputs: AttendanceInputs, level: AggregationLevel, lake: Lake
) -> DataFrame:
    rates = with_to_date_rates(materialize(build_rates(inputs, level)), level.keys)
    return lake.table(level.to_date_table).replace(rates).read()


def daily_rates_school(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish each school's daily attendance rate, with goal flags, week columns and the quarter."""
    return publish_daily_rates(
        AttendanceInputs(spark, source_dir, run_date), SCHOOL, Lake(spark, output_dir)
    )


def daily_rates_school_grade(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish daily attendance rates by school and grade."""
    return publish_daily_rates(
        AttendanceInputs(spark, source_dir, run_date), GRADE, Lake(spark, output_dir)
    )


def daily_rates_homeroom(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish daily attendance rates by homeroom."""
    inputs = AttendanceInputs(spark, source_dir, run_date)
    return publish_daily_rates(inputs, HOMEROOM, Lake(spark, output_dir))


def to_date_rates_school(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish year-, quarter- and week-to-date average daily attendance by school."""
    inputs = AttendanceInputs(spark, source_dir, run_date)
    return publish_to_date_rates(inputs, SCHOOL, Lake(spark, output_dir))


def to_date_rates_school_grade(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish year-, quarter- and week-to-date average daily attendance by school and grade."""
    inputs = AttendanceInputs(spark, source_dir, run_date)
    return publish_to_date_rates(inputs, GRADE, Lake(spark, output_dir))


def to_date_rates_homeroom(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish year-, quarter- and week-to-date average daily attendance by homeroom."""
    inputs = AttendanceInputs(spark, source_dir, run_date)
    return publish_to_date_rates(inputs, HOMEROOM, Lake(spark, output_dir))


def rates_by_any_keys(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    keys: Sequence[str] = ("school_abbrev", "gender", "lunchstatus"),
    run_date: date = RUN_DATE,
    daily_table: str = "attend_date_by_keys",
    to_date_table: str = "ada_weekly_by_keys",
) -> DataFrame:
    """Publish daily and to-date rate tables grouped by ``keys``, and return the to-date table.

    ``keys`` must include ``school_abbrev`` and are resolved against the fact table, then the students
    table. Rows with a null key are dropped. Invalid keys raise ``ValueError`` before anything is written.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date)
    release = Release(Lake(spark, output_dir))
    valid_keys = {*FACT_COLUMNS, *inputs.warehouse.table("students").columns} - {
        "date",
        *SCORES,
    }
    if invalid_keys := sorted(set(keys) - valid_keys):
        raise ValueError(f"Attendance cannot be grouped by {', '.join(invalid_keys)}")
    if "school_abbrev" not in keys:
        raise ValueError(
            "The keys must include school_abbrev, since each school counts its own weeks"
        )

    keys = list(dict.fromkeys(keys))
    totals = aggregate_daily_totals(
        build_fact(inputs, [key for key in keys if key not in FACT_COLUMNS]), keys
    )
    daily_rates = release.draft(
        daily_table,
        with_rates(totals, keys, build_quarter_lookup(inputs.terms, run_date)),
    )
    release.draft(to_date_table, with_to_date_rates(daily_rates, keys))
    return release.publish(report_dates_without_quarter(daily_rates))[
        to_date_table
    ].read()
