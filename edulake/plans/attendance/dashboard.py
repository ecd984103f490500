"""The attendance dashboard job, which builds eight tables in one pass over the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from edulake.concurrency import map_concurrently, run_concurrently
from edulake.defaults import RUN_DATE
from edulake.functions.scoring import score_sums
from edulake.operators.rows import union_all
from edulake.plans.attendance.fact import FACT_TABLE, build_fact, sum_scores
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.quarters import build_quarter_lookup
from edulake.plans.attendance.ranking import (
    RANKING_TABLE,
    aggregate_current_student_totals,
    rank_students,
)
from edulake.plans.attendance.rates import (
    HOMEROOM,
    LEVELS,
    SCHOOL,
    AggregationLevel,
    aggregate_daily_totals,
    report_dates_without_quarter,
    with_rates,
    with_to_date_rates,
)
from edulake.scratch import materialize
from edulake.sinks.table import Lake, Release

REQUIRED_COLUMNS = {
    "membership": ("studentid", "schoolid", "yearid", "calendardate", "grade_level"),
    "attendance": (
        "schoolid",
        "yearid",
        "studentid",
        "attendance_codeid",
        "att_mode_code",
        "att_date",
    ),
    "attendance_code": ("id", "schoolid", "yearid", "att_code"),
    "students": ("id", "student_number", "lastfirst", "home_room", "enroll_status"),
    "schools": ("schoolid", "school_name", "school_abbrev"),
    "terms": ("yearid", "abbreviation", "firstday", "lastday"),
}


def attendance_dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    stage_dir: str | None = None,
    require_quarters: bool = False,
) -> DataFrame:
    """Publish the student-day fact table, three daily and three to-date rate tables, and the ranking.

    Nothing is published until all eight are written, so a failed run leaves the dashboard
    unchanged. School days outside any quarter are reported, and fail the run if
    ``require_quarters`` is set. Returns one row per table, with its row count and totals.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date, stage_dir=stage_dir)
    inputs.warehouse.check(REQUIRED_COLUMNS)

    release = Release(Lake(spark, output_dir))
    fact, quarter_lookup = run_concurrently(
        spark,
        lambda: release.draft(FACT_TABLE, build_fact(inputs)),
        lambda: materialize(
            build_quarter_lookup(inputs.terms, run_date).select("date", "quarter")
        ),
    )
    run_concurrently(
        spark,
        lambda: _stage_rates(release, fact, quarter_lookup),
        lambda: release.draft(
            RANKING_TABLE,
            rank_students(aggregate_current_student_totals(fact, inputs.students)),
        ),
    )
    notes = report_dates_without_quarter(
        release.read(SCHOOL.daily_table), refuse=require_quarters
    )
    return union_all(
        _describe(name, table.read()) for name, table in release.publish(notes).items()
    )


def _stage_rates(release: Release, fact: DataFrame, quarter_lookup: DataFrame) -> None:
    """Stage the rate tables, aggregating the fact table once by homeroom and rolling up to grade and school."""
    homeroom_totals = materialize(sum_scores(fact, "date", *HOMEROOM.keys))

    def stage_level(level: AggregationLevel) -> None:
        totals = (
            homeroom_totals.dropna(subset=list(level.keys))
            if level == HOMEROOM
            else aggregate_daily_totals(homeroom_totals, level.keys)
        )
        rates = release.draft(
            level.daily_table, with_rates(totals, level.keys, quarter_lookup)
        )
        release.draft(level.to_date_table, with_to_date_rates(rates, level.keys))

    map_concurrently(fact.sparkSession, stage_level, LEVELS)


def _describe(name: str, df: DataFrame) -> DataFrame:
    summary = df.select(
        lit(name).alias("table_name"), count("*").alias("row_count"), *score_sums()
    )
    return summary.fillna(0)
