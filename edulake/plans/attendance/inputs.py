"""Read and stage the warehouse inputs for the attendance jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from edulake.concurrency import map_concurrently
from edulake.defaults import RUN_DATE, SCHOOL_YEAR
from edulake.functions.calendar import school_year_on, yearid
from edulake.functions.scoring import normalize_code
from edulake.operators.rows import union_all
from edulake.sinks.table import Lake, Release
from edulake.sources.warehouse import Warehouse

# Attendance modes: a mark applies to either a whole day or a single class.
DAILY_MODE = "ATT_ModeDaily"
CLASS_MODE = "ATT_ModeMeeting"

# A mark only matches attendance codes from the same school and year.
CODE_KEY = ["attendance_codeid", "yearid", "schoolid"]

# The enroll_status of a currently enrolled student.
CURRENTLY_ENROLLED = 0


@dataclass(frozen=True)
class TableSelection:
    """A SQL projection and filter on a warehouse table, and the name of its staging table."""

    destination: str
    source: str
    columns: tuple[str, ...]
    condition: str = "true"
    recent_years_only: bool = True

    def read(self, warehouse: Warehouse, min_yearid: int) -> DataFrame:
        df = warehouse.table(self.source).filter(self.condition)
        if self.recent_years_only:
            df = df.filter(col("yearid") >= min_yearid)
        return df.selectExpr(*self.columns)


STUDENTS = TableSelection(
    "students",
    "students",
    ("id", "student_number", "lastfirst", "home_room", "enroll_status"),
    recent_years_only=False,
)
DAILY_MARKS = TableSelection(
    "attendance",
    "attendance",
    ("schoolid", "studentid", "att_date AS date", "attendance_codeid", "yearid"),
    condition=f"att_mode_code = '{DAILY_MODE}'",
)
CODES = TableSelection(
    "att_code",
    "attendance_code",
    ("id", "yearid", "schoolid", "att_code", "presence_status_cd"),
)
MEMBERSHIP = TableSelection(
    "membership",
    "membership",
    (
        "studentid",
        "schoolid",
        "calendardate AS date",
        "studentmembership AS enrolled",
        "grade_level",
        "att_calccntpresentabsent AS attendance",
    ),
)
TERMS = TableSelection(
    "terms",
    "terms",
    ("abbreviation", "yearid", "term_name AS name", "firstday", "lastday"),
)
DASHBOARD_SELECTIONS = (STUDENTS, DAILY_MARKS, CODES, MEMBERSHIP, TERMS)


def join_attendance_codes(
    marks: DataFrame, codes: DataFrame, how: str = "inner"
) -> DataFrame:
    return marks.join(codes.withColumnRenamed("id", "attendance_codeid"), CODE_KEY, how)


def filter_daily_marks(attendance: DataFrame, min_yearid: int) -> DataFrame:
    """Return daily marks from ``min_yearid`` onward, with all columns. Also supports streaming DataFrames."""
    is_recent_daily_mark = (col("att_mode_code") == DAILY_MODE) & (
        col("yearid") >= min_yearid
    )
    return attendance.filter(is_recent_daily_mark).withColumnRenamed("att_date", "date")


def resolve_mark_codes(marks: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the normalized ``att_code``, dropping marks with no student, date or matching code."""
    valid_marks = marks.dropna(subset=["studentid", "date"])
    return join_attendance_codes(valid_marks, codes).withColumn(
        "att_code", normalize_code(col("att_code"))
    )


class AttendanceInputs:
    """Input DataFrames for the attendance jobs, covering the school year up to the run date.

    Set ``min_yearid`` to include earlier school years. Set ``stage_dir`` to read the tables
    written by :func:`stage_dashboard_inputs` instead of the live warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        run_date: date = RUN_DATE,
        min_yearid: int | None = None,
        stage_dir: str | None = None,
    ):
        self.warehouse = Warehouse(spark, source_dir)
        self.run_date = run_date
        self.min_yearid = (
            yearid(school_year_on(run_date)) if min_yearid is None else min_yearid
        )
        self._stage = Lake(spark, stage_dir) if stage_dir else None

    def _select(self, selection: TableSelection) -> DataFrame:
        if self._stage:
            return self._stage.read(f"stage/{selection.destination}")
        return selection.read(self.warehouse, self.min_yearid)

    @cached_property
    def schools(self) -> DataFrame:
        return self.warehouse.table("schools")

    @cached_property
    def students(self) -> DataFrame:
        return self._select(STUDENTS)

    @cached_property
    def terms(self) -> DataFrame:
        return self._select(TERMS)

    @cached_property
    def codes(self) -> DataFrame:
        return self._select(CODES)

    @cached_property
    def members(self) -> DataFrame:
        """Membership rows up to the run date, including those for schools missing from ``schools``."""
        membership = self._select(MEMBERSHIP).filter(col("date") <= self.run_date)
        return membership.select("studentid", "schoolid", "date", "grade_level")

    @cached_property
    def marks(self) -> DataFrame:
        return resolve_mark_codes(self._select(DAILY_MARKS), self.codes).select(
            "studentid", "date", "att_code"
        )

    @cached_property
    def mark_versions(self) -> DataFrame:
        """Like ``marks``, with each row's ID and sync timestamp. Always read from the warehouse, never staged."""
        return resolve_mark_codes(
            filter_daily_marks(self.warehouse.table("attendance"), self.min_yearid),
            self.codes,
        )


def stage_dashboard_inputs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    min_yearid: int = yearid(SCHOOL_YEAR),
    selections: Sequence[TableSelection] = DASHBOARD_SELECTIONS,
) -> DataFrame:
    """Copy the dashboard's inputs to staging tables so that downstream steps read a fixed snapshot.

    Returns one row per staged table, with its column names, row count and null value count.
    """
    warehouse = Warehouse(spark, source_dir)
    release = Release(Lake(spark, output_dir))

    def stage_table(selection: TableSelection) -> None:
        release.draft(
            f"stage/{selection.destination}", selection.read(warehouse, min_yearid)
        )

    def profile_table(selection: TableSelection, staged: DataFrame) -> DataFrame:
        non_null_count = sum(count(name) for name in staged.columns)
        return staged.select(
            lit(selection.destination).alias("table_name"),
            lit(",".join(staged.columns)).alias("column_names"),
            count("*").alias("row_count"),
            (count("*") * len(staged.columns) - non_null_count).alias("null_values"),
        )

    map_concurrently(spark, stage_table, selections)
    tables = release.publish()
    return union_all(
        profile_table(selection, tables[f"stage/{selection.destination}"].read())
        for selection in selections
    )


def stage_query(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str,
    sql: str,
) -> DataFrame:
    """Stage the result of a Spark SQL query that references input tables with placeholders like ``{students}``."""
    warehouse = Warehouse(spark, source_dir)
    tables = {
        table: warehouse.table(table)
        for _, table, _, _ in Formatter().parse(sql)
        if table
    }
    return (
        Lake(spark, output_dir)
        .table(f"stage/{name}")
        .replace(warehouse.spark.sql(sql, **tables))
        .read()
    )
