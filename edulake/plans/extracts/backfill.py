"""Backfill the historical data that precedes a table's regular extract.

A backfill moves backward from the current range in fixed steps. Each row's range is computed
arithmetically instead of querying step by step, so one scan finds all non-empty ranges despite gaps.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    format_string,
    lit,
    pmod,
    when,
)

from edulake.concurrency import map_concurrently
from edulake.defaults import SCHOOL_YEAR
from edulake.functions.calendar import SCHOOL_YEAR_START_MONTH, TERMIDS_PER_YEAR
from edulake.functions.predicates import parse_conditions
from edulake.operators.paging import page_count
from edulake.operators.rows import union_all
from edulake.sinks.table import Lake
from edulake.sources.extracts import Extract, terms_predicate, year_predicate
from edulake.sources.warehouse import Warehouse

# The end of the earliest year covered by a date-based backfill.
EARLIEST_YEAR_END = date(2000, 7, 1)

# Step size for each numeric key, other than term ids, that can be backfilled down to 0.
_STEPS = {"yearid": 1, "assignmentcategoryassocid": 100_000}

_LOWER_INCLUSIVE_TEMPLATE = "%1$s=ge=%2$s;%1$s=lt=%3$s"
_UPPER_INCLUSIVE_TEMPLATE = "%1$s=gt=%2$s;%1$s=le=%3$s"


@dataclass(frozen=True)
class NumericBackfillSpec:
    """Key ranges of width ``step`` with upper bounds from ``start`` down to ``stop``.

    Ranges are [low, high), or (low, high] when the upper bound is negative. The key value on the
    boundary between the two kinds therefore belongs to two ranges.
    """

    table: str
    key: str
    start: int
    stop: int
    step: int

    @property
    def reach(self) -> Column:
        return col(self.key).between(self.stop - self.step, self.start)

    @property
    def upper_ends(self) -> Column:
        """The upper bounds of the ranges that contain the row."""
        key_value = col(self.key).cast("bigint")
        inclusive_bound = key_value + pmod(self.start - key_value, lit(self.step))
        exclusive_bound = when(
            inclusive_bound == key_value, key_value + self.step
        ).otherwise(inclusive_bound)
        bounds = array(
            when(exclusive_bound >= 0, exclusive_bound),
            when(inclusive_bound < 0, inclusive_bound),
        )
        return F.filter(bounds, lambda bound: bound.between(self.stop, self.start))

    def lower_end(self, high: Column) -> Column:
        return high - self.step

    def predicate(self, high: Column) -> Column:
        parts = (lit(self.key), self.lower_end(high), high)
        return when(
            high < 0, format_string(_UPPER_INCLUSIVE_TEMPLATE, *parts)
        ).otherwise(format_string(_LOWER_INCLUSIVE_TEMPLATE, *parts))


@dataclass(frozen=True)
class DateBackfillSpec:
    """One-year date ranges with exclusive upper bounds from ``start`` down to ``stop``."""

    table: str
    key: str
    start: date
    stop: date = EARLIEST_YEAR_END

    @property
    def reach(self) -> Column:
        return (col(self.key) >= self.lower_end(lit(self.stop))) & (
            col(self.key) < self.start
        )

    @property
    def upper_ends(self) -> Column:
        # Anchor on the first range's lower bound: a February 29 start stays February 28 after the first step.
        day = col(self.key)
        anchor_date = self.lower_end(lit(self.start))
        anniversary = add_months(anchor_date, (F.year(day) - self.start.year + 1) * 12)
        earlier_bound = when(day < anniversary, anniversary).otherwise(
            add_months(anniversary, 12)
        )
        bound = when(day >= anchor_date, self.start).otherwise(earlier_bound)
        return when(bound >= self.stop, array(bound))

    def lower_end(self, high: Column) -> Column:
        return add_months(high, -12)

    def predicate(self, high: Column) -> Column:
        return format_string(
            _LOWER_INCLUSIVE_TEMPLATE,
            lit(self.key),
            self.lower_end(high).cast("string"),
            high.cast("string"),
        )


def get_backfill_spec(
    extract: Extract,
) -> NumericBackfillSpec | DateBackfillSpec | None:
    """Return the backfill spec for an extract's first condition, or None if its field cannot be backfilled."""
    for condition in parse_conditions(extract.predicate)[:1]:
        key, start = condition.field_name, condition.bound
        if isinstance(start, date):
            return (
                DateBackfillSpec(extract.table, key, start) if "date" in key else None
            )
        if key == "termid":
            return NumericBackfillSpec(
                extract.table, key, start, -start, TERMIDS_PER_YEAR
            )
        if key in _STEPS:
            return NumericBackfillSpec(extract.table, key, start, 0, _STEPS[key])
    return None


def assign_backfill_ranges(
    df: DataFrame, spec: NumericBackfillSpec | DateBackfillSpec
) -> DataFrame:
    """Return the rows within the backfill bounds, once per matching range, with that range's ``range_high``."""
    return df.filter(spec.reach).withColumn("range_high", explode(spec.upper_ends))


def backfill_missing_ranges(
    warehouse: Warehouse, lake: Lake, spec: NumericBackfillSpec | DateBackfillSpec
) -> DataFrame:
    """Land the missing non-empty ranges and return a summary of all landed ranges."""
    table = lake.table(
        f"history/{spec.table}_by_{spec.key}",
        partition_by=["range_high"],
        few_partitions=True,
    )
    high = col("range_high")
    history = assign_backfill_ranges(warehouse.table(spec.table), spec)
    if not table.exists:
        table.replace(history)
    elif missing_partitions := table.partitions_of(history) - table.partitions_of(
        table.read()
    ):
        table.append(
            history.filter(
                high.cast("string").isin([bound for (bound,) in missing_partitions])
            )
        )

    return (
        table.read()
        .groupBy("range_high")
        .agg(count("*").alias("row_count"))
        .select(
            lit(spec.table).alias("source_table"),
            lit(spec.key).alias("key_column"),
            spec.lower_end(high).alias("range_low"),
            high,
            spec.predicate(high).alias("query_expression"),
            "row_count",
            page_count(col("row_count")).alias("pages"),
        )
    )


def history_backfill_by_term(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    school_year: int = SCHOOL_YEAR,
) -> DataFrame:
    """Backfill section enrollments and stored grades for earlier terms, including dropped enrollments."""
    warehouse = Warehouse(spark, source_dir)
    lake = Lake(spark, output_dir)
    specs = [
        get_backfill_spec(Extract(table, terms_predicate(year)))
        for table, year in (
            ("section_enrollments", school_year),
            ("stored_grades", school_year - 1),
        )
    ]
    ranges = union_all(
        map_concurrently(
            spark, lambda spec: backfill_missing_ranges(warehouse, lake, spec), specs
        )
    )
    return ranges.drop("key_column").withColumns(
        {name: col(name).cast("int") for name in ("range_low", "range_high")}
    )


def history_backfill_by_year(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    school_year: int = SCHOOL_YEAR,
) -> DataFrame:
    """Backfill attendance marks for earlier school years, both by year id and by date."""
    warehouse = Warehouse(spark, source_dir)
    lake = Lake(spark, output_dir)
    specs = [
        get_backfill_spec(Extract("attendance", predicate))
        for predicate in (
            year_predicate(school_year),
            f"att_date=ge={date(school_year, SCHOOL_YEAR_START_MONTH, 1)}",
        )
    ]
    return union_all(
        ranges.select("key_column", "query_expression", "row_count", "pages")
        for ranges in map_concurrently(
            spark, lambda spec: backfill_missing_ranges(warehouse, lake, spec), specs
        )
    )
