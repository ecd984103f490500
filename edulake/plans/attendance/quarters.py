"""The quarter calendar shared by all schools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, struct, weekofyear

from edulake.defaults import SCHOOL_YEAR
from edulake.functions.calendar import explode_date_range, week_start, yearid
from edulake.plans.attendance.inputs import TERMS
from edulake.sources.warehouse import Warehouse


def get_distinct_quarters(terms: DataFrame) -> DataFrame:
    """Return distinct quarters across all schools: terms abbreviated with a capital Q that have a valid date range."""
    is_quarter = col("abbreviation").contains("Q") & (col("firstday") <= col("lastday"))
    return (
        terms.filter(is_quarter)
        .select("abbreviation", "firstday", "lastday")
        .distinct()
    )


def build_quarter_lookup(terms: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return one row per date covered by a quarter, turning a range join into an equi-join on ``date``.

    Overlapping quarters are resolved by earliest start date, then by smallest abbreviation.
    ``candidates`` counts the distinct abbreviations that cover the date.
    """
    last_day = least("lastday", lit(end_date)) if end_date else col("lastday")
    return (
        get_distinct_quarters(terms)
        .withColumn("date", explode_date_range(col("firstday"), last_day))
        .groupBy("date")
        .agg(
            F.min(struct("firstday", "abbreviation"))["abbreviation"].alias("quarter"),
            count_distinct("abbreviation").alias("candidates"),
        )
    )


def quarter_calendar(
    spark: SparkSession, source_dir: str, *, min_yearid: int = yearid(SCHOOL_YEAR)
) -> DataFrame:
    """List every day with its quarter, showing the gaps and overlaps in the schools' terms."""
    terms = TERMS.read(Warehouse(spark, source_dir), min_yearid)
    date_bounds = get_distinct_quarters(terms).agg(
        F.min("firstday").alias("first"), F.max("lastday").alias("last")
    )
    return (
        date_bounds.select(explode_date_range(col("first"), col("last")).alias("date"))
        .join(build_quarter_lookup(terms), "date", "left")
        .fillna({"candidates": 0})
        .withColumns(
            {"week_in_year": weekofyear("date"), "week_of_date": week_start("date")}
        )
    )
