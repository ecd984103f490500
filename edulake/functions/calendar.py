"""Helpers for school years, term codes, weeks and local dates."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    datediff,
    explode,
    expr,
    format_string,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    sequence,
    to_date,
    trunc,
    when,
    year,
)

from edulake.defaults import SCHOOL_TIME_ZONE

# A school year begins on 1 July. Year codes are offsets from the school year that began in 1990,
# and each year has a range of 100 term codes.
SCHOOL_YEAR_START_MONTH = 7
YEARID_EPOCH = 1990
TERMIDS_PER_YEAR = 100


def school_year(day: Column) -> Column:
    """Return the start year of the school year containing ``day``."""
    return year(day) - (month(day) < SCHOOL_YEAR_START_MONTH).cast("int")


def school_year_on(day: date) -> int:
    """Compute :func:`school_year` for a Python date, such as a job parameter."""
    return day.year if day.month >= SCHOOL_YEAR_START_MONTH else day.year - 1


def long_year_label(start_year: Column) -> Column:
    """Format a school year with four-digit years, e.g. '2019-2020'."""
    return concat(start_year.cast("string"), lit("-"), (start_year + 1).cast("string"))


def short_year_label(start_year: Column) -> Column:
    """Format a school year with two-digit years, e.g. '19-20', '08-09' or '99-00'."""
    label = format_string("%02d-%02d", pmod(start_year, 100), pmod(start_year + 1, 100))
    return when(start_year.isNotNull(), label)


def yearid(start_year: Column | int) -> Column | int:
    """Return the school year code, e.g. 29 for the year starting in 2019."""
    return start_year - YEARID_EPOCH


def termid(start_year: Column | int, term: int = 0) -> Column | int:
    """Return the term code, e.g. 2900 for all of 2019-2020 or 2901 for its first term."""
    return yearid(start_year) * TERMIDS_PER_YEAR + term


def in_school_year(term_code: Column, start_year: int) -> Column:
    return term_code.between(termid(start_year), termid(start_year + 1) - 1)


def dropped_in_school_year(term_code: Column, start_year: int) -> Column:
    """Match the school year's dropped class enrollments, which have a negated term code."""
    return term_code.between(1 - termid(start_year + 1), -termid(start_year))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the start of its week. Weeks run from Monday to Sunday."""
    return trunc(day, "week")


def week_number(monday: Column, first_monday: Column) -> Column:
    """Return the 1-based week number relative to ``first_monday``, including holiday weeks."""
    return (datediff(monday, first_monday) / 7 + 1).cast("int")


def week_label(monday: Column) -> Column:
    """Format a week's start date, e.g. 'Sep 02'."""
    return date_format(monday, "MMM dd")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date in the inclusive range, or no rows if the bounds are reversed or null."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def is_in_dates(column: str, dates: Iterable[str]) -> Column:
    """Build a filter on YYYY-MM-DD dates that supports predicate pushdown and partition pruning."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)


def local_day(instant: Column, zone: str = SCHOOL_TIME_ZONE) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    return to_date(from_utc_timestamp(instant, zone))


def local_yesterday(instant: datetime, zone: str = SCHOOL_TIME_ZONE) -> date:
    """Return the last complete day in ``zone`` as of ``instant``."""
    return instant.astimezone(ZoneInfo(zone)).date() - timedelta(days=1)
