"""Strict parsing of typed values from strings. Spark's casts alone would accept ' 7' or '2019-9'."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

INTEGER_PATTERN = r"-?[0-9]+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted string format for each data type.
PATTERN_BY_TYPE = {
    "boolean": r"true|false",
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": INTEGER_PATTERN + r"(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "date": DATE_PATTERN,
    "timestamp": DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}

_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def try_cast_strict(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``. Return null if it is malformed or out of range."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A(?:{PATTERN_BY_TYPE[data_type]})\z"), text.try_cast(data_type)
    )


def month_day_year(text: Column) -> Column:
    """Parse a date such as 9/16/2019, with optional leading zeros. Return null if it is malformed."""
    year_first = regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return when(text.rlike(_MONTH_DAY_YEAR), year_first.try_cast("date"))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)
