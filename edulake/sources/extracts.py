"""Extract definitions for the student information system."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegralType

from edulake.functions.calendar import SCHOOL_YEAR_START_MONTH, termid, yearid
from edulake.functions.predicates import combine_conditions, parse_conditions

# Fetched every four hours. All other tables are fetched once a day.
INTRADAY_TABLE = "attendance"

# Source tables that get a full load every day.
FULL_LOAD_TABLES = (
    "attendance_code",
    "bell_schedule",
    "calendar_day",
    "courses",
    "cycle_day",
    "districtteachercategory",
    "fte",
    "gradecalculationtype",
    "period",
    "prefs",
    "reenrollments",
    "relationship",
    "schools",
    "schoolstaff",
    "sections",
    "students",
    "teachercategory",
    "terms",
    "users",
)


@dataclass(frozen=True)
class Extract:
    """A source table, a predicate of AND-ed conditions, and a column projection (empty selects all)."""

    table: str
    predicate: str = ""
    columns: tuple[str, ...] = ()

    def select_from(self, df: DataFrame) -> DataFrame:
        """Apply the predicate and projection. Raises ``ValueError`` for an invalid column, operator or bound."""
        conditions = parse_conditions(self.predicate)
        referenced_columns = {
            *self.columns,
            *(condition.field_name for condition in conditions),
        }
        if missing_columns := sorted(referenced_columns - set(df.columns)):
            raise ValueError(f"{self.table} has no column {', '.join(missing_columns)}")
        for condition in conditions:
            expected_type = (
                IntegralType if isinstance(condition.bound, int) else DateType
            )
            if not isinstance(df.schema[condition.field_name].dataType, expected_type):
                raise ValueError(
                    f"{condition.field_name} cannot be compared with {condition.bound}"
                )
        return df.filter(combine_conditions(conditions)).select(
            *(self.columns or df.columns)
        )


def year_predicate(school_year: int) -> str:
    return f"yearid=={yearid(school_year)}"


def terms_predicate(school_year: int) -> str:
    return f"termid=ge={termid(school_year)};termid=lt={termid(school_year + 1)}"


def dropped_terms_predicate(school_year: int) -> str:
    return f"termid=gt={-termid(school_year + 1)};termid=le={-termid(school_year)}"


def get_scheduled_extracts(school_year: int) -> list[Extract]:
    """Return all extracts scheduled for each district during a school year."""
    return [
        *map(Extract, FULL_LOAD_TABLES),
        Extract(
            "spenrollments",
            f"enter_date=ge={date(school_year, SCHOOL_YEAR_START_MONTH, 1)}",
        ),
        Extract("cc", terms_predicate(school_year)),
        Extract("cc", dropped_terms_predicate(school_year)),
        Extract("storedgrades", terms_predicate(school_year - 1)),
        Extract(INTRADAY_TABLE, year_predicate(school_year)),
    ]
