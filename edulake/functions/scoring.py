"""Score attendance codes and compute attendance rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

# Attendance codes are matched exactly.
PRESENT_CODES = (
    "",
    "T",
    "E",
    "I",
    "L",
)  # present, tardy, left early, in-school removal, late bus
ABSENT_CODES = ("A", "S")  # absent, suspended
HALF_DAY_CODE = "H"
NOT_ENROLLED_CODE = "D"
TARDY_CODE = "T"
TARDY_AS_BOOLEAN = (
    "true"  # 'T' after a loader's schema inference coerces it to a boolean
)
KNOWN_CODES = (*PRESENT_CODES, *ABSENT_CODES, HALF_DAY_CODE, NOT_ENROLLED_CODE)

# Chronic absence means missing at least 1 in N enrolled days.
CHRONIC_ABSENCE_DENOMINATOR = 10

SCORES = ("enrolled", "present", "absent")


def normalize_code(code: Column) -> Column:
    return when(code == TARDY_AS_BOOLEAN, TARDY_CODE).otherwise(code)


def presence(code: Column, present_codes: tuple[str, ...] = PRESENT_CODES) -> Column:
    """Return the fraction of the day attended. Null codes count as present and unknown codes as absent."""
    return (
        when(code.isNull() | code.isin(*present_codes), 1.0)
        .when(code == HALF_DAY_CODE, 0.5)
        .otherwise(0.0)
    )


def scores(code: Column) -> dict[str, Column]:
    """Build the daily ``enrolled``, ``present`` and ``absent`` columns from a normalized code."""
    enrolled = when(code == NOT_ENROLLED_CODE, 0).otherwise(1)
    present = presence(code)
    return {"enrolled": enrolled, "present": present, "absent": enrolled - present}


def score_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in SCORES]


def percent(numerator: str, denominator: str) -> Column:
    """Compute a percentage, or null if ``denominator`` is 0.

    Multiplying before dividing ensures that equal fractions give identical results.
    """
    return try_divide(col(numerator) * 100, col(denominator))


def is_chronic(absent: Column, enrolled: Column) -> Column:
    return absent * CHRONIC_ABSENCE_DENOMINATOR >= enrolled
