"""Sets of dates stored as bitmaps, with one bit per day.

The calendar is divided into 64-day blocks, and each bitmap stores one block in a ``bigint``.
Aggregating a student's dates before a shuffle reduces about 40 rows to one and removes duplicates.
Intersections, differences and counts then become single bitwise operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_from_unix_date,
    explode,
    getbit,
    greatest,
    lit,
    sequence,
    shiftright,
    unix_date,
    when,
)

_BLOCK_BITS = 6
BLOCK_DAYS = 1 << _BLOCK_BITS


def day_block_index(day: Column | str) -> Column:
    return shiftright(unix_date(day), _BLOCK_BITS)


def _bit_offset(day: Column | str) -> Column:
    return unix_date(day).bitwiseAND(BLOCK_DAYS - 1)


def _shift_left(value: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("bigint"), num_bits)


def single_day_bitmap(day: Column | str) -> Column:
    """Return a bitmap for the block containing ``day``, with only that day's bit set."""
    return _shift_left(1, _bit_offset(day))


def contains_day(days: Column | str, day: Column | str) -> Column:
    """Check whether ``day`` is set in ``days``, the bitmap for its block. A null bitmap is treated as empty."""
    return getbit(days, _bit_offset(day)).eqNullSafe(1)


def _bitmap_from_day(block: Column, start_date: Column) -> Column:
    """Return a bitmap of the block's days on or after ``start_date``. A null start gives an empty bitmap."""
    start_offset = unix_date(start_date) - block * BLOCK_DAYS
    return when(
        start_offset < BLOCK_DAYS, _shift_left(-1, greatest(start_offset, lit(0)))
    ).otherwise(0)


def date_range_bitmap(block: Column, start_date: Column, end_date: Column) -> Column:
    """Return a bitmap of the block's days where ``start_date <= day < end_date``.

    A null end makes the range open-ended. A null start gives an empty bitmap.
    """
    return _bitmap_from_day(block, start_date).bitwiseAND(
        bitwise_not(_bitmap_from_day(block, end_date))
    )


def aggregate_day_bitmaps(
    df: DataFrame, *keys: str, day: str = "date", name: str = "days"
) -> DataFrame:
    """Group by ``keys`` and ``block``, aggregating each group's dates into a bitmap."""
    return df.groupBy(*keys, day_block_index(day).alias("block")).agg(
        bit_or(single_day_bitmap(day)).alias(name)
    )


def unpack_days(packed: DataFrame, days: str = "days") -> DataFrame:
    """Explode each bitmap into one row per set bit, with the day in a new ``date`` column."""
    offsets = explode(sequence(lit(0), lit(BLOCK_DAYS - 1)))
    return (
        packed.withColumn("day_offset", offsets)
        .filter(getbit(days, col("day_offset")) == 1)
        .withColumn(
            "date", date_from_unix_date(col("block") * BLOCK_DAYS + col("day_offset"))
        )
        .drop("day_offset", "block", days)
    )
