"""Small DataFrame transformations shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct
from pyspark.sql.types import StructType

from edulake.operators.joins import null_safe_join


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the value exactly once per row.

    The optimizer inlines an ordinary column's expression into every filter and lambda that uses
    it, which would parse a large document repeatedly. Generator expressions are not inlined.
    """
    return rows.withColumn(name, explode(array(value)))


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols`` with nulls lowest.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle. ``extra_aggs`` are additional aggregates over all rows of the key.
    """
    other_cols = [
        name for name in rows.columns if name not in (*keys, *order_cols, *extra_aggs)
    ]
    aggregates = {"winner": F.max(struct(*order_cols, *other_cols)), **extra_aggs}
    latest_df = rows.groupBy(*keys).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    return latest_df.select(*keys, "winner.*", *extra_aggs)


def filter_newer_than(
    rows: DataFrame, stored_df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Keep rows whose ``timestamp_col`` is later than every value in ``stored_df`` for the same keys."""
    max_timestamps = stored_df.groupBy(*keys).agg(
        F.max(timestamp_col).alias("newest_stored")
    )
    is_newer = coalesce(col(timestamp_col) > col("newest_stored"), lit(True))
    return (
        null_safe_join(rows, max_timestamps, keys, "left")
        .filter(is_newer)
        .drop("newest_stored")
    )
