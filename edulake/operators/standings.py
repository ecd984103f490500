"""Ranks and percentiles in groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from edulake.operators.joins import null_safe_join
from edulake.scratch import materialize


def with_rank_stats(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Add rank statistics within each group. Null values are not ranked and do not affect other rows.

    The new columns are ``dense_rank`` (1 for the lowest value), ``rows_up_to`` (the number of rows
    with an equal or lower value) and ``rows_in_group``.

    Only a group's distinct values are sorted in a single task, not its rows. This suits scores and
    rates based on whole days, whose cardinality does not grow with the number of students.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(value_column)
    rank_stats = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .count()
        .select(
            *keys,
            value_column,
            row_number().over(ordered_window).alias("dense_rank"),
            F.sum("count").over(ordered_window).alias("rows_up_to"),
            F.sum("count").over(group_window).alias("rows_in_group"),
        )
    )
    return null_safe_join(df, rank_stats, [*keys, value_column], "left")
