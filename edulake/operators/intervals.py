"""Trim overlapping intervals and merge adjacent intervals per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lag, max_by, struct


def trim_overlaps(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Trim each key's non-empty ``[start_col, end_col)`` date spans so that no day is covered twice.

    Spans with the same start date are merged first, so a key has at most one row per calendar day.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, start_col)
        .agg(F.max(end_col).alias(end_col))
        .withColumn(
            start_col, greatest(col(start_col), F.max(end_col).over(preceding_window))
        )
        .filter(col(start_col) < col(end_col))
    )


def merge_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's contiguous spans that have the same values in ``state_cols``.

    Spans cover ``[valid_from, valid_to)``, with a null ``valid_to`` if open-ended. Spans with the
    same key must not overlap.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    previous_end = lag(struct(col("valid_to").alias("at"), *state_cols)).over(window)
    is_continuation = previous_end.eqNullSafe(
        struct(col("valid_from").alias("at"), *state_cols)
    )
    return (
        spans.withColumn("opens_run", ~is_continuation)
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy(*keys, "run", *state_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*keys, "valid_from", "valid_to", *state_cols)
    )
