"""Look up previous values in a time series without processing the whole series in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, last, max_by, struct, when

from edulake.operators.joins import null_safe_join


def with_previous_value(
    df: DataFrame,
    output_column: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    piece: Column,
) -> DataFrame:
    """Add the last non-null ``value`` from preceding rows with the same keys, or null if there is none.

    ``piece`` splits each series into consecutive buckets, such as hours, and must be non-decreasing
    in ``order``. Buckets are scanned in parallel, and only the last value of each is carried forward.
    """
    df = df.withColumns({"piece": piece, "tracked": value})

    def get_previous_non_null(
        *partition_columns: str, order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("tracked", ignorenulls=True).over(window)

    non_null_sort_key = when(col("tracked").isNotNull(), struct(*order))
    carry_forward_df = (
        df.groupBy(*keys, "piece")
        .agg(max_by("tracked", non_null_sort_key).alias("tracked"))
        .select(
            *keys,
            "piece",
            get_previous_non_null(*keys, order_by=["piece"]).alias("carried"),
        )
    )
    return (
        null_safe_join(df, carry_forward_df, [*keys, "piece"])
        .withColumn(
            output_column,
            coalesce(
                get_previous_non_null(*keys, "piece", order_by=order), col("carried")
            ),
        )
        .drop("piece", "tracked", "carried")
    )
