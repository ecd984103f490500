"""Size shuffle partitions by row count.

Adaptive execution only coalesces the session's shuffle partitions, based on their compressed size.
Ids and dates take many times that space once a task sorts or groups them.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from edulake.session import get_shuffle_partitions


def estimate_partition_count(df: DataFrame, rows_per_task: int) -> int | None:
    """Count ``df`` and return the number of partitions it needs, or None if it fits in a single task."""
    min_partitions = ceil(df.count() / rows_per_task)
    return (
        max(min_partitions, get_shuffle_partitions(df.sparkSession))
        if min_partitions > 1
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` using the count from :func:`estimate_partition_count`, if there is one.

    A join or window on these keys then needs no further shuffle.
    """
    return df.repartition(num_partitions, *keys) if num_partitions else df
