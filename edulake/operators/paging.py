"""Paginate a DataFrame into fixed-size pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from edulake.session import get_shuffle_partitions

# Number of rows per page of an extract.
PAGE_SIZE = 1000

_BUCKETS_PER_TASK = 8


def page_count(rows: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return ``ceil(rows / page_size)`` using integer arithmetic, which is exact for any count."""
    return call_function("div", rows, lit(page_size)) + (rows % page_size > 0).cast(
        "bigint"
    )


def with_page_number(
    rows: DataFrame, unique_key: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add a 1-based ``page_number`` such that every page except the last has exactly ``page_size`` rows.

    Rows are numbered within hash buckets of their key, then offset by the row count of the preceding
    buckets. This avoids a global sort and is deterministic across task retries.
    """
    if page_size < 1:
        raise ValueError("A page holds at least one row")
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("bucket", pmod(xxhash64(unique_key), lit(num_buckets)))

    # One row per bucket regardless of table size, so a single-partition window and a broadcast are safe.
    running_total = F.sum("count").over(Window.orderBy("bucket"))
    bucket_offsets = (
        rows.groupBy("bucket")
        .count()
        .select("bucket", (running_total - col("count")).alias("start"))
    )

    position = col("start") + row_number().over(
        Window.partitionBy("bucket").orderBy(unique_key)
    )
    return (
        rows.join(broadcast(bucket_offsets), "bucket")
        .withColumn("position", position)
        .withColumn("page_number", page_count(col("position"), page_size))
        .drop("bucket", "start", "position")
    )
