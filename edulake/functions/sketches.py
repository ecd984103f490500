"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers per sketch, for a standard error below 1%.
_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's values into a HyperLogLog sketch."""
    return hll_sketch_agg(column, _PRECISION)
