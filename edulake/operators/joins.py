"""Join a large DataFrame to a lookup table that has few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

# A hash table of this many narrow rows takes tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small. Otherwise a join shuffles it."""
    return broadcast(df) if df.count() <= max_rows else df


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality.

    Also use this to join a DataFrame to an aggregate on the same keys. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting a hot key.
    Null-safe keys give each side its own shuffle, which AQE can split, or convert to a broadcast
    once runtime statistics show that ``lookup_df`` is small.
    """
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    num_salts: int = 32,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join on skewed keys in stateful streams, where adaptive execution is unavailable to split a hot key.

    The narrow ``lookup_df`` is counted and, if small, broadcast to avoid a shuffle. Otherwise the join
    keys are salted across ``num_salts`` tasks, and the lookup rows are replicated for each salt.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), list(keys))
    # Include the input partition id in the salt so that even exact duplicates are distributed.
    df = df.withColumn(
        "salt", pmod(F.hash(spread_by, spark_partition_id()), lit(num_salts))
    )
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    # Force a sort-merge join: the planner's size estimate ignores the replication, so it might broadcast.
    return df.join(replicated_df.hint("merge"), [*keys, "salt"]).drop("salt")
