"""Incremental table merges that rewrite only the affected partitions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from edulake.operators.joins import null_safe_join
from edulake.scratch import materialize
from edulake.sinks.table import Table


def with_id_bucket(rows: DataFrame, key: str, run_length: int = 1 << 18) -> DataFrame:
    """Add ``bucket``, the partition column for a table keyed by ID.

    Each bucket covers a contiguous range of IDs, so a batch of recent rows affects few partitions,
    and updating a row rewrites at most ``run_length`` rows regardless of table size.
    """
    return rows.withColumn("bucket", floor(col(key) / run_length))


def with_district_bucket(rows: DataFrame) -> DataFrame:
    return with_id_bucket(rows, "district_id", run_length=16)


def merge_into(
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    *,
    notes: Mapping[str, object] | None = None,
) -> Table:
    """Apply ``merge_fn`` to the union of the existing and new rows, and write the result.

    ``merge_fn`` must preserve the schema and must not combine rows from different table partitions.
    """
    if not table.exists:
        return table.replace(merge_fn(rows), notes=notes)
    rows = materialize(rows)
    affected_partitions = table.partitions_of(rows)
    if not affected_partitions:
        return table
    merged_rows = merge_fn(table.read_partitions(affected_partitions).unionByName(rows))
    return table.replace_partitions(
        merged_rows, covering=affected_partitions, notes=notes
    )


def replace_groups(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    groups: DataFrame | None = None,
) -> Table:
    """Upsert ``rows``, replacing all existing rows with the same keys. This operation is idempotent.

    If some keys may end up with no rows, pass ``groups`` with all the keys to replace and their
    partition columns. The keys must determine the partition.
    """
    if not table.exists:
        return table.replace(rows)
    if groups is None:
        rows = groups = materialize(rows)
    affected_partitions = table.partitions_of(groups)
    if not affected_partitions:
        return table
    unchanged_rows = null_safe_join(
        table.read_partitions(affected_partitions),
        groups.select(*keys).distinct(),
        keys,
        "left_anti",
    )
    return table.replace_partitions(
        unchanged_rows.unionByName(rows), covering=affected_partitions
    )
