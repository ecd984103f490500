"""Build typed warehouse tables for any feed using schema inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from edulake.scratch import materialize
from edulake.sinks.table import Lake
from edulake.sinks.typed_tables import publish_typed_tables
from edulake.sources.feed_payloads import (
    get_current_pulls,
    get_pull_payloads,
    read_payloads,
    parse_raw_records,
)
from edulake.sources.warehouse import Warehouse


def nested_feed_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feeds: Sequence[str] = (),
    keyed_objects: Sequence[str] = (),
) -> DataFrame:
    """Publish the current pulls of the given feeds (all by default) as typed parent and child tables.

    Schemas are inferred on every run, so a field that appears mid-year becomes a column. Nested
    objects are flattened, and each array becomes a child table whose ``_parent_id`` references its
    parent's ``_row_id``. The ``keyed_objects``, such as 'users.roles', are maps keyed by id rather
    than by field name, and also become child tables. Values that do not match their column's type
    are kept in the row's ``_unparsed``. Returns the catalog: one row per table and column, with its
    source path, its type and how often it is populated.
    """
    payloads = read_payloads(Warehouse(spark, source_dir), *feeds)
    pulls = materialize(get_current_pulls(payloads))
    records = parse_raw_records(
        get_pull_payloads(payloads, pulls), with_deleted=True
    ).select(
        col("feed").alias("source"),
        concat_ws("/", "payload_id", "position").alias("_row_id"),
        *[
            col(name).alias(f"_{name}")
            for name in ("feed_date", "pulled_at", "school_name", "deleted")
        ],
        "record",
    )
    feed_names = sorted(row.feed for row in pulls.select("feed").distinct().collect())
    return publish_typed_tables(
        records, feed_names, Lake(spark, output_dir), "feed_tables", keyed_objects
    )
