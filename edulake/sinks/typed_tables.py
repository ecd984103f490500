"""Publish JSON records as typed tables with inferred schemas."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, from_json, inline, lit
from pyspark.sql.types import StructType

from edulake.concurrency import map_concurrently
from edulake.operators.rows import empty_dataframe, union_all
from edulake.operators.shapes import infer_shapes
from edulake.operators.shredding import NameAllocator, ShreddedTable, shred
from edulake.scratch import materialize
from edulake.sinks.table import Lake, Release

_CATALOG_SCHEMA = """
    source string, table_name string, parent_table string, column_name string, source_path string,
    data_type string, filled bigint, row_count bigint, rows_with_unparsed bigint
"""
# Table names are used as directory names, so their length is limited.
_MAX_TABLE_NAME_LENGTH = 200


def publish_typed_tables(
    records: DataFrame,
    sources: Sequence[str],
    lake: Lake,
    folder: str,
    keyed_objects: Collection[str] = (),
) -> DataFrame:
    """Publish a parent table and its child tables for each source, and return their catalog.

    ``records`` contains ``source``, the JSON string ``record``, a unique ``_row_id``, and any
    metadata columns prefixed with '_'. The catalog has one row per table and column, including
    the full path of the source field.
    """
    spark = records.sparkSession
    if not sources:
        return empty_dataframe(spark, StructType.fromDDL(_CATALOG_SCHEMA))

    # Partition by source so that each table scans only its own records.
    grouped_df = records.withColumn(
        "group", array_position(lit(list(sources)), col("source")) - 1
    ).drop("source")
    grouped_df = materialize(grouped_df, partition_by=["group"])
    name_allocator = NameAllocator(_MAX_TABLE_NAME_LENGTH)
    release = Release(lake)
    tables = {
        f"{folder}/{table.name}": (sources[group], table)
        for group, shape in enumerate(
            infer_shapes(grouped_df, sources, keyed_objects=keyed_objects)
        )
        for table in shred(
            grouped_df.filter(col("group") == group).drop("group"),
            shape,
            sources[group],
            name_allocator,
        )
    }
    map_concurrently(
        spark,
        lambda name: release.replace(lake.table(name), tables[name][1].rows),
        tables,
    )
    return union_all(
        _build_catalog_rows(*tables[name], table.read())
        for name, table in release.publish().items()
    )


def _build_catalog_rows(
    source: str, table: ShreddedTable, published_df: DataFrame
) -> DataFrame:
    """Build one catalog row per published column. Column names are sanitized, so they are safe to embed in SQL."""
    column_types = dict(published_df.dtypes)
    column_exprs = [
        f"struct('{name}', '{column_types[name]}', count(`{name}`))"
        for name in table.paths
    ]
    stats_df = published_df.selectExpr(
        f"array({', '.join(column_exprs)}) AS columns",
        "count(*) AS row_count",
        "count_if(size(_unparsed) > 0) AS rows_with_unparsed",
    )
    source_paths = from_json(lit(json.dumps(table.paths)), "map<string, string>")
    return stats_df.select(
        "*", inline("columns").alias("column_name", "data_type", "filled")
    ).select(
        lit(source).alias("source"),
        lit(table.name).alias("table_name"),
        lit(table.parent).cast("string").alias("parent_table"),
        "column_name",
        source_paths[col("column_name")].alias("source_path"),
        "data_type",
        "filled",
        "row_count",
        "rows_with_unparsed",
    )
