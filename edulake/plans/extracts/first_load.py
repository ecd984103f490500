"""Initial load and historical backfill of configured extracts."""

from collections.abc import Sequence
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edulake.concurrency import map_concurrently
from edulake.functions.names import encode_folder_name
from edulake.operators.paging import page_count
from edulake.plans.extracts.backfill import assign_backfill_ranges, get_backfill_spec
from edulake.sinks.table import COMPRESSED_JSON, Lake
from edulake.sources.extracts import Extract
from edulake.sources.warehouse import Warehouse

INITIAL_LOAD_EXTRACTS = (
    Extract("membership", "yearid==29"),
    Extract("attendance", "att_date=ge=2020-01-06"),
    Extract("stored_grades", "termid=ge=2901;termid=lt=3000"),
    Extract("section_enrollments", "dateenrolled=ge=2019-08-01"),
    Extract("section_enrollments", "termid=ge=2900;termid=lt=3000"),
)

# Gzip files are not splittable, so cap the number of rows per file.
_FILE_FORMAT = COMPRESSED_JSON.with_rows_per_file(1_000_000)
_LOAD_SUMMARY_SCHEMA = pa.schema(
    {
        "source_table": pa.string(),
        "query_expression": pa.string(),
        "is_backfill": pa.bool_(),
        "row_count": pa.int64(),
    }
)


def _land_extract(source: DataFrame, extract: Extract, lake: Lake) -> int:
    df = extract.select_from(source)
    name = f"first_load/{extract.table}/extract_{quote_plus(extract.predicate).replace('%', '~')}"
    lake.table(name, file_format=_FILE_FORMAT).replace(df)
    return df.count()


def _backfill_extract(
    source: DataFrame, extract: Extract, lake: Lake, ranges_per_step: int
) -> dict[str, int]:
    """Backfill an extract's missing ranges and return the row counts of all landed ranges, keyed by predicate."""
    spec = get_backfill_spec(extract)
    table_options = {
        "partition_by": ["predicate"],
        "few_partitions": True,
        "file_format": _FILE_FORMAT,
    }
    table = lake.table(f"first_load/{extract.table}/history", **table_options)
    landed_counts = table.notes.get("ranges", {})
    if spec is None or table.notes.get("finished"):
        return landed_counts

    predicate = spec.predicate(col("range_high"))
    history = assign_backfill_ranges(source, spec)
    range_counts = (
        history.groupBy("range_high")
        .count()
        .select("range_high", predicate, "count")
        .collect()
    )
    pending = sorted(
        (high, expression, count)
        for high, expression, count in range_counts
        if expression not in landed_counts
    )
    for start in range(0, max(len(pending), 1), ranges_per_step):
        batch = pending[start : start + ranges_per_step]
        landed_counts = landed_counts | {
            expression: count for _, expression, count in batch
        }
        batch_rows = history.filter(
            col("range_high").isin([high for high, _, _ in batch])
        )
        table.append(
            batch_rows.select(
                *(extract.columns or source.columns),
                encode_folder_name(predicate).alias("predicate"),
            ),
            notes={
                "ranges": landed_counts,
                "finished": start + ranges_per_step >= len(pending),
            },
        )
    return landed_counts


def extract_first_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    extracts: Sequence[Extract] = INITIAL_LOAD_EXTRACTS,
    ranges_per_step: int = 100,
) -> DataFrame:
    """Land the given warehouse extracts as compressed JSON and backfill their history.

    Each table's backfill uses the first condition and the column list of its first extract.
    Completed backfills are skipped, and interrupted ones resume with the missing ranges.
    Returns row and page counts for each extract and non-empty range.
    """
    warehouse = Warehouse(spark, source_dir)
    lake = Lake(spark, output_dir)
    sources = {extract.table: warehouse.table(extract.table) for extract in extracts}
    for extract in extracts:
        extract.select_from(sources[extract.table])
    first_extracts = {extract.table: extract for extract in reversed(extracts)}

    def run_load_task(task: tuple[Extract, bool]) -> list[tuple]:
        extract, is_backfill = task
        source = sources[extract.table]
        if not is_backfill:
            return [
                (
                    extract.table,
                    extract.predicate,
                    False,
                    _land_extract(source, extract, lake),
                )
            ]
        range_counts = _backfill_extract(source, extract, lake, ranges_per_step)
        return [
            (extract.table, predicate, True, count)
            for predicate, count in range_counts.items()
        ]

    tasks = [(extract, True) for extract in first_extracts.values()] + [
        (extract, False) for extract in dict.fromkeys(extracts)
    ]
    # A backfill range that matches a configured extract is reported once, as the extract.
    results = {
        row[:2]: dict(zip(_LOAD_SUMMARY_SCHEMA.names, row))
        for rows in map_concurrently(spark, run_load_task, tasks)
        for row in rows
    }
    summary = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(list(results.values()), _LOAD_SUMMARY_SCHEMA)
    )
    return summary.withColumn("pages", page_count(col("row_count")))
