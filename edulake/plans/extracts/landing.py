"""Land the records from each extract's latest complete run."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    try_element_at,
    when,
)

from edulake.concurrency import run_concurrently
from edulake.defaults import SCHOOL_YEAR
from edulake.functions.json_values import (
    filled_names,
    select_json_fields,
    drop_json_fields,
)
from edulake.functions.names import file_stem, encode_folder_name, is_sensitive
from edulake.operators.rows import filter_newer_than, with_costly_column
from edulake.scratch import materialize
from edulake.sinks.merge import replace_groups
from edulake.sinks.table import COMPRESSED_JSON_RECORDS, Lake, Release, Table
from edulake.sinks.typed_tables import publish_typed_tables
from edulake.sources.extract_pages import (
    EXTRACT_KEY,
    RUN_KEY,
    audit_runs,
    get_current_runs,
    check_and_deduplicate_pages,
    read_pages,
    get_record_pages,
    parse_typed_records,
    whole_records,
    with_current_flag,
)
from edulake.sources.extracts import INTRADAY_TABLE, year_predicate
from edulake.sources.warehouse import Warehouse

MARK_FIELDS = {
    "id": "bigint",
    "schoolid": "bigint",
    "yearid": "int",
    "studentid": "bigint",
    "attendance_codeid": "bigint",
    "att_mode_code": "string",
    "att_date": "date",
    "att_comment": "string",
}

# Columns to land, keyed by source table. Tables without an entry land all columns.
ColumnLists = Mapping[str, Sequence[str]]


def _file_stem() -> Column:
    return file_stem(col("source_table"), col("query_expression"))


def get_landing_table(lake: Lake, name: str) -> Table:
    """Return a compressed JSON table partitioned by source table, district and exact predicate."""
    return lake.table(
        name,
        partition_by=["table", "district_id", "predicate"],
        file_format=COMPRESSED_JSON_RECORDS,
    )


def with_partition_columns(df: DataFrame) -> DataFrame:
    predicate = concat(lit("q"), encode_folder_name(col("query_expression")))
    return df.withColumns(
        {"table": encode_folder_name(col("source_table")), "predicate": predicate}
    )


def get_requested_columns(column_lists: ColumnLists) -> Column:
    """Return the column list for a row's source table, or null if none is configured."""
    columns_by_table = from_json(
        lit(json.dumps(dict(column_lists))), "map<string, array<string>>"
    )
    return try_element_at(columns_by_table, col("source_table"))


def build_landing_records(
    valid_pages: DataFrame, column_lists: ColumnLists | None = None
) -> DataFrame:
    """Return one row per record, keeping only the requested, non-sensitive fields."""
    record = col("record")
    requested_columns = col("wanted")
    if column_lists:
        # Filtering sensitive names from the column list once per page is much cheaper than dropping them per record.
        allowed_columns = F.filter(
            get_requested_columns(column_lists), lambda name: ~is_sensitive(name)
        )
        records = whole_records(
            with_costly_column(valid_pages, "wanted", allowed_columns)
        )
        projected_record = when(requested_columns.isNull(), record).otherwise(
            select_json_fields(record, requested_columns)
        )
        records = with_costly_column(records, "record", projected_record).drop("wanted")
    else:
        records = whole_records(valid_pages)
    return with_costly_column(records, "record", drop_json_fields(record, is_sensitive))


def count_populated_fields(records: DataFrame) -> DataFrame:
    """For each run and ``column_name``, count the records whose ``filled`` array contains that name."""
    # Pre-aggregate by the set of populated fields before exploding, since it has low cardinality.
    return (
        records.groupBy(*RUN_KEY, "filled")
        .count()
        .select(*RUN_KEY, "count", explode("filled").alias("column_name"))
        .groupBy(*RUN_KEY, "column_name")
        .agg(F.sum("count").alias("filled"))
    )


def _with_record_stats(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Add each run's populated field names and total value count."""
    stats = (
        count_populated_fields(records)
        .groupBy(*RUN_KEY)
        .agg(
            array_join(array_sort(collect_list("column_name")), ",").alias(
                "field_names"
            ),
            F.sum("filled").alias("value_count"),
        )
    )
    return runs.join(stats, list(RUN_KEY), "left").fillna(
        {"field_names": "", "value_count": 0}
    )


def _land(
    pages: DataFrame,
    pending_runs: DataFrame,
    index_table: Table,
    column_lists: ColumnLists,
) -> None:
    """Overwrite the partitions and ``index_table`` rows for the given complete runs in a single release."""
    if index_table.exists and pending_runs.isEmpty():
        return
    table = get_landing_table(index_table.lake, "extracts/daily")
    release = Release(index_table.lake)
    records = build_landing_records(
        with_partition_columns(get_record_pages(pages, pending_runs)), column_lists
    ).drop("page_number", "position")
    records = materialize(records.withColumn("filled", filled_names(col("record"))))

    index = pending_runs.select(*RUN_KEY, col("records_received").alias("row_count"))
    index = _with_record_stats(index, records).withColumn(
        "list", get_requested_columns(column_lists)
    )
    empty_partitions = ()
    if index_table.exists:
        index = index.unionByName(
            index_table.read().join(pending_runs, list(EXTRACT_KEY), "left_anti")
        )
        empty_partitions = table.partitions_of(
            with_partition_columns(pending_runs.filter(col("records_received") == 0))
        )
    run_concurrently(
        pages.sparkSession,
        lambda: release.replace_partitions(
            table, records.drop("filled"), empty_partitions
        ),
        lambda: release.replace(index_table, index),
    )
    release.publish()


def daily_table_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    extracts: Sequence[str] = (),
    column_lists: ColumnLists | None = None,
) -> DataFrame:
    """Land the daily extracts as compressed JSON, partitioned by table, district and predicate.

    ``extracts`` filters by table name or file stem, and ``column_lists`` restricts the fields; by
    default all extracts and fields are landed. Only runs newer than the landed ones are parsed,
    unless the table's column list has changed. Sensitive fields are dropped. Incomplete runs are
    reported and never overwrite existing data. Returns one row per landed extract, with its
    record count, value count and field names.
    """
    lake, column_lists = Lake(spark, output_dir), column_lists or {}
    index_table = lake.table("extracts/daily_landings")
    incomplete_report = lake.table("reports/incomplete_extract_runs")

    extract_filter = col("source_table") != INTRADAY_TABLE
    if extracts:
        extract_filter &= col("source_table").isin(*extracts) | _file_stem().isin(
            *extracts
        )
    pages = read_pages(Warehouse(spark, source_dir)).filter(extract_filter)
    new_pages = pages
    if index_table.exists:
        watermarks = index_table.read().filter(
            col("list").eqNullSafe(get_requested_columns(column_lists))
        )
        new_pages = filter_newer_than(pages, watermarks, EXTRACT_KEY, "run_at")
    runs = materialize(
        with_current_flag(audit_runs(check_and_deduplicate_pages(new_pages)))
    )

    run_concurrently(
        spark,
        lambda: _land(pages, runs.filter("is_current"), index_table, column_lists),
        lambda: replace_groups(
            incomplete_report, runs.filter("NOT complete"), RUN_KEY, groups=runs
        ),
    )
    columns = [
        *RUN_KEY,
        _file_stem().alias("file_stem"),
        "row_count",
        "field_names",
        "value_count",
    ]
    return index_table.read().filter(extract_filter).select(*columns)


def typed_extract_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Publish each daily extract as one typed table across all districts, using schema inference.

    The server sends every value as a string, so each column's type is inferred from all its values.
    Values that cannot be cast are kept in the row's ``_unparsed``. Sensitive fields are dropped.
    Returns the catalog: one row per table and column, with its type and how often it is populated.
    """
    pages = read_pages(Warehouse(spark, source_dir), *tables).filter(
        col("source_table") != INTRADAY_TABLE
    )
    runs = get_current_runs(pages)
    records = build_landing_records(get_record_pages(pages, runs)).select(
        col("source_table").alias("source"),
        concat_ws(
            "/", "district_id", "query_expression", "page_number", "position"
        ).alias("_row_id"),
        *[
            col(name).alias(f"_{name}")
            for name in ("district_id", "query_expression", "run_at")
        ],
        "record",
    )
    source_tables = sorted(
        row.source_table for row in runs.select("source_table").distinct().collect()
    )
    return publish_typed_tables(
        records, source_tables, Lake(spark, output_dir), "extract_tables"
    )


def _read_intraday_pages(warehouse: Warehouse, school_year: int) -> DataFrame:
    return read_pages(warehouse, INTRADAY_TABLE).filter(
        col("query_expression") == year_predicate(school_year)
    )


def _parse_marks(pages: DataFrame, runs: DataFrame) -> DataFrame:
    records = parse_typed_records(
        get_record_pages(pages, runs), INTRADAY_TABLE, MARK_FIELDS
    )
    return records.select("district_id", "run_at", *MARK_FIELDS)


def read_current_extract_marks(warehouse: Warehouse, school_year: int) -> DataFrame:
    """Read the current intraday attendance marks directly from the pages, bypassing the landing table."""
    pages = _read_intraday_pages(warehouse, school_year)
    return _parse_marks(pages, get_current_runs(pages))


def intraday_attendance_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    school_year: int = SCHOOL_YEAR,
) -> DataFrame:
    """Land a school year's attendance extract as typed rows.

    A district's partition is overwritten only when it has a newer complete run, even an empty one.
    """
    pages = _read_intraday_pages(Warehouse(spark, source_dir), school_year)
    table = Lake(spark, output_dir).table(
        f"extracts/attendance_{school_year}", partition_by=["district_id"]
    )
    if not table.exists:
        return table.replace(_parse_marks(pages, get_current_runs(pages))).read()

    runs = get_current_runs(
        filter_newer_than(pages, table.read(), ["district_id"], "run_at")
    )
    if not runs.isEmpty():
        empty_partitions = table.partitions_of(
            runs.filter(col("records_received") == 0)
        )
        table.replace_partitions(_parse_marks(pages, runs), covering=empty_partitions)
    return table.read()
