"""Read, validate and parse paginated responses from the districts' student information systems.

An *extract* is identified by district, table and predicate, and a *run* is one attempt to fetch it.
Page 0 of a run reports the expected row count, and pages 1 onward contain the records::

    {"count": 2001}
    {"record": [{"tables": {"<table>": {"id": "7", ...}}}, ...]}
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    to_date,
    transform,
    when,
)

from edulake.functions.json_numbers import protect_numbers, restore_numbers
from edulake.functions.json_records import (
    RecordSchema,
    zip_raw_records,
    text_record_type,
    cast_fields,
)
from edulake.functions.json_values import (
    ANY_OBJECT,
    contains_only_objects,
    deduplicate_map_keys,
    parse_json_strict,
)
from edulake.functions.values import try_cast_strict
from edulake.operators.joins import null_safe_join
from edulake.operators.paging import page_count
from edulake.operators.rows import with_costly_column
from edulake.scratch import materialize
from edulake.sources.warehouse import Warehouse

EXTRACT_KEY = ("district_id", "source_table", "query_expression")
RUN_KEY = (*EXTRACT_KEY, "run_at")
PAGE_KEY = (*RUN_KEY, "page_number")

COUNT_PAGE = 0
_STATUS_OK = 200


def read_pages(warehouse: Warehouse, *source_tables: str) -> DataFrame:
    """Read the logged responses for the given source tables, or for all tables if none are given."""
    pages = warehouse.table("extract_pages")
    return (
        pages.filter(col("source_table").isin(*source_tables))
        if source_tables
        else pages
    )


def with_run_date(df: DataFrame) -> DataFrame:
    """Add ``run_date``, the partition column for tables keyed by run."""
    return df.withColumn("run_date", to_date("run_at"))


def check_pages(pages: DataFrame) -> DataFrame:
    """Validate each response, keeping only the audit columns to avoid shuffling response bodies.

    ``announced`` is the row count reported by a valid page 0, and ``records`` is the number of
    records on any other valid page. ``problem`` is the failure reason for an invalid page.
    """
    response_schema = (
        f"struct<record: array<struct<tables: map<string, {ANY_OBJECT}>>>>"
    )
    response = col("reply")
    is_count_page = col("page_number") == COUNT_PAGE
    # Decode the table name the same way as the response's keys so they match in any charset.
    table_name = col("source_table").cast("variant").cast("string")
    records = transform(
        response["record"], lambda envelope: envelope["tables"][col("table_name")]
    )
    row_count = when(
        is_count_page,
        try_cast_strict(from_json("body", "count string")["count"], "bigint"),
    )
    failure_reason = (
        when(~col("status_code").eqNullSafe(_STATUS_OK), "failed_reply")
        .when(response.isNull(), "not_a_json_object")
        .when(is_count_page, when(row_count.isNull() | (row_count < 0), "no_count"))
        .when(records.isNull(), "no_record_array")
        .when(~contains_only_objects(records), "bad_record")
    )
    is_valid = col("problem").isNull()
    return (
        with_costly_column(
            pages, "reply", parse_json_strict(col("body"), response_schema)
        )
        .transform(with_costly_column, "table_name", table_name)
        .withColumn("problem", failure_reason)
        .select(
            *PAGE_KEY,
            "status_code",
            "problem",
            when(is_valid, row_count).alias("announced"),
            when(is_valid & ~is_count_page, size(response["record"])).alias("records"),
        )
    )


def with_announced_counts(checked_pages: DataFrame) -> DataFrame:
    """Add each run's ``row_count`` and ``pages_expected`` to its checked, deduplicated pages."""
    expected_counts = checked_pages.filter(col("announced").isNotNull()).select(
        *RUN_KEY,
        col("announced").alias("row_count"),
        page_count(col("announced")).alias("pages_expected"),
    )
    return null_safe_join(checked_pages, expected_counts, RUN_KEY, "left")


def check_and_deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Run :func:`check_pages`, deduplicate by page key, and materialize the result to avoid reparsing."""
    return materialize(check_pages(pages).dropDuplicates(list(PAGE_KEY)))


def audit_runs(checked_pages: DataFrame) -> DataFrame:
    """Aggregate checked, deduplicated pages into expected counts, received counts and completeness per run."""
    valid_record_count = when(
        col("page_number").between(1, col("pages_expected")), col("records")
    )
    return (
        with_announced_counts(checked_pages)
        .groupBy(*RUN_KEY, "row_count", "pages_expected")
        .agg(
            count(valid_record_count).alias("pages_good"),
            coalesce(F.sum(valid_record_count), lit(0)).alias("records_received"),
        )
        .withColumn("complete", col("pages_good").eqNullSafe(col("pages_expected")))
    )


def with_current_flag(runs: DataFrame) -> DataFrame:
    """Flag the latest complete run of each extract. Each window partition has only one row per attempt."""
    latest_run_at = F.max(when(col("complete"), col("run_at"))).over(
        Window.partitionBy(*EXTRACT_KEY)
    )
    return runs.withColumn("is_current", col("run_at").eqNullSafe(latest_run_at))


def get_current_runs(pages: DataFrame) -> DataFrame:
    """Return the audit row for the latest complete run of each extract."""
    return materialize(
        with_current_flag(audit_runs(check_and_deduplicate_pages(pages))).filter(
            "is_current"
        )
    )


def get_record_pages(pages: DataFrame, complete_runs: DataFrame) -> DataFrame:
    """Return the deduplicated record pages for the given complete runs."""
    return (
        pages.join(complete_runs.select(*RUN_KEY, "pages_expected"), list(RUN_KEY))
        .filter(col("page_number").between(1, col("pages_expected")))
        .select(*PAGE_KEY, "body")
        .dropDuplicates(list(PAGE_KEY))
    )


def _parse_envelopes(tables_type: str) -> Column:
    response = from_json(
        protect_numbers(col("body")), f"record array<struct<tables: {tables_type}>>"
    )
    return response["record"]["tables"]


def whole_records(good_pages: DataFrame) -> DataFrame:
    """Return one row per record for any source table, with its ``position`` and raw JSON in ``record``."""
    envelopes = _parse_envelopes("map<string, string>")
    return (
        good_pages.select("*", posexplode(envelopes).alias("position", "tables"))
        .transform(
            with_costly_column,
            "record",
            deduplicate_map_keys(col("tables"))[col("source_table")],
        )
        .withColumn("record", restore_numbers(col("record")))
        .drop("body", "tables")
    )


def parse_typed_records(
    good_pages: DataFrame, source_table: str, schema: RecordSchema
) -> DataFrame:
    """Parse a table's records into rows with the page key, ``position``, typed fields and raw strings in ``texts``."""

    def parse_records_as(record_type: str) -> Column:
        return _parse_envelopes(f"struct<`{source_table}`: {record_type}>")[
            source_table
        ]

    records = zip_raw_records(col("as_texts"), parse_records_as("variant"), schema)
    raw_strings = struct(
        *[restore_numbers(col("record.texts")[name]).alias(name) for name in schema]
    )
    return (
        good_pages.filter(col("source_table") == source_table)
        .transform(
            with_costly_column, "as_texts", parse_records_as(text_record_type(schema))
        )
        .select(*PAGE_KEY, posexplode(records).alias("position", "record"))
        .select(
            *PAGE_KEY,
            "position",
            raw_strings.alias("texts"),
            *cast_fields(col("record"), schema),
        )
    )


def read_current_records(
    warehouse: Warehouse, source_table: str, schema: RecordSchema
) -> DataFrame:
    """Apply :func:`parse_typed_records` to a table's current runs across all districts and predicates."""
    pages = read_pages(warehouse, source_table)
    return parse_typed_records(
        get_record_pages(pages, get_current_runs(pages)), source_table, schema
    )
