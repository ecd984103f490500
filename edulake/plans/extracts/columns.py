"""Land extracts with configured column lists and check the received data for schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, when

from edulake.concurrency import run_concurrently
from edulake.functions.json_values import filled_names
from edulake.functions.names import is_sensitive
from edulake.operators.rows import with_costly_column
from edulake.plans.extracts.landing import (
    ColumnLists,
    count_populated_fields,
    get_landing_table,
    build_landing_records,
    get_requested_columns,
    with_partition_columns,
)
from edulake.scratch import materialize
from edulake.sinks.table import Lake
from edulake.sources.extract_pages import (
    EXTRACT_KEY,
    RUN_KEY,
    audit_runs,
    check_and_deduplicate_pages,
    read_pages,
    get_record_pages,
    whole_records,
    with_current_flag,
)
from edulake.sources.warehouse import Warehouse

COLUMN_LISTS: ColumnLists = {
    "students": (
        "id",
        "student_number",
        "lastfirst",
        "grade_level",
        "home_room",
        "gender",
        "ssn",
    ),
    "attendance": (
        "id",
        "studentid",
        "att_date",
        "attendance_codeid",
        "att_comment",
        "ccid",
    ),
    "spenrollments": ("id", "studentid", "enter_date", "exit_date"),
}


def compute_column_statuses(
    pages: DataFrame, complete_runs: DataFrame, column_lists: ColumnLists
) -> DataFrame:
    """Return the status of each extract column that is requested or was populated in any complete run."""
    records = whole_records(get_record_pages(pages, complete_runs))
    records = with_costly_column(records, "filled", filled_names(col("record")))
    current_runs = complete_runs.filter("is_current").select(
        *EXTRACT_KEY,
        col("run_at").alias("current_at"),
        col("records_received").alias("records")
    )
    requested = current_runs.select(
        *EXTRACT_KEY, explode(get_requested_columns(column_lists)).alias("column_name")
    )

    column_name = col("column_name")
    status = (
        when(is_sensitive(column_name), "sensitive")
        .when(
            ~array_contains(get_requested_columns(column_lists), column_name),
            "unrequested",
        )
        .when(col("filled") > 0, "landed")
        .when(col("records") == 0, "no_records")
        .when(col("last_seen_at").isNotNull(), "stopped")
        .otherwise("never_arrived")
    )
    current_populated_count = when(
        col("run_at") == col("current_at"), col("filled")
    ).otherwise(0)
    return (
        count_populated_fields(records)
        .unionByName(requested, allowMissingColumns=True)
        .join(current_runs, list(EXTRACT_KEY))
        .groupBy(*EXTRACT_KEY, column_name, "records")
        .agg(
            F.sum(current_populated_count).alias("filled"),
            F.max("run_at").alias("last_seen_at"),
        )
        .select(
            *EXTRACT_KEY,
            column_name,
            status.alias("status"),
            "records",
            "filled",
            "last_seen_at"
        )
    )


def extract_column_check(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    column_lists: ColumnLists = COLUMN_LISTS
) -> DataFrame:
    """Land each extract with only its requested columns, and report missing or unrequested columns.

    Tables without a column list request all fields. Sensitive fields are dropped even if requested.
    A requested column without values is marked 'stopped' if an earlier complete run populated it,
    and 'never_arrived' otherwise; neither status blocks the load.
    """
    pages = read_pages(Warehouse(spark, source_dir))
    runs = materialize(
        with_current_flag(audit_runs(check_and_deduplicate_pages(pages))).filter(
            "complete"
        )
    )
    records = build_landing_records(
        with_partition_columns(get_record_pages(pages, runs.filter("is_current"))),
        column_lists,
    )
    table = get_landing_table(Lake(spark, output_dir), "extracts/requested")
    _, statuses = run_concurrently(
        spark,
        lambda: table.replace(records.select(*RUN_KEY, "record", "table", "predicate")),
        lambda: materialize(compute_column_statuses(pages, runs, column_lists)),
    )
    return statuses
