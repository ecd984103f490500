"""Load the student extract into a typed table and maintain its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lead,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from edulake.concurrency import run_concurrently
from edulake.operators.intervals import merge_adjacent_spans
from edulake.operators.rows import latest_per_key
from edulake.scratch import materialize
from edulake.sinks.merge import replace_groups, with_district_bucket
from edulake.sinks.table import Lake, Release, Table
from edulake.sources.extract_pages import (
    RUN_KEY,
    audit_runs,
    read_current_records,
    check_and_deduplicate_pages,
    read_pages,
    get_record_pages,
    parse_typed_records,
)
from edulake.sources.warehouse import Warehouse

_SOURCE_TABLE = "students"

# Only these fields are ever parsed, so national ids and passwords cannot reach a table or the quarantine.
STUDENT_FIELDS = {
    "id": "bigint",
    "student_number": "bigint",
    "lastfirst": "string",
    "home_room": "string",
    "enroll_status": "int",
    "grade_level": "int",
    "schoolid": "bigint",
    "dob": "date",
}

_STUDENT_KEY = ["district_id", "id"]
_DISTRICT_RUN_KEY = ["district_id", "run_at"]
_TRACKED_COLUMNS = ("schoolid", "grade_level", "enroll_status", "home_room")


def _with_bad_fields(records: DataFrame) -> DataFrame:
    """Replace ``texts`` with ``bad_fields``, a map from each malformed field or missing id to its raw text."""
    entries = []
    for name, data_type in STUDENT_FIELDS.items():
        if data_type != "string":
            raw_text = col("texts")[name]
            is_invalid = col(name).isNull() & ((raw_text != "") | lit(name == "id"))
            entries.append(
                when(
                    is_invalid, struct(lit(name).alias("name"), raw_text.alias("text"))
                )
            )
    return records.withColumn(
        "bad_fields", map_from_entries(array_compact(array(*entries)))
    ).drop("texts")


def student_extract_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load students into a typed table and quarantine records with a missing id or malformed values."""
    checked = materialize(
        _with_bad_fields(
            read_current_records(
                Warehouse(spark, source_dir), _SOURCE_TABLE, STUDENT_FIELDS
            )
        )
    )
    is_valid = size("bad_fields") == 0
    valid_records = (
        checked.filter(is_valid).select("district_id", *STUDENT_FIELDS).distinct()
    )

    release = Release(Lake(spark, output_dir))
    run_concurrently(
        spark,
        lambda: release.draft(_SOURCE_TABLE, valid_records),
        lambda: release.draft(f"quarantine/{_SOURCE_TABLE}", checked.filter(~is_valid)),
    )
    return release.publish()[_SOURCE_TABLE].read()


def _build_snapshot_intervals(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one row per student and run, valid from that run until the district's next run."""
    fields = {name: STUDENT_FIELDS[name] for name in ("id", *_TRACKED_COLUMNS)}
    records = parse_typed_records(
        get_record_pages(pages, runs), _SOURCE_TABLE, fields
    ).filter(col("id").isNotNull())
    order_columns = ["page_number", "position"]
    next_run_at = lead("run_at").over(
        Window.partitionBy("district_id").orderBy("run_at")
    )
    return (
        latest_per_key(
            records.select(*_DISTRICT_RUN_KEY, *order_columns, *fields),
            [*_DISTRICT_RUN_KEY, "id"],
            order_columns,
        )
        .join(
            runs.select(*_DISTRICT_RUN_KEY, next_run_at.alias("valid_to")),
            _DISTRICT_RUN_KEY,
        )
        .select(
            *_STUDENT_KEY,
            col("run_at").alias("valid_from"),
            "valid_to",
            *_TRACKED_COLUMNS,
        )
    )


def _truncate_history(history: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the history of the given districts, truncated at each district's ``merge_from``."""
    return (
        history.drop("bucket")
        .join(districts, "district_id")
        .filter(col("valid_from") < col("merge_from"))
        .withColumn("valid_to", least("valid_to", "merge_from"))
        .drop("merge_from")
    )


def _write_merged_intervals(history: Table, intervals: DataFrame) -> None:
    replace_groups(
        history,
        with_district_bucket(
            merge_adjacent_spans(intervals, _STUDENT_KEY, _TRACKED_COLUMNS)
        ),
        ["district_id"],
    )


def student_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the full student extracts into an SCD Type 2 history of school, grade, status and home room.

    Each row covers consecutive complete runs of a district in which a student's tracked columns are
    unchanged. Each district's history is truncated at its earliest unmerged run and rebuilt from
    there, so the merge is idempotent and handles runs that complete out of order.
    """
    lake = Lake(spark, output_dir)
    history = lake.table("student_history", partition_by=["bucket"])
    merged_runs = lake.table("student_history_runs")

    pages = read_pages(Warehouse(spark, source_dir), _SOURCE_TABLE).filter(
        col("query_expression") == ""
    )
    new_pages = (
        pages.join(merged_runs.read(), list(RUN_KEY), "left_anti")
        if merged_runs.exists
        else pages
    )
    new_runs = (
        audit_runs(check_and_deduplicate_pages(new_pages))
        .filter("complete")
        .select(*RUN_KEY, "pages_expected")
    )
    new_runs = materialize(new_runs)

    if not merged_runs.exists:
        _write_merged_intervals(history, _build_snapshot_intervals(pages, new_runs))
        merged_runs.replace(new_runs)
    elif not new_runs.isEmpty():
        districts = new_runs.groupBy("district_id").agg(
            F.min("run_at").alias("merge_from")
        )
        all_runs = merged_runs.read().unionByName(new_runs)
        runs_to_replay = all_runs.join(districts, "district_id").filter(
            col("run_at") >= col("merge_from")
        )
        intervals = _truncate_history(history.read(), districts).unionByName(
            _build_snapshot_intervals(pages, materialize(runs_to_replay))
        )
        _write_merged_intervals(history, intervals)
        merged_runs.replace(all_runs)
    return history.read().drop("bucket")
