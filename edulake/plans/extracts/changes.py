"""Change data capture for any table, based on comparing consecutive full extracts."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lag,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from edulake.concurrency import run_concurrently
from edulake.functions.json_values import canonicalize_json, top_level_fields
from edulake.functions.values import try_cast_strict
from edulake.operators.joins import null_safe_join
from edulake.operators.rows import latest_per_key, with_costly_column
from edulake.plans.extracts.landing import build_landing_records
from edulake.scratch import materialize
from edulake.sinks.merge import replace_groups
from edulake.sinks.table import Lake
from edulake.sources.extract_pages import (
    EXTRACT_KEY,
    RUN_KEY,
    audit_runs,
    check_and_deduplicate_pages,
    read_pages,
    get_record_pages,
    with_run_date,
)
from edulake.sources.warehouse import Warehouse

# The tables whose records are not keyed by ``id``.
KEY_FIELDS: Mapping[str, str] = {"users": "dcid", "storedgrades": "dcid"}

_VERSION_KEY = [*RUN_KEY, "record_key"]
_RECORD_ORDER = ["page_number", "position"]


def build_keyed_records(
    valid_pages: DataFrame, key_fields: Mapping[str, str]
) -> DataFrame:
    """Return records without sensitive fields, adding ``record_key`` (null if invalid) and ``values`` for comparison."""
    key_field_map = from_json(lit(json.dumps(dict(key_fields))), "map<string, string>")
    key_field = coalesce(try_element_at(key_field_map, col("source_table")), lit("id"))
    key_text = get(F.filter("fields", lambda field: field["name"] == key_field), 0)[
        "text"
    ]

    def normalize_field(field: Column) -> Column:
        return field.withField(
            "text",
            when(field["is_nested"], canonicalize_json(field["text"])).otherwise(
                field["text"]
            ),
        )

    values = transform(
        F.filter("fields", lambda field: field["text"].isNotNull()), normalize_field
    )
    records = with_costly_column(
        build_landing_records(valid_pages), "fields", top_level_fields(col("record"))
    )
    return records.select(
        *RUN_KEY,
        *_RECORD_ORDER,
        "record",
        try_cast_strict(key_text, "bigint").alias("record_key"),
        values.alias("values")
    )


def diff_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Diff each run against the run at its ``previous_at``, keeping the last record for duplicate keys."""
    versions = latest_per_key(
        records.filter(col("record_key").isNotNull()), _VERSION_KEY, _RECORD_ORDER
    )
    new = versions.join(runs, list(RUN_KEY), "left_semi").select(
        *_VERSION_KEY, "record", col("values").alias("new")
    )
    old = versions.withColumnRenamed("run_at", "previous_at").join(
        runs, [*EXTRACT_KEY, "previous_at"]
    )

    diff_names = concat(array_except("new", "old"), array_except("old", "new"))["name"]
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    changed_fields = array_join(sort_array(array_distinct(diff_names)), ",")
    return (
        new.join(
            old.select(*_VERSION_KEY, col("values").alias("old")), _VERSION_KEY, "full"
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .withColumns({"change_type": change_type, "changed_fields": changed_fields})
        .filter((col("change_type") != "updated") | (size(diff_names) > 0))
        .select(*_VERSION_KEY, "change_type", "changed_fields", "record")
    )


def extract_change_feed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    key_fields: Mapping[str, str] = KEY_FIELDS
) -> DataFrame:
    """Log the records that each complete extract run inserted, updated or deleted.

    The stored log also includes the new ``record``, without sensitive fields. Records without a valid
    key are reported. A run is reprocessed only if its predecessor has changed, for example when a
    late-arriving page completes an earlier run.
    """
    lake = Lake(spark, output_dir)
    change_log = lake.table("extracts/changes", partition_by=["run_date"])
    keyless_report = lake.table(
        "reports/keyless_extract_records", partition_by=["run_date"]
    )
    compared_runs = lake.table("extracts/compared_runs")

    pages = read_pages(Warehouse(spark, source_dir))
    new_pages = (
        pages.join(compared_runs.read(), list(RUN_KEY), "left_anti")
        if compared_runs.exists
        else pages
    )
    runs = (
        audit_runs(check_and_deduplicate_pages(new_pages))
        .filter("complete")
        .select(*RUN_KEY, "pages_expected")
    )
    if compared_runs.exists:
        runs = runs.unionByName(compared_runs.read().drop("previous_at"))
    # Each window partition contains only one row per run of an extract.
    runs = runs.withColumn(
        "previous_at",
        lag("run_at").over(Window.partitionBy(*EXTRACT_KEY).orderBy("run_at")),
    )
    runs = pending = materialize(runs)
    if compared_runs.exists:
        pending = materialize(
            null_safe_join(
                runs, compared_runs.read(), [*RUN_KEY, "previous_at"], "left_anti"
            )
        )

    if not compared_runs.exists or not pending.isEmpty():
        required_keys = pending.select(
            *EXTRACT_KEY, explode(array("run_at", "previous_at")).alias("run_at")
        )
        required_runs = runs.join(required_keys, list(RUN_KEY), "left_semi")
        records = materialize(
            build_keyed_records(get_record_pages(pages, required_runs), key_fields)
        )
        keyless_records = records.filter(col("record_key").isNull()).select(
            *RUN_KEY, *_RECORD_ORDER, "record"
        )
        run_concurrently(
            spark,
            lambda: replace_groups(
                change_log,
                with_run_date(diff_runs(records, pending)),
                RUN_KEY,
                groups=with_run_date(pending),
            ),
            lambda: replace_groups(
                keyless_report,
                with_run_date(keyless_records),
                RUN_KEY,
                groups=with_run_date(pending),
            ),
        )
        compared_runs.replace(runs)
    return change_log.read().select(*_VERSION_KEY, "change_type", "changed_fields")
