"""Maintain a mirror of the attendance table, with one row per mark, by upserting from the extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from edulake.concurrency import run_concurrently
from edulake.defaults import SCHOOL_YEAR
from edulake.operators.rows import latest_per_key
from edulake.plans.extracts.landing import read_current_extract_marks
from edulake.scratch import materialize
from edulake.sinks.table import Lake, Table
from edulake.sources.warehouse import Warehouse

# A mark's non-key columns. Timestamp ties are broken by the greatest values, compared in this order.
MARK_VALUE_COLUMNS = (
    "attendance_codeid",
    "schoolid",
    "yearid",
    "studentid",
    "att_date",
    "att_mode_code",
)


def _get_latest_marks(versions: DataFrame, timestamp_column: str) -> DataFrame:
    versions = versions.filter(col("id").isNotNull()).select(
        "id", timestamp_column, *MARK_VALUE_COLUMNS
    )
    return latest_per_key(
        versions, ["id"], [timestamp_column, *MARK_VALUE_COLUMNS]
    ).drop(timestamp_column)


def merge_marks(mirror: Table, source: DataFrame) -> DataFrame:
    """Upsert marks by id and return each source id with its ``merge_action``.

    Only the old and new school year partitions of changed marks are overwritten, in a single write.
    """
    target = mirror.read().select("id", struct(*MARK_VALUE_COLUMNS).alias("stored"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == struct(*MARK_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    compared = materialize(
        source.join(target, "id", "left").select(
            *source.columns,
            action.alias("merge_action"),
            col("stored.yearid").alias("stored_yearid"),
        )
    )

    changes = compared.filter(col("merge_action") != "unchanged")
    old_years = changes.filter(col("merge_action") == "updated").select("stored_yearid")
    if affected_partitions := mirror.partitions_of(
        changes.select("yearid").union(old_years)
    ):
        unchanged = mirror.read_partitions(affected_partitions).join(
            changes, "id", "left_anti"
        )
        mirror.replace_partitions(
            unchanged.unionByName(changes.select(*source.columns)),
            covering=affected_partitions,
        )
    return compared.select("id", "merge_action")


def attendance_mirror_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    school_year: int = SCHOOL_YEAR,
) -> DataFrame:
    """Upsert the latest attendance extract into the mirror table; rows are never deleted.

    The first run initializes the table from the warehouse. Returns the merged table, where
    ``merge_action`` is 'inserted', 'updated', 'unchanged', or 'kept' if the mark is not in the extract.
    """
    warehouse = Warehouse(spark, source_dir)
    mirror = Lake(spark, output_dir).table(
        "attendance_mirror", partition_by=["yearid"], few_partitions=True
    )

    def initialize_mirror() -> None:
        if not mirror.exists:
            mirror.replace(
                _get_latest_marks(warehouse.table("attendance"), "synced_at")
            )

    def read_source() -> DataFrame:
        return materialize(
            _get_latest_marks(
                read_current_extract_marks(warehouse, school_year), "run_at"
            )
        )

    _, source = run_concurrently(spark, initialize_mirror, read_source)
    actions = merge_marks(mirror, source)
    return mirror.read().join(actions, "id", "left").fillna({"merge_action": "kept"})
