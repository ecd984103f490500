"""Incrementally refresh the assessment summaries of districts whose results have changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from edulake.plans.assessments.results import current_results
from edulake.plans.gates.state import GATE_KEY, update_gate_states
from edulake.scratch import materialize
from edulake.sinks.merge import replace_groups, with_district_bucket
from edulake.sinks.table import Lake
from edulake.sources.assessment_files import read_files
from edulake.sources.warehouse import Warehouse

WATCHED_TABLE = "assessmentresults"


def summarize_results(files: DataFrame, districts: DataFrame) -> DataFrame:
    """Summarize the results of the given districts as of each district's ``refreshed_at``."""
    files_as_of_refresh = files.join(districts, "district_id").filter(
        col("downloaded_at") <= col("refreshed_at")
    )
    group_keys = ["district_id", "term_label", "subject"]
    return (
        current_results(files_as_of_refresh.select(*files.columns))
        .filter(col("subject").isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("tests"),
            count_distinct("student_number").alias("students"),
            avg("score").alias("mean_score"),
        )
        .join(districts, "district_id")
        .select(*group_keys, "refreshed_at", "tests", "students", "mean_score")
    )


def gated_assessment_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each district's gate and rebuild its assessment summary only if its results have changed.

    Gate state is saved after the summaries, so if a run fails between the two writes, the next run
    rebuilds them. A run that detects no changes writes nothing.
    """
    warehouse = Warehouse(spark, source_dir)
    lake = Lake(spark, output_dir)
    state_table = lake.table("gates/assessment_state")
    summaries = lake.table("assessments/summaries", partition_by=["bucket"])

    polls = warehouse.table("table_polls").filter(col("table_id") == WATCHED_TABLE)
    gates = materialize(update_gate_states(polls, state_table))
    changed_gates = gates.filter(col("last_refresh_at").isNotNull())
    if state_table.exists:
        # A late-arriving poll can also move a gate's last refresh time backwards.
        previous_state = state_table.read().select(
            *GATE_KEY, col("last_refresh_at").alias("refreshed_before")
        )
        changed_gates = materialize(
            gates.join(previous_state, list(GATE_KEY), "left").filter(
                "NOT last_refresh_at <=> refreshed_before"
            )
        )

    if not state_table.exists or not changed_gates.isEmpty():
        districts = changed_gates.select(
            "district_id", col("last_refresh_at").alias("refreshed_at")
        )
        updated_summaries = with_district_bucket(
            summarize_results(read_files(warehouse), districts)
        )
        replace_groups(
            summaries,
            updated_summaries,
            ["district_id"],
            groups=with_district_bucket(districts),
        )
        state_table.replace(gates)
    return summaries.read().drop("bucket")
