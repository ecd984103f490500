"""Per-poll change detection and the gate state persisted between runs.

A *gate* monitors one table of one district. A *poll* reads that table's last-modified time, and
any difference from the gate's saved watermark counts as a change, even if the time moves backwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_trunc,
    lit,
    max_by,
    struct,
    when,
)

from edulake.operators.joins import null_safe_join
from edulake.operators.sequences import with_previous_value
from edulake.scratch import materialize
from edulake.sinks.table import Lake, Table
from edulake.sources.warehouse import Warehouse

GATE_KEY = ("district_id", "table_id")
POLL_ORDER = ("polled_at", "poll_id")

# Default for a gate that has not saved a watermark yet.
INITIAL_WATERMARK = 0


def with_previous_reading(
    polls: DataFrame,
    output_column: str,
    condition: Column,
    keys: tuple[str, ...] = GATE_KEY,
) -> DataFrame:
    """Add the most recent last-modified time read by a gate's earlier polls matching ``condition``, or null if none."""
    last_modified = when(condition, col("last_modified_time"))
    poll_hour = date_trunc("hour", "polled_at")
    return with_previous_value(
        polls,
        output_column,
        last_modified,
        keys=keys,
        order=POLL_ORDER,
        piece=poll_hour,
    )


def change_gate_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether the table has changed at each poll, assuming the gate saves every watermark immediately."""
    polls = (
        Warehouse(spark, source_dir).table("table_polls").drop("service_up").distinct()
    )
    last_modified = col("last_modified_time")
    previous_watermark = col("saved_before")
    return (
        with_previous_reading(polls, "saved_before", lit(True))
        .fillna({"saved_before": INITIAL_WATERMARK})
        .withColumns(
            {
                "changed": last_modified != previous_watermark,
                "went_backwards": last_modified < previous_watermark,
            }
        )
        .fillna(False)
    )


def _filter_resumable_states(stored_states: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the stored states that have processed every poll up to their ``last_poll``."""
    poll_counts = (
        null_safe_join(polls, stored_states.select(*GATE_KEY, "last_poll"), GATE_KEY)
        .groupBy(*GATE_KEY)
        .agg(count_if(struct(*POLL_ORDER) <= col("last_poll")).alias("logged"))
    )
    has_late_polls = coalesce(col("logged") > col("polls"), lit(False))
    return (
        stored_states.join(poll_counts, list(GATE_KEY), "left")
        .filter(~has_late_polls)
        .drop("logged")
    )


def update_gate_states(polls: DataFrame, state_table: Table) -> DataFrame:
    """Return the state of every gate after applying all polls.

    A gate resumes from its stored state unless an earlier poll arrived late, in which case it is replayed.

    The watermark is saved only when the downstream service was up, so failed refreshes are retried.
    The watermark before a poll is therefore the most recent value read while the service was up,
    so no poll depends on the outcome of the previous one.
    """
    last_modified = col("last_modified_time")
    poll_position = struct(*POLL_ORDER)
    polls = polls.distinct().withColumn("start_value", lit(INITIAL_WATERMARK))
    stored_states = (
        materialize(_filter_resumable_states(state_table.read(), polls))
        if state_table.exists
        else None
    )
    if stored_states is not None:
        polls = (
            null_safe_join(
                polls,
                stored_states.select(*GATE_KEY, "saved_value", "last_poll"),
                GATE_KEY,
                "left",
            )
            .filter(col("last_poll").isNull() | (poll_position > col("last_poll")))
            .withColumn("start_value", coalesce("saved_value", "start_value"))
        )

    service_up = col("service_up").eqNullSafe(True)
    previous_watermark = coalesce("last_success", "start_value")
    refresh_attempted = coalesce(last_modified != previous_watermark, lit(False))
    refresh_succeeded = refresh_attempted & service_up
    state_updates = with_previous_reading(polls, "last_success", service_up).select(
        *GATE_KEY,
        when(refresh_succeeded, last_modified)
        .otherwise(previous_watermark)
        .alias("saved_value"),
        refresh_succeeded.cast("bigint").alias("refreshes"),
        (refresh_attempted & ~service_up).cast("bigint").alias("failed_attempts"),
        when(refresh_succeeded, col("polled_at")).alias("last_refresh_at"),
        when(last_modified.isNotNull(), refresh_attempted & ~service_up).alias(
            "pending"
        ),
        poll_position.alias("last_poll"),
        lit(1).alias("polls"),
    )
    if stored_states is not None:
        state_updates = state_updates.unionByName(stored_states)

    poll_with_value = when(col("pending").isNotNull(), col("last_poll"))
    return state_updates.groupBy(*GATE_KEY).agg(
        max_by("saved_value", "last_poll").alias("saved_value"),
        F.sum("refreshes").alias("refreshes"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.max("last_refresh_at").alias("last_refresh_at"),
        coalesce(max_by("pending", poll_with_value), lit(False)).alias("pending"),
        F.max("last_poll").alias("last_poll"),
        F.sum("polls").alias("polls"),
    )


def change_gate_saved_state(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored state of all gates, saving a new watermark only after a successful refresh."""
    state_table = Lake(spark, output_dir).table("gates/state")
    polls = Warehouse(spark, source_dir).table("table_polls")
    return (
        state_table.replace(update_gate_states(polls, state_table))
        .read()
        .drop("last_poll", "polls")
    )
