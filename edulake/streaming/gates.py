"""Streaming change detection over polls of the monitored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, struct, when

from edulake.functions.calendar import week_start
from edulake.plans.gates.state import (
    GATE_KEY,
    INITIAL_WATERMARK,
    POLL_ORDER,
    with_previous_reading,
)
from edulake.sinks.merge import merge_into
from edulake.sinks.table import Lake
from edulake.sources.warehouse import Warehouse
from edulake.streaming.runner import run_stream


def _summarize_weeks(polls: DataFrame) -> DataFrame:
    """Aggregate polls by gate and week into the first poll, the last poll and the changes between them."""
    poll = struct(*POLL_ORDER, "last_modified_time")
    has_changed = col("last_modified_time") != col("reading_before")
    return (
        with_previous_reading(
            polls, "reading_before", lit(True), keys=(*GATE_KEY, "week")
        )
        .groupBy(*GATE_KEY, "week")
        .agg(
            count("*").alias("polls"),
            count_if(has_changed).alias("changes"),
            F.max(when(has_changed, col("polled_at"))).alias("last_changed_at"),
            F.min(poll).alias("first_poll"),
            F.max(poll).alias("last_poll"),
        )
    )


def _merge_weekly_summaries(weekly_summaries: DataFrame) -> DataFrame:
    """Roll up weeks per gate, counting a change when a week's first reading differs from the prior week's last."""
    gate_window = Window.partitionBy(*GATE_KEY).orderBy("week")
    prev_reading = lag("last_poll.last_modified_time", 1, INITIAL_WATERMARK).over(
        gate_window
    )
    opening_change = when(
        col("first_poll.last_modified_time") != prev_reading,
        col("first_poll.polled_at"),
    )
    last_poll = F.max("last_poll")
    return (
        weekly_summaries.withColumn("opening_change", opening_change)
        .groupBy(*GATE_KEY)
        .agg(
            F.sum("polls").alias("polls"),
            (F.sum("changes") + count("opening_change")).alias("changes"),
            last_poll["last_modified_time"].alias("last_modified_time"),
            last_poll["polled_at"].alias("last_polled_at"),
            F.max(coalesce("last_changed_at", "opening_change")).alias(
                "last_changed_at"
            ),
        )
    )


def stream_change_gate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest reading and last change time of each monitored table.

    Polls can arrive out of order, so the full history is retained, partitioned by week. Each micro-batch
    recomputes only the affected weeks, and the gate state is derived from the weekly summaries.
    """
    lake = Lake(spark, output_dir)
    polls = lake.table("live/polls_by_week", partition_by=["week"])
    weekly_summaries = lake.table("live/gate_weeks", partition_by=["week"])
    gates = lake.table("live/gates")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        affected_partitions = polls.partitions_of(batch_df)
        merge_into(polls, batch_df, lambda df: df.distinct())
        weekly_summaries.replace_partitions(
            _summarize_weeks(polls.read_partitions(affected_partitions))
        )
        gates.replace(_merge_weekly_summaries(weekly_summaries.read()))

    readings = (
        Warehouse(spark, source_dir)
        .stream("table_polls", files_per_batch)
        .filter(col("last_modified_time").isNotNull())
        .select(
            *GATE_KEY,
            *POLL_ORDER,
            "last_modified_time",
            week_start("polled_at").alias("week"),
        )
    )
    run_stream(readings, gates, write_batch, every)
    return gates.read()
