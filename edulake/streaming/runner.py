"""Run streaming queries that write to lake tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from edulake.operators.rows import empty_dataframe
from edulake.scratch import scratch_scope
from edulake.sinks.table import Table

BEFORE_FIRST_BATCH = -1


def run_stream(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``write_batch``, with a checkpoint named after ``table``.

    Spark can replay the last batch after a restart, so ``write_batch`` must be idempotent. If
    no file has arrived yet, an empty batch is written so that the table exists afterwards.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", table.lake.path(f"_streams/{table.name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        process_batch(
            empty_dataframe(stream_df.sparkSession, stream_df.schema),
            BEFORE_FIRST_BATCH,
        )
