"""Load the full-snapshot feeds, preserving all fields and nested values as received."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    flatten,
    is_variant_null,
    lit,
    map_values,
    size,
    timestamp_micros,
    transform,
    unix_micros,
)

from edulake.concurrency import map_concurrently
from edulake.functions.json_values import (
    ANY_ARRAY,
    field_texts,
    field_variants,
    try_cast_variant,
)
from edulake.functions.values import try_cast_strict
from edulake.operators.rows import union_all
from edulake.sinks.table import COMPRESSED_JSON_RECORDS, Lake, Table
from edulake.sources.feed_payloads import (
    PAYLOAD_KEY,
    get_current_pulls,
    read_payloads,
    parse_raw_records,
)
from edulake.sources.feeds import SNAPSHOT_FEEDS
from edulake.sources.warehouse import Warehouse

# Table metadata key for the loaded pull's timestamp (microseconds) and payload count.
_LANDED_PULL_KEY = "landed_pull"


def _build_tagged_records(payloads: DataFrame) -> DataFrame:
    """Return raw records with their metadata in separate columns, so it cannot shadow a record field."""
    return parse_raw_records(payloads).select(
        "feed", "pulled_at", "school_name", "record"
    )


def _summarize_landed_records(records: DataFrame) -> DataFrame:
    record, values = col("record"), col("values")
    arrays = array_compact(
        transform(values, lambda value: try_cast_variant(value, ANY_ARRAY))
    )
    return records.withColumns(
        {"texts": field_texts(record), "values": map_values(field_variants(record))}
    ).select(
        "feed",
        "pulled_at",
        "school_name",
        *[
            try_cast_strict(col("texts")[name], "bigint").alias(name)
            for name in ("id", "student_number")
        ],
        size(F.filter(values, lambda value: ~is_variant_null(value))).alias(
            "field_count"
        ),
        size(flatten(arrays)).alias("child_count"),
    )


def _land(payloads: DataFrame, table: Table) -> None:
    """Update a feed's table to its current pull, parsing only the candidate pulls."""

    def timestamp_literal(microseconds: int | None) -> Column:
        return timestamp_micros(lit(microseconds).cast("bigint"))

    pulled_at = col("pulled_at")
    has_late_payloads = False
    if landed_pull := table.notes.get(_LANDED_PULL_KEY):
        landed_at, payload_count = landed_pull
        has_late_payloads = (
            payloads.filter(pulled_at == timestamp_literal(landed_at))
            .select("payload_id")
            .distinct()
            .count()
            > payload_count
        )
        payloads = (
            payloads
            if has_late_payloads
            else payloads.filter(pulled_at > timestamp_literal(landed_at))
        )

    current_pull = (
        get_current_pulls(payloads).select(unix_micros(pulled_at), "payloads").first()
    )
    if current_pull or has_late_payloads:
        current_payloads = payloads.filter(
            pulled_at == timestamp_literal(current_pull and current_pull[0])
        ).dropDuplicates(list(PAYLOAD_KEY))
        table.replace(
            _build_tagged_records(current_payloads),
            notes={_LANDED_PULL_KEY: current_pull},
        )


def snapshot_feed_landing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feeds: Sequence[str] = SNAPSHOT_FEEDS,
) -> DataFrame:
    """Load the current pull of each snapshot feed as compressed JSON, tagged by school.

    Each feed's table is fully overwritten, or left unchanged if there is no newer written pull.
    If a loaded pull later turns out to have failed, the table reverts to the previous pull, or is
    emptied if there is none. Feeds load independently: an error in one is raised after the others finish.
    Returns one row per loaded record, with its ids, field count and child count.
    """
    lake = Lake(spark, output_dir)
    tables = {
        feed: lake.table(f"feeds/{feed}", file_format=COMPRESSED_JSON_RECORDS)
        for feed in feeds
    }
    payloads = read_payloads(Warehouse(spark, source_dir), *feeds).filter(
        col("feed_date").isNull()
    )
    map_concurrently(
        spark,
        lambda feed: _land(payloads.filter(col("feed") == feed), tables[feed]),
        tables,
    )
    snapshots = [table.read() for table in tables.values() if table.exists]
    return _summarize_landed_records(
        union_all(snapshots or [_build_tagged_records(payloads).limit(0)])
    )
