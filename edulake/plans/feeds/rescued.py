"""Rescued data: daily feed values that do not match the declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    inline,
    lit,
    when,
)

from edulake.concurrency import map_concurrently
from edulake.defaults import FIRST_FEED_DAY, LAST_FEED_DAY
from edulake.functions.json_values import top_level_fields
from edulake.operators.leaves import flatten_to_scalars
from edulake.operators.rows import union_all
from edulake.plans.feeds.daily import DailyFeedLoader, in_date_range
from edulake.sources.feeds import (
    BEHAVIOR,
    CLASS_ATTENDANCE,
    DAILY_ATTENDANCE,
    MASTER_ATTENDANCE,
    Feed,
)


def find_untyped_fields(stored_records: DataFrame, feed: Feed) -> DataFrame:
    """Return the top-level fields that have a value in the raw record but none in a typed column."""
    typed_field_names = array_compact(
        array(*[when(col(name).isNotNull(), name) for name in feed.schema])
    )

    def is_untyped(field: Column) -> Column:
        return field["text"].isNotNull() & ~array_contains(
            typed_field_names, field["name"]
        )

    untyped_fields = inline(
        F.filter(top_level_fields(col("record")), is_untyped)
    ).alias("path", "text", "is_nested")
    reason = when(col("path").isin(*feed.schema), "malformed").otherwise("undeclared")
    metadata_columns = lit(feed.name).alias("feed"), "feed_date", "pulled_at", "id"
    return stored_records.select(*metadata_columns, untyped_fields).withColumn(
        "reason", reason
    )


def daily_feed_rescued_values(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the four daily feed tables and list every value that is not captured in a typed column.

    A value is 'undeclared' if its field is not in the feed's schema, and 'malformed' if it does not match
    the field's type. Arrays and objects are flattened to scalars, and numbers keep their original text.
    The values are read from the stored tables only.
    """

    def refresh_and_find_untyped(feed: Feed) -> DataFrame:
        date_range = (
            (FIRST_FEED_DAY, LAST_FEED_DAY)
            if feed is MASTER_ATTENDANCE
            else (None, None)
        )
        loader = DailyFeedLoader(spark, source_dir, output_dir, feed)
        loader.refresh(*date_range)
        return find_untyped_fields(
            loader.stored().filter(in_date_range(*date_range)), feed
        )

    untyped_fields = map_concurrently(
        spark,
        refresh_and_find_untyped,
        (BEHAVIOR, DAILY_ATTENDANCE, CLASS_ATTENDANCE, MASTER_ATTENDANCE),
    )
    return flatten_to_scalars(union_all(untyped_fields)).selectExpr(
        "feed",
        "feed_date",
        "pulled_at",
        "id",
        "path AS field_path",
        "reason",
        "text AS value_text",
    )
