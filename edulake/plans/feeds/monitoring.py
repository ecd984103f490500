"""Feed monitoring: failed pulls, missing days, late corrections and schema drift."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from edulake.defaults import FEED_CHECK_AT, FIRST_FEED_DAY, LAST_FEED_DAY
from edulake.functions.calendar import explode_date_range, local_day, local_yesterday
from edulake.functions.json_values import field_variants, json_type
from edulake.operators.joins import null_safe_join
from edulake.plans.feeds.daily import in_date_range
from edulake.scratch import materialize
from edulake.sinks.table import Lake
from edulake.sources.feed_payloads import (
    FEED_DAY_KEY,
    PAYLOAD_KEY,
    PULL_KEY,
    audit_pulls,
    check_payloads,
    get_pull_payloads,
    read_payloads,
    parse_typed_records,
    parse_raw_records,
    with_current_flag,
    get_written_pulls,
)
from edulake.sources.feeds import DAILY_FEEDS, MASTER_ATTENDANCE
from edulake.sources.warehouse import Warehouse


def feed_pull_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each pull as failed, empty or written, and flag the pulls to publish.

    Unreadable payloads are quarantined with their ``problem`` and ``body``.
    """
    is_unreadable = col("problem").isNotNull()
    checked = check_payloads(read_payloads(Warehouse(spark, source_dir)))
    checked = materialize(checked.withColumn("body", when(is_unreadable, col("body"))))

    quarantined = (
        checked.filter(is_unreadable).select(*PAYLOAD_KEY, "problem", "body").distinct()
    )
    Lake(spark, output_dir).table("quarantine/feed_payloads").replace(quarantined)

    days_late = datediff(local_day(col("pulled_at")), "feed_date")
    return with_current_flag(audit_pulls(checked)).withColumn("days_late", days_late)


def feed_missing_days(
    spark: SparkSession,
    source_dir: str,
    *,
    run_at: datetime = FEED_CHECK_AT,
    first_day: date = FIRST_FEED_DAY,
    feeds: Sequence[str] = DAILY_FEEDS,
) -> DataFrame:
    """List each daily feed's missing days through yesterday, with the reason they are missing."""
    yesterday = local_yesterday(run_at)
    payloads = read_payloads(Warehouse(spark, source_dir), *feeds).filter(
        in_date_range(first_day, yesterday) & (col("pulled_at") <= run_at)
    )
    attempts = (
        audit_pulls(check_payloads(payloads))
        .groupBy(*FEED_DAY_KEY)
        .agg(
            bool_or(col("outcome") != "failed").alias("done"),
            count("*").alias("failed_pulls"),
            F.max("pulled_at").alias("last_attempt_at"),
        )
    )
    expected_days = (
        payloads.sparkSession.range(1)
        .select(explode(lit(sorted(set(feeds)))).alias("feed"))
        .withColumn("feed_date", explode_date_range(lit(first_day), lit(yesterday)))
    )
    reason = when(col("failed_pulls") > 0, "failed").otherwise("never_pulled")
    return (
        expected_days.join(attempts, list(FEED_DAY_KEY), "left")
        .fillna({"done": False, "failed_pulls": 0})
        .filter(~col("done"))
        .select(
            *FEED_DAY_KEY, reason.alias("reason"), "failed_pulls", "last_attempt_at"
        )
    )


def feed_late_corrections(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = FIRST_FEED_DAY,
    last_day: date = LAST_FEED_DAY,
) -> DataFrame:
    """List master attendance records added, removed or recoded between a day's first and latest written pulls."""
    payloads = read_payloads(Warehouse(spark, source_dir), MASTER_ATTENDANCE.name)
    payloads = payloads.filter(in_date_range(first_day, last_day))
    pulls_to_compare = materialize(
        get_written_pulls(payloads)
        .groupBy(*FEED_DAY_KEY)
        .agg(
            array(F.min("pulled_at"), F.max("pulled_at")).alias("ends"),
            count("*").alias("pulls"),
        )
        .filter(col("pulls") > 1)
        .select(*FEED_DAY_KEY, posexplode("ends").alias("is_new", "pulled_at"))
    )

    is_new = col("is_new") == 1
    change_type = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~col("old_code").eqNullSafe(col("new_code")), "recoded")
    )
    return (
        parse_typed_records(
            get_pull_payloads(payloads, pulls_to_compare),
            MASTER_ATTENDANCE.fields("id", "code"),
        )
        .filter(col("id").isNotNull())
        .join(pulls_to_compare, list(PULL_KEY))
        .groupBy("feed_date", "id")
        .agg(
            bool_or(~is_new).alias("in_old"),
            bool_or(is_new).alias("in_new"),
            F.max(when(~is_new, col("code"))).alias("old_code"),
            F.max(when(is_new, col("code"))).alias("new_code"),
        )
        .select(
            "feed_date", "id", change_type.alias("change_type"), "old_code", "new_code"
        )
        .filter(col("change_type").isNotNull())
    )


def feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each feed, including when each was first and last seen."""
    payloads = read_payloads(Warehouse(spark, source_dir)).dropDuplicates(
        list(PAYLOAD_KEY)
    )
    non_empty_payloads = check_payloads(payloads).filter(col("live_rows") > 0)

    # Count each record once, using its first field or, if it has none, the null row from the outer explode.
    fields = posexplode_outer(field_variants(col("record")))
    field_stats = materialize(
        parse_raw_records(non_empty_payloads)
        .select(
            "feed", "pulled_at", fields.alias("field_number", "field_name", "value")
        )
        .groupBy("feed", "field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("records"),
            count_if(coalesce("field_number", lit(0)) == 0).alias("records_opened"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
        )
    )
    feed_record_counts = field_stats.groupBy("feed").agg(
        F.sum("records_opened").alias("feed_records")
    )
    record_share = (col("records") / col("feed_records")).alias("record_share")
    return (
        null_safe_join(field_stats, feed_record_counts, ["feed"])
        .filter(col("field_name").isNotNull())
        .select(
            "feed",
            "field_name",
            "json_type",
            "records",
            record_share,
            "first_seen",
            "last_seen",
        )
    )
