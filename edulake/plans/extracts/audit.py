"""Data quality checks for extract runs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    posexplode,
    split,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from edulake.defaults import FEED_CHECK_AT, SCHOOL_YEAR
from edulake.functions.json_values import field_texts, string_fields
from edulake.functions.names import is_sensitive
from edulake.functions.predicates import SEPARATOR, compare, condition_parts
from edulake.functions.sketches import distinct_sketch
from edulake.functions.values import try_cast_strict
from edulake.operators.joins import null_safe_join
from edulake.operators.rows import union_all, with_costly_column
from edulake.operators.sequences import with_previous_value
from edulake.sinks.table import Lake
from edulake.sources.extract_pages import (
    COUNT_PAGE,
    EXTRACT_KEY,
    RUN_KEY,
    audit_runs,
    get_current_runs,
    check_and_deduplicate_pages,
    read_pages,
    get_record_pages,
    whole_records,
    with_announced_counts,
    with_current_flag,
)
from edulake.sources.extracts import Extract, get_scheduled_extracts
from edulake.sources.warehouse import Warehouse

_PAGES_PER_CHUNK = 1000


def find_page_problems(checked_pages: DataFrame) -> DataFrame:
    """Return each run's invalid and missing pages as ``first_page`` to ``last_page`` ranges, with a reason.

    Consecutive missing pages are collapsed into one row, so an unrealistically large reported
    row count does not inflate the output.
    """
    page = col("page_number")
    last_expected = coalesce("pages_expected", lit(COUNT_PAGE))
    pages = with_announced_counts(checked_pages)
    is_expected = page.between(COUNT_PAGE, last_expected)

    reason = coalesce(
        "problem", when(col("row_count").isNotNull() & ~is_expected, "beyond_the_count")
    )
    problems = pages.select(
        *RUN_KEY,
        page.alias("first_page"),
        page.alias("last_page"),
        reason.alias("reason"),
        "status_code",
    )

    # Add a sentinel after the last expected page so missing trailing pages are also detected as a gap.
    page_numbers = explode(
        array_compact(array(when(is_expected, page), last_expected + 1))
    )
    gaps = with_previous_value(
        pages.select(*RUN_KEY, page_numbers.alias("page_number")).distinct(),
        "page_before",
        page,
        keys=RUN_KEY,
        order=["page_number"],
        piece=floor(page / _PAGES_PER_CHUNK),
    ).select(
        *RUN_KEY,
        coalesce(col("page_before") + 1, lit(COUNT_PAGE)).alias("first_page"),
        (page - 1).alias("last_page"),
        lit("missing").alias("reason"),
    )
    return union_all(
        [problems.dropna(subset="reason"), gaps.filter("first_page <= last_page")]
    )


def extract_run_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each run's pages against its reported row count and flag the run to publish.

    Invalid and missing pages are written to a report. Response bodies are omitted as they may contain secrets.
    """
    checked_pages = check_and_deduplicate_pages(
        read_pages(Warehouse(spark, source_dir))
    )
    Lake(spark, output_dir).table("reports/extract_page_problems").replace(
        find_page_problems(checked_pages)
    )
    return with_current_flag(audit_runs(checked_pages))


def extract_coverage(
    spark: SparkSession,
    source_dir: str,
    *,
    schedule: Sequence[Extract] = tuple(get_scheduled_extracts(SCHOOL_YEAR)),
    checked_at: datetime = FEED_CHECK_AT,
    max_age_hours: int = 48,
) -> DataFrame:
    """Report data completeness and freshness per district and extract, including unscheduled extracts that ran.

    ``status`` is 'never_run' if there are no runs, 'failing' if no run is complete, 'stale' if the latest
    run is incomplete, 'overdue' if it is older than ``max_age_hours``, and 'current' otherwise.
    """
    warehouse = Warehouse(spark, source_dir)
    entries = [
        struct(
            lit(extract.table).alias("source_table"),
            lit(extract.predicate).alias("query_expression"),
        )
        for extract in schedule
    ]
    schedule_array = array_distinct(array(*entries)).cast(
        "array<struct<source_table: string, query_expression: string>>"
    )
    districts = warehouse.table("extract_pages").select("district_id").distinct()
    scheduled = districts.select(
        "*", inline(schedule_array), lit(True).alias("is_scheduled")
    )
    run_stats = (
        audit_runs(check_and_deduplicate_pages(read_pages(warehouse)))
        .groupBy(*EXTRACT_KEY)
        .agg(
            count("*").alias("runs"),
            F.max("run_at").alias("last_run_at"),
            F.max(when(col("complete"), col("run_at"))).alias("last_complete_at"),
        )
    )
    status = (
        when(col("runs") == 0, "never_run")
        .when(col("last_complete_at").isNull(), "failing")
        .when(col("last_complete_at") < col("last_run_at"), "stale")
        .when(
            col("last_complete_at") < checked_at - timedelta(hours=max_age_hours),
            "overdue",
        )
        .otherwise("current")
    )
    extracts = scheduled.join(run_stats, list(EXTRACT_KEY), "full").fillna(
        {"runs": 0, "is_scheduled": False}
    )
    return extracts.withColumn("status", status)


def _parse_conditions() -> Column:
    return transform(split("query_expression", SEPARATOR), condition_parts)


def _as_number(text: Column, is_date: Column) -> Column:
    return when(is_date, unix_date(try_cast_strict(text, "date"))).otherwise(
        try_cast_strict(text, "bigint")
    )


def _count_records_by_bound(valid_pages: DataFrame) -> DataFrame:
    """Count the records ``below``, ``at`` and ``above`` each condition's bound, per extract."""

    def normalize_condition(condition: Column) -> Column:
        is_date = try_cast_strict(condition["bound"], "date").isNotNull()
        return struct(
            condition["field_name"].alias("field_name"),
            is_date.alias("is_date"),
            _as_number(condition["bound"], is_date).alias("bound"),
        )

    value, bound = col("value"), col("test.bound")
    return (
        with_costly_column(
            valid_pages, "tests", transform(_parse_conditions(), normalize_condition)
        )
        .transform(whole_records)
        .withColumn("fields", field_texts(col("record")))
        .select(*EXTRACT_KEY, "fields", posexplode("tests").alias("position", "test"))
        .withColumn("text", try_element_at("fields", "test.field_name"))
        .withColumn("value", _as_number(col("text"), col("test.is_date")))
        .groupBy(*EXTRACT_KEY, "position")
        .agg(
            count_if(value < bound).alias("below"),
            count_if(value == bound).alias("at"),
            count_if(value > bound).alias("above"),
        )
    )


def extract_predicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the received records that pass or fail each condition of their extract's predicate.

    Conditions that cannot be parsed are reported with nulls.
    """
    pages = read_pages(Warehouse(spark, source_dir)).filter(
        col("query_expression") != ""
    )
    runs = get_current_runs(pages)

    signs = {"below": -1, "at": 0, "above": 1}
    comparison = col("condition.comparison")
    passing = sum(
        col(name) * compare(lit(sign), comparison, lit(0)).cast("int")
        for name, sign in signs.items()
    )
    readable = when(comparison.isNotNull(), sum(map(col, signs)))
    return (
        runs.select(
            *EXTRACT_KEY,
            "records_received",
            posexplode(_parse_conditions()).alias("position", "condition"),
        )
        .join(
            _count_records_by_bound(get_record_pages(pages, runs)),
            [*EXTRACT_KEY, "position"],
            "left",
        )
        .fillna(0, list(signs))
        .select(
            *EXTRACT_KEY,
            (col("position") + 1).alias("condition_number"),
            "condition.*",
            passing.alias("records_passing"),
            (readable - passing).alias("records_failing"),
            (col("records_received") - readable).alias("records_unreadable"),
        )
    )


def approx_extract_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each landed field: populated count, maximum length and approximate distinct count."""
    pages = read_pages(Warehouse(spark, source_dir))
    runs = get_current_runs(pages)
    profile = (
        whole_records(get_record_pages(pages, runs))
        .select(
            "source_table",
            explode(string_fields(col("record"))).alias("field_name", "text"),
        )
        .filter(col("text") != "")
        .groupBy("source_table", "field_name")
        .agg(
            count("*").alias("filled"),
            F.max(length("text")).alias("max_length"),
            hll_sketch_estimate(distinct_sketch("text")).alias("distinct_values"),
        )
        .filter(~is_sensitive(col("field_name")))
    )
    record_counts = runs.groupBy("source_table").agg(
        F.sum("records_received").alias("records")
    )
    return null_safe_join(profile, record_counts, ["source_table"]).select(
        "source_table",
        "field_name",
        "records",
        "filled",
        "max_length",
        "distinct_values",
    )
