"""Test the physical plan properties that the jobs rely on to scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from edulake.operators.joins import skew_join, null_safe_join
from edulake.plans.attendance import dashboard
from edulake.plans.attendance.absence import absence_streaks, student_rolling_attendance
from edulake.plans.attendance.fact import build_fact
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.rates import (
    GRADE,
    HOMEROOM,
    build_rates,
    aggregate_fact,
    with_to_date_rates,
)
from edulake.plans.attendance.sections import section_absence_rates
from edulake.plans.extracts.columns import (
    COLUMN_LISTS,
    compute_column_statuses,
    extract_column_check,
)
from edulake.plans.feeds.discipline import suspension_days
from edulake.scratch import materialize
from edulake.sinks.table import Table
from edulake.sources.assessment_files import read_columns, split_files
from edulake.sources.extract_pages import check_pages, get_current_runs, read_pages
from edulake.sources.feed_payloads import audit_pulls, check_payloads, read_payloads
from edulake.sources.warehouse import Warehouse
from tests.support import settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(spark):
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scans_use_predicate_pushdown_and_column_pruning(spark, rough_source):
    plan = get_executed_plan(build_fact(AttendanceInputs(spark, rough_source.folder)))
    pushed_filters = [
        "GreaterThanOrEqual(yearid,29)",
        "LessThanOrEqual(calendardate,2020-01-31)",
        "EqualTo(att_mode_code,ATT",
    ]
    assert all(condition in plan for condition in pushed_filters)
    assert not re.search("att_comment|transfercomment|studentmembership", plan)
    assert plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    "build", [build_fact, lambda inputs: aggregate_fact(inputs, HOMEROOM)]
)
def test_membership_is_scanned_once_and_shuffled_once_before_aggregation(
    spark, rough_source, build
):
    plan_lines = get_executed_plan(
        build(AttendanceInputs(spark, rough_source.folder))
    ).splitlines()
    (scan_index,) = [
        index for index, line in enumerate(plan_lines) if "membership.parquet" in line
    ]
    path_to_root = []
    depth = len(plan_lines[scan_index])
    for node_match in (
        re.search(r"\w+", line) for line in reversed(plan_lines[: scan_index + 1])
    ):
        if node_match.start() < depth:
            path_to_root = [*path_to_root, node_match[0]]
            depth = node_match.start()
    assert " ".join(path_to_root).partition("HashAggregate")[0].count("Exchange") == 1


def test_job_does_not_modify_caller_session_config(spark, rough_source):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        streaks_df = absence_streaks(spark, rough_source.folder)
        assert streaks_df.sparkSession.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_range_lookups_avoid_nested_loop_joins_and_python_udfs(spark, rough_source):
    rates_df = build_rates(AttendanceInputs(spark, rough_source.folder), GRADE)
    for df in (
        rates_df,
        *[
            report(spark, rough_source.folder)
            for report in (section_absence_rates, suspension_days)
        ],
    ):
        assert not re.search("NestedLoop|Cartesian|Python", get_executed_plan(df))


def test_three_running_sums_share_one_shuffle(spark, rough_source):
    rates_df = materialize(
        build_rates(AttendanceInputs(spark, rough_source.folder), GRADE)
    )
    assert (
        get_executed_plan(with_to_date_rates(rates_df, GRADE.keys)).count("Exchange")
        == 1
    )


def test_school_names_are_not_shuffled_with_membership(spark, source):
    plan = get_executed_plan(build_fact(AttendanceInputs(spark, source.folder)))
    shuffle_subplan = plan.partition("membership.parquet")[0].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "grade_level#" in shuffle_subplan and "school_name#" not in shuffle_subplan


def test_homeroom_totals_are_aggregated_once_and_shuffled_without_rate_columns(spark):
    fact_df = spark.sql("""
        SELECT DATE '2019-09-02' AS date, 'N' AS school_abbrev, id AS grade_level, 'Oak' AS home_room,
            1 AS enrolled, 1D AS present, 0D AS absent, 'Q1' AS quarter
        FROM range(0, 2, 1, 1)
    """)
    release = mock.Mock(**{"draft.side_effect": lambda _, df: materialize(df)})
    with (
        mock.patch("edulake.plans.attendance.rates.RATES_PER_TASK", 1),
        mock.patch.object(dashboard, "LEVELS", [HOMEROOM]),
        mock.patch.object(
            dashboard, "with_rates", wraps=dashboard.with_rates
        ) as with_rates_spy,
    ):
        dashboard._stage_rates(release, fact_df, fact_df.select("date", "quarter"))
    assert "Exchange" not in get_executed_plan(with_rates_spy.call_args.args[0])
    shuffle_subplan = get_executed_plan(release.draft.call_args.args[1]).partition(
        "Exchange"
    )[2]
    assert "enrolled" in shuffle_subplan and not re.search(
        "pct_|week_of_date|week_in_year", shuffle_subplan
    )


@pytest.mark.parametrize("report", [absence_streaks, student_rolling_attendance])
def test_student_days_are_not_shuffled_after_explode(spark, rough_source, report):
    after_explode, before_explode = get_executed_plan(
        report(spark, rough_source.folder)
    ).split("Generate explode", 1)
    assert "Exchange" not in after_explode and "Exchange" in before_explode


def test_documents_are_parsed_once_and_before_any_shuffle(spark, rough_source):
    warehouse = Warehouse(spark, rough_source.folder)
    audit_plan = get_executed_plan(
        audit_pulls(check_payloads(read_payloads(warehouse)).filter("live_rows > 0"))
    )
    assert audit_plan.count("parseJson") == 1 and audit_plan.rindex(
        "Exchange"
    ) < audit_plan.index("parseJson")
    assert (
        get_executed_plan(
            check_pages(read_pages(warehouse)).filter("records > 0")
        ).count("parseJson")
        == 1
    )

    files_df = warehouse.table("assessment_files").withColumns(
        {"table_name": lit("t"), "term_label": lit("Fall")}
    )
    csv_plan = get_executed_plan(
        read_columns(split_files(files_df), {"id": "StudentID"}).filter("id = '1'")
    )
    assert (
        len(
            [
                line
                for line in csv_plan.splitlines()
                if "csv_text" in line and "split" in line
            ]
        )
        == 1
    )


def test_populated_field_names_are_computed_once_per_record(spark, source):
    source.add_run("users", "2020-01-06", [{"id": "1"}])
    pages_df = read_pages(Warehouse(spark, source.folder))
    assert (
        get_executed_plan(
            compute_column_statuses(pages_df, get_current_runs(pages_df), COLUMN_LISTS)
        ).count("map_filter")
        == 1
    )


def test_partition_values_are_computed_before_pages_are_exploded(source, run):
    source.add_run("users", "2020-01-06", [{"id": "1"}])
    with mock.patch.object(Table, "replace") as replace_mock:
        run(extract_column_check)
    per_record_plan, per_page_plan = get_executed_plan(
        replace_mock.call_args.args[0]
    ).split("Generate posexplode")
    assert "AS predicate#" not in per_record_plan
    assert "predicate#" in per_page_plan


def test_skewed_partition_is_split_when_rows_are_joined_to_their_own_aggregate(spark):
    skewed_df = spark.range(300_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000)
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    ).agg(F.sum("id"), F.max("count"))
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_settings):
        assert joined_df.collect() == [(sum(range(300_000)), 100_000)]
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("max_broadcast_rows, shuffles", [(10, 0), (9, 2)])
def test_skew_join_shuffles_only_if_lookup_is_too_large_to_broadcast(
    spark, max_broadcast_rows, shuffles
):
    skewed_df = spark.range(300).withColumn(
        "key", when(col("id") < 100, 0).otherwise(col("id") % 20)
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "id + 1 AS value")
    joined_df = skew_join(
        skewed_df,
        lookup_df,
        ["key"],
        spread_by="id",
        max_broadcast_rows=max_broadcast_rows,
    )
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == shuffles
    assert joined_df.columns == ["key", "id", "value"]
    assert joined_df.agg(count("*"), F.sum("value")).collect() == [(200, 100 + 10 * 55)]
