"""Tests that compare the approximate reports with exact results."""

import pytest

from edulake.plain_sql import build_statement
from edulake.plans.attendance.absence import (
    approx_absent_students,
    combine_absence_summaries,
)
from edulake.plans.attendance.ranking import approx_ada_quantiles
from edulake.plans.extracts.audit import approx_extract_profile
from tests.support import rows


def assert_last_column_is_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert expected and [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.03, abs=1
    )


def test_absent_student_estimates_can_be_merged_from_stored_summaries(
    spark, rough_source, lake
):
    expected = rough_source.sql(f"""
        SELECT schoolid, date_trunc('month', date)::DATE AS month, sum(absent), count(DISTINCT studentid)
        FROM ({build_statement("attendance_fact")}) WHERE absent > 0 GROUP BY CUBE (schoolid, month)
    """)
    actual = rows(approx_absent_students(spark, rough_source.folder, lake.folder))
    assert_last_column_is_close(actual, rows(expected))
    assert rows(combine_absence_summaries(lake.read("absence_summaries"))) == actual


def test_extract_profile(spark, rough_source):
    expected = rough_source.sql(f"""
        SELECT source_table, field_name, records, count(*), max(length(value)), count(DISTINCT value)
        FROM ({build_statement("landed_values")})
        JOIN (
            SELECT source_table, sum(records_received)::BIGINT AS records
            FROM ({build_statement("extract_run_audit")}) WHERE is_current GROUP BY ALL
        ) USING (source_table)
        WHERE value <> '' GROUP BY ALL
    """)
    assert_last_column_is_close(
        rows(approx_extract_profile(spark, rough_source.folder)), rows(expected)
    )


def test_extract_profile_counts_only_non_empty_strings_as_populated(spark, source):
    raw_values = ["é𝔞", "x", "X", "x ", "", 1234, True, ["abc"], None]
    source.add_run("cc", "2020-01-01", [{"a": value} for value in raw_values])
    assert rows(approx_extract_profile(spark, source.folder)) == [
        ("cc", "a", 9, 4, 2, 4)
    ]


def test_quantiles_are_observed_rates_within_rank_error_bounds(spark, rough_source):
    rates_by_grade = dict(rows(rough_source.sql(f"""
            SELECT grade_level, list(ada) FROM ({build_statement("student_ytd_rank")}) WHERE ada IS NOT NULL GROUP BY ALL
        """)))
    actual = rows(approx_ada_quantiles(spark, rough_source.folder))
    assert [(grade, n_students) for grade, n_students, *_ in actual] == [
        (grade, len(rates_by_grade[grade])) for grade in rates_by_grade
    ]
    for grade, n_students, *estimates in actual:
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75), estimates):
            assert estimate in rates_by_grade[grade]
            assert (
                sum(rate < estimate for rate in rates_by_grade[grade])
                <= (quantile + 0.001) * n_students + 1
            )
            assert (
                sum(rate <= estimate for rate in rates_by_grade[grade])
                >= (quantile - 0.001) * n_students - 1
            )
