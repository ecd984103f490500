"""Tests that task size stays bounded as the school network grows, even with few shuffle partitions configured."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from edulake.plans.attendance import fact, rates
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.scratch import materialize
from tests.support import make_mark, make_membership_row, rows, settings

DAYS = [f"2019-09-{day:02}" for day in range(2, 12)]
STUDENTS = range(1, 201)
ROWS_PER_TASK = 200


@pytest.fixture
def inputs(spark, source):
    source.add_school()
    source.add(
        "students",
        [{"id": student, "home_room": f"Room {student}"} for student in STUDENTS],
    )
    source.add(
        "membership",
        [make_membership_row(student, day) for student in STUDENTS for day in DAYS],
    )
    source.add(
        "attendance",
        [
            make_mark(student, student, DAYS[student % 10], "A")
            for student in STUDENTS[::3]
        ],
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield AttendanceInputs(spark, source.folder)


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def scored_members(inputs: AttendanceInputs) -> DataFrame:
    return fact.score_membership(
        inputs.members,
        inputs.marks,
        fact.student_details(inputs.students, ["home_room"]),
    )


@pytest.mark.parametrize("build", [fact.build_fact, scored_members])
def test_membership_marks_join_has_bounded_partition_size(inputs, monkeypatch, build):
    expected = rows(build(inputs))
    monkeypatch.setattr(fact, "MEMBERS_PER_TASK", ROWS_PER_TASK, raising=False)
    scored_df = build(inputs)
    assert get_max_partition_rows(scored_df) <= 2 * ROWS_PER_TASK
    assert rows(scored_df) == expected and len(expected) == len(STUDENTS) * len(DAYS)


def test_running_sums_have_bounded_partition_size(inputs, monkeypatch):
    daily_df = materialize(rates.build_rates(inputs, rates.HOMEROOM))
    expected = rows(rates.with_to_date_rates(daily_df, rates.HOMEROOM.keys))
    monkeypatch.setattr(rates, "RATES_PER_TASK", ROWS_PER_TASK, raising=False)
    to_date_df = rates.with_to_date_rates(daily_df, rates.HOMEROOM.keys)
    assert (
        to_date_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert (
        get_max_partition_rows(to_date_df.filter("ytd_enrolled > 0"))
        <= 2 * ROWS_PER_TASK
    )
    assert rows(to_date_df) == expected and len(expected) == len(STUDENTS) * len(DAYS)
