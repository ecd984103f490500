"""Test the feed, assessment and student reports against hand-calculated values."""

from edulake.plans.assessments.results import assessment_growth
from edulake.plans.attendance.checks import attendance_source_reconciliation
from edulake.plans.feeds.behavior import behavior_weekly_points
from edulake.plans.feeds.daily import class_attendance_landing
from edulake.plans.feeds.discipline import discipline_funnel
from edulake.plans.feeds.monitoring import feed_late_corrections, feed_missing_days
from edulake.plans.students.early_warning import student_early_warning
from tests.support import at, day, make_mark, make_membership_row, rows

SUNDAY, MONDAY = "2019-09-01", "2019-09-02"
FIRST, SECOND = "2019-10-01", "2019-10-02"
MASTER_FEED = "master-attendance"


def records(field_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(field_names.split(), record)) for record in values]


def test_class_attendance_keeps_duplicates_and_parses_periods_as_strings(source, run):
    source.add_payload("class-attendance", MONDAY, FIRST, [{"id": 9}])
    periods = records(
        "id period code", (1, 2, " é"), ("1", "2", " é"), ("x", "HR", ["A"])
    )
    source.add_payload("class-attendance", MONDAY, SECOND, periods, copies=2)
    assert rows(run(class_attendance_landing), "id", "period", "code") == [
        *[(1, "2", " é")] * 2,
        (None, "HR", None),
    ]


def test_feed_date_is_missing_until_it_has_a_valid_payload(spark, source):
    pulls = [
        ("19", "20", []),
        ("20", "21", None),
        ("20", "22", "{"),
        ("21", "22", None),
        ("21", "23", [{}]),
    ]
    for feed_day, pull_day, body in [*pulls, ("22", "25", [{}])]:
        source.add_payload(
            "behavior", f"2019-08-{feed_day}", f"2019-08-{pull_day}", body
        )
    assert rows(
        feed_missing_days(
            spark, source.folder, run_at=at("2019-08-24T03:00"), feeds=["behavior"]
        )
    ) == [
        ("behavior", day("2019-08-20"), "failed", 2, at("2019-08-22")),
        ("behavior", day("2019-08-22"), "never_pulled", 0, None),
    ]


def test_late_corrections_distinguish_null_from_empty_and_use_max_code(spark, source):
    initial_records = records(
        "id code", (1, "A"), (1, "T"), (2, None), (3, None), (4, "A"), (None, "A")
    )
    source.add_payload(MASTER_FEED, MONDAY, FIRST, initial_records)
    source.add_payload(
        MASTER_FEED,
        MONDAY,
        SECOND,
        records("id code", (1, "T"), (2, ""), (3, None), (5, None)),
    )
    source.add_payload(MASTER_FEED, SUNDAY, FIRST, initial_records)
    assert rows(feed_late_corrections(spark, source.folder).drop("feed_date")) == [
        (2, "recoded", None, ""),
        (4, "removed", "A", None),
        (5, "added", None, None),
    ]


def test_reconciliation_compares_minimum_presence_from_each_source(spark, source):
    source.add_school()
    source.add("students", [{"id": n, "student_number": n} for n in (1, 2, 3)])
    source.add("membership", [make_membership_row(n, MONDAY) for n in (1, 2, 3)])
    source.add(
        "attendance",
        [
            make_mark(1, 1, MONDAY, "H"),
            make_mark(2, 1, MONDAY, "T"),
            make_mark(3, 3, MONDAY, "A"),
        ],
    )
    feed_records = records(
        "student_number code", (1, "P"), (1, "H"), (2, "p"), (4, None), (None, "A")
    )
    source.add_payload(MASTER_FEED, MONDAY, FIRST, feed_records)
    mismatches_df = attendance_source_reconciliation(spark, source.folder).drop("date")
    assert rows(mismatches_df) == [(2, 0, 1, "differs"), (4, 1, None, "not_enrolled")]


def test_discipline_funnel_counts_each_referral_once_across_schools(spark, source):
    referrals = records(
        "id reason",
        (1, "Late"),
        ("1", "Late"),
        (2, "Late"),
        (3, "Late"),
        (4, None),
        (None, "Noise"),
    )
    source.add_payload("referrals", None, FIRST, referrals)
    source.add_payload(
        "incidents",
        None,
        FIRST,
        records("id referral_id", (10, 1), (11, 1), (None, 2)),
        "South",
    )
    source.add_payload(
        "suspensions",
        None,
        FIRST,
        records("id incident_id", (20, 10), (21, "11"), (22, None)),
    )
    expected = [("North", "Late", 3, 2, 1, 1 / 3), ("North", None, 1, 0, 0, 0)]
    assert rows(discipline_funnel(spark, source.folder)) == expected


def test_weekly_points_reflect_updates_and_deletes(spark, source):
    fields = "id student_number points"
    source.add_payload(
        "behavior",
        SUNDAY,
        FIRST,
        records(fields, (1, 7, 9), (2, 7, -2), (3, 7, None), (4, 7, 50)),
    )
    source.add_payload(
        "behavior",
        SUNDAY,
        SECOND,
        {"data": records(fields, (1, 7, 5)), "deleted_data": [{"id": 4}]},
    )
    source.add_payload(
        "behavior", MONDAY, FIRST, records(fields, (5, 7, -4), (6, None, 1))
    )
    expected = [(7, day("2019-08-26"), 3, 5, -2, 3), (7, day(MONDAY), 1, 0, -4, -1)]
    assert rows(behavior_weekly_points(spark, source.folder)) == expected


def test_equal_growth_has_equal_percentile(spark, source):
    fall = [(1, 100), (1, 110), (2, 200), (3, 150), (4, 90), (5, 70)]
    winter = [(1, 115), (2, 205), (3, 140), (4, 99)]
    scores_by_term = {"Fall": fall, "Winter": winter * 2, "winter": [(5, 80)]}
    lines = [
        f"{term} 2019-2020,{student},Reading,{score}"
        for term, scores in scores_by_term.items()
        for student, score in scores
    ]
    results_csv = "\n".join(["TermName,StudentID,Subject,TestScore", *lines])
    source.add_archive(
        FIRST,
        StudentsBySchool="TermName\nFall 2019-2020",
        AssessmentResults=results_csv,
    )
    assert rows(assessment_growth(spark, source.folder).drop("subject")) == [
        (1, 110, 115, 5, 75),
        (2, 200, 205, 5, 75),
        (3, 150, 140, -10, 25),
        (4, 90, 99, 9, 100),
    ]


def test_early_warning_sums_indicators_and_keeps_students_with_none(spark, source):
    source.add_school()
    source.add(
        "students",
        records(
            "id student_number enroll_status",
            (1, 7, 0),
            (2, 7, 0),
            (3, None, 0),
            (4, 7, 2),
        ),
    )
    source.add(
        "membership",
        [
            make_membership_row(1, f"2019-09-{day_of_month}")
            for day_of_month in range(10, 20)
        ],
    )
    source.add("attendance", [make_mark(1, 1, "2019-09-10", "A")])
    source.add_payload(
        "suspensions",
        None,
        FIRST,
        records("id student_number", (1, 7), (2, 7), (3, None)),
    )
    base_grade = {
        "dcid": 1,
        "studentid": 1,
        "sectionid": 1,
        "termid": 2900,
        "storecode": "Q1",
        "excludefromgpa": 0,
    }
    source.add("stored_grades", [base_grade | {"grade": "F", "grade_percent": 10.0}])
    assert rows(student_early_warning(spark, source.folder).drop("schoolid")) == [
        (1, 7, 0.1, 2, 1, 3),
        (2, 7, None, 2, 0, 1),
        (3, None, None, 0, 0, 0),
    ]
