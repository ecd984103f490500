"""Test the attendance rate tables and their views against hand-calculated values."""

from datetime import timedelta

import pytest

from edulake.plans.attendance import rates, views
from edulake.plans.attendance.absence import chronic_absence_rates
from edulake.plans.attendance.checks import mark_arrival_lag, school_year_mark_totals
from edulake.plans.attendance.dashboard import attendance_dashboard_refresh
from edulake.plans.attendance.inputs import stage_dashboard_inputs
from edulake.plans.attendance.quarters import quarter_calendar
from tests.support import (
    at,
    day,
    list_files,
    make_mark,
    make_membership_row,
    rows,
    term,
)

FRIDAY, SUNDAY, MONDAY = map(day, ("2019-08-30", "2019-09-01", "2019-09-02"))
MEASURE_COLUMNS = ("enrolled", "present", "absent")


@pytest.fixture(autouse=True)
def north_school(source):
    source.add_school()


@pytest.fixture
def four_students(source):
    """Add three students with homerooms 'A', '' and null, and a fourth with no student record or grade level."""
    students = [(1, "A", "F"), (2, "", "F"), (3, None, "P")]
    source.add(
        "students",
        [
            {
                "id": n,
                "student_number": n,
                "lastfirst": "Doe",
                "enroll_status": 0,
                "home_room": room,
            }
            | {"lunchstatus": lunch_status, "gender": room}
            for n, room, lunch_status in students
        ],
    )
    grades = {1: 3, 2: 3, 3: 3, 4: None}
    days = (FRIDAY, SUNDAY, MONDAY)
    source.add(
        "membership",
        [
            make_membership_row(n, str(date), grade_level=grade)
            for n, grade in grades.items()
            for date in days
        ],
    )
    marks = [(1, FRIDAY, "A"), (2, SUNDAY, "H"), (2, MONDAY, "D"), (4, MONDAY, "S")]
    source.add(
        "attendance",
        [make_mark(1, student, str(date), code) for student, date, code in marks],
    )
    source.add(
        "terms",
        [term("Q1", "2019-08-01", str(FRIDAY)), term("Q2", str(SUNDAY), "2019-10-01")],
    )


def test_grade_rates(four_students, run):
    expected_daily = [
        (FRIDAY, 3, 3, 2, 1),
        (SUNDAY, 3, 3, 2.5, 0.5),
        (MONDAY, 3, 2, 2, 0),
    ]
    assert (
        rows(
            run(rates.daily_rates_school_grade), "date", "grade_level", *MEASURE_COLUMNS
        )
        == expected_daily
    )
    to_date_df = run(rates.to_date_rates_school_grade)
    assert rows(
        to_date_df,
        "date",
        "week_in_sy",
        "ytd_ada",
        "quarterly_ada_fixed",
        "weekly_ada_fixed",
    ) == [
        (FRIDAY, 1, 200 / 3, 200 / 3, 200 / 3),
        (SUNDAY, 1, 75, 250 / 3, 75),
        (MONDAY, 2, 81.25, 90, 100),
    ]
    assert rows(
        run(rates.rates_by_any_keys, keys=["grade_level", "school_abbrev"]),
        *to_date_df.columns,
    ) == rows(to_date_df)


def test_homeroom_rates(four_students, run):
    assert rows(
        run(rates.daily_rates_homeroom),
        "home_room",
        "date",
        "pct_present",
        "pct_absent",
    ) == [
        *[("", FRIDAY, 1, 0), ("", SUNDAY, 0.5, 0.5), ("", MONDAY, None, None)],
        *[("A", FRIDAY, 0, 1), ("A", SUNDAY, 1, 0), ("A", MONDAY, 1, 0)],
    ]
    expected_to_date = [
        *[("", FRIDAY, 100, 100), ("", SUNDAY, 75, 75), ("", MONDAY, 75, None)],
        *[("A", FRIDAY, 0, 0), ("A", SUNDAY, 50, 50), ("A", MONDAY, 200 / 3, 100)],
    ]
    assert (
        rows(
            run(rates.to_date_rates_homeroom),
            "home_room",
            "date",
            "ytd_ada",
            "weekly_ada_fixed",
        )
        == expected_to_date
    )
    assert (
        rows(
            run(rates.rates_by_any_keys),
            "gender",
            "date",
            "ytd_ada",
            "weekly_ada_fixed",
        )
        == expected_to_date
    )


@pytest.mark.parametrize(
    "keys", [["gender"], ["school_abbrev", "shoe"], ["school_abbrev", "present"]]
)
def test_invalid_grouping_keys_are_rejected_before_any_write(run, lake, keys):
    with pytest.raises(ValueError):
        run(rates.rates_by_any_keys, keys=keys)
    assert not list_files(lake.folder)


def test_attendance_goal_thresholds_are_inclusive(source, run):
    days = {absences: f"2019-09-0{absences}" for absences in range(2, 7)}
    source.add(
        "membership",
        [
            make_membership_row(student, date)
            for student in range(100)
            for date in days.values()
        ],
    )
    source.add(
        "attendance",
        [
            make_mark(1, student, date, "A")
            for absences, date in days.items()
            for student in range(absences)
        ],
    )
    flags = rows(
        run(rates.daily_rates_school_grade),
        "present",
        *[f"pct_present_gte{goal}" for goal in range(95, 99)],
    )
    assert flags == [
        (94 + goals_met, *[True] * goals_met, *[False] * (4 - goals_met))
        for goals_met in range(5)
    ]


def test_null_key_excludes_row_only_from_levels_grouped_by_that_key(
    four_students, spark, source
):
    monday_df = views.rates_all_levels(spark, source.folder).filter(
        f"date = '{MONDAY}'"
    )
    assert rows(
        monday_df,
        "level_name",
        "grade_level",
        "home_room",
        *MEASURE_COLUMNS,
        "pct_present",
    ) == [
        ("grade", 3, None, 2, 2, 0, 1),
        ("homeroom", 3, "", 0, 0, 0, None),
        ("homeroom", 3, "A", 1, 1, 0, 1),
        ("school", None, None, 3, 2, 1, 2 / 3),
    ]


def test_weeks_end_on_sunday(four_students, spark, source):
    assert rows(views.week_end_rates(spark, source.folder)) == [
        ("N", 3, day("2019-08-26"), SUNDAY, 1, "Q2", 4.5, 6, 75, 250 / 3, 75),
        ("N", 3, MONDAY, MONDAY, 2, "Q2", 2, 2, 100, 90, 81.25),
    ]


def test_subgroups_sum_to_school_totals(four_students, spark, source):
    subgroups_df = views.subgroup_attendance_rates(spark, source.folder).filter(
        f"date = '{SUNDAY}'"
    )
    assert rows(
        subgroups_df,
        "lunchstatus",
        *MEASURE_COLUMNS,
        "ytd_ada",
        "school_ytd_ada",
        "ytd_gap",
    ) == [
        ("F", 2, 1.5, 0.5, 62.5, 81.25, -18.75),
        ("P", 1, 1, 0, 100, 81.25, 18.75),
        (None, 1, 1, 0, 100, 81.25, 18.75),
    ]


def test_dashboard_jobs_summarize_staged_and_published_tables(four_students, run):
    assert rows(
        run(stage_dashboard_inputs), "table_name", "row_count", "null_values"
    ) == [
        ("att_code", 14, 1),
        ("attendance", 4, 0),
        ("membership", 12, 27),
        ("students", 3, 1),
        ("terms", 2, 2),
    ]
    totals_by_level = {
        "grade_hr": (6, 5, 3.5, 1.5),
        "school": (3, 11, 8.5, 2.5),
        "school_grade": (3, 8, 6.5, 1.5),
    }
    assert rows(run(attendance_dashboard_refresh)) == [
        *[
            (f"{prefix}_{level}", *totals)
            for prefix in ("ada_weekly", "attend_date")
            for level, totals in totals_by_level.items()
        ],
        ("attend_student", 12, 11, 8.5, 2.5),
        ("attend_student_ytd", 3, 8, 6.5, 1.5),
    ]


def test_week_labels_sort_by_week_of_year_not_alphabetically(spark, source):
    source.add_school(2, "S")
    source.add(
        "membership",
        [
            make_membership_row(1, date)
            for date in ("2019-09-29", "2019-09-30", "2019-12-02")
        ],
    )
    source.add("membership", [make_membership_row(2, "2019-12-03", schoolid=2)])
    assert rows(views.week_label_order(spark, source.folder)) == [
        ("Dec 02", 1, day("2019-12-02"), 2, 2),
        ("Sep 23", 1, day("2019-09-23"), 1, 1),
        ("Sep 30", 2, day("2019-09-30"), 1, 3),
    ]


def test_homerooms_with_equal_rates_share_a_rank(spark, source):
    codes_by_room = {"a": "T", "b": "TTA", "c": "H", "d": "TA", "e": "TAA", "f": "D"}
    students = dict(
        enumerate(
            (room, code) for room, codes in codes_by_room.items() for code in codes
        )
    )
    source.add(
        "students", [{"id": n, "home_room": room} for n, (room, _) in students.items()]
    )
    source.add("membership", [make_membership_row(n, str(SUNDAY)) for n in students])
    source.add(
        "attendance",
        [make_mark(n, n, str(SUNDAY), code) for n, (_, code) in students.items()],
    )
    leaders_df = views.homeroom_weekly_leaders(spark, source.folder).filter(
        "week_of_date = '2019-08-26'"
    )
    expected = [("a", 100, 1), ("b", 200 / 3, 2), ("c", 50, 3), ("d", 50, 3)]
    assert rows(leaders_df, "home_room", "weekly_ada", "place") == expected


def test_absence_rate_of_exactly_ten_percent_is_chronic(spark, source):
    days = [str(MONDAY + timedelta(days=offset)) for offset in range(10)]
    codes_by_student = {1: "A", 2: "H", 3: "HH", 4: "", 5: "D" * 10, 6: "AAAAA"}
    source.add(
        "membership",
        [
            make_membership_row(n, date, grade_level=None if n == 6 else 3)
            for n in codes_by_student
            for date in days
        ]
        * 2,
    )
    source.add(
        "attendance",
        [
            make_mark(n, n, date, code)
            for n, codes in codes_by_student.items()
            for date, code in zip(days, codes)
        ],
    )
    expected = [(1, 3, 4, 2, 0.5, pytest.approx(0.075)), (1, None, 1, 1, 1, 0.5)]
    assert rows(chronic_absence_rates(spark, source.folder)) == expected


def test_quarter_calendar_reports_gaps_and_overlaps(spark, source):
    term_ranges = [
        ("Q2", 29, 30),
        ("Q2", 30, 30),
        ("Q1", 30, 30),
        ("q0", 31, 31),
        ("Q9", 31, 28),
    ]
    source.add(
        "terms",
        [
            term(name, f"2019-12-{start}", f"2019-12-{end}")
            for name, start, end in term_ranges
        ],
    )
    source.add(
        "terms", [term(name, "2020-01-01", "2020-01-01") for name in ("Q4", "Q3")]
    )
    assert rows(quarter_calendar(spark, source.folder)) == [
        (day("2019-12-29"), "Q2", 1, 52, day("2019-12-23")),
        (day("2019-12-30"), "Q2", 2, 1, day("2019-12-30")),
        (day("2019-12-31"), None, 0, 1, day("2019-12-30")),
        (day("2020-01-01"), "Q3", 2, 1, day("2019-12-30")),
    ]


def test_school_year_starts_on_july_first(spark, source):
    marks = [
        (1, "2019-07-01", 29),
        (1, "2020-06-30", None),
        (None, "2019-06-30", 29),
        (2, "1900-01-01", -91),
    ]
    source.add(
        "attendance",
        [
            make_mark(1, student, date, "A", yearid=year_id)
            for student, date, year_id in marks
        ],
    )
    assert rows(school_year_mark_totals(spark, source.folder)) == [
        (1899, 1900, "1899-1900", "99-00", -91, -9100, 1, 1, 0),
        (2018, 2019, "2018-2019", "18-19", 28, 2800, 1, 0, 1),
        (2019, 2020, "2019-2020", "19-20", 29, 2900, 2, 1, 1),
    ]


def test_mark_arrival_lag_uses_local_sync_date_of_latest_version(spark, source):
    arrivals = [
        (1, "09-02T03:00"),
        (2, "09-04T03:00"),
        (3, "09-02T20:00"),
        (3, "09-13T20:00"),
    ]
    source.add(
        "attendance",
        [
            make_mark(n, n, str(MONDAY), "A", synced_at=at(f"2019-{time}"))
            for n, time in arrivals
        ],
    )
    assert rows(mark_arrival_lag(spark, source.folder)) == [
        (1, 3, 1, 1, 1, pytest.approx(10.8), 11)
    ]
