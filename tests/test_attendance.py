from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from edulake.plans.attendance.absence import absence_streaks, student_rolling_attendance
from edulake.plans.attendance.checks import (
    attendance_integrity_audit,
    membership_rebuild_check,
)
from edulake.plans.attendance.dashboard import attendance_dashboard_refresh
from edulake.plans.attendance.fact import attendance_fact
from edulake.plans.attendance.incremental import attendance_incremental_refresh
from edulake.plans.attendance.inputs import stage_query
from edulake.plans.attendance.ranking import student_ytd_rank
from edulake.plans.attendance.rates import (
    MissingQuarterError,
    daily_rates_school,
    to_date_rates_school,
)
from edulake.plans.attendance.sections import section_absence_rates
from edulake.plans.attendance.student_days import attendance_fact_deduped
from edulake.sources.warehouse import SchemaMismatchError
from tests.support import (
    at,
    list_data_files,
    day,
    list_files,
    make_mark,
    make_membership_row,
    rows,
    stopped_before_publishing,
    term,
)

THURSDAY = "2019-08-29"
FRIDAY = "2019-08-30"
SUNDAY = "2019-09-01"
MONDAY = "2019-09-02"


@pytest.fixture(autouse=True)
def north_school(source):
    source.add_school()


def add_attendance_days(source, codes: str) -> list:
    """Add one membership day per code for student 1, three days apart to span several blocks. '.' adds no mark."""
    dates = [day(MONDAY) + timedelta(days=3 * index) for index in range(len(codes))]
    source.add("membership", [make_membership_row(1, str(date)) for date in dates])
    source.add(
        "attendance",
        [
            make_mark(date.toordinal(), 1, str(date), code)
            for date, code in zip(dates, codes)
            if code != "."
        ],
    )
    return dates


def test_fact_scores_each_attendance_code(source, run):
    present, absent = (1, 1.0, 0.0), (1, 0.0, 1.0)
    expected = dict.fromkeys([None, "", "T", "E", "I", "L", "true"], present) | {
        "H": (1, 0.5, 0.5),
        "D": (0, 0.0, 0.0),
    }
    expected |= dict.fromkeys(["A", "S", "X", "True", "A "], absent)
    source.add(
        "membership",
        [
            make_membership_row(student, MONDAY, studentmembership=0)
            for student in range(len(expected))
        ],
    )
    source.add(
        "attendance",
        [
            make_mark(student, student, MONDAY, code)
            for student, code in enumerate(expected)
        ],
    )

    assert rows(
        run(attendance_fact), "studentid", "att_code", "enrolled", "present", "absent"
    ) == [
        (student, "T" if code == "true" else code, *scores)
        for student, (code, scores) in enumerate(expected.items())
    ]


def test_fact_keeps_duplicates_and_drops_unmatched_or_out_of_range_rows(source, run):
    source.add_school(2)
    dropped_rows = [
        make_membership_row(3, FRIDAY, schoolid=9),
        make_membership_row(4, MONDAY),
        make_membership_row(5, FRIDAY, yearid=28),
    ]
    source.add(
        "membership",
        [make_membership_row(1, FRIDAY), make_membership_row(2, FRIDAY), *dropped_rows],
    )
    ignored_marks = [
        make_mark(3, 2, FRIDAY, "A", attendance_codeid=202),
        make_mark(4, 2, FRIDAY, "A", att_mode_code="ATT_ModeMeeting"),
    ]
    source.add(
        "attendance",
        [
            make_mark(1, 1, FRIDAY, "A"),
            make_mark(2, 1, FRIDAY, "T", schoolid=2),
            *ignored_marks,
        ],
    )

    fact_df = run(attendance_fact, run_date=day(FRIDAY))
    assert rows(fact_df, "studentid", "att_code", "home_room") == [
        (1, "A", None),
        (1, "T", None),
        (2, None, None),
    ]


def test_deduped_fact_keeps_latest_mark_and_highest_grade(spark, source):
    membership_rows = [
        make_membership_row(1, MONDAY, grade_level=grade) for grade in (None, 3, 4, 4)
    ]
    source.add(
        "membership",
        [*membership_rows, make_membership_row(1, FRIDAY, grade_level=None)],
    )
    source.add(
        "attendance", [make_mark(9, 1, MONDAY, "A"), make_mark(2, 1, MONDAY, "S")]
    )
    source.add(
        "attendance", [make_mark(2, 1, MONDAY, None, synced_at=at("2019-10-01"))]
    )

    fact_df = attendance_fact_deduped(spark, source.folder)
    assert rows(fact_df, "date", "grade_level", "marks", "att_code", "present") == [
        (day(FRIDAY), None, 0, None, 1.0),
        (day(MONDAY), 4, 2, None, 1.0),
    ]


def test_daily_rates_number_weeks_per_school_and_report_dates_without_quarter(
    source, run, lake, caplog
):
    source.add_school(2, "S")
    source.add(
        "membership",
        [
            make_membership_row(1, SUNDAY),
            make_membership_row(1, MONDAY),
            make_membership_row(2, MONDAY, 2),
            make_membership_row(2, "2019-12-30", 2),
        ],
    )
    source.add("attendance", [make_mark(1, 1, SUNDAY, "D")])
    source.add(
        "terms", [term("Q2", SUNDAY, MONDAY)] * 2 + [term("Q1", MONDAY, "2019-10-01")]
    )
    source.add(
        "terms",
        [term("S1", THURSDAY, "2020-01-31"), term("q0", THURSDAY, "2020-01-31")],
    )

    rates_df = run(daily_rates_school)
    week_cols = ["week_in_sy", "week_in_year", "week_of_date_short_label"]
    assert rows(
        rates_df,
        "school_abbrev",
        *week_cols,
        "quarter",
        "pct_present",
        "pct_present_gte95",
    ) == [
        ("N", 1, 35, "Aug 26", "Q2", None, False),
        ("N", 2, 36, "Sep 02", "Q2", 1.0, True),
        ("S", 1, 36, "Sep 02", "Q2", 1.0, True),
        ("S", 18, 1, "Dec 30", None, 1.0, True),
    ]
    assert lake.table("attend_date_school").notes["dates_without_quarter"] == [
        "2019-12-30"
    ]
    assert "2019-12-30" in caplog.text


def test_to_date_rates_reset_weekly_only_in_fixed_columns(source, run):
    source.add(
        "membership",
        [make_membership_row(1, date) for date in (THURSDAY, FRIDAY, MONDAY)],
    )
    source.add("attendance", [make_mark(1, 1, FRIDAY, "A")])
    source.add("terms", [term("Q1", FRIDAY, MONDAY)])

    rates_df = run(to_date_rates_school)
    assert rows(
        rates_df,
        "date",
        "ytd_ada",
        "weekly_ada",
        "weekly_ada_fixed",
        "quarterly_ada_fixed",
    ) == [
        (day(THURSDAY), 100, 100, 100, None),
        (day(FRIDAY), 50, 50, 50, 0),
        (day(MONDAY), 200 / 3, 200 / 3, 100, 50),
    ]


def test_ytd_rank_uses_dense_rank_and_writes_sorted_output(source, run):
    codes = {1: "D", 2: "T", 3: "H", 4: "H", 5: "A"}
    students = [
        {
            "id": n,
            "student_number": n,
            "lastfirst": "Doe",
            "enroll_status": 2 * (n == 5),
        }
        for n in codes
    ]
    source.add(
        "students", [*students, {"id": 6, "student_number": 2, "enroll_status": 0}]
    )
    source.add(
        "membership", [make_membership_row(student, MONDAY) for student in codes]
    )
    source.add(
        "attendance",
        [make_mark(student, student, MONDAY, code) for student, code in codes.items()],
    )

    files = sorted(run(student_ytd_rank).inputFiles())
    output = pa.concat_tables(pq.read_table(file) for file in files).to_pydict()
    assert output["student_number"] == [3, 4, 2, 1]
    assert output["ada_rank"] == [1, 1, 2, None]
    assert output["enrolled"] == [1, 1, 2, 0]


def test_dashboard_counts_duplicates_and_drops_null_keys_per_aggregation_level(
    source, run, lake
):
    source.add(
        "students",
        [{"id": 1, "home_room": "Oak"}, {"id": 2}, {"id": 3, "home_room": "Oak"}],
    )
    edge_case_rows = [
        make_membership_row(2, MONDAY),
        make_membership_row(3, MONDAY, grade_level=None),
        make_membership_row(1, FRIDAY, schoolid=9),
    ]
    source.add("membership", [make_membership_row(1, MONDAY)] * 2 + edge_case_rows)
    source.add("attendance", [make_mark(1, 1, MONDAY, "H")])

    run(attendance_dashboard_refresh)
    for table, enrolled in {
        "ada_weekly_grade_hr": 2,
        "ada_weekly_school_grade": 3,
        "ada_weekly_school": 4,
    }.items():
        actual = rows(
            lake.read(table),
            "ytd_enrolled",
            "pct_absent",
            "week_in_sy",
            "week_of_date_short_label",
        )
        assert actual == [(enrolled, 1 / enrolled, 1, "Sep 02")]


def test_failed_dashboard_run_publishes_nothing(source, run, lake):
    source.add("membership", [make_membership_row(1, MONDAY)])
    with pytest.raises(MissingQuarterError, match=MONDAY):
        run(attendance_dashboard_refresh, require_quarters=True)
    assert lake.files.names_in("") == ["_drafts"]


def test_dashboard_validates_input_schemas_before_writing(source, run, lake):
    (terms_file,) = list_files(f"{source.folder}/terms.parquet")
    pq.write_table(
        pa.table({"yearid": ["29"], "abbreviation": ["Q1"], "firstday": [day(MONDAY)]}),
        terms_file,
    )
    with pytest.raises(
        SchemaMismatchError,
        match="terms.yearid is string, expected int; terms.lastday is missing",
    ):
        run(attendance_dashboard_refresh)
    assert not list_files(lake.folder)


def test_stage_query_accepts_arbitrary_sql(run, lake):
    sql = "SELECT school_name, count(*) AS codes FROM {schools} NATURAL JOIN {attendance_code} GROUP BY school_name"
    run(stage_query, name="codes", sql=sql)
    assert rows(lake.read("stage/codes")) == [("North", 14)]


def test_incremental_refresh_writes_only_new_or_changed_partitions(source, run, lake):
    def refresh(run_date: str) -> list:
        changes_df = run(
            attendance_incremental_refresh,
            run_date=day(run_date),
            first_built_at=at(SUNDAY),
        )
        return rows(changes_df, "date", "old_absent", "new_absent")

    source.add(
        "membership",
        [make_membership_row(1, date) for date in (THURSDAY, FRIDAY, MONDAY)],
    )
    source.add("attendance", [make_mark(1, 1, MONDAY, "H", synced_at=at(THURSDAY))])
    assert refresh(FRIDAY) == []
    thursday_files = list_data_files(lake, f"daily_school_totals/date={THURSDAY}")

    source.add("attendance", [make_mark(2, 1, FRIDAY, "A", synced_at=at(SUNDAY))])
    with stopped_before_publishing("daily_school_totals"):
        refresh(MONDAY)
    assert refresh(MONDAY) == [(day(FRIDAY), 0.0, 1.0), (day(MONDAY), None, 0.5)]
    assert thursday_files < list_data_files(lake, "daily_school_totals")

    files_before = list_files(lake.folder)
    assert refresh(MONDAY) == []
    assert list_files(lake.folder) == files_before


def test_incremental_refresh_processes_late_marks_with_equal_or_older_timestamps(
    source, run, lake
):
    source.add(
        "membership",
        [make_membership_row(1, date) for date in (THURSDAY, FRIDAY, MONDAY)],
    )
    for date, synced_at in [
        (THURSDAY, "2020-01-20"),
        (FRIDAY, "2020-01-20"),
        (MONDAY, "2019-09-02"),
    ]:
        source.add("attendance", [make_mark(1, 1, date, "A", synced_at=at(synced_at))])
        assert rows(
            run(attendance_incremental_refresh), "date", "old_absent", "new_absent"
        ) == [(day(date), 0, 1)]
    assert rows(lake.read("daily_school_totals"), "absent") == [(1,)] * 3


def test_absence_streaks_skip_unenrolled_days_and_end_at_half_day(spark, source):
    dates = add_attendance_days(source, "AADAHAA.SSAX")
    assert rows(
        absence_streaks(spark, source.folder),
        "first_day",
        "last_day",
        "school_days",
        "ongoing",
    ) == [
        (dates[0], dates[3], 3, False),
        (dates[8], dates[11], 4, True),
    ]


def test_rolling_attendance_picks_earliest_worst_window_on_tie(spark, source):
    dates = add_attendance_days(source, ".AA..AA..H")
    rolling_df = student_rolling_attendance(spark, source.folder, stretch_days=4)
    assert rows(rolling_df) == [(1, 1, 10, 55.0, 62.5, 50.0, dates[3])]


def test_integrity_audit_publishes_failing_rows(source, run, lake):
    source.add("students", [{"id": 1}])
    source.add(
        "membership",
        [make_membership_row(1, MONDAY)] * 3
        + [make_membership_row(2, MONDAY, schoolid=9)],
    )
    source.add(
        "attendance",
        [
            make_mark(1, 1, MONDAY, "true"),
            make_mark(2, 1, FRIDAY, "X"),
            make_mark(3, 2, MONDAY, "A", schoolid=9),
        ],
    )

    run(attendance_integrity_audit)
    assert rows(
        lake.read("attendance_check_failures"),
        "check_name",
        "studentid",
        "attendance_id",
        "row_count",
    ) == [
        ("no_membership", 1, 2, 1),
        ("repeated_membership", 1, None, 2),
        ("unknown_code", 1, 2, 1),
        ("unknown_school", 2, None, 1),
        ("unknown_student", 2, None, 1),
        ("unmatched_code", 2, 3, 1),
    ]


def test_section_enrollment_includes_start_date_and_excludes_end_date(spark, source):
    source.add(
        "membership",
        [make_membership_row(1, date) for date in (THURSDAY, FRIDAY, FRIDAY, MONDAY)],
    )
    enrollment = {"studentid": 1, "schoolid": 1, "termid": -2900}
    for n, (start, end) in enumerate(
        [(day(THURSDAY), day(MONDAY)), (day(FRIDAY), None), (None, day(MONDAY))]
    ):
        source.add(
            "section_enrollments",
            [
                enrollment
                | {"id": n, "sectionid": n, "dateenrolled": start, "dateleft": end}
            ],
        )
    meeting_fields = {"att_mode_code": "ATT_ModeMeeting", "ccid": 0}
    source.add(
        "attendance",
        [
            make_mark(1, 1, date, "A", **meeting_fields)
            for date in (FRIDAY, FRIDAY, SUNDAY, MONDAY)
        ],
    )

    rates_df = section_absence_rates(spark, source.folder)
    assert rows(rates_df) == [(0, 1, 2, 1, 0.5), (1, 1, 2, 0, 0), (2, 1, 0, 0, None)]


def test_membership_is_reconciled_with_enrollments_and_calendar(spark, source):
    enrollment = {"studentid": "1", "schoolid": "1", "entrydate": FRIDAY}
    source.add_run(
        "reenrollments",
        MONDAY,
        [
            enrollment,
            enrollment | {"exitdate": MONDAY},
            enrollment | {"entrydate": "TBD"},
        ],
    )
    in_session = {THURSDAY: "1", FRIDAY: "1", SUNDAY: "0", MONDAY: "1"}
    calendar = [
        {"schoolid": "1", "date_value": date, "insession": flag}
        for date, flag in in_session.items()
    ]
    source.add_run("calendar_day", MONDAY, calendar)
    source.add(
        "membership", [make_membership_row(1, THURSDAY), make_membership_row(1, FRIDAY)]
    )

    findings_df = membership_rebuild_check(spark, source.folder)
    assert rows(findings_df, "date", "finding") == [
        (day(THURSDAY), "unexpected"),
        (day(MONDAY), "missing"),
    ]
