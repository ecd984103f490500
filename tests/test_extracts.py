import gzip
import json
from collections import Counter
from unittest import mock

import pytest

from edulake.plans.extracts import exports
from edulake.plans.extracts.audit import (
    extract_coverage,
    extract_predicate_check,
    extract_run_audit,
)
from edulake.plans.extracts.backfill import (
    NumericBackfillSpec,
    backfill_missing_ranges,
    history_backfill_by_term,
    history_backfill_by_year,
    get_backfill_spec,
)
from edulake.plans.extracts.changes import extract_change_feed
from edulake.plans.extracts.columns import extract_column_check
from edulake.plans.extracts.exports import (
    RowCountMismatchError,
    section_enrollment_extract,
    stored_grades_extract,
)
from edulake.plans.extracts.first_load import extract_first_load
from edulake.plans.extracts.landing import (
    daily_table_extract,
    intraday_attendance_extract,
    typed_extract_tables,
)
from edulake.plans.extracts.mirror import attendance_mirror_upsert
from edulake.plans.extracts.students import student_extract_load, student_history
from edulake.sources.extracts import Extract
from edulake.sources.warehouse import Warehouse
from tests.support import (
    EDGE_CASE_NUMBERS,
    at,
    list_data_files,
    list_files,
    list_partition_folders,
    make_mark,
    rows,
    make_run_pages,
    stopped_before_publishing,
    values,
)

FIRST = "2020-01-01"
SECOND = "2020-01-02"
THIRD = "2020-01-03"
FOURTH = "2020-01-04"

# Dummy values for testing.
SECRETS = {
    "SSN": "made-up-secret-1",
    "web_password": "made-up-secret-2",
    "teacherloginpw": "made-up-secret-3",
}


def test_audit_reports_invalid_and_missing_pages(source, run, lake):
    source.add_run("cc", FIRST, [{"id": "1"}] * 1001, announced="1000")
    pages = make_run_pages("cc", SECOND, [{}] * 6000, announced=8001)
    # These failed and malformed responses are synthetic.
    pages[1]["status_code"] = 502
    pages[2]["body"] = pages[2]["body"][:-9]
    pages[4]["body"] = '{"record":[{"tables":{"cc":{}}},{"tables":{"other":{}}}]}'
    pages[5]["body"] = '{"name":"cc"}'
    source.add("extract_pages", pages[:3] + pages[4:] * 2)
    source.add("extract_pages", make_run_pages("cc", THIRD, [{}])[1:])
    source.add_run("cc", FOURTH, [], announced=10**18)

    assert rows(
        run(extract_run_audit),
        "run_at",
        "pages_expected",
        "pages_good",
        "records_received",
        "is_current",
    ) == [
        (at(FIRST), 1, 1, 1000, True),
        (at(SECOND), 9, 1, 1000, False),
        (at(THIRD), None, 0, 0, False),
        (at(FOURTH), 10**15, 0, 0, False),
    ]
    assert rows(
        lake.read("reports/extract_page_problems"),
        "run_at",
        "first_page",
        "last_page",
        "reason",
    ) == [
        (at(FIRST), 2, 2, "beyond_the_count"),
        (at(SECOND), 1, 1, "failed_reply"),
        (at(SECOND), 2, 2, "not_a_json_object"),
        (at(SECOND), 3, 3, "missing"),
        (at(SECOND), 4, 4, "bad_record"),
        (at(SECOND), 5, 5, "no_record_array"),
        (at(SECOND), 7, 9, "missing"),
        (at(THIRD), 0, 0, "missing"),
        (at(FOURTH), 1, 10**15, "missing"),
    ]


def test_daily_extract_writes_compressed_json_without_secrets(source, run, lake):
    non_sensitive = {"name": "Zoé", "note": "", "gone": None}
    source.add_run("users", FIRST, [non_sensitive | SECRETS, SECRETS])
    landings_df = run(daily_table_extract)
    assert rows(landings_df, "row_count", "field_names", "value_count") == [
        (2, "name,note", 2)
    ]

    (file,) = [file for file in list_files(lake.folder) if file.name.endswith(".gz")]
    assert file.match("table=users/district_id=1/predicate=q/*")
    lines = gzip.decompress(file.read_bytes()).splitlines()
    assert sorted((json.loads(line)["record"] for line in lines), key=len) == [
        {},
        non_sensitive,
    ]


def test_daily_extract_overwrites_only_extracts_with_newer_complete_run(
    source, run, lake
):
    for district in (1, 2):
        source.add_run(
            "cc", FIRST, [{"id": "1"}], district=district, predicate="termid==1"
        )
    source.add_run("terms", FIRST, [{"id": "1"}])
    assert values(
        run(daily_table_extract, extracts=["cc_qtermid1"]), "source_table"
    ) == ["cc", "cc"]
    second_district_files = list_data_files(
        lake, "extracts/daily/table=cc/district_id=2"
    )

    source.add_run("cc", SECOND, [], district=1, predicate="termid==1")
    source.add_run("cc", SECOND, [], district=2, predicate="termid==1", announced=5)
    with stopped_before_publishing("extracts/daily_landings"):
        run(daily_table_extract)
    assert rows(
        run(daily_table_extract), "source_table", "district_id", "run_at", "row_count"
    ) == [
        ("cc", 1, at(SECOND), 0),
        ("cc", 2, at(FIRST), 1),
        ("terms", 1, at(FIRST), 1),
    ]
    daily_table = lake.table("extracts/daily")
    assert list_partition_folders(lake, daily_table.name) == {
        "table=cc/district_id=2/predicate=qtermid~3D~3D1",
        "table=terms/district_id=1/predicate=q",
    }
    assert second_district_files < list_data_files(lake, daily_table.name)
    assert rows(
        lake.read("reports/incomplete_extract_runs"), "district_id", "run_at"
    ) == [(2, at(SECOND))]

    files_before_rerun = list_files(daily_table.path)
    run(daily_table_extract)
    assert list_files(daily_table.path) == files_before_rerun


def test_extracts_with_same_file_stem_do_not_overwrite_each_other(source, run, lake):
    source.add_run("cc", FIRST, [{"id": "1"}], predicate="a_b==1")
    run(daily_table_extract)
    first_extract_files = list_data_files(lake, "extracts/daily")
    source.add_run("cc", SECOND, [{"id": "2"}], predicate="ab==1")
    run(daily_table_extract)
    assert first_extract_files < list_data_files(lake, "extracts/daily")
    assert values(lake.read("extracts/daily"), "query_expression") == [
        "a_b==1",
        "ab==1",
    ]


def test_daily_extract_handles_path_unsafe_names(source, run, lake):
    for table, predicate in {
        "": "",
        "cc": ";".join(["termid=ge=1"] * 50),
        "élèves": "",
    }.items():
        source.add_run(table, FIRST, [{"id": "1"}], predicate=predicate)
    landings = rows(run(daily_table_extract), "file_stem", "row_count")
    assert landings == [("", 1), ("cc_q" + "termidge1" * 50, 1), ("élèves", 1)]
    assert values(lake.read("extracts/daily"), "source_table") == ["", "cc", "élèves"]
    assert "table=~C3~A9l~C3~A8ves/district_id=1/predicate=q" in list_partition_folders(
        lake, "extracts/daily"
    )


def test_landing_preserves_numeric_literals_and_drops_nested_secrets(source, run, lake):
    numbers = ",".join(
        f'"n{index}":{number}' for index, number in enumerate(EDGE_CASE_NUMBERS)
    )
    record = f'{{{numbers},"login":{{"PassWord":{{"old":["made-up-secret"]}},"in":[{{"pw":1}},{{"a":"}}","ssn":2}}]}}}}'
    count_page, data_page = make_run_pages("users", FIRST, [{}])
    source.add(
        "extract_pages",
        [count_page, data_page | {"body": data_page["body"].replace("{}", record)}],
    )
    run(daily_table_extract)
    (file,) = list_data_files(lake, "extracts/daily")
    assert (
        f'{{{numbers},"login":{{"in":[{{}},{{"a":"}}"}}]}}}}'
        in gzip.decompress(file.read_bytes()).decode()
    )

    run(typed_extract_tables)
    typed_rows = rows(lake.read("extract_tables/users"), "n0", "n1", "n2", "n3")
    assert typed_rows == [
        ("12345678901234567.89", "12345678901234567891", 92.5, "1e400")
    ]


def test_typed_tables_combine_all_districts_without_secrets(source, run, lake):
    source.add_run("users", FIRST, [{"dcid": "1", "hired": FIRST} | SECRETS] * 30)
    source.add_run("users", FIRST, [{"dcid": "TBD", "title": "Aide"}], district=2)
    source.add_run("terms", FIRST, [])

    assert rows(
        run(typed_extract_tables), "table_name", "column_name", "data_type", "filled"
    ) == [
        ("terms", "_row_id", "string", 0),
        ("users", "_row_id", "string", 31),
        ("users", "dcid", "bigint", 30),
        ("users", "hired", "date", 30),
        ("users", "title", "string", 1),
    ]
    unparsed_df = lake.read("extract_tables/users").selectExpr(
        "_district_id", "inline(_unparsed)"
    )
    assert rows(unparsed_df) == [(2, "dcid", "TBD")]


def test_intraday_extract_overwrites_district_only_from_complete_run(source, run):
    year_filter = {"predicate": "yearid==29"}
    for district in (1, 2, 3):
        source.add_run(
            "attendance",
            FIRST,
            [{"id": "1", "att_date": "2019-02-30"}],
            district=district,
            **year_filter,
        )
    run(intraday_attendance_extract)

    source.add_run("attendance", SECOND, [{"id": ""}], district=1, **year_filter)
    source.add_run(
        "attendance", SECOND, [{"id": "2"}], district=2, announced=1001, **year_filter
    )
    source.add_run("attendance", SECOND, [], district=3, **year_filter)
    source.add_run(
        "attendance", SECOND, [{"id": "3"}], district=4, predicate="yearid==28"
    )
    landed_rows = rows(
        run(intraday_attendance_extract), "district_id", "run_at", "id", "att_date"
    )
    assert landed_rows == [(1, at(SECOND), None, None), (2, at(FIRST), 1, None)]


def test_mirror_upsert_moves_record_between_years_without_rewriting_other_partitions(
    source, run, lake
):
    year_by_id = {1: 27, 2: 28, 3: None}
    source.add(
        "attendance",
        [
            {"id": id_, "yearid": year, "synced_at": at(FIRST)}
            for id_, year in year_by_id.items()
        ],
    )
    run(attendance_mirror_upsert)
    oldest_year_files = list_data_files(lake, "attendance_mirror/yearid=27")

    records = [
        {"id": "2", "yearid": "29"},
        {"id": "3"},
        {"id": "4", "yearid": "29"},
        {"yearid": "27"},
    ]
    source.add_run("attendance", SECOND, records, predicate="yearid==29")
    with stopped_before_publishing("attendance_mirror"):
        run(attendance_mirror_upsert)
    merged_rows = rows(run(attendance_mirror_upsert), "id", "yearid", "merge_action")
    assert merged_rows == [
        (1, 27, "kept"),
        (2, 29, "updated"),
        (3, None, "unchanged"),
        (4, 29, "inserted"),
    ]
    assert oldest_year_files < list_data_files(lake, "attendance_mirror")

    files_before_rerun = list_files(lake.folder)
    assert (
        values(run(attendance_mirror_upsert), "merge_action")
        == ["kept"] + ["unchanged"] * 3
    )
    assert list_files(lake.folder) == files_before_rerun


def test_student_load_quarantines_invalid_records_without_secrets(source, run, lake):
    valid = {"id": "1", "student_number": "", "home_room": "", "dob": ""}
    invalid = [
        {"id": "2", "grade_level": "K", "dob": "2011-02-30"},
        {"lastfirst": "Doe"},
        {"id": "3", "schoolid": [1]},
    ]
    source.add_run(
        "students", FIRST, [record | SECRETS for record in (valid, valid, *invalid)]
    )

    assert rows(
        run(student_extract_load), "id", "student_number", "home_room", "dob"
    ) == [(1, None, "", None)]
    quarantined = lake.read("quarantine/students").orderBy("position").collect()
    assert [row.bad_fields for row in quarantined] == [
        {"grade_level": "K", "dob": "2011-02-30"},
        {"id": None},
        {"schoolid": "[1]"},
    ]
    assert "secret" not in str(quarantined)


def test_student_history_handles_late_runs_reruns_and_interruptions(source, run):
    unchanged = {"id": "1", "grade_level": "K"}
    changing = {"id": "2", "home_room": ""}
    source.add_run("students", FIRST, [unchanged, changing])
    source.add_run("students", THIRD, [unchanged, changing])
    assert rows(run(student_history), "id", "valid_from", "valid_to") == [
        (1, at(FIRST), None),
        (2, at(FIRST), None),
    ]

    source.add_run("students", SECOND, [unchanged])
    source.add_run("students", FOURTH, [unchanged, changing, {"id": "2"}])
    with stopped_before_publishing("student_history_runs"):
        run(student_history)
    for _ in range(2):
        assert rows(
            run(student_history), "id", "valid_from", "valid_to", "home_room"
        ) == [
            (1, at(FIRST), None, None),
            (2, at(FIRST), at(SECOND), ""),
            (2, at(THIRD), at(FOURTH), ""),
            (2, at(FOURTH), None, None),
        ]


def test_predicate_check_parses_numbers_and_dates_and_reports_invalid_conditions(
    spark, source
):
    records = [
        {"n": "-5", "d": "2019-07-01"},
        {"n": "-6", "d": "7/1/2019"},
        {"n": "n/a"},
    ]
    source.add_run(
        "cc", FIRST, records, predicate="n=ge=-5;d=lt=2019-07-01;n=ne=1;d==2019-02-30;"
    )
    report_df = extract_predicate_check(spark, source.folder)
    assert rows(
        report_df,
        "condition_number",
        "bound",
        "records_passing",
        "records_failing",
        "records_unreadable",
    ) == [
        (1, "-5", 1, 1, 1),
        (2, "2019-07-01", 0, 1, 2),
        *[(number, None, None, None, None) for number in (3, 4, 5)],
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"columns": ["id", "shoe"]},
        {"predicates": ["id==1", "id=ne=2"]},
        {"predicates": ["termid==2019-07-01"]},
    ],
)
def test_invalid_export_option_is_rejected_before_writing(run, lake, options):
    with pytest.raises(ValueError):
        run(section_enrollment_extract, **options)
    assert not list_files(lake.folder)


def test_section_enrollment_extract_writes_one_partition_per_term_range(
    source, run, lake
):
    terms = [2899, 2900, 2999, 3000, -2899, -2900, -2999, -3000, None]
    source.add(
        "section_enrollments",
        [{"id": index, "termid": term} for index, term in enumerate(terms)],
    )
    for _ in range(2):
        assert values(run(section_enrollment_extract), "termid") == [
            -2999,
            -2900,
            2900,
            2999,
        ]
    assert list_partition_folders(lake, "exports/section_enrollments") == {
        "file_stem=section_enrollments_qtermidge2900termidlt3000",
        "file_stem=section_enrollments_qtermidgt-3000termidle-2900",
    }


def test_paginated_export_preserves_grade_values(source, run):
    comments = [None, "", " ", 'say "hi"\r\n\\ é𝔞\x00', "x" * 100_000]
    percents = [None, 0.1 + 0.2, float("inf"), -1e300, float("nan")]
    grades = [(dcid, comments[dcid % 5], percents[dcid % 5]) for dcid in range(25)]
    columns = ["dcid", "comment_value", "grade_percent"]
    source.add(
        "stored_grades",
        [dict(zip(columns, grade), termid=2800) for grade in grades] + [{"dcid": 99}],
    )

    exported_df = run(stored_grades_extract, page_size=10)
    assert Counter(values(exported_df, "page_number")) == {1: 10, 2: 10, 3: 5}
    assert repr(rows(exported_df, *columns)) == repr(grades)


def test_export_is_not_published_on_row_count_mismatch(source, run, lake):
    source.add("stored_grades", [{"dcid": dcid, "termid": 2800} for dcid in range(3)])
    original_fn = exports.with_page_number
    with mock.patch.object(
        exports, "with_page_number", lambda *args: original_fn(*args).filter("dcid > 0")
    ):
        with pytest.raises(RowCountMismatchError, match="2 of 3"):
            run(stored_grades_extract)
    assert not lake.table("exports/stored_grades_pages").exists


def test_term_backfill_handles_boundaries_and_skips_loaded_ranges(source, run):
    def add_enrollments(*terms):
        source.add("section_enrollments", [{"termid": term} for term in terms])

    add_enrollments(2899, 2900, None)
    assert rows(run(history_backfill_by_term), "range_low", "row_count") == [(2800, 1)]

    add_enrollments(2800, 50, 0, -100, -2850, -2900, -2999, -3000)
    assert rows(
        run(history_backfill_by_term), "range_low", "query_expression", "row_count"
    ) == [
        (-3000, "termid=gt=-3000;termid=le=-2900", 2),
        (-2900, "termid=gt=-2900;termid=le=-2800", 1),
        (-200, "termid=gt=-200;termid=le=-100", 1),
        (-100, "termid=ge=-100;termid=lt=0", 1),
        (0, "termid=ge=0;termid=lt=100", 2),
        (2800, "termid=ge=2800;termid=lt=2900", 1),
    ]


def test_year_backfill_handles_boundaries(source, run):
    year_by_date = {
        "1999-06-30": -2,
        "1999-07-01": -1,
        "2019-06-30": 28,
        "2019-07-01": 29,
    }
    source.add(
        "attendance",
        [
            make_mark(1, 1, att_date, "A", yearid=year)
            for att_date, year in year_by_date.items()
        ],
    )
    assert values(run(history_backfill_by_year), "query_expression") == [
        "att_date=ge=1999-07-01;att_date=lt=2000-07-01",
        "att_date=ge=2018-07-01;att_date=lt=2019-07-01",
        "yearid=ge=-1;yearid=lt=0",
        "yearid=ge=28;yearid=lt=29",
    ]


def test_numeric_backfill_supports_custom_column_start_and_step(spark, source, lake):
    source.add(
        "stored_grades", [{"dcid": dcid} for dcid in (7, 150_000, 249_999, 250_000)]
    )
    spec = NumericBackfillSpec(
        "stored_grades", "dcid", start=250_000, stop=0, step=100_000
    )
    ranges_df = backfill_missing_ranges(Warehouse(spark, source.folder), lake, spec)
    assert rows(ranges_df, "range_low", "range_high", "row_count") == [
        (-50_000, 50_000, 1),
        (150_000, 250_000, 2),
    ]


def test_backfill_spec_is_derived_from_first_condition():
    def get_spec(predicate: str):
        return get_backfill_spec(Extract("t", predicate))

    assert get_spec("termid=ge=2901;termid=lt=3000") == NumericBackfillSpec(
        "t", "termid", 2901, -2901, 100
    )
    assert get_spec("assignmentcategoryassocid=ge=250000").step == 100_000
    assert (
        get_spec("")
        is get_spec("id=ge=5;termid==2900")
        is get_spec("dob=ge=2010-01-01")
        is None
    )


def test_first_load_resumes_backfill_and_skips_it_once_complete(source, run, lake):
    def run_first_load() -> list:
        extracts = [
            Extract("attendance", "att_date=ge=2020-02-29", ("id",)),
            Extract("attendance", "yearid==30"),
        ]
        return rows(
            run(extract_first_load, extracts=extracts, ranges_per_step=1).drop(
                "source_table"
            )
        )

    att_dates = [
        "2020-02-29",
        "2020-02-28",
        "2016-02-28",
        "1999-01-01",
        *["2016-02-27"] * 1001,
    ]
    source.add("attendance", [make_mark(1, 1, att_date, "A") for att_date in att_dates])
    with stopped_before_publishing("attendance/history", edition=2):
        run_first_load()
    first_step_files = list_data_files(lake, "first_load/attendance/history")

    expected = [
        ("att_date=ge=2015-02-28;att_date=lt=2016-02-28", True, 1001, 2),
        ("att_date=ge=2016-02-28;att_date=lt=2017-02-28", True, 1, 1),
        ("att_date=ge=2019-02-28;att_date=lt=2020-02-29", True, 1, 1),
        ("att_date=ge=2020-02-29", False, 1, 1),
        ("yearid==30", False, 0, 0),
    ]
    assert run_first_load() == expected
    history_df = lake.read("first_load/attendance/history")
    assert (history_df.columns, history_df.count()) == (["id", "predicate"], 1003)
    assert first_step_files < list_data_files(lake, "first_load/attendance/history")
    source.add("attendance", [make_mark(2, 1, "2010-01-01", "A")])
    assert run_first_load() == expected


def test_lands_only_requested_columns_and_reports_status_per_column(source, run, lake):
    source.add_run("users", FIRST, [{"id": "1", "title": "Aide", "old": "x"}])
    source.add_run(
        "users", SECOND, [{"id": "", "title": None, "ID": "1"} | SECRETS] * 2
    )
    source.add_run("users", THIRD, [{"email": "x"}], announced=1001)
    source.add_run("terms", FIRST, [{"id": "1"}])
    source.add_run("terms", SECOND, [])
    column_lists = {"users": ["id", "title", "email", "SSN"]}

    report_df = run(extract_column_check, column_lists=column_lists).filter(
        "column_name NOT LIKE '%w%'"
    )
    assert rows(
        report_df,
        "source_table",
        "column_name",
        "status",
        "records",
        "filled",
        "last_seen_at",
    ) == [
        ("terms", "id", "no_records", 0, 0, at(FIRST)),
        ("users", "ID", "unrequested", 2, 2, at(SECOND)),
        ("users", "SSN", "sensitive", 2, 2, at(SECOND)),
        ("users", "email", "never_arrived", 2, 0, None),
        ("users", "id", "landed", 2, 2, at(SECOND)),
        ("users", "old", "unrequested", 2, 0, at(FIRST)),
        ("users", "title", "stopped", 2, 0, at(FIRST)),
    ]
    assert (
        values(lake.read("extracts/requested"), "record")
        == ['{"id":"","title":null}'] * 2
    )
    assert values(
        run(daily_table_extract, column_lists=column_lists), "field_names"
    ) == ["", "id"]
    assert values(run(daily_table_extract), "field_names") == ["", "ID,id"]


def test_change_feed_compares_by_content_and_handles_late_run(source, run, lake):
    def run_change_feed() -> list:
        return rows(
            run(extract_change_feed),
            "run_at",
            "record_key",
            "change_type",
            "changed_fields",
        )

    original = {"dcid": "1", "n": "5", "in": {"a": "é", "b": [1]}, "ssn": "made up"}
    equivalent = {"in": {"b": [1], "a": "é"}, "n": 5, "dcid": 1, "gone": None}
    source.add_run(
        "users",
        FIRST,
        [original, {"dcid": "2", "in": ["é"]}, {"dcid": "3"}, {"dcid": "x"} | SECRETS],
    )
    source.add_run(
        "users", THIRD, [equivalent, {"dcid": "2"}, {"dcid": "2", "in": ["è"], "B": ""}]
    )
    count_page, data_page = make_run_pages("users", SECOND, [original])
    source.add("extract_pages", [count_page])
    inserted = [(at(FIRST), key, "inserted", None) for key in (1, 2, 3)]
    assert run_change_feed() == [
        *inserted,
        (at(THIRD), 2, "updated", "B,in"),
        (at(THIRD), 3, "deleted", None),
    ]
    assert values(lake.read("reports/keyless_extract_records"), "record") == [
        '{"dcid":"x"}'
    ]

    first_run_files = list_data_files(lake, f"extracts/changes/run_date={FIRST}")
    source.add("extract_pages", [data_page])
    deleted = [(at(SECOND), key, "deleted", None) for key in (2, 3)]
    assert run_change_feed() == [*inserted, *deleted, (at(THIRD), 2, "inserted", None)]
    assert first_run_files < list_data_files(lake, "extracts/changes")


def test_coverage_reports_unscheduled_runs_and_freshness(spark, source):
    for table, run_date in {
        "current": THIRD,
        "overdue": SECOND,
        "stale": FIRST,
    }.items():
        source.add_run(table, run_date, [])
    for table in ("stale", "failing"):
        source.add_run(table, THIRD, [], announced=1)
    source.add_run("never_run", THIRD, [], predicate="id==1")

    statuses = ["current", "failing", "never_run", "overdue", "stale"]
    options = {
        "schedule": list(map(Extract, statuses)),
        "checked_at": at(FOURTH),
        "max_age_hours": 24,
    }
    assert rows(
        extract_coverage(spark, source.folder, **options),
        "is_scheduled",
        "source_table",
        "status",
    ) == [
        (False, "never_run", "current"),
        *[(True, status, status) for status in statuses],
    ]
