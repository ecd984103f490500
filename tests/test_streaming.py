import random

import pytest
from edulake.streaming.attendance import (
    stream_absence_alerts,
    stream_attendance_upsert,
    stream_daily_school_rates,
)
from edulake.streaming.extracts import stream_extract_completion
from edulake.streaming.feeds import stream_behavior_hourly, stream_feed_landing
from edulake.streaming.gates import stream_change_gate
from tests.support import (
    at,
    list_data_files,
    day,
    list_files,
    make_mark,
    make_membership_row,
    make_poll,
    rows,
    make_run_pages,
    values,
)


def test_late_arriving_mark_updates_alert(source, run):
    def run_with_absences(*days: int) -> list:
        source.add(
            "attendance",
            [
                make_mark(day_of_month, 1, f"2019-09-{day_of_month}", "A")
                for day_of_month in days
            ],
        )
        return rows(run(stream_absence_alerts))

    source.add_school()
    assert run_with_absences(11, 12, 13, 14, 14, 20) == [(1, 5, day("2019-09-20"))]
    assert run_with_absences(10) == [(1, 5, day("2019-09-14"))]


def test_extract_completion_is_emitted_once_when_count_arrives_last(source, run):
    count_page, *data_pages = make_run_pages("cc", "2020-01-01", [{}] * 1001)
    for batch, expected in [
        (data_pages, []),
        ([count_page], [(1001, 2, 1001)]),
        ([count_page, *data_pages], [(1001, 2, 1001)]),
    ]:
        source.add("extract_pages", batch)
        assert (
            rows(
                run(stream_extract_completion), "row_count", "pages", "records_received"
            )
            == expected
        )


def test_feed_landing_updates_per_school_and_writes_only_for_newer_payloads(
    source, run, lake
):
    def run_landing() -> list:
        run(stream_feed_landing)
        return rows(lake.read("live/feed_records"), "school_name", "record")

    for school in ("North", "South"):
        source.add_payload("users", None, "2020-01-02", [{"id": 1}], school)
    run_landing()
    source.add_payload("users", None, "2020-01-03", [{"id": 2}], "North")
    source.add_payload("users", None, "2020-01-03", None, "South")
    expected = [("North", '{"id":2}'), ("South", '{"id":1}')]
    assert run_landing() == expected
    assert values(lake.read("quarantine/live_feed_payloads"), "problem") == ["no_body"]

    version_before = lake.table("live/feed_records").edition
    source.add_payload("users", None, "2020-01-01", [{"id": 0}], "North")
    assert run_landing() == expected
    assert lake.table("live/feed_records").edition == version_before

    files_before = list_files(lake.folder)
    assert run_landing() == expected
    assert list_files(lake.folder) == files_before


def test_stream_without_input_files_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "extract_pages.parquet").mkdir()
    assert stream_extract_completion(spark, str(tmp_path)).isEmpty()


def test_new_payload_does_not_rewrite_files_of_other_feeds_or_schools(
    source, run, lake
):
    for feed, feed_date in (
        ("users", None),
        ("referrals", None),
        ("behavior", "2020-01-01"),
    ):
        source.add_payload(feed, feed_date, "2020-01-02", [{"id": 1}], "South")
    run(stream_feed_landing)
    files_before = list_data_files(lake, "live/feed_records")

    source.add_payload("behavior", "2020-01-01", "2020-01-02", [{"id": 2}])
    for pulled_at in ("2020-01-02", "2020-01-03"):
        source.add_payload("users", None, pulled_at, [{"id": 2}])
        assert values(run(stream_feed_landing), "live_rows") == [1] * 5
    assert files_before < list_data_files(lake, "live/feed_records")


def test_upsert_keeps_latest_mark_and_does_not_rewrite_other_id_ranges(
    source, run, lake
):
    distant_id = 1 + 2**28
    source.add("attendance", [make_mark(distant_id, 9, "2019-09-02", "A")])
    run(stream_attendance_upsert)
    files_before = list_data_files(lake, "live/attendance_marks")

    source.add(
        "attendance",
        [make_mark(1, 1, "2019-09-05", "A"), make_mark(1, 2, "2019-09-05", "S")],
    )
    source.add("attendance", [make_mark(1, 3, "2019-09-03", "H")])
    latest_df = run(stream_attendance_upsert, files_per_batch=1)
    assert rows(latest_df, "id", "studentid", "synced_at", "first_synced_at") == [
        (1, 2, at("2019-09-05"), at("2019-09-03")),
        (distant_id, 9, at("2019-09-02"), at("2019-09-02")),
    ]
    assert files_before < list_data_files(lake, "live/attendance_marks")


def test_streaming_rates_count_duplicate_marks_and_store_them_append_only(
    source, run, lake
):
    source.add_school()
    source.add(
        "membership",
        [make_membership_row(student, "2019-09-02") for student in (1, 2, 3)],
    )
    source.add("attendance", [make_mark(1, 1, "2019-09-02", "H")])
    assert rows(run(stream_daily_school_rates)) == [
        (day("2019-09-02"), "N", 3, 2.5, 0.5, 2.5 / 3)
    ]
    files_before = list_data_files(lake, "live/marks_by_day")

    source.add("attendance", [make_mark(2, 2, "2019-09-02", "A")] * 2)
    assert rows(run(stream_daily_school_rates)) == [
        (day("2019-09-02"), "N", 4, 1.5, 2.5, 0.375)
    ]
    assert files_before < list_data_files(lake, "live/marks_by_day")


def test_hourly_behavior_counts_each_record_and_student_once(source, run):
    def make_record(record_id, student, points, time) -> dict:
        return {
            "id": record_id,
            "student_number": student,
            "points": points,
            "recorded_at": f"2019-09-02T{time}Z",
        }

    first_batch = [
        make_record(1, 7, 1, "08:00:00"),
        make_record("2", None, 0, "08:59:59"),
        make_record(None, 8, -1, "08:10:00"),
    ]
    second_batch = [
        make_record(1, 7, -2, "08:00:00"),
        make_record(3, 7, None, "09:00:00"),
        make_record(4, 7, -1, "9:00"),
    ]
    source.add_payload("behavior", "2019-09-02", "2019-09-03", first_batch, copies=2)
    source.add_payload(
        "behavior",
        "2019-09-02",
        "2019-09-04",
        {"data": second_batch, "deleted_data": [{"id": 2}]},
    )
    assert rows(run(stream_behavior_hourly)) == [
        ("North", at("2019-09-02T08:00"), 2, 1, 1),
        ("North", at("2019-09-02T09:00"), 1, 0, 1),
    ]


def test_late_arriving_poll_is_processed_in_event_time_order(source, run):
    source.add(
        "table_polls",
        [
            make_poll(1, "2020-01-01", 0),
            make_poll(2, "2020-01-02", 5),
            make_poll(4, "2020-01-20", 5),
        ]
        * 2,
    )
    assert rows(run(stream_change_gate))[0][2:] == (
        3,
        1,
        5,
        at("2020-01-20"),
        at("2020-01-02"),
    )
    source.add(
        "table_polls",
        [make_poll(3, "2020-01-02", 4, False), make_poll(5, "2020-01-21", None)],
    )
    assert rows(run(stream_change_gate))[0][2:] == (
        4,
        3,
        5,
        at("2020-01-20"),
        at("2020-01-20"),
    )
