import json

import pytest
from pyspark.sql.functions import inline

from edulake.plans.feeds.behavior import behavior_current_state
from edulake.plans.feeds.daily import (
    behavior_landing,
    class_attendance_landing,
    daily_attendance_landing,
    master_attendance_catch_up,
    master_attendance_weekly_refresh,
)
from edulake.plans.feeds.discipline import incident_actions, suspension_days
from edulake.plans.feeds.monitoring import feed_pull_audit, feed_schema_drift
from edulake.plans.feeds.nested import nested_feed_tables
from edulake.plans.feeds.rescued import daily_feed_rescued_values
from edulake.plans.feeds.snapshots import snapshot_feed_landing
from tests.support import (
    EDGE_CASE_NUMBERS,
    at,
    list_data_files,
    day,
    list_files,
    make_membership_row,
    rows,
    stopped_before_publishing,
    values,
)

MONDAY = "2019-09-02"
TUESDAY = "2019-09-03"
WEDNESDAY = "2019-09-04"
FIRST = "2019-10-01"
SECOND = "2019-10-02"
THIRD = "2019-10-03"
MASTER_FEED = "master-attendance"


def test_malformed_payload_fails_pull_and_is_quarantined(source, run, lake):
    # The malformed responses are synthetic test data.
    malformed_payloads = {
        None: "no_body",
        '{"data":[{"id":1}': "not_a_json_object",
        "[]": "not_a_json_object",
        '{"error":"busy"}': "bad_data",
        '{"data":[{},null]}': "bad_data",
        '{"data":[],"deleted_data":null}': "bad_deleted_data",
    }
    source.add_payload(
        "users", None, FIRST, {"data": [], "deleted_data": [{}]}, copies=2
    )
    source.add_payload("users", None, SECOND, [])
    for body in [[{}], *malformed_payloads]:
        source.add_payload("users", None, THIRD, body, copies=2)

    count_columns = ["payloads", "bad_payloads", "live_rows", "deleted_rows"]
    assert rows(
        run(feed_pull_audit), "pulled_at", *count_columns, "outcome", "is_current"
    ) == [
        (at(FIRST), 1, 0, 0, 1, "written", True),
        (at(SECOND), 1, 0, 0, 0, "empty", False),
        (at(THIRD), 7, 6, 1, 0, "failed", False),
    ]
    quarantined = rows(lake.read("quarantine/feed_payloads"), "body", "problem")
    assert (
        len(quarantined) == len(malformed_payloads)
        and dict(quarantined) == malformed_payloads
    )


def test_behavior_landing_adds_school_name_and_deleted_flag(spark, source, run):
    source.add_payload(
        "behavior", MONDAY, FIRST, {"data": [{"id": 1}], "deleted_data": [{"id": "2"}]}
    )
    source.add_payload("behavior", MONDAY, FIRST, [{"id": 3}], school="South")
    source.add_payload(
        "behavior",
        MONDAY,
        FIRST,
        {"data": [{"id": 4}], "deleted_data": []},
        school="West",
    )

    landed_rows = rows(run(behavior_landing), "id", "school_name", "is_deleted")
    assert landed_rows == [
        (1, "North", 0),
        (2, None, 1),
        (3, "South", None),
        (4, "West", 0),
    ]
    assert None not in values(
        behavior_landing(spark, source.folder, tag_deleted=True), "school_name"
    )


def test_catch_up_loads_each_day_once_and_weekly_refresh_overwrites_it(
    source, run, lake
):
    for feed_date in (MONDAY, TUESDAY, WEDNESDAY):
        source.add_payload(MASTER_FEED, feed_date, FIRST, [{"code": "first"}] * 2)
    source.add_payload(MASTER_FEED, MONDAY, SECOND, [{"code": "edited"}])
    source.add_payload(MASTER_FEED, TUESDAY, SECOND, [])
    source.add_payload(MASTER_FEED, TUESDAY, THIRD, None)
    source.add_payload(
        MASTER_FEED, WEDNESDAY, SECOND, {"data": [], "deleted_data": [{}]}
    )

    assert (
        values(run(master_attendance_catch_up, last_day=day(MONDAY)), "code")
        == ["first"] * 2
    )
    with stopped_before_publishing(MASTER_FEED):
        run(master_attendance_catch_up)
    assert values(run(master_attendance_catch_up), "code") == ["first"] * 6

    with stopped_before_publishing(MASTER_FEED):
        run(master_attendance_weekly_refresh)
    assert values(lake.read(f"feeds/{MASTER_FEED}"), "code") == ["first"] * 6
    expected = [
        (day(MONDAY), "edited"),
        (day(TUESDAY), "first"),
        (day(TUESDAY), "first"),
    ]
    assert rows(run(master_attendance_weekly_refresh), "feed_date", "code") == expected

    files_before = list_files(lake.folder)
    for job in (master_attendance_catch_up, master_attendance_weekly_refresh):
        assert rows(run(job), "feed_date", "code") == expected
    assert list_files(lake.folder) == files_before


def test_empty_pull_writes_nothing(source, run, lake):
    source.add_payload("daily-attendance", MONDAY, FIRST, [])
    assert run(daily_attendance_landing).isEmpty() and not list_files(lake.folder)


@pytest.mark.parametrize(
    "job, feed, feed_date",
    [
        (master_attendance_catch_up, MASTER_FEED, MONDAY),
        (master_attendance_weekly_refresh, MASTER_FEED, MONDAY),
        (snapshot_feed_landing, "users", None),
    ],
)
def test_partial_pull_is_reloaded_once_after_late_payload(
    source, run, lake, job, feed, feed_date
):
    source.add_payload(feed, feed_date, FIRST, [{"id": 1}], copies=2)
    run(job)
    source.add_payload(feed, feed_date, FIRST, [{"id": 2}], school="South")
    for _ in range(2):
        assert rows(run(job), "id", "school_name") == [(1, "North"), (2, "South")]
    assert lake.table(f"feeds/{feed}").edition == 2


@pytest.mark.parametrize("has_earlier_pull", [False, True])
@pytest.mark.parametrize(
    "job, feed, feed_date",
    [
        (behavior_landing, "behavior", MONDAY),
        (daily_attendance_landing, "daily-attendance", MONDAY),
        (class_attendance_landing, "class-attendance", MONDAY),
        (master_attendance_catch_up, MASTER_FEED, MONDAY),
        (master_attendance_weekly_refresh, MASTER_FEED, MONDAY),
        (snapshot_feed_landing, "users", None),
    ],
)
def test_malformed_late_payload_rolls_back_landed_pull(
    source, run, job, feed, feed_date, has_earlier_pull
):
    earlier_rows = [(1, "North"), (1, "South")] if has_earlier_pull else []
    for record_id, school in earlier_rows:
        source.add_payload(feed, feed_date, FIRST, [{"id": record_id}], school)
    source.add_payload(feed, feed_date, SECOND, [{"id": 2}])
    assert rows(run(job))
    source.add_payload(feed, feed_date, SECOND, None, "South")
    assert rows(run(job), "id", "school_name") == earlier_rows


def test_interrupted_landing_resumes_with_remaining_days(source, run, lake):
    for feed_date in (MONDAY, TUESDAY, WEDNESDAY):
        source.add_payload("daily-attendance", feed_date, FIRST, [{"id": 1}])
    with stopped_before_publishing("daily-attendance", edition=2):
        run(daily_attendance_landing, days_per_step=2)
    first_batch_files = list_data_files(lake, "feeds/daily-attendance")
    assert len(first_batch_files) == 2

    assert values(run(daily_attendance_landing), "feed_date") == [
        day(MONDAY),
        day(TUESDAY),
        day(WEDNESDAY),
    ]
    assert first_batch_files < list_data_files(lake, "feeds/daily-attendance")


def test_snapshot_landing_preserves_records_and_isolates_feed_failures(
    source, run, lake
):
    incident = {
        "id": "7",
        "school_name": "École",
        "gone": None,
        "issued": {"by": [1]},
        "actions": [{"a": 1}, 2, None],
    }
    source.add_payload("incidents", None, FIRST, [{"id": 1}, {"id": 2}])
    run(snapshot_feed_landing)
    source.add_payload("incidents", None, SECOND, [incident])
    source.add_payload("users", None, SECOND, [{}])
    source.add_payload("referrals", None, SECOND, None)

    with stopped_before_publishing("feeds/users"):
        run(snapshot_feed_landing)
    (landed_row,) = (
        lake.read("feeds/incidents").select("school_name", "record").collect()
    )
    assert (landed_row[0], json.loads(landed_row[1])) == ("North", incident)

    summary_rows = rows(
        run(snapshot_feed_landing), "feed", "id", "field_count", "child_count"
    )
    assert summary_rows == [("incidents", 7, 4, 3), ("users", None, 0, 0)]
    assert not list_files(lake.path("feeds/referrals"))


def test_older_pull_does_not_revert_updates_or_deletes(source, run, lake):
    source.add_payload(
        "behavior",
        MONDAY,
        FIRST,
        [{"id": id_, "points": 1} for id_ in (1, 2, 3, 4, "x")],
    )
    updates = [{"id": 1, "points": 2}, {"id": 1, "points": 3}, {"id": 3}]
    source.add_payload(
        "behavior",
        TUESDAY,
        SECOND,
        {"data": updates, "deleted_data": [{"id": 2}, {"id": 3}]},
    )

    assert rows(
        run(behavior_current_state, pulled_from=at(SECOND)), "id", "points"
    ) == [(1, 3)]
    assert rows(
        run(behavior_current_state, pulled_before=at(SECOND)), "id", "points"
    ) == [(1, 3), (4, 1)]
    source.add_payload("behavior", MONDAY, THIRD, [{"id": 2, "points": 5}])
    assert rows(run(behavior_current_state), "id", "points") == [(1, 3), (2, 5), (4, 1)]
    assert values(lake.read("quarantine/behavior"), "position") == [4]


def test_schema_drift_counts_raw_json_types(spark, source):
    source.add_payload(
        "users", None, FIRST, '{"data":[{"a":"1","a":1.5,"A":null},{}]}', copies=2
    )
    source.add_payload(
        "users",
        None,
        SECOND,
        {"data": [{"a": "2"}, {"a": 2}], "deleted_data": [{"z": 1}]},
    )
    assert rows(
        feed_schema_drift(spark, source.folder),
        "field_name",
        "json_type",
        "record_share",
        "first_seen",
    ) == [
        ("A", "null", 0.25, at(FIRST)),
        ("a", "number", 0.5, at(FIRST)),
        ("a", "string", 0.25, at(SECOND)),
    ]


def test_incidents_with_missing_or_malformed_actions_are_retained(spark, source):
    edge_cases = [
        {"id": 1},
        {"id": 2, "actions": []},
        {"id": 3, "actions": {"name": "Call"}, "issued": MONDAY},
    ]
    populated = {
        "id": 4,
        "issued": {"date": MONDAY},
        "actions": [7, {"name": "Call", "minutes": "15"}, {"minutes": 1.0}],
    }
    source.add_payload("incidents", None, FIRST, [*edge_cases, populated])

    actions_df = incident_actions(spark, source.folder)
    assert rows(
        actions_df,
        "incident_id",
        "issued_on",
        "action_number",
        "action_name",
        "action_minutes",
    ) == [
        *[(id_, None, None, None, None) for id_ in (1, 2, 3)],
        (4, day(MONDAY), 1, None, None),
        (4, day(MONDAY), 2, "Call", 15),
        (4, day(MONDAY), 3, None, None),
    ]


def test_suspension_days_counts_overlaps_once_and_handles_max_end_date(spark, source):
    def make_suspension(student_number: int, *date_ranges) -> dict:
        penalties = [
            {"start_date": start, "end_date": end} for start, end in date_ranges
        ]
        return {
            "id": student_number,
            "student_number": student_number,
            "penalties": penalties,
        }

    date_ranges = [
        (MONDAY, "2019-09-11"),
        (TUESDAY, WEDNESDAY),
        ("2019-09-10", "2019-09-12"),
        (FIRST, None),
    ]
    overlapping = make_suspension(1, *date_ranges)
    indefinite = make_suspension(2, (TUESDAY, "9999-12-31"))
    invalid = make_suspension(3, (TUESDAY, MONDAY), (None, MONDAY))
    source.add_payload(
        "suspensions", None, FIRST, [overlapping, overlapping, indefinite, invalid]
    )
    source.add(
        "students",
        [
            {"id": id_, "student_number": number}
            for id_, number in {10: 1, 11: 1, 20: 2}.items()
        ],
    )
    source.add(
        "membership",
        [
            make_membership_row(id_, date)
            for id_ in (10, 11, 20)
            for date in (MONDAY, TUESDAY, THIRD)
        ],
    )

    assert rows(suspension_days(spark, source.folder)) == [
        (1, 1, 12, 2, day(MONDAY), day(FIRST)),
        (
            2,
            1,
            (day("9999-12-31") - day(MONDAY)).days,
            2,
            day(TUESDAY),
            day("9999-12-31"),
        ),
        (3, 1, 0, 0, None, None),
    ]


def test_nested_feeds_are_normalized_into_typed_parent_and_child_tables(
    source, run, lake
):
    record = {
        "id": "1",
        "ID": True,
        "zip": "01234",
        "weight": 1.5,
        "issued": {"date": MONDAY, "by": {"at": "2019-09-02T08:00:00Z"}},
        "actions": [{"name": "Call", "tags": ["a", "é"]}, {"name": "Meet"}],
        "grid": [[1, 2], [3]],
    }
    source.add_payload("my-feed", None, FIRST, [record])
    catalog_df = run(nested_feed_tables).filter("column_name != '_row_id'")
    assert rows(
        catalog_df, "table_name", "column_name", "data_type", "filled", "parent_table"
    ) == [
        ("my_feed", "id", "boolean", 1, None),
        ("my_feed", "id_2", "bigint", 1, None),
        ("my_feed", "issued_by_at", "timestamp", 1, None),
        ("my_feed", "issued_date", "date", 1, None),
        ("my_feed", "weight", "double", 1, None),
        ("my_feed", "zip", "string", 1, None),
        ("my_feed_actions", "name", "string", 2, "my_feed"),
        ("my_feed_actions_tags", "value", "string", 2, "my_feed_actions"),
        ("my_feed_grid_value", "value", "bigint", 3, "my_feed_grid"),
    ]
    actions_df = lake.read("feed_tables/my_feed_actions")
    tags_df = lake.read("feed_tables/my_feed_actions_tags")
    joined_df = tags_df.join(
        actions_df, tags_df["_parent_id"] == actions_df["_row_id"]
    ).select("name", tags_df["_position"], "value")
    assert rows(joined_df) == [("Call", 0, "a"), ("Call", 1, "é")]


def test_nested_tables_evolve_schema_and_retain_unparsed_values(source, run, lake):
    source.add_payload(
        "behavior", MONDAY, FIRST, [{"points": 1, "seen": {"n": 1}}] * 60
    )
    run(nested_feed_tables)
    source.add_payload(
        "behavior",
        TUESDAY,
        SECOND,
        [{"points": "n/a", "device": "tablet"}, {"seen": 7}],
    )
    run(nested_feed_tables)

    behavior_df = lake.read("feed_tables/behavior")
    assert {("points", "bigint"), ("device", "string")} <= set(behavior_df.dtypes)
    assert rows(behavior_df.select(inline("_unparsed"))) == [
        ("points", "n/a"),
        ("seen", "7"),
    ]


def test_schema_inference_handles_wide_and_deeply_nested_feed(source, run, lake):
    nested, long_name = 7, "é" + "n" * 300
    for _ in range(12):
        nested = {"d": nested}
    source.add_payload(
        "wide",
        None,
        FIRST,
        [{f"f{n}": n for n in range(600)} | nested | {long_name: [1]}],
    )
    catalog_df = run(nested_feed_tables).filter("column_name != '_row_id'")
    paths = [*[f"f{n}" for n in range(600)], ".".join("d" * 12), f"{long_name}[]"]
    assert rows(catalog_df, "source_path", "data_type", "rows_with_unparsed") == [
        (p, "bigint", 0) for p in sorted(paths)
    ]
    assert rows(lake.read("feed_tables/wide").select("f599", "_".join("d" * 12))) == [
        (599, 7)
    ]


def test_object_keyed_by_ids_becomes_child_table(source, run, lake):
    source.add_payload(
        "users",
        None,
        FIRST,
        [{"roles": {"17": {"level": 1}, "é": {"level": 2}}}, {"roles": None}],
    )
    run(nested_feed_tables, keyed_objects=["users.roles"])
    assert rows(lake.read("feed_tables/users_roles"), "_key", "level") == [
        ("17", 1),
        ("é", 2),
    ]


def test_numeric_literals_are_preserved_and_cast_only_when_lossless(source, run, lake):
    edge_cases = [
        f'{{"n":{number},"in":{{"list":[{number},"{number}"]}}}}'
        for number in EDGE_CASE_NUMBERS
    ]
    records = [*edge_cases, '{"zip":"01234"}', *['{"n":1.5,"zip":"60601"}'] * 200]
    source.add_payload("users", None, FIRST, f'{{"data":[{",".join(records)}]}}')
    run(snapshot_feed_landing)
    assert values(lake.read("feeds/users"), "record") == sorted(records)

    run(nested_feed_tables)
    users_df = lake.read("feed_tables/users")
    assert set(values(users_df, "n")) == {1.5, 92.5, 0, None} and set(
        values(users_df, "zip")
    ) == {60601, None}
    unparsed_rows = [
        ("n", number) for number in EDGE_CASE_NUMBERS if number not in ("92.50", "-0")
    ] + [("zip", "01234")]
    assert rows(users_df.select(inline("_unparsed"))) == sorted(unparsed_rows)
    assert values(lake.read("feed_tables/users_in_list"), "value") == sorted(
        EDGE_CASE_NUMBERS * 2
    )


def test_malformed_and_undeclared_values_are_rescued(source, run):
    live_record = """{"id":"7","points":92.50,"notes":"[1]","behavior":["x",{"by":{"é":true},"no":null}],"staff_id":"",
        "device":" Pad ","Notes":1e400,"recorded_at":null,"empty":{},"twice":1,"twice":2}"""
    source.add_payload(
        "behavior",
        MONDAY,
        FIRST,
        f'{{"data":[{live_record}],"deleted_data":[{{"id":"x"}},{{"id":"x"}}]}}',
    )
    source.add_payload(
        MASTER_FEED, MONDAY, FIRST, [{"id": 1, "code": "", "excused": "yes"}]
    )
    source.add_payload(MASTER_FEED, "2019-01-01", FIRST, [{"id": "before the year"}])

    assert rows(
        run(daily_feed_rescued_values), "id", "field_path", "reason", "value_text"
    ) == [
        (1, "excused", "malformed", "yes"),
        (7, "Notes", "undeclared", "1e400"),
        (7, "behavior[]", "malformed", "x"),
        (7, "behavior[].by.é", "malformed", "true"),
        (7, "device", "undeclared", " Pad "),
        (7, "points", "malformed", "92.50"),
        (7, "staff_id", "malformed", ""),
        (7, "twice", "undeclared", "2"),
        *[(None, "id", "malformed", "x")] * 2,
    ]
