import random

from edulake.plain_sql import build_statement
from edulake.plans.gates.assessments import gated_assessment_refresh
from edulake.plans.gates.state import change_gate_decisions, change_gate_saved_state
from tests.support import (
    assert_same_rows,
    at,
    list_files,
    make_poll,
    rows,
    stopped_before_publishing,
)


def test_gate_detects_any_value_change_and_ignores_nulls(spark, source):
    polled_values = [0, 100, 100, None, 200, 150]
    source.add(
        "table_polls",
        [
            make_poll(n, f"2020-01-0{n + 1}", value, False)
            for n, value in enumerate(polled_values)
        ]
        * 2,
    )
    decisions_df = change_gate_decisions(spark, source.folder)
    assert rows(
        decisions_df, "poll_id", "saved_before", "changed", "went_backwards"
    ) == [
        (0, 0, False, False),
        (1, 0, True, False),
        (2, 100, False, False),
        (3, 100, False, False),
        (4, 100, True, False),
        (5, 200, True, True),
    ]


def test_failed_refresh_is_retried(source, run):
    outcomes = [(200, True), (300, False), (300, None), (None, True)]
    source.add(
        "table_polls",
        [
            make_poll(n, f"2020-01-0{n + 1}", *outcome)
            for n, outcome in enumerate(outcomes)
        ],
    )
    assert rows(run(change_gate_saved_state))[0][2:] == (
        200,
        1,
        2,
        at("2020-01-01"),
        True,
    )

    source.add("table_polls", [make_poll(9, "2020-01-09", 300)])
    assert rows(run(change_gate_saved_state))[0][2:] == (
        300,
        2,
        2,
        at("2020-01-09"),
        False,
    )


def test_incremental_state_matches_full_recompute(source, run):
    rng = random.Random(4)
    for month in (2, 3, 1, 4):
        polls = [
            make_poll(
                month * 1000 + index,
                f"2020-0{month}-01T0{rng.randrange(3)}:00",
                rng.choice([None, 0, 1, 2]),
                rng.choice([None, True, False]),
                district=rng.randrange(40),
            )
            for index in range(120)
        ]
        source.add("table_polls", polls + polls[:20])
        assert_same_rows(
            run(change_gate_saved_state),
            source.sql(build_statement("change_gate_saved_state")),
        )


def test_late_poll_recomputes_gate_state_and_can_roll_back_refresh(source, run):
    for download_date, score in (("2020-01-01", 100), ("2020-01-03", 200)):
        results_csv = f"StudentID,Subject,TestScore\n1,Reading,{score}"
        source.add_archive(
            download_date,
            StudentsBySchool="TermName\nFall",
            AssessmentResults=results_csv,
        )
    for poll_id, (polled_at, score) in enumerate(
        [("2020-01-04", 200), ("2020-01-02", 100)]
    ):
        source.add("table_polls", [make_poll(poll_id, polled_at, 5)])
        assert rows(run(change_gate_saved_state), "refreshes", "last_refresh_at") == [
            (1, at(polled_at))
        ]
        assert rows(run(gated_assessment_refresh), "refreshed_at", "mean_score") == [
            (at(polled_at), score)
        ]


def test_summaries_are_rebuilt_only_when_gate_detects_change(source, run, lake):
    def add_assessment_archive(download_date: str, district: int, score: int):
        results_csv = f"StudentID,Subject,TestScore\n1,Reading,{score}"
        source.add_archive(
            download_date,
            district,
            StudentsBySchool="TermName\nFall",
            AssessmentResults=results_csv,
        )

    def run_refresh() -> list:
        return rows(run(gated_assessment_refresh), "district_id", "mean_score")

    for district in (1, 2, 3):
        add_assessment_archive("2020-01-01", district, 100)
        add_assessment_archive("2020-01-03", district, 200)
        source.add(
            "table_polls",
            [
                make_poll(
                    district,
                    "2020-01-02",
                    5,
                    service_up=district < 3,
                    district=district,
                )
            ],
        )
    assert run_refresh() == [(1, 100), (2, 100)]

    source.add(
        "table_polls",
        [
            make_poll(11, "2020-01-04", 6, district=1),
            make_poll(12, "2020-01-04", 5, district=2),
        ],
    )
    with stopped_before_publishing("assessments/summaries"):
        run_refresh()
    assert rows(lake.read("gates/assessment_state"), "district_id", "saved_value") == [
        (1, 5),
        (2, 5),
        (3, 0),
    ]
    assert run_refresh() == [(1, 200), (2, 100)]

    files_before = list_files(lake.folder)
    source.add("table_polls", [make_poll(21, "2020-01-05", 6, district=1)])
    assert run_refresh() == [(1, 200), (2, 100)]
    assert list_files(lake.folder) == files_before
