from itertools import combinations

import pandas as pd
import pyarrow as pa

from edulake.plans.students.grades import section_grading_effects, student_grade_review
from edulake.plans.students.groups import duplicate_student_groups, household_groups
from tests.brute_force import find_connected_components, edit_distance
from tests.support import assert_same_rows, day, rows


def _is_same_student(left: dict, right: dict) -> bool:
    if (
        left["student_number"] is not None
        and left["student_number"] == right["student_number"]
    ):
        return True
    if left["dob"] is None or left["dob"] != right["dob"]:
        return False
    names = [
        "".join(filter(str.isalpha, (student["lastfirst"] or "").lower()))
        for student in (left, right)
    ]
    return all(names) and edit_distance(*names) <= 2


def test_duplicate_groups_match_brute_force_pairwise_comparison(
    spark, rough_source, source
):
    names = [
        "Doe, Jane",
        "DOE JANE!",
        "Doé, Jan",
        "Dé, Ja",
        "Roe, Mary",
        "",
        "-",
        None,
        None,
        "X",
        "Yz",
    ]
    source.add("students", rough_source.read("students"))
    source.add(
        "students",
        [
            {"id": -n, "lastfirst": name, "dob": day("2001-01-01")}
            for n, name in enumerate(names)
        ],
    )
    source.add(
        "students",
        [{"id": -20, "lastfirst": "Doe, Jane"}, {"id": -21, "lastfirst": "Doe, Jane"}],
    )

    pairs = [
        (a["id"], b["id"])
        for a, b in combinations(source.read("students"), 2)
        if _is_same_student(a, b)
    ]
    assert rows(
        duplicate_student_groups(spark, source.folder)
    ) == find_connected_components(pairs)


def test_households_span_districts_and_self_loops_form_singletons(spark, source):
    def make_relationships(*pairs) -> list[dict]:
        return [{"person_id": a, "relatedperson_id": b} for a, b in pairs]

    source.add_run(
        "relationship",
        "2020-01-01",
        make_relationships(("3", "2"), ("7", "7"), ("8", "")),
    )
    source.add_run(
        "relationship", "2020-01-01", make_relationships(("1", "3")), district=2
    )
    source.add(
        "students",
        [
            {"id": id_, "person_id": person_id}
            for id_, person_id in enumerate([2, 2, 3, 8, None])
        ],
    )
    assert rows(household_groups(spark, source.folder)) == [
        (1, 1, 3, 3),
        (2, 1, 3, 3),
        (3, 1, 3, 3),
        (7, 7, 1, 0),
    ]


def test_grade_review_keeps_latest_stored_grade(spark, source):
    base_grade = {
        "studentid": 1,
        "termid": 2900,
        "storecode": "Q1",
        "potentialcrhrs": 1.0,
    }
    grades = [
        {"dcid": 2, "grade": "F", "gpa_points": 0.0},
        {
            "dcid": 1,
            "grade": "A",
            "gpa_points": 4.0,
            "earnedcrhrs": 1.0,
            "datestored": day("2019-11-01"),
        },
        {
            "dcid": 3,
            "sectionid": 2,
            "grade": " f ",
            "gpa_points": 0.0,
            "potentialcrhrs": 3.0,
        },
        {
            "dcid": 4,
            "sectionid": 3,
            "gpa_points": float("nan"),
            "earnedcrhrs": float("inf"),
        },
        {"dcid": 5, "sectionid": 4, "gpa_points": 4.0, "excludefromgpa": 1},
    ]
    source.add("stored_grades", [base_grade | overrides for overrides in grades])
    assert rows(student_grade_review(spark, source.folder)) == [
        (1, "Q1", 4, 1, 1.0, 1.0)
    ]


def test_grading_effects_match_pandas_reference_fit(spark, rough_source):
    grades_pdf = pd.DataFrame(rough_source.read("stored_grades"))[
        ["studentid", "sectionid", "grade_percent"]
    ].dropna()
    mean = grades_pdf.grade_percent.mean()
    section_effect = 0
    for _ in range(10):
        student_effect = (
            (grades_pdf.grade_percent - mean - section_effect)
            .groupby(grades_pdf.studentid)
            .transform("mean")
        )
        section_effect = (
            (grades_pdf.grade_percent - mean - student_effect)
            .groupby(grades_pdf.sectionid)
            .transform("mean")
        )
    expected_pdf = (
        grades_pdf.assign(adjusted=mean + section_effect)
        .groupby("sectionid", as_index=False)
        .agg(
            grades=("adjusted", "size"),
            mean_percent=("grade_percent", "mean"),
            adjusted_percent=("adjusted", "max"),
        )
    )
    effects_df = section_grading_effects(spark, rough_source.folder, seats_per_salt=5)
    assert_same_rows(effects_df, pa.Table.from_pandas(expected_pdf))
