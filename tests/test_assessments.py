import pytest

from edulake.plans.assessments.landing import assessment_archive_landing
from edulake.plans.assessments.results import (
    assessment_results_load,
    assessment_student_roster,
)
from edulake.sources import assessment_files
from tests.support import (
    at,
    list_data_files,
    day,
    list_files,
    rows,
    stopped_before_publishing,
    values,
)

FIRST = "2019-10-01"
SECOND = "2019-10-02"
THIRD = "2019-10-03"
FALL_TERM = "Fall 2019-2020"
ROSTER_CSV = f"TermName,StudentID,SchoolName\n{FALL_TERM},1,North\n"


def read_landed_csvs(lake) -> dict[str, str]:
    files = list_data_files(lake, "assessments/csv")
    return {
        str(file.parent.relative_to(lake.path("assessments/csv"))): file.read_text()
        for file in files
    }


def test_landing_takes_term_label_from_first_valid_student_line(source, run, lake):
    # The truncated line and the line with extra fields are synthetic.
    students_csv = f'\N{BYTE ORDER MARK}StudentID,"TermName"\r\n1,"Spring\r\n\r\n2,{FALL_TERM}\r\n3,Winter\r\n4,\r\n5,{FALL_TERM},,'
    source.add_archive(
        FIRST,
        StudentsBySchool=students_csv,
        ClassAssignments="",
        ExportNotes="Finished.",
    )
    source.add_archive(
        SECOND,
        StudentsBySchool="TermName\n",
        AssessmentResults=f"TermName\n{FALL_TERM}",
    )

    files_df = run(assessment_archive_landing)
    assert rows(
        files_df,
        "downloaded_at",
        "good_lines",
        "bad_lines",
        "other_term_lines",
        "published_name",
    ) == [
        (at(FIRST), 0, 0, 0, "ClassAssignments/ClassAssignments_Fall_2019_2020.csv"),
        (at(FIRST), 3, 2, 2, "StudentsBySchool/StudentsBySchool_Fall_2019_2020.csv"),
        (at(SECOND), 0, 0, None, None),
        (at(SECOND), 1, 0, None, None),
    ]
    landed_csv = read_landed_csvs(lake)[
        "table_name=StudentsBySchool/term_label=Fall_2019_2020/district_id=1"
    ]
    assert landed_csv == f'StudentID,"TermName"\n2,{FALL_TERM}\n3,Winter\n4,\n'
    assert values(lake.read("quarantine/assessment_lines"), "line") == [
        '1,"Spring',
        f"5,{FALL_TERM},,",
    ]
    assert rows(
        lake.read("reports/assessment_archives"),
        "term_label",
        "other_term_lines",
        "missing_tables",
    ) == [
        (
            "Fall_2019_2020",
            2,
            ["AssessmentResults", "ProgramAssignments", "AccommodationAssignment"],
        ),
        (
            None,
            None,
            ["ProgramAssignments", "ClassAssignments", "AccommodationAssignment"],
        ),
    ]


def test_newer_download_overwrites_only_matching_partition(source, run, lake):
    source.add_archive(FIRST, StudentsBySchool=ROSTER_CSV, ClassAssignments=ROSTER_CSV)
    source.add_archive(FIRST, district=2, StudentsBySchool=ROSTER_CSV)
    source.add_archive(SECOND, StudentsBySchool=ROSTER_CSV.replace("Fall", "Winter"))
    run(assessment_archive_landing)
    csvs_before = read_landed_csvs(lake)

    updated_csv = ROSTER_CSV.replace("North", "South")
    source.add_archive(THIRD, StudentsBySchool=updated_csv)
    with stopped_before_publishing("landed_files"):
        run(assessment_archive_landing)
    run(assessment_archive_landing)
    assert read_landed_csvs(lake) == csvs_before | {
        "table_name=StudentsBySchool/term_label=Fall_2019_2020/district_id=1": updated_csv
    }

    files_before = list_files(lake.path("assessments"))
    run(assessment_archive_landing)
    assert list_files(lake.path("assessments")) == files_before


def test_large_file_is_split_into_part_files(source, run, lake, monkeypatch):
    monkeypatch.setattr(assessment_files, "LINES_PER_SLICE", 2)
    source.add_archive(
        FIRST,
        StudentsBySchool="TermName,StudentID\ncut\ncut\ncut\nFall,1\nWinter,2\nWinter,3\nFall,4",
    )

    counts = rows(
        run(assessment_archive_landing),
        "term_label",
        "good_lines",
        "bad_lines",
        "other_term_lines",
    )
    assert counts == [("Fall", 4, 3, 2)]
    parts = [
        file.read_text()
        for file in list_files(lake.path("assessments/csv"))
        if file.name.startswith("part-")
    ]
    valid_lines_by_slice = ["", "Fall,1\n", "Winter,2\nWinter,3\n", "Fall,4\n"]
    assert sorted(parts) == sorted(
        f"TermName,StudentID\n{lines}" for lines in valid_lines_by_slice
    )


def test_results_load_maps_columns_by_header_and_reports_malformed_values(
    source, run, lake
):
    results_csv = "TestScore,Subject,TestStartDate,StudentID,Subject\n"
    results_csv += '201,"Maths, ""A""",9/6/2019,1,x\nN/A,"",13/45/2019,,x\n7'
    source.add_archive(
        FIRST, StudentsBySchool=ROSTER_CSV, AssessmentResults=results_csv
    )

    assert rows(
        run(assessment_results_load),
        "term_label",
        "term_name",
        "subject",
        "test_date",
        "score",
    ) == [
        ("Fall_2019_2020", None, 'Maths, "A"', day("2019-09-06"), 201),
        ("Fall_2019_2020", None, None, None, None),
    ]
    malformed_df = lake.read("reports/malformed_result_values")
    assert rows(malformed_df, "column_name", "count") == [
        ("score", 1),
        ("test_date", 1),
    ]
    assert values(lake.read("quarantine/assessment_result_lines"), "line") == ["7"]


def test_roster_flags_untested_students(spark, source):
    results_csv = "StudentID,Subject\n1,Reading\n01,Reading\n1,Maths\n2,\n3,Reading"
    source.add_archive(
        FIRST,
        StudentsBySchool=f"{ROSTER_CSV}Other,2,\n{FALL_TERM},x,North",
        AssessmentResults=results_csv,
    )
    roster_df = assessment_student_roster(spark, source.folder)
    assert rows(
        roster_df,
        "student_number",
        "school_count",
        "subject_count",
        "class_count",
        "tested",
    ) == [
        (1, 1, 2, 0, True),
        (2, 0, 0, 0, False),
    ]


@pytest.mark.parametrize("label", ["Été", "é/" * 200], ids=["accents", "too long"])
def test_jobs_handle_path_unsafe_term_names(source, run, label):
    source.add_archive(
        FIRST, StudentsBySchool=f"TermName\n{label}", AssessmentResults="TestScore\n1"
    )
    assert values(run(assessment_archive_landing), "term_label") == [label] * 2
    assert values(run(assessment_results_load), "term_label") == [label]
