import pytest

from edulake.cli import build_parser, find_jobs, main
from tests.support import at, day, make_membership_row, rows, values


def test_job_keyword_arguments_are_exposed_as_cli_options(source, lake, capsys):
    source.add_school()
    source.add(
        "membership",
        [make_membership_row(1, "2019-09-02"), make_membership_row(1, "2019-09-03")],
    )
    main(
        [
            "attendance_fact",
            source.folder,
            "--output",
            lake.folder,
            "--run-date",
            "2019-09-02",
        ]
    )
    assert values(lake.read("attend_student"), "date") == [day("2019-09-02")]
    assert "North" in capsys.readouterr().out


def test_report_is_published_under_job_name(source, lake):
    source.add(
        "membership",
        [
            make_membership_row(1, "2019-09-02", schoolid=1),
            make_membership_row(1, "2019-09-05", schoolid=2),
        ],
    )
    main(["school_transfer_flows", source.folder, "--output", lake.folder])
    assert rows(lake.read("reports/school_transfer_flows")) == [(1, 2, 1, 0, 3.0)]


def test_parses_list_and_timestamp_options():
    args = build_parser().parse_args(
        "feed_missing_days in --run-at 2020-01-02T03:00 --feeds a b".split()
    )
    assert (args.run_at, args.feeds) == (at("2020-01-02T03:00"), ["a", "b"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
