import os
import zipfile

import pytest

from edulake.sources.intake import (
    poll_tables,
    read_record_files,
    build_schools_table,
    unpack_archives,
)
from tests.support import at, rows


def touch(path, modified_at: str) -> None:
    os.utime(path, (at(modified_at).timestamp(),) * 2)


def test_archives_are_unpacked_into_file_rows(spark, tmp_path):
    path = tmp_path / "district_id=7" / "export.zip"
    path.parent.mkdir()
    text = "\N{BYTE ORDER MARK}TermName\r\nÉté\r\n"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("export")
        archive.writestr("export/StudentsBySchool.csv", text)
    touch(path, "2019-12-05T09:00")
    assert rows(unpack_archives(spark, tmp_path)) == [
        (7, at("2019-12-05T09:00"), "StudentsBySchool.csv", text)
    ]


def test_json_array_files_are_read_with_explicit_schema(spark, tmp_path):
    (tmp_path / "terms.json").write_text(
        '[{"id": "1", "name": "Q1"},\n {"id": "x", "name": [], "other": 2}]'
    )
    schema = {"id": "bigint", "name": "string"}
    assert rows(read_record_files(spark, tmp_path, schema)) == [(1, "Q1"), (None, None)]

    # The truncated file is synthetic test data.
    (tmp_path / "cut.json").write_text('[{"id": "2"')
    with pytest.raises(Exception, match="cut.json"):
        read_record_files(spark, tmp_path, schema).collect()


def test_poll_returns_latest_modification_time_per_table(spark, tmp_path):
    table_dir = tmp_path / "district_id=7" / "table_id=attendance"
    table_dir.mkdir(parents=True)
    for modified_at in ("2020-01-01", "2020-01-02"):
        (table_dir / modified_at).write_text("rows")
        touch(table_dir / modified_at, modified_at)

    (poll,) = rows(poll_tables(spark, tmp_path, at("2020-01-03")))
    assert poll[1:] == (
        7,
        "attendance",
        at("2020-01-03"),
        at("2020-01-02").timestamp() * 1000,
        True,
    )


def test_schools_table_is_built_from_config(spark):
    config = {
        "school_abbrev": ["N", "S"],
        "schoolid": [1, 2],
        "school_name": ["North", "South"],
    }
    assert rows(build_schools_table(spark, config)) == [
        (1, "North", "N"),
        (2, "South", "S"),
    ]
