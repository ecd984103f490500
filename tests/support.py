"""Helpers for building small input tables and comparing results. All names and values in the tests are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from edulake.sinks.table import Lake, Release
from edulake.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Non-nullable columns (in addition to each table's first column), and tables that may contain duplicate rows.
_NON_NULL_COLUMNS = {
    "membership": {"schoolid", "calendardate"},
    "attendance": {"synced_at"},
    "extract_pages": {"source_table", "query_expression", "run_at", "page_number"},
    "feed_payloads": {"feed", "pulled_at", "school_name"},
    "assessment_files": {"downloaded_at", "file_name", "csv_text"},
    "table_polls": {"district_id", "table_id", "polled_at"},
}
_TABLES_ALLOWING_DUPLICATES = {
    "membership",
    "attendance",
    "extract_pages",
    "feed_payloads",
    "table_polls",
}

# JSON numbers whose text does not round-trip through a double.
EDGE_CASE_NUMBERS = [
    "12345678901234567.89",
    "12345678901234567891",
    "92.50",
    "1e400",
    "-0",
]

CODE_IDS = {
    code: code_id
    for code_id, code in enumerate(
        ["", *"ASHTEILDX", "true", "True", "A ", None], start=1
    )
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _inject_nulls(row: dict, nullable_cols: list[str]) -> dict:
    """Randomly set nullable columns to null, seeding from the row so that duplicate rows stay identical."""
    rng = random.Random(str(row))
    return row | {column: None for column in nullable_cols if rng.random() < 0.02}


class Source:
    """A directory of Parquet input tables. Each append writes a new file, as in a streaming file source."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._numbers = count(1)
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows: Iterable[dict]) -> None:
        """Append rows to a table. Omitted columns default to null."""
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, SCHEMAS[name].split(","))
            ]
        )
        path = f"{self.folder}/{name}.parquet/{next(self._numbers)}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), path)

    def read(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def roughened_copy_of(self, folder: Path) -> "Source":
        rng = random.Random(7)
        for name in SCHEMAS:
            table = pq.read_table(folder / f"{name}.parquet")
            nullable_cols = [
                column
                for column in table.column_names[1:]
                if column not in _NON_NULL_COLUMNS.get(name, ())
            ]
            rows = [_inject_nulls(row, nullable_cols) for row in table.to_pylist()]
            self.add(
                name,
                rows
                + (
                    rng.sample(rows, len(rows) // 10)
                    if name in _TABLES_ALLOWING_DUPLICATES
                    else []
                ),
            )
        return self

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet/*.parquet'"
                )
            return connection.sql(query).to_arrow_table()

    def add_school(self, schoolid: int = 1, abbreviation: str = "N") -> None:
        """Add a school with every attendance code in ``CODE_IDS`` for 2019-2020."""
        self.add(
            "schools",
            [
                {
                    "schoolid": schoolid,
                    "school_name": "North",
                    "school_abbrev": abbreviation,
                }
            ],
        )
        codes = [
            {
                "id": schoolid * 100 + code_id,
                "schoolid": schoolid,
                "yearid": 29,
                "att_code": code,
            }
            | {"presence_status_cd": "Absent" if code == "A" else "Present"}
            for code, code_id in CODE_IDS.items()
        ]
        self.add("attendance_code", codes)

    def add_payload(
        self,
        feed: str,
        feed_date: str | None,
        pulled_at: str,
        body,
        school: str = "North",
        copies=1,
    ):
        """Add a feed payload. ``body`` may be raw text, a list of non-deleted records, or a full response object."""
        if not isinstance(body, str | None):
            body = json.dumps({"data": body} if isinstance(body, list) else body)
        payload = {
            "payload_id": next(self._numbers),
            "feed": feed,
            "feed_date": feed_date and day(feed_date),
            "pulled_at": at(pulled_at),
            "school_name": school,
            "body": body,
        }
        self.add("feed_payloads", [payload] * copies)

    def add_run(self, table: str, run_at: str, records: list[dict], **options) -> None:
        self.add("extract_pages", make_run_pages(table, run_at, records, **options))

    def add_archive(
        self, downloaded_at: str, district: int = 1, **csv_texts: str
    ) -> None:
        archive = {"district_id": district, "downloaded_at": at(downloaded_at)}
        files = [
            archive | {"file_name": f"{name}.csv", "csv_text": text}
            for name, text in csv_texts.items()
        ]
        self.add("assessment_files", files)


def make_membership_row(studentid: int, on: str, schoolid: int = 1, **values) -> dict:
    row = {
        "studentid": studentid,
        "schoolid": schoolid,
        "yearid": 29,
        "calendardate": day(on),
        "grade_level": 3,
    }
    return row | values


def make_mark(
    mark_id: int, studentid: int, on: str, code: str | None, schoolid: int = 1, **values
) -> dict:
    return {
        "id": mark_id,
        "schoolid": schoolid,
        "yearid": 29,
        "studentid": studentid,
        "attendance_codeid": schoolid * 100 + CODE_IDS[code],
        "att_mode_code": "ATT_ModeDaily",
        "att_date": day(on),
        "synced_at": at(on),
    } | values


def term(abbreviation: str, first_day: str, last_day: str) -> dict:
    return {
        "yearid": 29,
        "abbreviation": abbreviation,
        "firstday": day(first_day),
        "lastday": day(last_day),
    }


def make_poll(
    poll_id: int,
    polled_at: str,
    last_modified: int | None,
    service_up: bool | None = True,
    district: int = 1,
) -> dict:
    return {
        "poll_id": poll_id,
        "district_id": district,
        "table_id": "assessmentresults",
        "polled_at": at(polled_at),
        "last_modified_time": last_modified,
        "service_up": service_up,
    }


def make_run_pages(
    table: str,
    run_at: str,
    records: list[dict],
    *,
    district=1,
    predicate="",
    announced=None,
) -> list[dict]:
    """Build the record count response and the data pages for one extract run."""
    bodies = [{"count": len(records) if announced is None else announced}]
    for start in range(0, len(records), 1000):
        bodies.append(
            {
                "record": [
                    {"tables": {table: record}}
                    for record in records[start : start + 1000]
                ]
            }
        )
    run = {
        "district_id": district,
        "source_table": table,
        "query_expression": predicate,
        "run_at": at(run_at),
    }
    return [
        run | {"page_number": n, "status_code": 200, "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    ]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[table[name].to_pylist() for name in columns or table.column_names]),
        key=_sort_key,
    )


def values(table: DataFrame, column: str) -> list:
    return [value for (value,) in rows(table.select(column))]


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), (left, right)


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, abs_tol=1e-9) if both_floats else left == right


def list_files(folder: str) -> set[Path]:
    return {
        path for path in Path(folder.removeprefix("file:")).rglob("*") if path.is_file()
    }


def list_data_files(lake: Lake, name: str) -> set[Path]:
    """Return the data files of a table or partition, asserting that at least one exists."""
    files = {
        file for file in list_files(lake.path(name)) if file.name.startswith("part-")
    }
    assert files
    return files


def list_partition_folders(lake: Lake, name: str) -> set[str]:
    return {
        str(file.parent.relative_to(lake.path(name)))
        for file in list_data_files(lake, name)
    }


@contextmanager
def stopped_before_publishing(table_name: str, edition: int = 1) -> Iterator[None]:
    """Inject a failure just before the table is published at version ``edition`` or later; assert the block raises."""
    original_publish = Release.publish

    def fail_or_publish(release: Release, *args, **kwargs):
        if any(
            name.endswith(table_name) and table.edition + 1 >= edition
            for name, table in release.tables.items()
        ):
            raise InterruptedError("stopped by the test")
        return original_publish(release, *args, **kwargs)

    with mock.patch.object(Release, "publish", fail_or_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
