"""Test typed record parsing against a reference parser, using random JSON with mismatched types."""

import json
import random

import pytest

from edulake.sources import extract_pages, feed_payloads
from edulake.sources.feeds import INCIDENTS
from edulake.sources.warehouse import Warehouse
from tests.brute_force import apply_schema
from tests.support import make_run_pages

SCALARS = [
    None,
    True,
    7,
    -7,
    2**31,
    2**63,
    5.0,
    "",
    "7",
    " 7",
    "é\n𝔞",
    "[1]",
    "{}",
    "2019-09-02",
    "2019-02-30",
]
FIELD_NAMES = [*INCIDENTS.schema, "ID", "é"]
NESTED_FIELD_NAMES = ["date", "staff_id", "action_id", "name", "minutes"]


def generate_json_object(rng: random.Random, field_names: list[str], depth: int) -> str:
    """Generate a random JSON object that may contain duplicate keys and values of any type."""

    def generate_value(depth: int) -> str:
        kind = (
            rng.choice(["scalar", "scalar", "object", "array"])
            if depth > 0
            else "scalar"
        )
        if kind == "object":
            return generate_json_object(rng, NESTED_FIELD_NAMES, depth - 1)
        if kind == "array":
            return f"[{', '.join(generate_value(depth - 1) for _ in range(rng.randrange(4)))}]"
        return json.dumps(rng.choice(SCALARS), ensure_ascii=rng.random() < 0.5)

    fields = [
        f'"{name}": {generate_value(depth)}'
        for name in rng.choices(field_names, k=rng.randrange(len(field_names) + 2))
    ]
    return f"{{{', '.join(fields)}}}"


@pytest.fixture(scope="module")
def records() -> list[str]:
    rng = random.Random(8)
    return [generate_json_object(rng, FIELD_NAMES, depth=3) for _ in range(1000)]


def assert_matches_reference_parse(parsed_df, records: list[str]) -> None:
    actual = (
        parsed_df.orderBy("position").select(*INCIDENTS.schema).toArrow().to_pylist()
    )
    assert actual == [
        apply_schema(json.loads(record), INCIDENTS.schema) for record in records
    ]


def test_feed_records_match_reference_parser(spark, source, records):
    body = f'{{"deleted_data": [{",".join(records[600:])}], "note": 1, "data": [{",".join(records[:600])}]}}'
    source.add_payload("incidents", None, "2020-01-01", body)
    payloads_df = feed_payloads.read_current_snapshots(
        Warehouse(spark, source.folder), "incidents"
    )
    assert_matches_reference_parse(
        feed_payloads.parse_typed_records(
            payloads_df, INCIDENTS.schema, with_deleted=True
        ),
        records,
    )


def test_extract_records_match_reference_parser(spark, source, records):
    count_page, data_page = make_run_pages("log", "2020-01-01", [{}] * len(records))
    envelopes = [
        f'{{"tables": {{"other": 5, "log": {{"id": 1}}, "log": {record}}}}}'
        for record in records
    ]
    source.add(
        "extract_pages",
        [count_page, data_page | {"body": f'{{"record": [{",".join(envelopes)}]}}'}],
    )
    parsed_df = extract_pages.read_current_records(
        Warehouse(spark, source.folder), "log", INCIDENTS.schema
    )
    assert_matches_reference_parse(parsed_df, records)
