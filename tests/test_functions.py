import csv
import json
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    parse_json,
    transform,
)

from edulake.functions import calendar, csv_lines, day_sets, names, predicates
from edulake.functions.json_records import (
    zip_raw_records,
    text_record_type,
    cast_fields,
)
from edulake.functions.json_values import (
    filled_names,
    json_type,
    select_json_fields,
    parse_json_strict,
    drop_json_fields,
)
from edulake.functions.values import finite, month_day_year, try_cast_strict
from tests.support import at, day, rows


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function and maps each input to its result."""

    def apply_column_function(func, inputs, data_type="string") -> dict:
        df = spark.createDataFrame([(value,) for value in inputs], f"input {data_type}")
        results = (
            df.select(func(col("input")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )
        return dict(zip(inputs, results))

    return apply_column_function


@pytest.mark.parametrize(
    "data_type, good, bad",
    [
        (
            "int",
            {"7": 7, "-007": -7},
            [" 7", "7\n", "+7", "7.0", "5e7", "", "K", "٧", "2147483648", None],
        ),
        ("bigint", {"2147483648": 2147483648}, ["9223372036854775808"]),
        ("boolean", {"true": True, "false": False}, ["True", "1", "t"]),
        (
            "date",
            {"2020-02-29": day("2020-02-29")},
            ["2011-02-30", "0000-00-00", "2019-9-1", "2019-09-01T00"],
        ),
        (
            "timestamp",
            {"2019-08-19T16:45:00Z": at("2019-08-19T16:45")},
            [
                "2019-08-19",
                "2019-08-19 16:45:00Z",
                "2019-08-19T24:00:00Z",
                "2019-08-19T16:45:00+01:00",
            ],
        ),
    ],
)
def test_try_cast_strict_casts_only_well_formed_strings(apply, data_type, good, bad):
    expected = good | dict.fromkeys(bad)
    assert apply(lambda text: try_cast_strict(text, data_type), expected) == expected


def test_month_day_year(apply):
    expected = {"9/6/2019": day("2019-09-06"), "09/06/2019": day("2019-09-06")}
    expected |= dict.fromkeys(
        ["13/45/2019", "2/30/2020", "9/6/19", "2019-09-06", "N/A"]
    )
    assert apply(month_day_year, expected) == expected


def test_finite(apply):
    numbers = [1.5, float("nan"), float("inf"), float("-inf")]
    assert list(apply(finite, numbers, "double").values()) == [1.5, None, None, None]


def test_parse_json_strict_requires_exactly_one_json_value(apply):
    # The malformed JSON strings are synthetic test data.
    malformed = [
        '{"a":1} x',
        '{"a":1}]}',
        '{"a":1},{"a":2}',
        '{"a":1',
        "{'a':1}",
        '{"a":1,}',
        "[1]",
        "",
        None,
    ]
    expected = {' {"a":1}\n': 1, '{"a":1,"a":2}': 2} | dict.fromkeys(malformed)
    assert (
        apply(lambda text: parse_json_strict(text, "struct<a: int>")["a"], expected)
        == expected
    )


@pytest.mark.parametrize(
    "declared, expected",
    [
        (
            "int",
            {
                "5": 5,
                '"5"': 5,
                "5.0": None,
                "5e0": None,
                "true": None,
                "[5]": None,
                "null": None,
            },
        ),
        (
            "string",
            {
                "2": "2",
                '"\\u00e9 "': "é ",
                '""': "",
                '"[1]"': "[1]",
                "[1]": None,
                "{}": None,
                "null": None,
            },
        ),
        ("boolean", {"true": True, '"false"': False, "1": None}),
        (
            {"n": "string"},
            {
                '{"n":"é"}': {"n": "é"},
                '{"n":[]}': {"n": None},
                json.dumps('{"n":1}'): {"n": None},
            },
        ),
        (
            [{"n": "int"}],
            {'[{"n":"1"},7]': [{"n": 1}, {"n": None}], '"[]"': None, "{}": None},
        ),
    ],
)
def test_cast_fields_applies_declared_type_to_last_duplicate_key(
    apply, declared, expected
):
    schema = {"field": declared}

    def cast_value(value):
        text = concat(lit('[{"field":"0","field":'), value, lit("}]"))
        text_records, variant_records = (
            from_json(text, f"array<{dtype}>")
            for dtype in (text_record_type(schema), "variant")
        )
        return cast_fields(
            zip_raw_records(text_records, variant_records, schema)[0], schema
        )[0]

    assert apply(cast_value, expected) == expected


def test_drop_json_fields_preserves_other_fields(apply):
    # The secrets are dummy values for testing.
    retained = {
        "[é]": '[say "hi"]\n\\',
        "n": 5,
        "quoted": "5",
        "none": None,
        "nested": {"a": [True, "é"]},
        "": "",
    }
    inputs = [
        json.dumps(retained),
        json.dumps({"ssn": "0"} | retained | {"Pw": {"old": "made up"}}),
    ]
    sanitized = apply(lambda text: drop_json_fields(text, names.is_sensitive), inputs)
    assert [json.loads(text) for text in sanitized.values()] == [retained, retained]


def test_json_type(apply):
    expected = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    expected |= {"[]": "array", '{"a":1}': "object"}
    assert apply(lambda text: json_type(parse_json(text)), expected) == expected


def test_csv_fields_match_stdlib_reader(apply):
    rng = random.Random(1)
    sample_fields = ["plain", "", " é ", '"a,b"', '"say ""hi"", go"', '""', '","']
    lines = [
        ",".join(rng.choices(sample_fields, k=rng.randint(2, 6))) for _ in range(100)
    ] + ['"x",' * 20_000]
    expected = {line: next(csv.reader([line])) for line in lines}
    assert (
        apply(
            lambda line: transform(csv_lines.split_fields(line), csv_lines.unquote),
            expected,
        )
        == expected
    )
    assert apply(csv_lines.count_fields, expected) == {
        line: len(fields) for line, fields in expected.items()
    }


def test_csv_line_splitting_and_unclosed_quotes(apply):
    text = "\N{BYTE ORDER MARK}\r\na,b\r\n\r\n \n1,2"
    assert apply(csv_lines.split_lines, [text, ""]) == {
        text: ["a,b", " ", "1,2"],
        "": [],
    }
    assert apply(csv_lines.count_fields, ['a,"b']) == {'a,"b': None}


def test_school_years(apply):
    def format_school_year(date_col):
        year = calendar.school_year(date_col)
        return concat_ws(
            " ",
            calendar.long_year_label(year),
            calendar.short_year_label(year),
            calendar.termid(year),
        )

    expected = {
        day("2019-06-30"): "2018-2019 18-19 2800",
        day("2019-07-01"): "2019-2020 19-20 2900",
        day("2008-09-01"): "2008-2009 08-09 1800",
        day("1999-09-01"): "1999-2000 99-00 900",
        day("1900-01-01"): "1899-1900 99-00 -9100",
    }
    assert apply(format_school_year, expected, "date") == expected
    assert [calendar.school_year_on(date) for date in expected] == [
        2018,
        2019,
        2008,
        1999,
        1899,
    ]


def test_local_dates_respect_daylight_saving_time(apply):
    expected = {
        at("2019-08-20T05:30"): day("2019-08-20"),
        at("2020-01-20T05:30"): day("2020-01-19"),
    }
    assert apply(calendar.local_day, expected, "timestamp") == expected
    assert calendar.local_yesterday(at("2020-02-04T03:00")) == day("2020-02-02")


def test_names(apply):
    stems = {
        "": "cc",
        "termid=gt=-3000;termid=le=-2900": "cc_qtermidgt-3000termidle-2900",
        "a_b==1": "cc_qab1",
    }
    assert (
        apply(lambda predicate: names.file_stem(lit("cc"), predicate), stems) == stems
    )
    sensitive = {
        "SSN": True,
        "Web_Password_2": True,
        "teacherloginpw": True,
        "ssn_given": False,
        "pwd": False,
    }
    assert apply(names.is_sensitive, sensitive) == sensitive
    assert apply(names.plain_name, ["O'Néill-2, Jo"]) == {"O'Néill-2, Jo": "onéilljo"}


@pytest.mark.parametrize(
    "text",
    [
        "termid>=1",
        "termid=ne=1",
        "termid==1;",
        "day==2019-02-30",
        "a b==1",
        "termid== 1",
    ],
)
def test_parse_conditions_rejects_invalid_predicate(text):
    with pytest.raises(ValueError):
        predicates.parse_conditions(text)


@pytest.mark.parametrize(
    "first, end", [(-70, 70), (-64, 64), (0, 1), (5, 5), (9, 3), (63, None), (None, 9)]
)
def test_date_range_bitmap_selects_exactly_the_dates_in_range(spark, first, end):
    def offset_to_date(offset):
        return None if offset is None else day("1970-01-01") + timedelta(days=offset)

    offsets = [offset for offset in range(-130, 130) if offset % 5 != 2]
    bitmaps_df = day_sets.aggregate_day_bitmaps(
        spark.createDataFrame(
            [(offset_to_date(offset),) for offset in offsets * 2], "date date"
        )
    )
    range_mask = day_sets.date_range_bitmap(
        col("block"),
        lit(offset_to_date(first)).cast("date"),
        lit(offset_to_date(end)).cast("date"),
    )
    in_range_df = day_sets.unpack_days(
        bitmaps_df.withColumn("days", col("days").bitwiseAND(range_mask))
    )

    expected = (
        []
        if first is None
        else [offset for offset in offsets if first <= offset < (end or 999)]
    )
    assert rows(in_range_df) == [(offset_to_date(offset),) for offset in expected]


def test_select_json_fields_keeps_last_values_regardless_of_formatting(apply):
    expected = {
        '{"a":"1","c":"2","b":"é","a":"3"}': '{"a":"3","b":"é"}',
        '{"c":",","a":":","b":""}': '{"a":":","b":""}',
        '{"a":"[1.50, {}]"}': '{"a":"[1.50, {}]"}',
        '{"a":"say \\"b\\"","c":"2"}': '{"a":"say \\"b\\""}',
        '{"a":92.50,"b":null,"c":"2"}': '{"a":92.50,"b":null}',
        '{"c":{"a":"1"},"b":["2"]}': '{"b":["2"]}',
        '{"a": "1"}': '{"a":"1"}',
        '{"c":"a"}': "{}",
        "{}": "{}",
        None: None,
    }
    assert (
        apply(lambda text: select_json_fields(text, lit(["a", "b"])), list(expected))
        == expected
    )


def test_filled_names_returns_distinct_keys_with_non_null_last_value(apply):
    expected = {
        '{"a":"1","é":{"b":2},"a":""}': ["a", "é"],
        '{"a":"1","b":null,"a":null,"b":"null"}': ["b"],
        "{}": [],
        None: None,
    }
    assert apply(filled_names, list(expected)) == expected
