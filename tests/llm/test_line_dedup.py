from edulake.llm.line_dedup import drop_repeated_lines
from edulake.llm.queries import repeated_line_removal
from tests.llm.support import documents, run_reference_query
from tests.support import assert_same_rows, rows

BOILERPLATE_LINE = "é" * 39 + "x"


def test_long_line_shared_by_five_documents_is_kept_only_in_last(spark):
    short, rare = "y" * 39, "z" * 40
    data = [
        (1, f"first\n \t{BOILERPLATE_LINE}\r\n{short}\n\n{BOILERPLATE_LINE}"),
        (2, f"{'é' * 39}X"),
        (3, f"{BOILERPLATE_LINE}\n{short}\n{rare}\n{rare}\n"),
        (4, f"{short}\n{rare}\n{BOILERPLATE_LINE}"),
        (4, f"{short}\n{rare}\n{BOILERPLATE_LINE}"),
        (5, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{short}\n{rare}"),
        (6, f"{BOILERPLATE_LINE.upper()}\n{short}\n{rare}"),
        (7, None),
        (8, ""),
        (None, f"{BOILERPLATE_LINE}\n{rare}"),
    ]
    deduped = drop_repeated_lines(
        documents(spark, data, "row", "lines", "dropped", "n_lines")
    )
    assert rows(deduped, "doc_id", "text", "n_lines", "n_dropped") == [
        (1, f"first\n{short}\n", 5, 2),
        (2, "", 1, 1),
        (3, f"{short}\n{rare}\n{rare}\n", 5, 1),
        *[(4, f"{short}\n{rare}", 3, 1)] * 2,
        (*data[5], 4, 0),
        (*data[6], 3, 0),
        (7, "", 1, 0),
        (8, "", 1, 0),
        (*data[9], 2, 0),
    ]
    assert set(rows(deduped, "row", "lines", "dropped")) == {("extra",) * 3}


def test_handles_very_long_text_and_empty_input(spark):
    data = [
        (0, f"{BOILERPLATE_LINE}\nown\n" * 100_000),
        *[(doc_id, BOILERPLATE_LINE) for doc_id in range(1, 5)],
    ]
    assert rows(drop_repeated_lines(documents(spark, data)))[0] == (
        0,
        "own\n" * 100_000,
        200_001,
        100_000,
    )
    assert rows(drop_repeated_lines(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_query(data_dir / "sf0.01", "repeated_line_removal")
    assert_same_rows(repeated_line_removal(spark, str(data_dir / "sf0.01")), expected)


def test_drops_repeated_lines_per_row_when_texts_share_an_id(spark):
    data = [(1, "shared\nown"), (1, "other\nshared"), (1, "third\ntext"), (2, "shared")]
    deduped = drop_repeated_lines(documents(spark, data), min_length=1, min_documents=2)
    assert rows(deduped, "doc_id", "text") == [
        (1, "other"),
        (1, "own"),
        (1, "third\ntext"),
        (2, "shared"),
    ]
