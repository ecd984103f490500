"""Tests for the corpus pipeline. The injected documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from edulake.scratch import materialize
from tests.support import rows


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    labelled = pq.read_table(input_dir / "documents.parquet").join(
        pq.read_table(input_dir / "labels.parquet"), "doc_id"
    )
    lines_by_prefix = {
        line[:20]: line
        for row in labelled.sort_by("doc_id").to_pylist()
        if (row["lang"], row["quality"], row["toxic"]) == ("en", 1, 0)
        for line in row["text"].split("\n")
        if len(line) > 900
    }
    original, boilerplate, *clean_texts = list(lines_by_prefix.values())[:12]
    boilerplate = boilerplate[:80]
    texts = {
        doc_id: f"{text}\n{boilerplate}"
        for doc_id, text in enumerate(clean_texts, start=10)
    } | {
        1: " ".join(f"{word}###" for word in clean_texts[0].split()),
        2: f"You stupid idiot. {clean_texts[1][:300]} What a pathetic moron.",
        3: boilerplate,
        4: original,
        5: original,
        6: f"{original} And more.",
        7: None,
        8: "",
        9: " ".join(clean_texts * 30),
        None: original,
    }
    docs_df = spark.createDataFrame(
        [*texts.items(), (4, original), (5, original)], "doc_id long, text string"
    )
    docs_df = docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'s' AS source",
        "bigint(NULL) AS n_chars",
        "1 AS score",
    )

    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, [{1}, {2}, {3}, {5, 6}]):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(input_dir))),
            remaining_ids - removed_ids,
        )
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert {doc_id for (doc_id,) in rows(docs_df, "doc_id")} == remaining_ids
    assert [
        doc_id
        for doc_id, text in rows(docs_df, "doc_id", "text")
        if boilerplate in text
    ] == [19]
    assert all(len(text) == length for text, length in rows(docs_df, "text", "n_chars"))
    assert {
        doc_id
        for (doc_id,) in rows(
            corpus_pipeline.pack(spark, docs_df, str(input_dir)), "doc_id"
        )
    } == remaining_ids - {None}


def test_empty_corpus_produces_no_pieces(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(data_dir / "sf0.001" / name)),
            tmp_path / name,
        )
    assert (
        rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id") == []
    )
