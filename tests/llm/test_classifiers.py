"""Tests for the quality and toxicity classifiers. The corrupted texts and insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from edulake.llm.abuse_signals import SIGNALS, Lexicon, compute_abuse_signals
from edulake.llm.quality import fit_quality_model
from edulake.llm.queries import quality_scores, toxicity_scores
from edulake.llm.toxicity import fit_toxicity_model
from edulake.llm.training import training_sample
from tests.llm.support import documents, generate_text
from tests.support import rows


def _make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def _corrupt_text(chance: random.Random, text: str) -> str:
    corrupt = chance.choice(
        [
            lambda word: f"{word} " * 6,
            lambda word: f"{word.upper()}?!",
            lambda word: f"{word} ~",
        ]
    )
    return " ".join(map(corrupt, text.split()))


def _add_insults(chance: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(
            chance.randrange(len(words)),
            "zorx" + chance.choice(["", "ed", "ing", "ish", "er"]),
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "fit, spoil, clean",
    [(fit_quality_model, _corrupt_text, 1), (fit_toxicity_model, _add_insults, 0)],
)
def test_model_classifies_unseen_texts_and_scores_edge_cases(spark, fit, spoil, clean):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(340)] + [
        generate_text(rng, 100_000)
    ]
    texts = [
        spoil(rng, text) if doc_id % 4 == 1 else text
        for doc_id, text in enumerate(texts)
    ]
    labels = [clean ^ (doc_id % 4 == 1) for doc_id in range(len(texts))]
    edge_cases = [(900, None), (901, ""), (901, ""), (None, " ")]
    docs = documents(
        spark,
        [*enumerate(texts), *edge_cases],
        "score",
        "features",
        "label",
        "row",
        "prediction",
    )

    model = fit(
        docs,
        _make_labels_df(
            spark,
            [*enumerate(labels[:300]), (0, clean), (900, None), (901, 7), (None, 1)],
        ),
    )
    scored = model.score(docs)
    assert scored.columns == docs.columns
    scores = [score for _, score in rows(scored, "doc_id", "score")]
    assert [round(score) for score in scores[300:-4]] == labels[300:]
    assert len(set(scores[-4:])) == 1 and all(0 <= score <= 1 for score in scores)
    assert rows(model.score(docs.limit(0)), "score") == []


@pytest.mark.parametrize("label, good, toxic", [(None, 0.5, 0.0), (0, 1 / 22, 0.0)])
def test_single_class_or_missing_labels_give_constant_score(spark, label, good, toxic):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)])
    labels = _make_labels_df(spark, [(doc_id, label) for doc_id in range(20)])
    for fit, expected in ((fit_quality_model, good), (fit_toxicity_model, toxic)):
        assert [
            score for (score,) in rows(fit(docs, labels).score(docs), "score")
        ] == pytest.approx([expected] * 20)


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = documents(
        spark, [(doc_id, f"text {min(doc_id, 10)}") for doc_id in range(50)]
    )
    labels = _make_labels_df(spark, [(doc_id, 1) for doc_id in range(500)])
    assert rows(training_sample(docs, labels, 100, 3), "doc_id") == [
        (doc_id,) for doc_id in range(11)
    ]
    assert training_sample(docs.limit(10), labels, 4, 3).count() == 4


def test_abuse_signals_detect_obfuscation_and_do_not_leak_across_texts():
    texts = pa.array(["You utter “1d10t”!!", "idiot", "you", None])
    signal_matrix = compute_abuse_signals(
        texts, Lexicon.of_words(["idiot"]), Lexicon.of_words([])
    )
    signals = dict(zip(SIGNALS, signal_matrix.T.tolist()))
    assert signals["listed_density"] == [1 / 3, 1, 0, 0]
    assert signals["second_person_proximity"] == [0.5, 0, 0, 0]
    for name in ("disguise_rate", "capital_rate", "exclamation_rate"):
        assert signals[name][0] > signals[name][1] == 0
    assert not signal_matrix[3].any()


@pytest.mark.parametrize(
    "query, label, least",
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.93)],
)
def test_queries_meet_minimum_per_class_recall_on_held_out_rows(
    spark, data_dir, query, label, least
):
    scored = query(spark, str(data_dir / "sf0.1")).toArrow()
    assert (
        scored.num_rows
        == pq.read_metadata(data_dir / "sf0.1" / "documents.parquet").num_rows
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in rows(scored, "doc_id", "held_out")
    )
    labelled = scored.filter(scored["held_out"]).join(
        pq.read_table(data_dir / "sf0.1" / "labels.parquet"), "doc_id"
    )
    outcomes = rows(labelled, label, "predicted")
    assert all(
        np.mean([y_pred == cls for y_true, y_pred in outcomes if y_true == cls])
        >= least
        for cls in (0, 1)
    )


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path, query):
    source_dir = data_dir / "sf0.001"
    labels = pq.read_table(source_dir / "labels.parquet")
    flipped = [
        row
        | {
            name: 1 - row[name]
            for name in ("quality", "toxic")
            if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
        }
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(source_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert rows(query(spark, str(tmp_path))) == rows(query(spark, str(source_dir)))
