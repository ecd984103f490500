import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from edulake.llm.spot_signatures import COMMON_WORDS, SpotSigs
from tests.llm.support import documents, edited, generate_text, has_python_operator
from tests.support import rows


def _signatures(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word not in COMMON_WORDS
    ]
    anchored_chains = {
        (
            words[pos - 1],
            *[words[chain_pos] for chain_pos in content_positions[index : index + 2]],
        )
        for index, pos in enumerate(content_positions)
        if pos and words[pos - 1] in COMMON_WORDS
    }
    shingles = {tuple(words[max(pos - 1, 0) : pos + 2]) for pos in range(len(words))}
    return frozenset(anchored_chains or shingles or ([text] if text else []))


def test_signatures_follow_anchors_and_ignore_unanchored_boilerplate(spark):
    article = "The mayor spoke at a rally, and the crowd went home."
    pairs = [
        (article, f"Home | Sport | Login\n{article.upper()}\nPrivacy | Contact", 1.0),
        (article, article.replace("mayor", "judge"), 0.5),
        (article, "Der Hund und die Katze", 0.0),
        ("no anchors here", "no anchors there", 0.2),
        ("!!!", "???", 0.0),
        (None, "", 1.0),
        ("", article, 0.0),
    ]
    spot_sigs = SpotSigs(threshold=0.5)
    left = spot_sigs.signatures(col("a"))
    right = spot_sigs.signatures(col("b"))
    pairs_df = spark.createDataFrame(pairs, "a string, b string, expected double")
    scored_df = pairs_df.select(
        "expected", spot_sigs.likeness(left, right), spot_sigs.matches(left, right)
    )
    for expected, similarity, is_match in scored_df.collect():
        assert (similarity, is_match) == (expected, expected >= 0.5)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_partitioning_and_pruning_match_brute_force(spark, threshold):
    rng = random.Random(6)
    texts = [None, "", "...", "the a of", generate_text(rng, 60_000)]
    for n_words, n_copies in ((6, 12), (15, 12), (40, 400), (90, 12), (400, 12)):
        original = generate_text(rng, n_words)
        texts += [
            edited(rng, original, rng.randrange(2 + n_words // 6))
            for _ in range(n_copies)
        ]
    sig_sets = list(map(_signatures, texts))
    class_ids = [sig_sets.index(signatures) for signatures in sig_sets]
    all_pairs = combinations(sorted(set(class_ids)), 2)
    similarities = {
        (a, b): len(sig_sets[a] & sig_sets[b]) / len(sig_sets[a] | sig_sets[b])
        for a, b in all_pairs
    }

    docs_df = documents(
        spark, [*enumerate(texts), (0, None), (None, "...")], "signatures", "digest"
    )
    members_df, pairs_df = SpotSigs(threshold=threshold).find_matches(docs_df)
    assert rows(members_df) == [(0, 0), *enumerate(class_ids)]
    assert rows(pairs_df) == [
        (*pair, jaccard)
        for pair, jaccard in similarities.items()
        if jaccard >= threshold
    ]


def test_fingerprints_use_no_python_udfs_and_empty_input_has_no_matches(
    spark, data_dir
):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    assert not has_python_operator(SpotSigs().fingerprint_documents(docs_df))
    assert [
        rows(result_df) for result_df in SpotSigs().find_matches(docs_df.limit(0))
    ] == [[], []]
