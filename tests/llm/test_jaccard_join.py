import random
from fractions import Fraction
from itertools import combinations

import pytest

from edulake.llm import jaccard_join, rare_shingles
from edulake.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from edulake.llm.queries import near_duplicate_components
from tests.brute_force import find_connected_components
from tests.llm.support import documents, edited, run_reference_query, generate_text
from tests.support import assert_same_rows, rows


@pytest.fixture(autouse=True)
def lists_of_many_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_MEMBERS", 32)


def _shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def _brute_force_similar_pairs(
    shingle_sets: list[set], threshold: float
) -> dict[tuple[int, int], float]:
    return {
        (a, b): overlap / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= Fraction(str(threshold)) * (len(left) + len(right) - overlap)
    }


def _make_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)
    boilerplate = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE",
        "one two",
        "one\vtwo ",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x" * 50_000,
    ]
    texts += ["x" * 49_999 + "y", "\0", "\0\0", "a a a a a a a", "a a a a a a a a a"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 16))) for _ in range(150)]
    for num_words in (8, 12, 25, 40, 80, 200, 1500):
        text = original = generate_text(rng, num_words)
        texts += [
            edited(rng, original, rng.randrange(2 + num_words // 25)) for _ in range(15)
        ]
        texts += [text := edited(rng, text, 1 + num_words // 80) for _ in range(10)]
        texts += [
            f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(6)
        ]
    large_cluster_text = generate_text(rng, 90)
    texts += [edited(rng, large_cluster_text, rng.randint(1, 4)) for _ in range(600)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, boundary",
    [(3, 0.9, None), (5, 0.8, 70), (1, 0.5, 40), (2, 1.0, 0)],
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, width, threshold, boundary
):
    texts = _make_overlapping_texts()
    docs = documents(spark, enumerate(texts), "size", "id", "digest")
    groups = near_duplicate_groups(
        docs, shingle_words=width, threshold=threshold, size_boundary=boundary
    )
    shingle_sets = [_shingles(text, width) for text in texts]
    components = find_connected_components(
        [
            *_brute_force_similar_pairs(shingle_sets, threshold),
            *[(i, i) for i in range(len(shingle_sets))],
        ]
    )
    assert rows(groups) == [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id, _ in components
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = _make_overlapping_texts()
    membership, pairs = similar_pairs(
        documents(spark, enumerate(texts)), shingle_words=2, size_boundary=64
    )
    shingle_sets = [_shingles(text, 2) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert rows(membership) == list(enumerate(class_ids))
    edges = _brute_force_similar_pairs(shingle_sets, 0.8).items()
    assert rows(pairs) == [
        (a, b, similarity)
        for (a, b), similarity in edges
        if (class_ids[a], class_ids[b]) == (a, b)
    ]


def test_keeps_one_id_per_group_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    full, medium, short = (" ".join(words[:count]) for count in (14, 12, 10))
    data = [
        (-5, full),
        (-5, full),
        (2**62, medium),
        (2**62, medium),
        (7, short),
        (None, full),
        (8, None),
        (9, None),
    ]
    deduped = drop_near_duplicates(
        documents(spark, data, "component_id").select("text", "component_id", "doc_id")
    )
    assert deduped.columns == ["text", "component_id", "doc_id"]
    assert rows(deduped, "doc_id") == [(-5,), (-5,), (7,), (8,), (9,), (None,)]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_bucket_count_scales_with_corpus_without_affecting_groups(spark, monkeypatch):
    rng = random.Random(4)
    texts = [generate_text(rng, 300) for _ in range(20)]
    docs = documents(spark, enumerate(texts + [f"{text} more" for text in texts]))
    monkeypatch.setattr(rare_shingles, "_TEXT_BYTES_PER_BUCKET", 200)
    assert rare_shingles.bucket_count(
        docs.union(docs)
    ) >= 2 * rare_shingles.bucket_count(docs)
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id") == [
        (i, i % 20) for i in range(40)
    ]


def test_size_boundary_enumerates_small_sets_with_long_posting_lists_and_scans_large_sets(
    spark,
):
    def compute_boundary(*classes) -> int:
        return choose_size_boundary(
            spark.createDataFrame(
                classes, "size long, prefix array<long>, postings double"
            )
        )

    assert compute_boundary((10, [1, 2, 3], 9e4), (5000, list(range(500)), 9e4)) == 16
    assert compute_boundary((5000, list(range(500)), 1e3)) == 0


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_query(data_dir / "sf0.01", "near_duplicate_components")
    assert_same_rows(
        near_duplicate_components(spark, str(data_dir / "sf0.01")), expected
    )
