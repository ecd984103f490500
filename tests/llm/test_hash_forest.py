import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from edulake.llm.hash_forest import find_nearest_neighbours
from edulake.llm.queries import embedding_neighbours
from tests.support import rows


def _table(spark, vectors):
    return spark.createDataFrame(list(vectors), "vec_id long, embedding array<double>")


def _compute_recall(neighbours, vectors: np.ndarray, step: int) -> float:
    """Return recall@5, asserting that each query has five ranked neighbours with correct cosine similarities."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours, hits = rows(neighbours), 0
    assert [row[:2] for row in neighbours] == [
        (query, rank)
        for query in range(0, len(normalized), step)
        for rank in range(1, 6)
    ]
    for (query, rank, vec_id, score), prev_row in zip(neighbours, [None, *neighbours]):
        cosines = normalized @ normalized[query]
        cosines[query] = -2
        assert score == pytest.approx(cosines[vec_id], abs=1e-12) and (
            rank == 1 or score <= prev_row[3]
        )
        hits += cosines[vec_id] >= np.sort(cosines)[-5]
    return hits / len(neighbours)


def test_query_recall_is_at_least_90_percent(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    neighbours = embedding_neighbours(spark, str(data_dir / "sf0.1"))
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        _compute_recall(neighbours, np.array(embeddings["embedding"].to_pylist()), 50)
        >= 0.9
    )


@pytest.mark.parametrize("recall", [0.9, 1.0])
def test_meets_target_recall_across_blocks_of_clustered_vectors(spark, recall):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=1500)] + 0.4 * rng.normal(
        size=(1500, 24)
    )
    df = _table(spark, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), recall=recall, trees=16, block_rows=200
    )
    assert _compute_recall(neighbours, vectors, 5) >= recall


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [
        (0, [1.0, 0.0]),
        (9, [3.0, 0.0]),
        (9, [3.0, 0.0]),
        (4, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    df = _table(
        spark,
        [
            *vectors,
            (3, [1.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, start=10),
        ],
    )
    df = df.selectExpr("*", "1 AS block", "'x' AS score")
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id IN (0, 3) OR vec_id >= 10")
    )
    assert rows(neighbours) == [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 2, -1.0)]
    assert (
        rows(find_nearest_neighbours(df.limit(0), df))
        == rows(find_nearest_neighbours(df, df.limit(0)))
        == []
    )


def test_ranks_identical_vectors_by_id_across_blocks(spark):
    df = _table(spark, [(vec_id, [0.3, -0.7, 0.11] * 7) for vec_id in range(500)])
    neighbours = find_nearest_neighbours(df, df.filter("vec_id = 2"), block_rows=50)
    assert rows(neighbours, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_duplicate_id_uses_minimum_vector_regardless_of_row_order(spark):
    vectors = [(0, [1.0, 0.0]), (1, [5.0, 0.0]), (1, [0.0, 2.0])]
    for ordered_vectors in (vectors, vectors[::-1]):
        df = _table(spark, ordered_vectors).coalesce(1)
        assert rows(find_nearest_neighbours(df, df)) == [(0, 1, 1, 0.0), (1, 1, 0, 0.0)]
