"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree labels a vector with a long string of random-hyperplane bits and keeps the labels sorted,
so that a prefix lookup is a range scan. A query descends to its longest matching prefix in every tree,
and all trees then ascend together, one bit at a time (Bawa, Condie and Ganesan, "LSH forest", WWW 2005).
The search stops once a vector as close as the current k-th best would have been found with the target
probability (Aumüller, Christiani, Pagh and Vesterli, ESA 2019). Recall therefore holds for any data
and size, while the cost adapts: low when neighbours are well separated, high when distances are similar.
"""

from math import acos, ceil, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from edulake.llm.arrays import run_starts, spans
from edulake.session import get_shuffle_partitions

# The bits above a label store its tree index, so that the whole forest fits in one sorted array.
_LABEL_BITS = 56
MAX_TREES = 255

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    recall: float = 0.95,
    trees: int = 128,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. ``score`` is the exact cosine similarity in double
    precision, ``rank`` starts at 1, and ties go to the smaller id. A query never matches its own id.
    Each true neighbour is found with a probability of at least ``recall``.

    Rows are hash-partitioned by id into blocks of about ``block_rows``, which also spreads duplicate
    vectors. Each task builds the forest for one block and searches it for one block of queries.

    A row is dropped if its id or vector is null, or if the vector is empty, zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the vector that sorts first. Other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1 or not 1 <= trees <= MAX_TREES:
        raise ValueError(
            f"k must be positive, recall a probability above 0, and trees from 1 to {MAX_TREES}"
        )
    vectors, queries = _deduplicate_vectors(vectors), _deduplicate_vectors(queries)
    num_vector_blocks, num_query_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (vectors, queries)
    )

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    vector_rows = vectors.withColumns(
        {"is_query": lit(False), "block": assign_block(num_vector_blocks)}
    )
    query_rows = queries.withColumns(
        {"is_query": lit(True), "query_block": assign_block(num_query_blocks)}
    )
    replicated = vector_rows.withColumn(
        "query_block", explode_blocks(num_query_blocks)
    ).unionByName(query_rows.withColumn("block", explode_blocks(num_vector_blocks)))
    candidates = (
        # Blocks are small but compute-heavy, so AQE must not coalesce their partitions by size.
        replicated.repartition(
            get_shuffle_partitions(replicated.sparkSession), "block", "query_block"
        )
        .groupBy("block", "query_block", "length")
        .applyInArrow(
            lambda block: _search_block(block, k, recall, trees, seed),
            _NEIGHBOUR_SCHEMA,
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Keep one valid vector per id, so that a heavily duplicated row cannot skew its block."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
    )


def _search_block(
    block: pa.Table, k: int, recall: float, trees: int, seed: int
) -> pa.Table:
    ids, vectors = _scaled_vectors_by_id(block.filter(pc.invert(block["is_query"])))
    query_ids, queries = _scaled_vectors_by_id(block.filter(block["is_query"]))
    results = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    if len(ids) and len(query_ids):
        forest = _Forest(vectors, trees, seed)
        for query_id, query, labels in zip(
            query_ids, queries, forest.labels_of(queries).T
        ):
            row_indices, scores = forest.search(
                query, labels, k, recall, excluded=ids == query_id
            )
            results["query_id"].append(np.full(len(row_indices), query_id))
            results["vec_id"].append(ids[row_indices])
            results["score"].append(scores)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _scaled_vectors_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, scaled by powers of two to avoid overflow when squaring."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    if not len(ids):
        return ids, np.empty((0, 0))
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)[first_indices]
        .astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return ids, np.ldexp(vectors, -exponents)


class _Forest:
    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.vectors, self.trees = vectors, trees
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], 64), np.float32
        )
        labels = self.labels_of(vectors)
        order = np.argsort(labels, axis=1)
        self.labels = np.take_along_axis(labels, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def labels_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the LSH label of each vector in each tree."""
        vectors = vectors.astype(np.float32)
        bits = np.stack(
            [
                np.packbits(vectors @ planes > 0, axis=1).view(np.uint64)[:, 0]
                for planes in self.planes
            ]
        )
        return (
            bits >> (64 - _LABEL_BITS)
            | np.arange(self.trees, dtype=np.uint64)[:, None] << _LABEL_BITS
        )

    def search(
        self,
        query: np.ndarray,
        labels: np.ndarray,
        k: int,
        recall: float,
        excluded: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the top ``k`` candidates, nearest first."""
        seen = excluded.copy()
        query_norm = np.sqrt(np.einsum("i,i", query, query))
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        low = high = self.labels.searchsorted(labels)
        for depth in range(self._longest_match(labels, low), -1, -1):
            shift = _LABEL_BITS - depth
            prefixes = labels >> shift
            new_low = self.labels.searchsorted(prefixes << shift)
            new_high = self.labels.searchsorted(prefixes + 1 << shift)
            candidates = self.rows[
                spans(
                    np.concatenate([new_low, high]),
                    np.concatenate([low - new_low, new_high - high]),
                )
            ]
            low, high = new_low, new_high

            candidates = np.sort(candidates[~seen[candidates]])
            candidates = candidates[run_starts(candidates)]
            seen[candidates] = True
            cosines = np.einsum("ij,j->i", self.vectors[candidates], query) / (
                self.norms[candidates] * query_norm
            )
            meets_cutoff = cosines >= (scores[-1] if len(top_rows) == k else -np.inf)
            top_rows = np.concatenate([top_rows, candidates[meets_cutoff]])
            scores = np.concatenate([scores, cosines[meets_cutoff]])
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            if (
                len(top_rows) == k
                and self._chance_to_miss(scores[-1], depth) <= 1 - recall
            ):
                break
        return top_rows, scores

    def _longest_match(self, labels: np.ndarray, positions: np.ndarray) -> int:
        """Return the longest matching prefix length in any tree. The best match is adjacent to an insertion point."""
        adjacent_labels = self.labels.take([positions - 1, positions], mode="clip")
        return max(_LABEL_BITS - int((adjacent_labels ^ labels).min()).bit_length(), 0)

    def _chance_to_miss(self, cosine: float, depth: int) -> float:
        collision_prob = 1 - acos(min(max(cosine, -1.0), 1.0)) / pi
        return (1 - collision_prob**depth) ** self.trees
