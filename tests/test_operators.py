"""Test the distributed operators against single-machine reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, floor

from edulake.operators.components import connected_components
from edulake.operators.near_texts import fuzzy_match_texts
from edulake.operators.paging import with_page_number
from edulake.operators.rows import latest_per_key
from edulake.operators.sequences import with_previous_value
from edulake.operators.standings import with_rank_stats
from tests.brute_force import find_connected_components, edit_distance
from tests.support import rows, values


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1000)]
    edges += [(5000, leaf) for leaf in range(4000, 4900)]
    edges += [(-rng.randrange(1, 900), -rng.randrange(1, 900)) for _ in range(500)]
    edges += [(7777, 7777), (2**63 - 1, -(2**63)), (1, 0), (1, 0)]

    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert rows(connected_components(edges_df)) == find_connected_components(edges)


def _random_texts(alphabet: str, max_length: int) -> list[tuple[int, int, str]]:
    rng = random.Random(5)
    texts = {
        (
            rng.randrange(30),
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length))),
        )
        for _ in range(900)
    }
    return [(text_id, *text) for text_id, text in enumerate(sorted(texts))]


def _brute_force_near_pairs(texts) -> set[frozenset]:
    return {
        frozenset((id_a, id_b))
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(texts, 2)
        if block_a == block_b and edit_distance(text_a, text_b) <= 2
    }


def test_fuzzy_match_returns_exactly_the_pairs_within_edit_distance_two(spark):
    long_text = "ab" * 2000
    texts = _random_texts("aé𝔞", 9) + [
        (1000, 0, long_text),
        (1001, 0, f"x{long_text[:-1]}"),
        (1002, 1, long_text),
    ]
    pairs_df = fuzzy_match_texts(
        spark.createDataFrame(texts, "id bigint, block int, text string")
    )
    assert {frozenset(pair) for pair in rows(pairs_df)} == _brute_force_near_pairs(
        texts
    )


@pytest.mark.parametrize("texts_per_tile", [1, 2])
def test_fuzzy_match_splits_skewed_groups_without_losing_pairs(spark, texts_per_tile):
    texts = _random_texts("abé𝔞", 8)
    texts_df = spark.createDataFrame(texts, "id bigint, block int, text string")
    pairs = rows(fuzzy_match_texts(texts_df, texts_per_tile=texts_per_tile))
    assert {frozenset(pair) for pair in pairs} == _brute_force_near_pairs(texts)


@pytest.mark.parametrize("piece_length", [1, 7, 1000])
def test_previous_value_is_carried_across_buckets(spark, piece_length):
    rng = random.Random(2)
    series = [
        (key, step, rng.choice([None, None, None, step]))
        for key in ("a", "b", None)
        for step in range(100)
    ]
    expected, last_non_null = [], {}
    for key, step, value in series:
        expected.append((key, step, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value

    df = spark.createDataFrame(series, "key string, step int, value int")
    bucket = floor(col("step") / piece_length)
    result_df = with_previous_value(
        df, "before", col("value"), keys=["key"], order=["step"], piece=bucket
    )
    assert rows(result_df) == expected


def test_rank_stats_rank_ties_equally_and_skip_nulls(spark):
    df = spark.createDataFrame(
        [("a", 80), ("a", 80), ("a", 90), ("a", None), (None, 5)],
        "key string, value int",
    )
    assert rows(with_rank_stats(df, ["key"], "value")) == [
        ("a", 80, 1, 2, 3),
        ("a", 80, 1, 2, 3),
        ("a", 90, 2, 3, 3),
        ("a", None, None, None, None),
        (None, 5, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "size, pages", [(0, {}), (200, {1: 100, 2: 100}), (201, {1: 100, 2: 100, 3: 1})]
)
def test_every_page_but_the_last_is_full(spark, size, pages):
    assert (
        Counter(values(with_page_number(spark.range(size), "id", 100), "page_number"))
        == pages
    )


def test_page_numbers_do_not_depend_on_partitioning(spark):
    first_df, second_df = (
        with_page_number(spark.range(500).repartition(num_partitions), "id", 10)
        for num_partitions in (1, 7)
    )
    assert rows(first_df) == rows(second_df)


def test_latest_per_key_keeps_whole_row_and_orders_nulls_lowest(spark):
    versions = [(1, None, 9, "x"), (1, 2, 1, None), (1, 2, None, "y")]
    df = spark.createDataFrame(versions, "id int, a int, b int, c string")
    assert rows(latest_per_key(df, ["id"], ["a", "b"], versions=count("*"))) == [
        (1, 2, 1, None, 3)
    ]
