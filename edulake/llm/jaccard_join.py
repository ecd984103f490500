"""Group near-duplicate documents with an exact, size-aware set similarity join on word shingles.

Small sets generate candidate pairs by enumerating fixed-size subsets, large sets use an inverted index
of single shingles, and a cost estimate sets the boundary between them. See Deng, Tao and Li,
"Overlap set similarity joins with theoretical guarantees", SIGMOD 2018. Both use prefix filtering:
only the rarest shingles of a set are indexed, with no false negatives.

Grouping avoids enumerating all pairs within a group. Each member of a posting list is first compared
with the list's centre, and only members that remain unconnected are compared with each other.
"""

import logging
from fractions import Fraction
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from edulake.llm.arrays import Ragged, make_batched_udf
from edulake.llm.rare_shingles import shingle_profiles
from edulake.llm.words import shingle_sets
from edulake.operators.components import connected_components
from edulake.operators.joins import broadcast_if_small, null_safe_join
from edulake.operators.rows import with_costly_column
from edulake.scratch import materialize

log = logging.getLogger(__name__)

_SUBSET_SIZE = 2
# Shuffling and joining one posting takes microseconds, about as long as scanning this many postings.
_ENTRY_COST = 256
# Long posting lists are split across tasks, in tiles of about this many members.
_TILE_MEMBERS = 2048
_BITMAP_WORDS = 16


class _Index(NamedTuple):
    """The ``profiles`` of all documents, the candidate ``classes``, and their posting lists and shingle sets."""

    share: Fraction
    profiles: DataFrame
    classes: DataFrame
    members: DataFrame
    sets: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    size_boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's set holds its distinct shingles
    of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents match
    if the Jaccard similarity of their sets is at least ``threshold``, and ``component_id`` is the smallest
    id in the connected component. Shingles are compared by 64-bit hashes. Sets smaller than
    ``size_boundary`` enumerate subsets; the boundary defaults to a cost-based choice and never affects the result.

    Null or blank text has no shingles and matches nothing. Rows with a null id are dropped,
    duplicate input rows produce duplicate output rows, and other columns are ignored.
    """
    min_jaccard, profiles, classes, members, sets = _build_index(
        docs, shingle_words, threshold, size_boundary
    )
    centre_pairs = materialize(
        _verify_pairs(_centre_candidate_pairs(members, min_jaccard), sets, min_jaccard)
    )
    remaining_pairs = _verify_pairs(
        _unconnected_candidate_pairs(members, centre_pairs, sets, min_jaccard),
        sets,
        min_jaccard,
    )
    components = connected_components(
        centre_pairs.select("a", "b")
        .filter("a != b")
        .union(remaining_pairs.select("a", "b"))
    )

    class_components = classes.join(
        components.select(col("node").alias("id"), "component"), "id", "left"
    )
    return null_safe_join(
        profiles,
        class_components.select("digest", "id", "component"),
        ["digest"],
        "left",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "id", "doc_id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    size_boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, using the same matching rules as :func:`near_duplicate_groups`.

    Documents with the same non-empty set form an equivalence class, identified by its smallest id. Returns the
    membership (``doc_id``, ``class_id``) and all matching class pairs (``class_a`` < ``class_b``, ``similarity``).
    """
    min_jaccard, profiles, classes, members, sets = _build_index(
        docs, shingle_words, threshold, size_boundary
    )
    singletons = members.join(sets.select("id", "bitmap"), "id").withColumns(
        {"tile": _assign_tile(), "hub": col("id"), "is_apart": lit(True)}
    )
    pairs = _verify_pairs(
        _scan_posting_lists(singletons, min_jaccard), sets, min_jaccard
    ).toDF("class_a", "class_b", "similarity")
    membership = null_safe_join(
        profiles, classes.select("digest", "id"), ["digest"], "left"
    )
    return (
        membership.select("doc_id", coalesce("id", "doc_id").alias("class_id")),
        pairs,
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop rows whose near-duplicate group contains a smaller ``doc_id``, preserving all columns."""
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    duplicate_ids = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def choose_size_boundary(classes: DataFrame) -> int:
    """Return the set size at which switching from subset enumeration to posting list scans minimises total cost.

    The subset count is quadratic in the prefix length, but subsets rarely match by chance. Each posting
    list costs one entry plus a full scan. Sizes are bucketed by powers of two, so at most 64 rows are collected.
    """
    prefix_length = F.size("prefix").cast("double")
    enumeration_cost = _ENTRY_COST * prefix_length * (prefix_length - 1) / 2
    scan_cost = (
        (_ENTRY_COST * prefix_length + col("postings"))
        * (prefix_length - 1)
        / prefix_length
    )
    savings = classes.groupBy(floor(log2("size")).alias("power")).agg(
        F.sum(scan_cost - enumeration_cost)
    )

    boundary, best_saving, total_saving = 0, 0.0, 0.0
    for power, saving in sorted(savings.collect()):
        total_saving += saving
        if total_saving > best_saving:
            boundary = 2 ** (power + 1)
            best_saving = total_saving
    return boundary


def _build_index(
    docs: DataFrame, shingle_words: int, threshold: float, size_boundary: int | None
) -> _Index:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold lies above 0 and at most at 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )

    profiles = materialize(
        shingle_profiles(docs, shingle_words, min_jaccard, _SUBSET_SIZE)
    )
    classes = materialize(_group_identical_sets(profiles))
    boundary = choose_size_boundary(classes) if size_boundary is None else size_boundary
    log.info("Sets of fewer than %d shingles enumerate subsets", boundary)
    members = materialize(
        _posting_list_members(
            _build_postings(classes, boundary, min_jaccard), min_jaccard
        )
    )

    candidate_ids = broadcast_if_small(
        materialize(members.select(col("id").alias("doc_id")).distinct())
    )
    sets = materialize(
        _build_shingle_sets(
            docs.join(candidate_ids, "doc_id", "left_semi"), shingle_words
        )
    )
    return _Index(min_jaccard, profiles, classes, members, sets)


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    profile_aggs = [
        F.first(name).alias(name) for name in ("size", "unshared", "prefix", "postings")
    ]
    return (
        profiles.filter(F.size("prefix") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), *profile_aggs)
    )


def _build_postings(
    classes: DataFrame, boundary: int, min_jaccard: Fraction
) -> DataFrame:
    """Build the inverted index postings for each set.

    ``missed`` counts the set's shingles known to be absent from a candidate whose first shared key is this one.
    """
    size, unshared = col("size"), col("unshared")
    min_overlap = expr(
        f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) div {min_jaccard.denominator}"
    )

    def make_posting(key: Column, num_skipped: Column) -> Column:
        return struct(key.alias("key"), (unshared + num_skipped).alias("missed"))

    def make_subset_postings(last: Column, index: Column) -> Column:
        return transform(
            F.slice("prefix", 1, index),
            lambda first: make_posting(xxhash64(first, last), index - 1),
        )

    subset_postings = flatten(transform("prefix", make_subset_postings))
    shingle_postings = transform(
        F.slice("prefix", 1, (size - min_overlap + 1 - unshared).cast("int")),
        make_posting,
    )
    # Small sets also need single-shingle postings if they could match a large set, or match on just one shingle.
    needs_shingle_postings = (
        size * min_jaccard.denominator >= boundary * min_jaccard.numerator
    ) | (min_overlap < _SUBSET_SIZE)
    small_set_postings = classes.filter(size < boundary).select(
        "id", "size", inline(subset_postings)
    )
    return small_set_postings.union(
        classes.filter(needs_shingle_postings).select(
            "id", "size", inline(shingle_postings)
        )
    )


def _posting_list_members(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the postings of lists with multiple members, each with its list's ``length`` and ``centre``.

    The centre is the member with the fewest rarer shingles, which among edited copies is the original.
    Other members are pruned if their maximum overlap is too low to match even the smallest candidate.
    """
    size = col("size")
    max_overlap = col("size") - col("missed")
    # The smaller set of a matching pair must have enough remaining shingles to match a set of its own size.
    list_stats = postings.groupBy("key").agg(
        count("*").alias("length"),
        F.min(struct("missed", "id", "size")).alias("centre"),
        F.min(when(_meets_threshold(max_overlap, 2 * size, min_jaccard), size)).alias(
            "smallest"
        ),
    )
    members = null_safe_join(
        postings,
        list_stats.filter((col("length") > 1) & col("smallest").isNotNull()),
        ["key"],
    )
    return members.filter(
        _meets_threshold(max_overlap, size + col("smallest"), min_jaccard)
        | (col("id") == col("centre.id"))
    )


def _build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's ``shingles`` and an XOR ``bitmap`` in which every shingle flips one bit."""
    num_bits = 64 * _BITMAP_WORDS

    def build_sets_and_bitmaps(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        bit_indices = sets.owners * num_bits + (sets.values % num_bits).view(np.int64)
        bitmap_words = np.zeros(len(texts) * _BITMAP_WORDS, np.int64)
        np.bitwise_xor.at(bitmap_words, bit_indices >> 6, 1 << (bit_indices & 63))
        shingles = sets._replace(values=sets.values.view(np.int64))
        bitmaps = Ragged.of_sizes(bitmap_words, np.full(len(texts), _BITMAP_WORDS))
        return pa.StructArray.from_arrays(
            [shingles.to_lists(), bitmaps.to_lists()], ["shingles", "bitmap"]
        )

    set_and_bitmap = make_batched_udf(
        build_sets_and_bitmaps, "shingles array<long>, bitmap array<long>"
    )("text")
    return docs.select(col("doc_id").alias("id"), inline(array(set_and_bitmap)))


def _meets_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets that share ``overlap`` shingles, with sizes summing to ``total_size``, are similar."""
    return (
        overlap.cast("long") * (min_jaccard.numerator + min_jaccard.denominator)
        >= total_size.cast("long") * min_jaccard.numerator
    )


def _passes_positional_filter(
    left: Column, right: Column, min_jaccard: Fraction
) -> Column:
    max_overlap = least(left["size"] - left["missed"], right["size"] - right["missed"])
    return _meets_threshold(max_overlap, left["size"] + right["size"], min_jaccard)


def _centre_candidate_pairs(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    is_centre = col("id") == col("centre.id")
    return (
        members.filter(
            is_centre
            | _passes_positional_filter(
                struct("size", "missed"), col("centre"), min_jaccard
            )
        )
        .groupBy(col("id").alias("a"), col("centre.id").alias("b"))
        .agg(F.max("length").alias("length"))
    )


def _unconnected_candidate_pairs(
    members: DataFrame, centre_pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the candidate pairs in each posting list that are not already connected through a centre.

    A set's ``hub`` is the centre of the longest list among the centres it is known to match. Sets with the
    same hub are already connected, so only those whose hub differs from their list centre's need to scan the list.
    """
    hubs = centre_pairs.groupBy(col("a").alias("id")).agg(
        max_by("b", struct("length", "b")).alias("hub")
    )
    sets_with_hubs = sets.join(hubs, "id", "left").select(
        "id", "bitmap", coalesce("hub", "id").alias("hub")
    )
    is_centre = col("id") == col("centre.id")
    centre_hubs = (
        members.filter(is_centre)
        .join(hubs, "id")
        .select("key", _explode_tiles(), col("hub").alias("main_hub"))
    )
    members = (
        members.filter(~is_centre)
        .join(sets_with_hubs, "id")
        .withColumn("tile", _assign_tile())
    )
    members = members.join(centre_hubs, ["key", "tile"]).withColumn(
        "is_apart", col("hub") != col("main_hub")
    )
    return _scan_posting_lists(members, min_jaccard)


def _assign_tile() -> Column:
    return pmod(xxhash64("id"), ceil(col("length") / _TILE_MEMBERS))


def _explode_tiles() -> Column:
    return explode(sequence(lit(0), ceil(col("length") / _TILE_MEMBERS) - 1)).alias(
        "tile"
    )


def _scan_posting_lists(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Generate candidate pairs between each ``is_apart`` member and members of its list with a different hub."""
    member = struct("id", "size", "missed", "bitmap", "hub", "is_apart")
    postings = members.select("key", "tile", member.alias("other"))
    probes = members.filter("is_apart").select(
        "key", _explode_tiles(), member.alias("one")
    )

    left, right = col("one"), col("other")
    total_size = left["size"] + right["size"]
    # The Hamming distance between the bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = reduce(
        add,
        [
            bit_count(left["bitmap"][i].bitwiseXOR(right["bitmap"][i]))
            for i in range(_BITMAP_WORDS)
        ],
    )
    return (
        probes.join(postings, ["key", "tile"])
        .filter(
            (left["hub"] != right["hub"])
            & (~right["is_apart"] | (left["id"] < right["id"]))
        )
        .filter(
            _passes_positional_filter(left, right, min_jaccard)
            & _meets_threshold(
                shiftright(total_size - hamming_distance, 1), total_size, min_jaccard
            )
        )
        .select(
            least(left["id"], right["id"]).alias("a"),
            greatest(left["id"], right["id"]).alias("b"),
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose full sets meet the threshold, and add their Jaccard ``similarity``."""
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(
            sets.select(col("id").alias(side), col("shingles").alias(f"set_{side}")),
            side,
        )
    overlap = col("overlap")
    total_size = F.size("set_a") + F.size("set_b")
    return (
        with_costly_column(joined, "overlap", F.size(array_intersect("set_a", "set_b")))
        .filter(_meets_threshold(overlap, total_size, min_jaccard))
        .select(*pairs.columns, (overlap / (total_size - overlap)).alias("similarity"))
    )
