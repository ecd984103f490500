"""Match texts within an edit distance of two without comparing all pairs.

If a text is split into three segments, two edits leave at least one intact and close to its original
position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Only texts that share a segment are
therefore compared. Frequent segments are salted into tiles to spread their texts across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from edulake.operators.joins import null_safe_join
from edulake.scratch import materialize

MAX_EDITS = 2
_PARTS = MAX_EDITS + 1

TEXTS_PER_TILE = 256


def fuzzy_match_texts(
    texts: DataFrame, *, texts_per_tile: int = TEXTS_PER_TILE
) -> DataFrame:
    """Return the id pairs ``(a, b)`` of all texts within ``MAX_EDITS`` edits of each other.

    ``texts`` has one ``id`` per distinct ``block`` and non-empty ``text``. Only texts in the same
    block are matched. Each task handles about ``texts_per_tile`` of the texts that share a segment.
    """
    index_df = _with_part_keys(texts, [(0, segment, 0) for segment in range(_PARTS)])
    probe_df = _with_part_keys(texts, _part_alignments())
    tile_counts = materialize(
        index_df.groupBy("key").agg(ceil(count("*") / texts_per_tile).alias("tiles"))
    )
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    return _match_candidates(
        null_safe_join(probe_df, tile_counts, ["key"]).withColumn("tile", all_tiles),
        null_safe_join(index_df, tile_counts, ["key"]).withColumn(
            "tile", pmod(xxhash64("id"), "tiles")
        ),
    )


def _part_alignments() -> list[tuple[int, int, int]]:
    """List each (length difference, segment, shift) at which a text may contain an intact segment of a match."""
    return [
        (length_diff, segment, shift)
        for length_diff in range(MAX_EDITS + 1)
        for segment in range(_PARTS)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    ]


def _with_part_keys(
    texts: DataFrame, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    length = F.length("text") - col("shorter_by")
    segment = col("part")
    start = floor(segment * length / _PARTS)
    end = floor((segment + 1) * length / _PARTS)
    segment_text = substr("text", start + col("shift") + 1, end - start)
    return (
        texts.select(
            "*",
            inline(expr(f"array({alignments_sql})")).alias(
                "shorter_by", "part", "shift"
            ),
        )
        .filter(length > 0)
        .select(
            "id",
            "block",
            "text",
            xxhash64("block", length, segment, segment_text).alias("key"),
        )
    )


def _match_candidates(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    other_df = index_df.withColumnsRenamed(
        {"id": "other_id", "block": "other_block", "text": "other_text"}
    )
    is_ordered_pair = (F.length("text") > F.length("other_text")) | (
        col("id") > col("other_id")
    )
    is_within_distance = levenshtein("text", "other_text", MAX_EDITS) >= 0
    return (
        probe_df.join(other_df, ["key", "tile"])
        .filter(
            (col("block") == col("other_block")) & is_ordered_pair & is_within_distance
        )
        .select(col("id").alias("a"), col("other_id").alias("b"))
    )
