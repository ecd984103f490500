"""Document fingerprinting with spot signatures, implemented entirely in Spark SQL.

Stop words are frequent in prose and rare in menus and adverts. A signature consists of a stop word
(the anchor) and the chain of content words that follows it. Documents are compared by the Jaccard
similarity of their signature sets. Sets are partitioned by length, since only sets of similar
length can match. See Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from edulake.operators.joins import null_safe_join
from edulake.operators.rows import with_costly_column
from edulake.scratch import materialize

# English, French, German and Spanish stop words, such as articles and forms of "to be".
COMMON_WORDS = tuple(
    "a an and are as at be by for from has have in is it of on or that the this to was were will with"
    " au avec dans de des du en est et la le les par pas pour que qui sur un une"
    " als auf das dem den der die ein eine für im ist mit nicht sich und von zu"
    " al con del el es las los para por se una y".split()
)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Prevents rounding errors from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9
# Long posting lists are split across tasks in tiles of about this many entries.
_TILE_MEMBERS = 256


@dataclass(frozen=True)
class SpotSigs:
    """Near-duplicate matcher using ``chain`` content words after each of the ``anchors`` and a Jaccard ``threshold``."""

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 2
    threshold: float = 0.8

    def __post_init__(self):
        if self.chain < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A chain has at least one word, and the threshold lies above 0 and at most at 1"
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of the full text, comparing words in lower case.

        Only the last of several consecutive anchors is used, and chains skip over anchors. If a text
        has no anchored signature, every word starts a chain. A text with no words is hashed as a
        single signature. Null or empty text has no signatures.
        """
        text = coalesce(text, lit(""))

        def hash_chains(words: Column, positions: Column, is_anchored: bool) -> Column:
            def hash_chain(position: Column, index: Column) -> Column:
                next_words = [
                    get(words, get(positions, index + step))
                    for step in range(1, self.chain)
                ]
                chain_hash = xxhash64(
                    get(words, position - 1), words[position], *next_words
                )
                follows_anchor = position > coalesce(
                    get(positions, index - 1) + 1, lit(0)
                )
                return when(follows_anchor, chain_hash) if is_anchored else chain_hash

            return array_compact(array_distinct(transform(positions, hash_chain)))

        def build_signatures(words: Column) -> Column:
            positions = sequence(lit(0), size(words) - 1)
            content_positions = F.filter(
                positions, lambda position: ~words[position].isin(*self.anchors)
            )
            anchored = _evaluate_once(
                content_positions, lambda positions: hash_chains(words, positions, True)
            )
            fallback = _evaluate_once(
                positions, lambda positions: hash_chains(words, positions, False)
            )
            hashes = _evaluate_once(
                anchored,
                lambda anchored: when(size(anchored) > 0, anchored).otherwise(fallback),
            )
            return when(size(words) > 0, sort_array(hashes)).otherwise(
                array(xxhash64(text))
            )

        words = array_remove(split(lower(text), _WORD_SEPARATOR_PATTERN), "")
        return when(text != "", _evaluate_once(words, build_signatures)).otherwise(
            array()
        )

    def length_partition(self, signatures: Column) -> Column:
        """Return the set's length partition. Two sets can match only if their partitions are equal or adjacent."""
        return floor(
            F.log(greatest(size(signatures), lit(1))) / (_EPSILON - log(self.threshold))
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the exact Jaccard similarity of two signature sets, or 1 if both are empty."""
        total_size = size(left) + size(right)
        overlap = size(array_intersect(left, right))
        return _evaluate_once(
            overlap,
            lambda overlap: coalesce(
                try_divide(overlap, total_size - overlap), lit(1.0)
            ),
        )

    def matches(self, left: Column, right: Column) -> Column:
        """Return whether the similarity reaches the threshold, skipping the comparison if set lengths rule it out."""
        is_same_or_adjacent = (
            F.abs(self.length_partition(left) - self.length_partition(right)) <= 1
        )
        min_size = least(size(left), size(right))
        max_size = greatest(size(left), size(right))
        can_match = is_same_or_adjacent & (
            min_size >= max_size * (self.threshold - _EPSILON)
        )
        return when(can_match, self.likeness(left, right) >= self.threshold).otherwise(
            False
        )

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``signatures`` and ``fingerprint`` columns, computed from ``text``."""
        signatures_df = with_costly_column(
            docs, "signatures", self.signatures(col("text"))
        )
        return signatures_df.withColumn("fingerprint", fingerprint(col("signatures")))

    def find_matches(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Run an exact similarity self-join on ``docs`` (``doc_id``, ``text``).

        Documents with equal fingerprints form an equivalence class, identified by its smallest id.
        Returns the class membership (``doc_id``, ``class_id``) and all matching class pairs
        (``class_a`` < ``class_b``, ``likeness``). Null and empty texts form one class that matches no
        other. Rows with a null id are dropped, duplicate rows are kept, and other columns are ignored.
        """
        fingerprints = self.fingerprint_documents(
            docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
        )
        fingerprints = materialize(
            fingerprints.select(
                "doc_id", "signatures", unhex(sha2("fingerprint", 256)).alias("digest")
            )
        )
        classes = materialize(
            fingerprints.groupBy("digest").agg(
                F.min("doc_id").alias("class_id"),
                first("signatures").alias("signatures"),
            )
        )
        pairs = self._candidates(materialize(self._rarest_signatures(classes)))
        for side in ("a", "b"):
            signature_sets = classes.select(
                col("class_id").alias(f"class_{side}"), col("signatures").alias(side)
            )
            pairs = pairs.join(signature_sets, f"class_{side}")
        pairs = with_costly_column(pairs, "likeness", self.likeness(col("a"), col("b")))
        return (
            null_safe_join(fingerprints.drop("signatures"), classes, ["digest"]).select(
                "doc_id", "class_id"
            ),
            pairs.filter(col("likeness") >= self.threshold).select(
                "class_a", "class_b", "likeness"
            ),
        )

    def _rarest_signatures(self, classes: DataFrame) -> DataFrame:
        """Apply prefix filtering: keep enough of each set's rarest signatures that any match must share one."""
        partition = self.length_partition(col("signatures")).alias("partition")
        postings = classes.select(
            "class_id", partition, explode("signatures").alias("signature")
        )
        sorted_sets = (
            null_safe_join(
                postings, postings.groupBy("signature").count(), ["signature"]
            )
            .groupBy("class_id", "partition")
            .agg(
                count("*").alias("size"),
                sort_array(collect_list(struct("count", "signature"))).alias("all"),
            )
        )
        prefix_length = (
            col("size") - ceil(col("size") * (self.threshold - _EPSILON)) + 1
        )
        prefix_entries = posexplode(F.slice("all", 1, prefix_length.cast("int"))).alias(
            "place", "entry"
        )
        return (
            sorted_sets.select("class_id", "partition", "size", prefix_entries)
            .select(
                "class_id",
                "partition",
                "size",
                (col("size") - col("place")).alias("left"),
                "entry.*",
            )
            .filter(col("count") > 1)
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return pairs that share a posting list in a partition and have enough signatures remaining to match."""
        posting = struct("class_id", "size", "left")
        num_tiles = ceil(col("count") / _TILE_MEMBERS)
        index_df = postings.withColumns(
            {"tile": pmod(xxhash64("class_id"), num_tiles), "longer": posting}
        )
        probe_df = (
            postings.withColumn("shorter", posting)
            .withColumn("partition", explode(array("partition", col("partition") + 1)))
            .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        )
        shorter = col("shorter")
        longer = col("longer")
        ids = shorter["class_id"], longer["class_id"]
        max_overlap = least(shorter["left"], longer["left"])
        return (
            probe_df.join(index_df, ["partition", "signature", "tile"])
            .filter(
                (shorter["size"] < longer["size"])
                | (shorter["size"] == longer["size"]) & (ids[0] < ids[1])
            )
            .filter(
                max_overlap / (shorter["size"] + longer["size"] - max_overlap)
                >= self.threshold
            )
            .select(least(*ids).alias("class_a"), greatest(*ids).alias("class_b"))
            .distinct()
        )


def fingerprint(signatures: Column) -> Column:
    """Format a signature set as a string of space-separated hexadecimal values."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
