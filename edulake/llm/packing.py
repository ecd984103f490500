"""Pack tokenised documents into fixed-length sequences with little padding.

The packing plan uses only the histogram of piece lengths, whose size is independent of the corpus size.
It follows shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, "Efficient
sequence packing without cross-contamination", 2021). Each piece is then assigned to a slot by its
rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from edulake.llm.arrays import WIDE_BATCH_BYTES, Ragged, bounded_slices, spans
from edulake.llm.bpe import BpeTokenizer
from edulake.scratch import materialize
from edulake.session import get_shuffle_partitions

SEQUENCE_TOKENS = 4096

# The (piece length, piece count) pairs in one sequence, longest first.
Pattern = tuple[tuple[int, int], ...]

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_RANK_GROUPS_PER_TASK = 8


def chunk_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), append ``end_id`` to each, and split every ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32 values). A null or empty text produces one piece containing only ``end_id``.
    Rows with a null id are dropped, duplicate rows are chunked separately, and other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], WIDE_BATCH_BYTES):
                tokens = Ragged.of_lists(tokenizer.encode(batch["text"][row_slice]))
                ids = np.insert(tokens.values, tokens.bounds[1:], end_id).astype("<u4")
                doc_lengths = tokens.sizes + 1
                n_pieces = -(-doc_lengths // capacity)
                starts = capacity * spans(np.zeros_like(n_pieces), n_pieces)
                doc_tokens = np.repeat(doc_lengths, n_pieces)
                lengths = np.minimum(doc_tokens - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": np.repeat(
                            batch["doc_id"][row_slice].to_numpy(), n_pieces
                        ),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens,
                        "ids": Ragged.of_sizes(ids, lengths).to_binary(),
                    }
                )

    return (
        docs.select(col("doc_id").cast("long"), "text")
        .filter(col("doc_id").isNotNull())
        .mapInArrow(chunk_batches, _PIECE_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Sequence ids and
    offsets start at 0 and leave no gaps. The assignment is deterministic for the same input and settings.
    """
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")

    # Safe to broadcast for any corpus: at most two patterns per length, each with under sqrt(2 * capacity) lengths.
    slots = pieces.sparkSession.createDataFrame(
        _build_slots(plan_patterns(histogram, capacity))
    )
    index = col("rank") - col("first_rank")
    packed_piece = (
        col("piece")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", index, col("repeats")),
        )
        .withField(
            "offset", col("first_offset") + index % col("repeats") * col("length")
        )
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(slots), "length")
        .filter((index >= 0) & (index < col("pieces")))
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, piece ``lengths`` and concatenated ``ids``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which is already a usable length.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = call_function(
        "rpad", ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("lengths"),
        padded_ids.alias("ids"),
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that exactly cover the pieces in ``histogram``.

    Lengths are processed in descending order and always added to the shortest packs. If those have
    no room, no pack does, so new packs are created with as many pieces of that length as fit.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            n_extended = min(count, n_remaining)
            if n_extended < count:
                heapq.heappush(packs, (pack_length, pattern, count - n_extended))
            last_length, repeats = pattern[-1]
            new_pattern = (
                (*pattern[:-1], (length, repeats + 1))
                if last_length == length
                else (*pattern, (length, 1))
            )
            heapq.heappush(packs, (pack_length + length, new_pattern, n_extended))
            n_remaining -= n_extended

        n_full_packs, remainder = divmod(n_remaining, capacity // length)
        for repeats, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _build_slots(patterns: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a lookup table with the rank range, first sequence and first offset for each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in pattern:
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * repeats,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += length * repeats
        sequence_id += count
    column_names = [
        "length",
        "first_rank",
        "pieces",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T),
        names=column_names,
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and its zero-based ``rank`` among pieces of that length.

    To avoid skew, each length is salted in proportion to its frequency, so common lengths are ranked by
    many tasks. There is at most one bucket per length plus a few per task, so their offsets can be broadcast.
    """
    n_buckets = _RANK_GROUPS_PER_TASK * get_shuffle_partitions(pieces.sparkSession)
    n_pieces = sum(histogram.values())
    salt_counts = [-(-count * n_buckets // n_pieces) for count in histogram.values()]
    salt_table = pa.table(
        {
            "length": pa.array(list(histogram), pa.int64()),
            "salts": pa.array(salt_counts, pa.int64()),
        }
    )
    salted = (
        pieces.select("length", "doc_id", "start", struct("*").alias("piece"))
        .join(broadcast(pieces.sparkSession.createDataFrame(salt_table)), "length")
        .withColumn("salt", pmod(xxhash64("doc_id", "start"), "salts"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("first", running_count - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            "doc_id", "start", xxhash64("piece")
        )
    )
    return (
        salted.withColumn("within", rank_in_bucket)
        .join(broadcast(bucket_offsets), ["length", "salt"])
        .select("piece", "length", (col("first") + col("within") - 1).alias("rank"))
    )
