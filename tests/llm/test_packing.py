import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edulake.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_patterns,
)
from edulake.llm.queries import TOKENIZER_FILE, load_tokenizer, packed_pieces
from tests.llm.support import documents, generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def _get_sequence_lengths(packed) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def test_plan_patterns_fills_shortest_packs_first():
    assert sorted(plan_patterns({7: 2, 6: 1, 3: 2, 1: 1}, 10)) == [
        (((6, 1), (3, 1)), 1),
        (((7, 1), (1, 1)), 1),
        (((7, 1), (3, 1)), 1),
    ]
    assert plan_patterns({1: 10**12 + 3}, 10) == [(((1, 10),), 10**11), (((1, 3),), 1)]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**6) | st.integers(1, 5)))
def test_plan_patterns_preserves_histogram_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 64)
    packed_counts = Counter()
    for pattern, count in patterns:
        assert sum(length * repeats for length, repeats in pattern) <= 64
        packed_counts.update({length: repeats * count for length, repeats in pattern})
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(4)
    texts = [None, "", "a " * 63, "a " * 64, generate_text(rng, 5000), *["same"] * 300]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(100)]
    pieces_df = chunk_documents(
        documents(spark, [*enumerate(texts), (None, "lost")], "ids"),
        load_tokenizer(),
        2,
        64,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS rank", "'x' AS piece", "'x' AS offset"), 64
    )
    assert max(_get_sequence_lengths(packed_df)) == 64

    sequences, ids_by_doc = {}, {}
    for sequence_id, n_tokens, ids in rows(
        assemble_sequences(packed_df, 7, 64), "sequence_id", "n_tokens", "ids"
    ):
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert sequences[sequence_id][n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        )
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(
            sequences[sequence_id][offset : offset + length]
        )
    assert ids_by_doc == dict(enumerate(map(ids_of, texts)))


def test_pack_pieces_keeps_duplicates_and_rejects_invalid_lengths(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 3)] * 4, "doc_id long, start long, length long"
    )
    assert _get_sequence_lengths(pack_pieces(pieces_df, 10)) == [9, 3]
    assert (
        _get_sequence_lengths(
            pack_pieces(chunk_documents(documents(spark, []), load_tokenizer(), 2))
        )
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack_pieces(pieces_df, 2)


def test_packed_pieces_covers_each_token_once_with_little_padding(
    spark, data_dir, ids_of
):
    packed = packed_pieces(spark, str(data_dir / "sf0.01")).toArrow()
    expected = []
    for doc_id, text in rows(
        pq.read_table(data_dir / "sf0.01" / "documents.parquet"), "doc_id", "text"
    ):
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
            )
    assert (
        rows(packed, "doc_id", "start", "length", "ids_crc32", "doc_tokens") == expected
    )
    assert (
        max(_get_sequence_lengths(packed)) <= 4096
        and np.mean(_get_sequence_lengths(packed)) > 0.99 * 4096
    )
