"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edulake.llm.arrays import Ragged, spans

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in a batch of texts. ``starts`` has one list per text."""

    starts: Ragged
    lengths: np.ndarray

    def hashes(self, data: np.ndarray) -> Ragged:
        """Hash each word's bytes in ``data``."""
        starts, lengths = self.starts.values, self.lengths
        hashes = mix64(read_uint64_prefixes(data, starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        chunk_indices = Ragged.of_sizes(
            spans(np.ones_like(extra_chunk_counts), extra_chunk_counts),
            extra_chunk_counts,
        )
        word_indices = long_words[chunk_indices.owners]
        byte_offsets = 8 * chunk_indices.values
        chunks = read_uint64_prefixes(
            data,
            starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += chunk_indices.reduce(
            np.add, mix64(mix64(chunks) + byte_offsets.view(np.uint64))
        )
        return self.starts._replace(
            values=mix64(hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read the first eight bytes of each span as a uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=1)[starts]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def text_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes with a trailing space, so that words never cross text boundaries."""
    return Ragged.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (between(data, "A", "Z").view(np.uint8) << 5)


def find_words(texts: Ragged, word_mask: np.ndarray) -> WordSpans:
    """Return the maximal runs of bytes where ``word_mask`` is true."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    return WordSpans(
        Ragged(starts, np.searchsorted(starts, texts.bounds)), boundaries[1::2] - starts
    )


def split_at_white_space(texts: Ragged) -> WordSpans:
    return find_words(
        texts, (texts.values != ord(" ")) & ~between(texts.values, "\t", "\r")
    )


def hash_ngrams(tokens: Ragged, ngram_size: int) -> Ragged:
    """Hash every ``ngram_size`` consecutive tokens. A shorter list yields one n-gram, and an empty list none."""
    sizes, padding = tokens.sizes, ngram_size - 1
    starts = tokens.bounds[:-1] + padding * np.arange(len(sizes))
    padded = np.zeros(len(tokens.values) + padding * (len(sizes) + 1), np.uint64)
    padded[spans(starts, sizes)] = tokens.values

    hashes = padded[: len(padded) - padding].copy()
    for shift in range(1, ngram_size):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(sizes - padding, np.minimum(sizes, 1))
    return Ragged.of_sizes(mix64(hashes[spans(starts, counts)]), counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct word n-gram hashes, splitting on ASCII whitespace and lower-casing A-Z."""
    data = text_bytes(texts)
    return hash_ngrams(
        split_at_white_space(data).hashes(lower_ascii(data.values)), shingle_size
    ).distinct()
