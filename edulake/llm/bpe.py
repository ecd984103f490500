"""Encode text to token ids and decode it back with a byte-level BPE tokenizer.

Results match the ``tokenizers`` library without added special tokens, truncation or padding.
No shuffle is required. Within a batch, each distinct word is encoded only once.
"""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from edulake.llm.arrays import WIDE_BATCH_BYTES, Ragged, run_starts, make_batched_udf
from edulake.llm.merges import Merges, byte_alphabet
from edulake.operators.rows import with_costly_column

# Pre-tokenization and normalisation for vocabularies with an end-of-word suffix, which drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_STEP = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_END_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL_STEP],
    },
}
# Latin, Cyrillic, punctuation and ideographs whose composition, lowercasing and category are stable across
# Unicode versions. Excludes the apostrophe, which has its own splitting rules, and the dotted capital I.
_NORMALIZED_TEXT_PATTERN = "^[!-&(-~¡-įı-ɏЀ-џ‐-‧一-龥]*$"
# The Unicode categories that the word pattern distinguishes from all others: letters and numbers.
_KINDS = "LN"


class BpeTokenizer:
    """A BPE tokenizer loaded from a file. Only the driver reads it; the lookup tables are serialised with the tasks."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = Merges(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._special = (
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._drops_white_space = all(
            config[step] == expected for step, expected in _WORD_END_STEPS.items()
        )
        self._kinds = np.array(
            [
                _KINDS.find(unicodedata.category(chr(code))[0])
                for code in range(1 << 16)
            ],
            np.int8,
        )
        self._byte_of = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        self._spellings = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string()).fill_null("")
        if not self._drops_white_space:
            return self._encode_any(texts)
        chunks = pc.ascii_split_whitespace(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        use_fast_path = pc.and_not(
            pc.match_substring_regex(dict_encoded.dictionary, _NORMALIZED_TEXT_PATTERN),
            pc.match_substring_regex(dict_encoded.dictionary, self._special),
        )
        ids = _interleave(
            use_fast_path.to_numpy(zero_copy_only=False),
            self._encode_settled(dict_encoded.dictionary.filter(use_fast_path)),
            self._encode_any(dict_encoded.dictionary.filter(pc.invert(use_fast_path))),
        )
        return _concat_lists(ids.take(dict_encoded.indices), chunks.offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_indices = np.flatnonzero(
            (flat_ids >= 0) & (flat_ids < len(self._spellings))
        )
        offsets = np.searchsorted(
            valid_indices,
            Ragged.of_sizes(
                flat_ids, pc.list_value_length(ids).fill_null(0).to_numpy()
            ).bounds,
        )
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(flat_ids[valid_indices])
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())

    def _encode_settled(self, chunks: pa.Array) -> pa.ListArray:
        """Fast path: encode chunks that only need lowercasing and can be split into words by character category."""
        chunks = Ragged.of_bytes(pc.utf8_lower(chunks))
        char_offsets = np.flatnonzero(chunks.values >> 6 != 0b10)
        categories = self._kinds[
            np.frombuffer(chunks.values.tobytes().decode().encode("utf-16-le"), "<u2")
        ]
        is_boundary = np.zeros(len(chunks.values) + 1, bool)
        is_boundary[
            char_offsets[run_starts(categories) | (categories == _KINDS.index("N"))]
        ] = is_boundary[chunks.bounds] = True
        words = Ragged(chunks.values, np.flatnonzero(is_boundary))
        return _concat_lists(
            self._encode_words(words.to_binary()),
            np.searchsorted(words.bounds, chunks.bounds),
        )

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        """General path: encode arbitrary text using the configured normalizer and pre-tokenizer."""
        is_word = []
        words = []
        special_ids = []
        offsets = [0]
        for text in texts.to_pylist():
            for index, part in enumerate(re.split(f"({self._special})", text)):
                if index % 2:
                    special_ids.append([self._special_ids[part]])
                    is_word.append(False)
                    continue
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                for word, _ in self._splitter.pre_tokenize_str(normalized):
                    words.append(word.translate(self._byte_of).encode("latin-1"))
                    is_word.append(True)
            offsets.append(len(is_word))
        word_ids = self._encode_words(pa.array(words, pa.binary()))
        return _concat_lists(
            _interleave(
                np.array(is_word, bool), word_ids, pa.array(special_ids, word_ids.type)
            ),
            offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        return (
            self._merges.encode(Ragged.of_bytes(dict_encoded.dictionary))
            .to_lists()
            .take(dict_encoded.indices)
        )


def _interleave(from_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    positions = (
        np.where(from_first, np.cumsum(from_first), len(first) + np.cumsum(~from_first))
        - 1
    )
    return pa.concat_arrays([first, second]).take(positions)


def _concat_lists(lists: pa.ListArray, group_offsets) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    Null or empty text produces an empty list. A special token's literal string is encoded as that
    token. Every row is encoded independently, including duplicates.
    """
    return docs.withColumn(
        "ids",
        make_batched_udf(tokenizer.encode, "array<int>", WIDE_BATCH_BYTES)("text"),
    )


def decode(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null list produces an empty string. If no decoder is
    configured, the token strings are joined with spaces.
    """
    return df.withColumn("decoded", make_batched_udf(tokenizer.decode, "string")("ids"))


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Equivalent to :func:`encode` followed by :func:`decode`, but in a single Python UDF pass."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays([ids, tokenizer.decode(ids)], ["ids", "text"])

    result_col = make_batched_udf(
        round_trip, "ids array<int>, text string", WIDE_BATCH_BYTES
    )("text")
    result_df = with_costly_column(docs, "decoded", result_col)
    return result_df.withColumns(
        {"ids": col("decoded.ids"), "decoded": col("decoded.text")}
    )
