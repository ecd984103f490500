import hashlib
import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from edulake.llm.arrays import Ragged
from edulake.llm.bpe import BpeTokenizer, decode, encode, encode_and_decode
from edulake.llm.merges import Merges, byte_alphabet
from edulake.llm.queries import TOKENIZER_FILE, token_round_trip
from tests.llm.support import documents
from tests.support import rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "",
    " \n ",
    "a" * 30_001,
    "ΟΔΥΣΣΕΥΣ İstanbul e\N{COMBINING ACUTE ACCENT} ß ẞ Ǆ",
    "x<|endoftext|>y <|STARTOFTEXT|> <|startoftext|>",
    "it's we'LL ''s !'s 12345 ½",
    "a\x1cb\x85c\xa0d e\N{ZERO WIDTH SPACE}f\0g",
    "😀" * 40 + "中文字符" * 30,
    "</w> a</w>b",
]


@cache
def _load_tokenizers(name: str) -> tuple[BpeTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return BpeTokenizer(path), Tokenizer.from_file(path)


def _assert_matches_reference(name: str, texts: list[str]) -> None:
    tokenizer, reference = _load_tokenizers(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, BYTE_BPE_FILE])
def test_encoding_matches_reference_for_edge_cases_and_unicode(name):
    characters = [chr(code_point) for code_point in range(0xD800)]
    _assert_matches_reference(
        name, EDGE_CASE_TEXTS + [f"A{char}{char}.{char}1" for char in characters]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aAeé' stn1.!\n"), max_size=6))
def test_encoding_matches_reference_for_arbitrary_texts(texts):
    _assert_matches_reference(TOKENIZER_FILE, texts)


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_reference_in_any_order(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    rules = {}
    while len(rules) < 40:
        left, right = rng.choices([token for token in tokens if len(token) < 4], k=2)
        rules[left, right] = None
        tokens.append(left + right)
    rules = rng.sample(list(rules), len(rules)) if seed % 2 else list(rules)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(dict.fromkeys(byte_alphabet() + tokens))
    }
    words = [
        "".join(rng.choices("abc", k=rng.choice([1, 2, 3, 5, 9, 30, 120])))
        for _ in range(400)
    ]

    actual = (
        Merges(vocabulary, rules, "")
        .encode(Ragged.of_bytes(pa.array(words)))
        .to_lists()
        .to_pylist()
    )
    reference = BPE(vocabulary, rules)
    assert actual == [
        [token.id for token in reference.tokenize(word)] for word in words
    ]


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer, _ = _load_tokenizers(BYTE_BPE_FILE)
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (0, "")], "ids", "decoded"
    )
    for result in (
        decode(encode(docs, tokenizer), tokenizer),
        encode_and_decode(docs, tokenizer),
    ):
        assert rows(result, "doc_id", "decoded") == rows(
            docs.fillna({"text": ""}), "doc_id", "text"
        )
    assert rows(encode_and_decode(docs.limit(0), tokenizer), "ids") == []


def test_null_and_unknown_ids_are_skipped():
    ids = pa.array([None, [0, None, -1, 10**6, 1]], pa.list_(pa.int32()))
    assert _load_tokenizers(TOKENIZER_FILE)[0].decode(ids).to_pylist() == ["", '! "']


def test_query_digests_match_reference_tokenizer(spark, data_dir):
    _, reference = _load_tokenizers(TOKENIZER_FILE)
    expected = []
    for doc_id, text in rows(
        pq.read_table(data_dir / "sf0.01" / "documents.parquet"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        results = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(result.encode()).hexdigest() for result in results],
            )
        )
    assert rows(token_round_trip(spark, str(data_dir / "sf0.01"))) == expected
