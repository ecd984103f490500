"""Dense features for abuse detection: lexicon hits, second-person targeting, capitalization and obfuscation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from edulake.llm.arrays import Ragged
from edulake.llm.words import (
    between,
    read_uint64_prefixes,
    find_words,
    mix64,
    text_bytes,
)

SIGNALS = (
    "listed_density",
    "learned_density",
    "hits",
    "different_hits",
    "strongest_hit",
    "hit_strength",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "stretch_rate",
)

# Second-person pronouns in English, French, German and Spanish.
_SECOND_PERSON = (
    "u ur you your youre yours yourself yourselves",
    "toi tu votre vous",
    "dein deine dich dir du euch",
    "contigo tú usted ustedes vosotros",
)
# Leetspeak digits and symbols, and the letters they represent.
_DISGUISES = b"013457@$!"
_DISGUISED = b"oieastasi"
_DEOBFUSCATION_TABLE = bytes.maketrans(_DISGUISES, _DISGUISED)
# Byte lengths of the word prefixes used as stems, so that inflected forms also match.
_STEM_BYTES = (4, 5, 6, 7)
# Within a text, a stem is counted once per distinct word that shares it, up to this limit.
_MAX_FORMS = 3


@dataclass(frozen=True)
class Lexicon:
    """A set of terms (words or stems), each with a strength between 0 and 1."""

    terms: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of_words(cls, words: Sequence[str]) -> "Lexicon":
        terms = np.unique(
            NormalizedWords(pa.array(words, pa.string())).spellings.values
        )
        return cls(terms, np.ones(len(terms)))

    def strength_of(self, terms: np.ndarray) -> np.ndarray:
        return np.append(self.strengths, 0.0)[pd.Index(self.terms).get_indexer(terms)]


class NormalizedWords:
    """Words from a batch of texts, lowercased, stripped of punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array):
        self.text = text_bytes(pc.utf8_lower(texts))
        data = self.text.values
        # In UTF-8, Latin-1 punctuation begins with C2 and general punctuation with E2 80.
        is_two_byte_start = data == 0xC2
        is_three_byte_start = (data == 0xE2) & np.roll(data == 0x80, -1)
        is_multibyte_punct = (
            is_two_byte_start
            | is_three_byte_start
            | np.roll(is_two_byte_start | is_three_byte_start, 1)
            | np.roll(is_three_byte_start, 2)
        )
        self.is_letter = between(data, "a", "z") | (data >= 0x80) & ~is_multibyte_punct

        is_digit = between(data, "0", "9")
        is_symbol = np.logical_or.reduce([data == byte for byte in b"@$!*"])
        precedes_letter = np.roll(self.is_letter, -1)
        self.is_disguise = (is_digit | is_symbol) & precedes_letter
        self._words = find_words(
            self.text, self.is_letter | is_digit | is_symbol & precedes_letter
        )
        self._restored = np.frombuffer(
            data.tobytes().translate(_DEOBFUSCATION_TABLE), np.uint8
        )
        self.spellings = self._words.hashes(self._restored)

    def terms(self) -> list[np.ndarray]:
        """Return each word's hash and stems. Words too short for a stem fall back to the full-word hash."""
        prefixes = read_uint64_prefixes(self._restored, self._words.starts.values, 8)
        stems = [
            np.where(
                self._words.lengths >= size,
                prefixes & np.uint64((1 << 8 * size) - 1),
                self.spellings.values,
            )
            for size in _STEM_BYTES
        ]
        return [self.spellings.values, *stems]

    def counted_terms(self) -> Ragged:
        """Return each text's terms, repeated once per distinct matching word, up to ``_MAX_FORMS`` times."""
        text_indices = self.spellings.owners
        first_occurrences = np.flatnonzero(
            ~pd.Index(self.spellings.values + text_indices.view(np.uint64)).duplicated()
        )
        terms = np.stack([terms[first_occurrences] for terms in self.terms()], axis=1)
        is_valid_term = np.column_stack(
            [np.ones(len(terms), bool), terms[:, 1:] != terms[:, :1]]
        )
        terms, text_indices = terms[is_valid_term], np.repeat(
            text_indices[first_occurrences], is_valid_term.sum(axis=1)
        )
        text_term_keys = pd.Series(mix64(terms) + text_indices.view(np.uint64))
        is_within_limit = (
            text_term_keys.groupby(text_term_keys, sort=False).cumcount().to_numpy()
            < _MAX_FORMS
        )
        return Ragged.of_sizes(
            terms[is_within_limit],
            np.bincount(text_indices[is_within_limit], minlength=len(self.text.sizes)),
        )


def compute_abuse_signals(
    texts: pa.Array, blocklist: Lexicon, learned_lexicon: Lexicon
) -> np.ndarray:
    """Compute one row of :data:`SIGNALS` per text. Null or empty texts produce all zeros."""
    raw_bytes = text_bytes(texts)
    words = NormalizedWords(texts)
    word_hashes = words.spellings
    lower_bytes = words.text.values

    def count_per_text(ragged: Ragged, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), ragged.bounds))

    def rate_per_text(ragged: Ragged, mask: np.ndarray) -> np.ndarray:
        return count_per_text(ragged, mask) / np.maximum(ragged.sizes, 1)

    is_blocklisted = blocklist.strength_of(word_hashes.values) > 0
    strength = np.maximum.reduce(
        [learned_lexicon.strength_of(terms) for terms in words.terms()]
    )
    is_hit = is_blocklisted | (strength > 0)
    hits = Ragged.of_sizes(
        word_hashes.values[is_hit], count_per_text(word_hashes, is_hit)
    )
    is_second_person = (
        Lexicon.of_words(_SECOND_PERSON).strength_of(word_hashes.values) > 0
    )
    is_punct = (
        between(lower_bytes, "!", "~")
        & ~words.is_letter
        & ~between(lower_bytes, "0", "9")
    )
    is_elongated = (
        words.is_letter
        & (lower_bytes == np.roll(lower_bytes, 1))
        & (lower_bytes == np.roll(lower_bytes, 2))
    )
    signals = {
        "listed_density": rate_per_text(word_hashes, is_blocklisted),
        "learned_density": rate_per_text(word_hashes, strength > 0),
        "hits": hits.sizes,
        "different_hits": hits.distinct().sizes,
        "strongest_hit": word_hashes.reduce(
            np.maximum, np.maximum(strength, is_blocklisted)
        ),
        "hit_strength": word_hashes.reduce(
            np.add, np.maximum(strength, is_blocklisted)
        ),
        "second_person_rate": rate_per_text(word_hashes, is_second_person),
        "second_person_proximity": _proximity(word_hashes, is_hit, is_second_person),
        "capital_rate": rate_per_text(raw_bytes, between(raw_bytes.values, "A", "Z")),
        "punctuation_rate": rate_per_text(words.text, is_punct),
        "exclamation_rate": rate_per_text(raw_bytes, raw_bytes.values == ord("!")),
        "disguise_rate": rate_per_text(words.text, words.is_disguise),
        "stretch_rate": rate_per_text(words.text, is_elongated),
    }
    return np.stack([signals[name] for name in SIGNALS], axis=1, dtype=np.float64)


def _proximity(
    words: Ragged, is_hit: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance between a lexicon hit and a second-person pronoun.

    The result is 0 for texts that do not contain both.
    """
    positions = np.flatnonzero(is_hit | is_second_person)
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    pair_indices = np.flatnonzero(
        (is_second_person[positions[:-1]] != is_second_person[positions[1:]])
        & (text_indices[:-1] == text_indices[1:])
    )
    proximity = np.zeros(len(words.sizes))
    np.maximum.at(
        proximity, text_indices[pair_indices], 1 / np.diff(positions)[pair_indices]
    )
    return proximity
