"""Vectorised byte-pair encoding (BPE) using speculation and verification.

Greedy longest match proposes candidate tokens for each word. A token sequence equals the BPE output
if and only if each token encodes to itself and no merge would cross a boundary between adjacent tokens
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). All boundaries are validated
in one batch, and only the words that fail fall back to step-by-step merging.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from edulake.llm.arrays import Ragged, spans

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Words are processed in lockstep, so longer words are merged individually to avoid stalling the batch.
_MAX_VECTORISED_LENGTH = 96


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, else a substitute from U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class Merges:
    """BPE merge rules for a byte-level vocabulary, where ``suffix`` marks end-of-word tokens."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        alphabet = byte_alphabet()
        self._inner_byte = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_byte = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        self._size = max(vocabulary.values()) + 1

        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self._left, self._right, self._merged = (
            np.array(rules, np.int32).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left.astype(np.int64) * self._size + self._right)
        self._made_by = np.full(self._size, -1, np.int32)
        self._made_by[self._merged] = np.arange(len(rules))
        self._build_trie(vocabulary, suffix, alphabet)

    def encode(self, words: Ragged) -> Ragged:
        """Encode words, given as bytes, into token ids. Words must not be empty."""
        sizes = words.sizes
        word_ids, tokens = self._propose(
            words, np.flatnonzero(sizes <= _MAX_VECTORISED_LENGTH)
        )
        boundaries = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        needs_fallback = np.zeros(len(sizes), bool)
        needs_fallback[
            word_ids[
                boundaries[
                    self._is_crossed(
                        tokens[boundaries], tokens[boundaries + 1], _NO_MERGE_RANK
                    )
                ]
            ]
        ] = True

        is_valid = ~needs_fallback[word_ids]
        parts = [
            (word_ids[is_valid], tokens[is_valid]),
            *self._merge_together(words, np.flatnonzero(needs_fallback)),
        ]
        for word_id in np.flatnonzero(sizes > _MAX_VECTORISED_LENGTH):
            merged = self._merge_alone(
                self._byte_tokens(words, np.array([word_id])).values.tolist()
            )
            parts.append((np.full(len(merged), word_id), np.array(merged, np.int32)))
        word_ids, tokens = _sort_by_owner(parts)
        return Ragged.of_sizes(tokens, np.bincount(word_ids, minlength=len(sizes)))

    def _build_trie(
        self, vocabulary: Mapping[str, int], suffix: str, alphabet: list[str]
    ) -> None:
        """Build a byte trie of the tokens that encode to themselves, since only those are valid candidates."""
        ranks = np.arange(len(self._merged))
        in_order = (
            np.maximum(self._made_by[self._left], self._made_by[self._right]) < ranks
        )
        is_valid = (
            in_order
            & (self._made_by[self._merged] == ranks)
            & ~self._is_crossed(self._left, self._right, ranks)
        )
        valid_tokens = {*self._inner_byte.tolist(), *self._last_byte.tolist()}
        for left, right, merged in np.stack([self._left, self._right, self._merged], 1)[
            is_valid
        ].tolist():
            if left in valid_tokens and right in valid_tokens:
                valid_tokens.add(merged)

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        edges, inner_tokens, final_tokens = {}, {}, {}
        for token_text, token in vocabulary.items():
            if token in valid_tokens:
                node = 0
                for char in token_text.removesuffix(suffix):
                    node = edges.setdefault(
                        node << 8 | char_to_byte[char], len(edges) + 1
                    )
                if token_text.endswith(suffix):
                    final_tokens[node] = token
                if not suffix or not token_text.endswith(suffix):
                    inner_tokens[node] = token
        self._edges = pd.Index(list(edges))
        self._token_at = np.array(
            [
                [inner_tokens.get(node, -1), final_tokens.get(node, -1)]
                for node in range(len(edges) + 1)
            ],
            "i4",
        )

    def _propose(
        self, words: Ragged, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise the selected words by greedy longest match, returning parallel arrays of word and token ids."""
        parts = []
        starts = words.bounds[word_ids]
        ends = words.bounds[word_ids + 1]
        while len(word_ids):
            tokens = np.empty(len(word_ids), np.int32)
            match_ends = starts.copy()
            active = np.arange(len(word_ids))
            nodes = np.zeros(len(word_ids), np.int64)
            positions = starts
            while len(active):
                nodes = (
                    self._edges.get_indexer(nodes << 8 | words.values[positions]) + 1
                )
                positions = positions + 1
                at_end = positions == ends[active]
                candidates = self._token_at[nodes, at_end.view(np.uint8)]
                matches = np.flatnonzero(candidates >= 0)
                tokens[active[matches]], match_ends[active[matches]] = (
                    candidates[matches],
                    positions[matches],
                )
                remaining = np.flatnonzero((nodes > 0) & ~at_end)
                active = active[remaining]
                nodes = nodes[remaining]
                positions = positions[remaining]
            parts.append((word_ids, tokens))
            unfinished = match_ends < ends
            word_ids = word_ids[unfinished]
            starts = match_ends[unfinished]
            ends = ends[unfinished]
        return _sort_by_owner(parts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _is_crossed(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return whether a merge with a rank below ``rank_limit`` would cross each token pair's boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the subtokens
        at the boundary must not have a merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        crossed = np.zeros(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            has_earlier_merge = self._ranks(left, right) < rank_limit
            crossed[active[has_earlier_merge]] = True
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            remaining = np.flatnonzero(
                ~has_earlier_merge & (np.maximum(left_rank, right_rank) >= 0)
            )
            active = active[remaining]
            left_rank = left_rank[remaining]
            right_rank = right_rank[remaining]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left[remaining])
            right = np.where(undo_left, right[remaining], self._left[right_rank])
        return crossed

    def _byte_tokens(self, words: Ragged, word_ids: np.ndarray) -> Ragged:
        sizes = words.bounds[word_ids + 1] - words.bounds[word_ids]
        word_bytes = Ragged.of_sizes(
            words.values[spans(words.bounds[word_ids], sizes)], sizes
        )
        tokens = self._inner_byte[word_bytes.values]
        last_positions = word_bytes.bounds[1:] - 1
        tokens[last_positions] = self._last_byte[word_bytes.values[last_positions]]
        return word_bytes._replace(values=tokens)

    def _merge_together(
        self, words: Ragged, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run exact BPE on a batch of words, applying each word's leftmost lowest-rank merge at every step."""
        byte_tokens = self._byte_tokens(words, word_ids)
        tokens = byte_tokens.values
        sizes = byte_tokens.sizes
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        parts = []
        while len(word_ids):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - sizes
            )
            can_merge = best_merges >> 32 < _NO_MERGE_RANK
            keep_mask = np.repeat(can_merge, sizes)
            parts.append(
                (np.repeat(word_ids[~can_merge], sizes[~can_merge]), tokens[~keep_mask])
            )

            positions = best_merges[can_merge] & 0xFFFFFFFF
            tokens[positions], keep_mask[positions + 1] = (
                self._merged[best_merges[can_merge] >> 32],
                False,
            )
            end_offsets = ends[can_merge] - positions - 1
            word_ids = word_ids[can_merge]
            sizes = sizes[can_merge] - 1
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.cumsum(sizes) - end_offsets
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._ranks(
                tokens[changed], tokens.take(changed + 1, mode="wrap")
            )
        return parts

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on one long word in ``O(n log n)``, using a linked list and a heap of candidate merges."""
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        initial_ranks = self._ranks(
            np.array(tokens[:-1]), np.array(tokens[1:])
        ).tolist()
        merge_heap = sorted(
            (rank, pos)
            for pos, rank in enumerate(initial_ranks)
            if rank < _NO_MERGE_RANK
        )
        while merge_heap:
            rank, pos = heapq.heappop(merge_heap)
            successor = next_pos[pos]
            if (
                successor == end
                or tokens[pos] != self._left[rank]
                or tokens[successor] != self._right[rank]
            ):
                continue
            tokens[pos], tokens[successor] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[successor]] = next_pos[successor], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    left >= 0
                    and right < end
                    and (pair := tokens[left] * self._size + tokens[right])
                    in self._pairs
                ):
                    heapq.heappush(merge_heap, (self._pairs.get_loc(pair), left))
        return [token for token in tokens if token >= 0]


def _sort_by_owner(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    word_ids = np.concatenate(
        [np.empty(0, np.int64), *[word_ids for word_ids, _ in parts]]
    )
    tokens = np.concatenate([np.empty(0, np.int32), *[tokens for _, tokens in parts]])
    order = np.argsort(word_ids, kind="stable")
    return word_ids[order], tokens[order]
