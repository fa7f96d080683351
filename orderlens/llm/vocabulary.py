"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is a BPE encoding if and only if every adjacent pair is compatible, meaning it
encodes as the same two tokens in isolation. Each prefix of a text therefore has one valid last
token: the only one that ends there and is compatible with the preceding token. The table of last
tokens is built in one pass, holds every prefix's encoding, and stays valid when bytes are appended.
"""

import base64
import math
from collections.abc import Iterable, Mapping

import ahocorasick

_PAIR_CACHE_SIZE = 1_000_000


class Vocabulary:
    """BPE tokens indexed by rank, with the pair of lower-rank tokens each one is merged from."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(ranks.get(bytes([byte]), math.inf) > 255 for byte in range(256)):
            raise ValueError("A byte-level vocabulary starts with the 256 single bytes")
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._halves: list[tuple[int, int] | None] = [None] * len(self.tokens)
        self._merged: dict[tuple[int, int], int] = {}
        self._longest = max(map(len, ranks))
        self._finder, self._pairs_judged = None, 0
        for token in sorted(ranks, key=ranks.get):
            self.tokens[ranks[token]] = token
            if len(token) > 1:
                merge_pair = self._halves[ranks[token]] = self._find_halves(
                    token, ranks
                )
                self._merged[merge_pair] = ranks[token]

    @classmethod
    def parse(cls, lines: Iterable[bytes]) -> "Vocabulary":
        """Parse a ``.tiktoken`` file, where each line holds a Base64 token and its rank."""
        entries = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def _find_halves(self, token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
        for split in range(1, len(token)):
            merge_pair = ranks.get(token[:split], math.inf), ranks.get(
                token[split:], math.inf
            )
            if max(merge_pair) < ranks[token] and self.stay_apart(*merge_pair):
                return merge_pair
        raise ValueError(f"The token {token!r} is not a merge of two earlier ones")

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode as the same two tokens.

        Merges are undone in descending rank order. At no step may the two tokens at the boundary
        form a higher-priority merge; on equal rank, the leftmost merge takes priority.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            merge_pair = self._halves[left if left > right else right]
            if merge_pair is None:
                return True
            if left > right:
                rank_limit, left = left, merge_pair[1]
            else:
                rank_limit, right = right + 1, merge_pair[0]
        return False

    def extend(self, last_tokens: list[int], data: bytes) -> None:
        """Extend the last-token table of a prefix of ``data`` in place to cover all of ``data``.

        Entry ``i`` is the last token of the first ``i + 1`` bytes. After an edit, truncate the
        table at the first changed byte and extend it again.
        """
        if self._finder is None or self._pairs_judged > _PAIR_CACHE_SIZE:
            self._finder, self._pairs_judged = self._build_finder(), 0
        position = len(last_tokens)
        scan_start = max(position - self._longest, 0)
        for end, (token_id, length, pair_cache) in self._finder.iter(
            data[scan_start:].decode("latin-1")
        ):
            if end + scan_start != position:
                continue
            if length <= position:
                is_compatible = pair_cache.get(prev_id := last_tokens[-length])
                if is_compatible is None:
                    is_compatible = pair_cache[prev_id] = self.stay_apart(
                        prev_id, token_id
                    )
                    self._pairs_judged += 1
                if not is_compatible:
                    continue
            last_tokens.append(token_id)
            position += 1

    def read_back(self, last_tokens: list[int], length: int) -> list[int]:
        """Backtrack through ``last_tokens`` to get the token ids of the first ``length`` bytes."""
        ids = []
        while length:
            ids.append(token_id := last_tokens[length - 1])
            length -= len(self.tokens[token_id])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Return the token ids of one pre-tokenized piece of text."""
        last_tokens: list[int] = []
        self.extend(last_tokens, data)
        return self.read_back(last_tokens, len(data))

    def _build_finder(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton yielding the tokens ending at each byte, longest first.

        Each match holds the token's rank, its length and a cache of preceding-token compatibility.
        """
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            if token:
                automaton.add_word(token.decode("latin-1"), (rank, len(token), {}))
        automaton.make_automaton()
        return automaton
