"""Byte-pair encoding (BPE) implemented as the transition function of a deterministic transducer.

A token sequence is the BPE encoding of its text if and only if no merge would cross the boundary between
two adjacent tokens (Berglund et al., "Constructing a BPE tokenization DFA", 2024). Each byte therefore
ends exactly one token that can validly follow its predecessor. A state holds that token and the partial
matches that could still replace it. A transition emits the change in token count, which
is zero or negative when a longer token replaces shorter ones.
"""

from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

import numpy as np

# A symbol is a byte inside a word, `WORD_END` + the last byte of a word, or `SPECIAL` + a special token's index.
WORD_END = 256
SPACE = WORD_END + ord(" ")
SPECIAL = 512
NO_TOKEN = -1
START = (NO_TOKEN,)


class MergeRules:
    """State transitions for a byte-level BPE vocabulary, where `suffix` is the end-of-word marker."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        suffix: str,
        special_ids: list[int],
    ):
        self._special_ids = special_ids
        self._parts = {
            vocabulary[a + b]: (vocabulary[a], vocabulary[b], rank)
            for rank, (a, b) in enumerate(merges)
        }
        byte_decoder = _build_byte_decoder()
        byte_token_ids = [
            vocabulary.get(chr(code_point) + end)
            for code_point in byte_decoder
            for end in ("", suffix)
        ]
        if len(self._parts) < len(merges) or None in byte_token_ids:
            raise ValueError(
                "The vocabulary must hold every byte, and make each other token by one merge"
            )
        self._order_by_first_part(byte_token_ids)

        symbols_to_id = {}
        for token, token_id in vocabulary.items():
            if token_id in self._family:
                text = token.removesuffix(suffix).translate(byte_decoder)
                symbols_to_id[
                    text[:-1] + chr(ord(text[-1]) + WORD_END * token.endswith(suffix))
                ] = token_id
        self._spellings = sorted(symbols_to_id)
        self._ids = [symbols_to_id[symbols] for symbols in self._spellings]
        self._family_places = np.array(
            [self._family[token_id][0] for token_id in self._ids]
        )
        self.n_symbols = np.ones(max(*vocabulary.values(), *special_ids) + 1, np.int32)
        self.n_symbols[self._ids] = [len(symbols) for symbols in self._spellings]
        self._followers = lru_cache(2**11)(self._find_followers)

    def step(self, state: tuple, symbol: int) -> tuple[tuple, int, int]:
        """Return the next state, the change in token count, and the token that ends at `symbol`.

        A state is the last token followed by each partial match and its `lag`: the number of tokens
        preceding that match minus the current token count.
        """
        if symbol == SPACE:
            return START, 0, NO_TOKEN
        if symbol >= SPECIAL:
            return START, 1, self._special_ids[symbol - SPECIAL]
        outcomes = [
            (*self._advance(partial, symbol), lag)
            for partial, lag in zip(state[1::2], state[2::2])
        ]
        outcomes.append((*self._advance(("", 0, self._followers(state[0])), symbol), 0))
        [(token, count_delta)] = [
            (completed, lag + 1)
            for completed, _, lag in outcomes
            if completed != NO_TOKEN
        ]
        if symbol >= WORD_END:
            return START, count_delta, token
        pending = (
            item
            for _, partial, lag in outcomes
            if partial
            for item in (partial, lag - count_delta)
        )
        return (token, *pending), count_delta, token

    def _advance(
        self, partial: tuple[str, int, int], symbol: int
    ) -> tuple[int, tuple | None]:
        """Extend a partial match by `symbol` and return the completed token and remaining partial match, if any.

        `partial` holds the prefix read so far, the index of the first token string with that prefix, and a bitmask
        of the token strings with that prefix that are valid at this position.
        """
        prefix, start, allowed_mask = partial
        low = bisect_left(self._spellings, prefix + chr(symbol), start)
        high = bisect_left(self._spellings, prefix + chr(symbol + 1), low)
        allowed_mask = (allowed_mask >> (low - start)) & ((1 << (high - low)) - 1)
        completed = NO_TOKEN
        if allowed_mask & 1 and len(self._spellings[low]) == len(prefix) + 1:
            completed = self._ids[low]
            allowed_mask = allowed_mask - 1
        return completed, (
            (prefix + chr(symbol), low, allowed_mask) if allowed_mask else None
        )

    def _order_by_first_part(self, byte_token_ids: list[int]) -> None:
        """Index tokens in preorder, so each is followed by all of its right extensions, latest merge first."""
        children, self._merges_from = defaultdict(list), defaultdict(list)
        for token, (left, right, rank) in self._parts.items():
            children[left].append(token)
            self._merges_from[left].append((rank, right, token))
        self._family = {}

        def index_subtree(token: int, start: int) -> int:
            end = start + 1
            for child in reversed(children.get(token, ())):
                end = index_subtree(child, end)
            self._family[token] = start, end
            return end

        for token in byte_token_ids:
            index_subtree(token, len(self._family))

    def _find_followers(self, token: int) -> int:
        """Return a bitmask of the token strings that can follow `token` without a merge crossing the boundary."""
        allowed = np.ones(len(self._family), bool)
        rank_limit = len(self._parts)
        while token != NO_TOKEN:
            for rank, right, _ in self._merges_from.get(token, ()):
                if rank >= rank_limit:
                    break
                # This merge rules out every token in the subtree of `right`, unless an earlier merge consumed `right`.
                start, end = self._family[right]
                competing_merges = self._merges_from.get(right, ())
                if n_earlier := bisect_left(competing_merges, (rank,)):
                    end = self._family[competing_merges[n_earlier - 1][2]][0]
                allowed[start:end] = False
            _, token, rank_limit = self._parts.get(token, (NO_TOKEN, NO_TOKEN, 0))
        return int.from_bytes(
            np.packbits(allowed.take(self._family_places), bitorder="little").tobytes(),
            "little",
        )


def _build_byte_decoder() -> dict[int, int]:
    """Map byte-level vocabulary code points to bytes. Printable bytes map to themselves; the rest start at 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {
        256 + n: byte for n, byte in enumerate(non_printable)
    }
