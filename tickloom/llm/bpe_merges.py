"""Byte-pair encoding by dynamic programming over the prefixes of a word.

A token sequence is the encoding of its bytes if and only if each adjacent pair is *compatible*:
encoding the pair's bytes yields the same pair. So of all tokens that end a prefix, exactly one is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton enumerates the
candidates, the compatible one is stored for each prefix, and the token ids are recovered by
backtracking from the end of the word.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

END_OF_WORD_OFFSET = 256
NUM_BASE_SYMBOLS = 2 * END_OF_WORD_OFFSET
_MIN_VECTORIZED_WORDS = 100


class MergeTable:
    """BPE merge rules, indexed for encoding.

    A symbol is a byte value, plus ``END_OF_WORD_OFFSET`` if marked as the end of a word. Token ids
    are assigned in creation order: the base symbols, then one per merge of two earlier tokens.
    """

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        token_symbols = [(symbol,) for symbol in range(NUM_BASE_SYMBOLS)]
        for left, right in pairs:
            token_symbols.append(token_symbols[left] + token_symbols[right])
        self.count = len(token_symbols)
        self.length = np.array([len(symbols) for symbols in token_symbols])
        self.left, self.right = np.array(
            [*zip(range(NUM_BASE_SYMBOLS), range(NUM_BASE_SYMBOLS)), *pairs]
        ).T.copy()
        self.pairs = pd.Index((self.left * self.count + self.right)[NUM_BASE_SYMBOLS:])
        self._build_automaton(
            {token_symbols[token]: token for token in self._producible()}
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of non-empty words, returning the tokens and each word's token offsets."""
        last_tokens = self._last_tokens(symbols, offsets)
        is_token_end = np.zeros(len(symbols), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.length[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return (
            last_tokens[is_token_end],
            np.concatenate([[0], np.cumsum(is_token_end)])[offsets],
        )

    def _last_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the last token of every prefix, vectorized across words one symbol at a time."""
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = offsets[longest_first]
        lengths = lengths[longest_first]
        last_tokens = np.zeros(len(symbols), np.int64)
        states = np.zeros(len(starts), np.int64)
        depth = 0
        while (
            num_active := np.count_nonzero(lengths > depth)
        ) >= _MIN_VECTORIZED_WORDS:
            positions = starts[:num_active] + depth
            lengths = lengths[:num_active]
            states = self._advance(states[:num_active], symbols[positions])
            candidates = self.longest[states]
            while len(positions):
                last_tokens[positions] = candidates
                has_previous = self.length[candidates] <= depth
                positions = positions[has_previous]
                candidates = candidates[has_previous]
                codes, pairs = pd.factorize(
                    last_tokens[positions - self.length[candidates]] * self.count
                    + candidates
                )
                incompatible = ~self._compatible(
                    *np.divmod(pairs, self.count), self.count
                )[codes]
                positions = positions[incompatible]
                candidates = self.shorter[candidates[incompatible]]
            depth += 1
        if num_active:
            encoder = _SingleWordEncoder(self)
            for start, length, state in zip(
                starts[:num_active], lengths, states.tolist()
            ):
                word = symbols[start : start + length]
                computed = last_tokens[start : start + depth]
                last_tokens[start : start + length] = encoder.finish(
                    word.tolist(), computed.tolist(), state
                )
        return last_tokens

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = (
                self.edges.get_indexer(states * NUM_BASE_SYMBOLS + symbols[pending]) + 1
            )
            missing = next_states[pending] == 0
            pending = pending[missing]
            states = self.fallback[states[missing]]
        return next_states

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, merge_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return True where no merge before ``merge_limit`` crosses the boundary of the two tokens.

        The tokens' own merges are undone in reverse order. At each step, the two subtokens at the
        boundary must not have a merge that precedes the one just undone, which consumed one of
        them. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            rank = self.pairs.get_indexer(left * self.count + right)
            crosses_boundary = (rank >= 0) & (rank + NUM_BASE_SYMBOLS < merge_limit)
            is_compatible[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.maximum(left, right) >= NUM_BASE_SYMBOLS
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            merge_limit = np.maximum(left, right + 1)
            left_is_later = left > right
            left = np.where(left_is_later, self.right[left], left)
            right = np.where(left_is_later, right, self.left[right])
        return is_compatible

    def _producible(self) -> list[int]:
        """Return the tokens that are the encoding of their own bytes; no others can be emitted."""
        is_valid = self._compatible(self.left, self.right, np.arange(self.count))
        while not np.array_equal(
            is_valid,
            still_valid := is_valid & is_valid[self.left] & is_valid[self.right],
        ):
            is_valid = still_valid
        return np.flatnonzero(is_valid).tolist()

    def _build_automaton(self, vocab: dict[tuple, int]) -> None:
        """Build one state per token prefix, with a failure link to its longest proper suffix."""
        prefixes = {
            symbols[:end] for symbols in vocab for end in range(len(symbols) + 1)
        }
        states = {prefix: i for i, prefix in enumerate(sorted(prefixes, key=len))}
        edges = []
        fallback = [0]
        longest = [-1]
        shorter = [-1] * self.count
        for prefix in list(states)[1:]:
            suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
            suffix_state = next(
                states[suffix] for suffix in suffixes if suffix in states
            )
            edges.append(states[prefix[:-1]] * NUM_BASE_SYMBOLS + prefix[-1])
            fallback.append(suffix_state)
            longest.append(vocab.get(prefix, longest[suffix_state]))
            if prefix in vocab:
                shorter[vocab[prefix]] = longest[suffix_state]
        self.edges = pd.Index(np.array(edges))
        self.fallback, self.longest, self.shorter = map(
            np.array, (fallback, longest, shorter)
        )


class _SingleWordEncoder:
    """Scalar version of the same recurrence, for the few words much longer than the rest."""

    def __init__(self, merges: MergeTable):
        self.count = merges.count
        self.edges = dict(zip(merges.edges.tolist(), range(1, len(merges.edges) + 1)))
        self.merged = dict(
            zip(merges.pairs.tolist(), range(NUM_BASE_SYMBOLS, merges.count))
        )
        self.left = merges.left.tolist()
        self.right = merges.right.tolist()
        self.length = merges.length.tolist()
        self.fallback = merges.fallback.tolist()
        self.longest = merges.longest.tolist()
        self.shorter = merges.shorter.tolist()

    def finish(self, word: list[int], last_tokens: list[int], state: int) -> list[int]:
        """Extend ``last_tokens`` with the last token of each remaining prefix of ``word``."""
        for symbol in word[len(last_tokens) :]:
            while state * NUM_BASE_SYMBOLS + symbol not in self.edges:
                state = self.fallback[state]
            state = self.edges[state * NUM_BASE_SYMBOLS + symbol]
            token = self.longest[state]
            while (length := self.length[token]) <= len(last_tokens) and not self._fit(
                last_tokens[-length], token
            ):
                token = self.shorter[token]
            last_tokens.append(token)
        return last_tokens

    def _fit(self, left: int, right: int) -> bool:
        merge_limit = self.count
        while self.merged.get(left * self.count + right, merge_limit) >= merge_limit:
            if max(left, right) < NUM_BASE_SYMBOLS:
                return True
            merge_limit = max(left, right + 1)
            left, right = (
                (self.right[left], right) if left > right else (left, self.left[right])
            )
        return False
