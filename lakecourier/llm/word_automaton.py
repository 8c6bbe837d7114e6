"""A word-level Aho-Corasick automaton stored in flat arrays.

Sliding windows over a text overlap, so their trie is many times larger than the text. Using words
as symbols and avoiding per-state objects keeps memory to about 30 bytes per byte of prose.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Input is split into segments of this many symbols, which are scanned in lockstep.
SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class WordAutomaton:
    """Aho-Corasick automaton. A pattern's id is its terminal state; the root, 0, means no match.

    `edges[s]` encodes the transition into state `s` as `parent * n_letters + symbol`, where
    `n_letters` is the alphabet size. States are numbered breadth-first, so `edges` is sorted and the
    goto function is a binary search. `failure` links to the longest proper suffix that is a state,
    and `output` to the longest suffix that is a pattern.
    """

    n_letters: int
    level_ends: np.ndarray
    edges: np.ndarray
    failure: np.ndarray
    output: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[WordAutomaton, np.ndarray]:
        """Return the automaton and pattern ids for the patterns `symbols[start : start + length]`."""
        alphabet_size = int(symbols.max(initial=0)) + 1
        states = np.zeros(len(starts), np.int64)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edges = states[active] * alphabet_size + symbols[starts[active] + depth]
            edges, children = np.unique(edges, return_inverse=True)
            states[active] = sum(map(len, levels)) + children
            levels.append(edges)
        level_ends = np.cumsum([len(level) for level in levels])
        edges = np.concatenate(levels)
        failure, output = np.zeros((2, len(edges)), np.int32)
        automaton = cls(alphabet_size, level_ends, edges, failure, output)
        output[states] = states
        for level in (slice(*bounds) for bounds in pairwise(level_ends[1:])):
            parents, last_symbols = np.divmod(edges[level], alphabet_size)
            failure[level] = automaton._step(failure[parents], last_symbols)
            output[level] = np.where(
                output[level] > 0, output[level], output[failure[level]]
            )
        return automaton, states

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the id of the longest pattern ending at each position. Negative symbols never match.

        The current state depends only on the most recent symbols, up to the maximum pattern length.
        Each segment overlaps the previous one by that length, so its state is correct by the time
        it reaches its own first symbol.
        """
        overlap = len(self.level_ends) - 1
        n_segments = len(symbols) // SEGMENT_LENGTH + 1
        padding = (overlap, n_segments * SEGMENT_LENGTH - len(symbols))
        padded = np.pad(symbols, padding, constant_values=-1)
        states = np.zeros(n_segments, np.int32)
        state_history = []
        for offset in range(overlap + SEGMENT_LENGTH):
            states = self._step(states, padded[offset::SEGMENT_LENGTH][:n_segments])
            state_history.append(states)
        return self.output[
            np.column_stack(state_history[overlap:]).ravel()[: len(symbols)]
        ]

    def lengths(self, patterns: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.level_ends, patterns, side="right")

    def with_suffixes(self, patterns: np.ndarray) -> np.ndarray:
        """Return the distinct ids of `patterns` and of all patterns that are suffixes of them."""
        matches = [patterns]
        while len(patterns := patterns[patterns > 0]):
            matches.append(patterns := self.output[self.failure[patterns]])
        return np.setdiff1d(np.concatenate(matches), [0])

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links until a transition matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols >= 0)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * self.n_letters + symbols[pending]
            positions = np.minimum(
                np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
            )
            has_edge = self.edges[positions] == edge_keys
            next_states[pending[has_edge]] = positions[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.failure[states[needs_fallback]]
        return next_states
