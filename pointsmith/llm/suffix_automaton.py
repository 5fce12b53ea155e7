"""A suffix automaton that splits text into the longest phrases found in a source text.

The automaton of Blumer et al. (1985) accepts the substrings of the source. Here every missing
transition is filled in to start a new phrase, so parsing takes one table lookup per byte.
"""

from __future__ import annotations

import numpy as np

# This byte never occurs in UTF-8. It always forms its own phrase, so it can delimit texts.
SEPARATOR = 0xFF

_LANE_BYTES = 512
_WARM_UP_BYTES = 48


class PhraseParser:
    """Finds the phrase boundaries of the greedy longest-match parse."""

    def __init__(self, source: bytes) -> None:
        transitions = _build_suffix_automaton(source)
        alphabet = list(transitions[0])
        self._symbol_of = np.zeros(256, np.uint8)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        # The first states, one per symbol, mark the start of a new phrase.
        # Symbol 0 represents any byte that is not in the source.
        self._symbols = len(alphabet) + 1
        transitions = [
            {},
            *(transitions[target] for target in transitions[0].values()),
            *transitions,
        ]
        phrase_start_states = np.arange(
            self._symbols, dtype=np.min_scalar_type(len(transitions))
        )
        table = np.tile(phrase_start_states, (len(transitions), 1))
        for state, targets in enumerate(transitions):
            for byte, target in targets.items():
                table[state, self._symbol_of[byte]] = target + self._symbols
        self._table = table.ravel()

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a phrase.

        The input is split into lanes for vectorised parsing. Each lane's initial state is predicted
        from the end of the previous lane, since parses converge quickly. Mispredicted lanes are
        rerun until every initial state is confirmed, so the result matches a sequential pass.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        padded = np.pad(self._symbol_of[data], (0, num_lanes * _LANE_BYTES - len(data)))
        symbols = np.ascontiguousarray(padded.reshape(num_lanes, _LANE_BYTES).T)
        initial_states = np.zeros(num_lanes, self._table.dtype)
        initial_states[1:] = self._walk(
            initial_states[1:], symbols[-_WARM_UP_BYTES:, :-1]
        )[-1]
        states = self._walk(initial_states, symbols)
        while len(
            mispredicted := np.flatnonzero(initial_states[1:] != states[-1, :-1]) + 1
        ):
            # Among consecutive mispredicted lanes, only the first has a stable state to start from.
            mispredicted = mispredicted[np.diff(mispredicted, prepend=-1) > 1]
            initial_states[mispredicted] = states[-1, mispredicted - 1]
            states[:, mispredicted] = self._walk(
                initial_states[mispredicted], symbols[:, mispredicted]
            )
        return (states < self._symbols).T.ravel()[: len(data)]

    def _walk(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        states = np.empty(symbols.shape, self._table.dtype)
        row_width = np.intp(self._symbols)
        for step, symbol in enumerate(symbols):
            state = self._table.take(
                state * row_width + symbol, out=states[step], mode="clip"
            )
        return states


def _build_suffix_automaton(source: bytes) -> list[dict[int, int]]:
    """Return the transitions of each state, with the start state at index 0."""
    transitions: list[dict[int, int]] = [{}]
    max_lengths, suffix_links, last = [0], [-1], 0
    for byte in source:
        state, last = last, len(transitions)
        transitions.append({})
        max_lengths.append(max_lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
