"""Build the suffix automaton of a byte string and greedily parse other texts against it.

The construction follows Blumer et al., "The smallest automaton recognizing the subwords of a
text" (1985).
"""

import numpy as np

PADDING = 0


def build_transitions(text: bytes) -> np.ndarray:
    """Return the automaton's transitions as (state, byte, next state) rows. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][byte]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, byte, target)
        for state, row in enumerate(transitions)
        for byte, target in row.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


class PhraseCounter:
    """Parses texts into the fewest phrases, each a substring of the automaton's text or a single unknown byte.

    Each step is one lookup in a dense transition table. An entry is twice the next state's row offset,
    plus one if the longest match ended and the byte started a new phrase.
    """

    def __init__(self, edges: np.ndarray) -> None:
        states, symbols, targets = edges.T
        alphabet = np.unique(symbols)
        self._columns = np.ones(256, np.uint8)
        self._columns[alphabet], self._columns[PADDING] = (
            np.arange(2, len(alphabet) + 2),
            0,
        )
        width, is_initial = len(alphabet) + 2, states == 0
        restart_row = np.ones(width, np.int32)
        restart_row[self._columns[symbols[is_initial]]] += (
            2 * width * targets[is_initial]
        )
        restart_row[0] = 0
        table = np.tile(restart_row, (targets.max(initial=0) + 1, 1))
        table[states, self._columns[symbols]] = 2 * width * targets + is_initial
        self._table = table.ravel()

    def count(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `byte_matrix`, vectorized across columns. `PADDING` ends a column."""
        row_offsets = np.zeros(byte_matrix.shape[1], np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for symbols in byte_matrix:
            entries = self._table.take(row_offsets + self._columns.take(symbols))
            phrase_counts += entries & 1
            row_offsets = entries >> 1
        return phrase_counts
