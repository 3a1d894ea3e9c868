"""Vectorized parsing of texts into the longest phrases that occur in a reference text."""

from array import array
from collections.abc import Sequence

import numpy as np

# Texts are parsed in parallel chunks of this many bytes. Each chunk starts a new phrase.
CHUNK_BYTES = 512

_PADDING = b"\0"


class CrossParser:
    """A table-driven suffix automaton of a reference text, where a mismatch starts a new phrase.

    Column 0 is padding and does not affect the count; column 1 is any byte not in the reference.
    The first rows, one per column, are the phrase-start states for each byte, so the phrase count
    is the number of visits to them. Neither the reference nor the texts may contain a zero byte.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        width = len(alphabet) + 2
        byte_to_column = np.ones(256, np.uint8)
        byte_to_column[[0, *alphabet]] = [0, *range(2, width)]
        self._columns = byte_to_column.tobytes()

        edges = _build_suffix_automaton(reference.translate(self._columns), width)
        start_states = np.arange(width, dtype=np.int32)
        transitions = np.where(edges > 0, edges + width, start_states)
        start_transitions = np.where(
            edges[0, :, None] > 0, transitions[edges[0]], start_states
        )
        table = np.concatenate([start_transitions, transitions])
        table[:, 0] = width
        # Entries are row offsets in the flat table, so a transition is one addition and one lookup.
        self._table = (table * width).ravel()
        self._openings_end = width * width

    def count_phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Count the longest-match phrases in each text. A byte not in the reference counts as one."""
        chunk_counts = [-(-len(text) // CHUNK_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * CHUNK_BYTES, _PADDING)
            for text, count in zip(texts, chunk_counts)
        )
        chunks = np.frombuffer(padded.translate(self._columns), np.uint8).reshape(
            -1, CHUNK_BYTES
        )
        state = np.zeros(len(chunks), np.int32)
        phrase_counts = np.zeros(len(chunks), np.int16)
        for symbols in np.ascontiguousarray(chunks.T):
            state = self._table.take(state + symbols)
            phrase_counts += state < self._openings_end
        return np.bincount(
            np.repeat(np.arange(len(texts)), chunk_counts), phrase_counts, len(texts)
        )


def _build_suffix_automaton(symbols: bytes, width: int) -> np.ndarray:
    """Build the transition table of the suffix automaton, whose paths are the substrings of `symbols`.

    Uses the online construction of Blumer et al. (1985). State 0 is the initial state; a target of
    0 means there is no transition.
    """
    table = np.zeros((2 * len(symbols) + 1, width), np.int32)
    edges = memoryview(table)
    suffix_links = array("i", [-1])
    lengths = array("i", [0])
    last = 0
    for symbol in symbols:
        state, last = last, len(suffix_links)
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and not edges[state, symbol]:
            edges[state, symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state, symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(suffix_links)
        table[clone] = table[target]
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state, symbol] == target:
            edges[state, symbol] = clone
            state = suffix_links[state]
    return table[: len(suffix_links)]
