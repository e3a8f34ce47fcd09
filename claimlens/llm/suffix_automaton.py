"""Suffix automaton (Blumer et al., 1985) over a few word sequences, stored as flat arrays."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np

# Words are never empty, so this separator prevents matches from crossing text boundaries.
SEPARATOR = b""

# The dtypes of the automaton's arrays, in field order.
ARRAY_TYPES = (np.uint8, np.int64, np.int64, *[np.int32] * 6)


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton whose paths from state 0 are exactly the word sequences in the indexed texts.

    Each state stores the ``length`` of its longest sequence, its suffix ``link``, the end position
    of its first occurrence in the concatenated texts, and its ``degree`` (outgoing edge count).
    """

    vocabulary: np.ndarray
    text_ids: np.ndarray
    text_starts: np.ndarray
    length: np.ndarray
    link: np.ndarray
    first_end: np.ndarray
    degree: np.ndarray
    edge_symbol: np.ndarray
    edge_target: np.ndarray

    @classmethod
    def of(cls, texts: Mapping[int, Sequence[bytes]]) -> "SuffixAutomaton":
        """Build the automaton in linear time from word lists, concatenated in id order."""
        ids = sorted(texts)
        symbols: dict[bytes, int] = {}
        sequence = [
            symbols.setdefault(w, len(symbols))
            for i in ids
            for w in (*texts[i], SEPARATOR)
        ]
        edges, *state_fields = _build_states(sequence)
        targets = chain.from_iterable(map(dict.values, edges))
        edge_fields = (map(len, edges), chain.from_iterable(edges), targets)
        return cls(
            np.frombuffer(b" ".join(symbols), np.uint8),
            np.array(ids, np.int64),
            np.cumsum([0, *(len(texts[i]) + 1 for i in ids[:-1])]),
            *(
                np.fromiter(values, np.int32)
                for values in (*state_fields, *edge_fields)
            ),
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header of array sizes in bytes, followed by the array data."""
        arrays = vars(self).values()
        return b"".join(
            [np.array([array.nbytes for array in arrays], np.int64), *arrays]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton written by ``to_bytes``."""
        sizes = np.frombuffer(data, np.int64, len(ARRAY_TYPES))
        bounds = pairwise(accumulate(sizes.tolist(), initial=sizes.nbytes))
        return cls(
            *map(np.frombuffer, (data[start:end] for start, end in bounds), ARRAY_TYPES)
        )


def _build_states(
    symbols: Sequence[int],
) -> tuple[list[dict[int, int]], list, list, list]:
    edges = [{}]
    length = [0]
    link = [-1]
    first_end = [0]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(edges)
        edges.append({})
        length.append(position + 1)
        link.append(0)
        first_end.append(position)
        while state >= 0 and (target := edges[state].setdefault(symbol, last)) == last:
            state = link[state]
        if state < 0:
            continue
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        length.append(length[state] + 1)
        link.append(link[target])
        first_end.append(first_end[target])
        link[target] = link[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = link[state]
    link[0] = 0
    return edges, length, link, first_end


class RepeatFinder:
    """Finds word sequences in a text that occur earlier in an automaton's indexed texts."""

    def __init__(self, automaton: SuffixAutomaton, min_words: int):
        words = automaton.vocabulary.tobytes().split(b" ")
        states = np.arange(len(automaton.link))
        self._symbols = dict(zip(words, range(len(words))))
        edge_keys = (
            np.repeat(states, automaton.degree) * len(words) + automaton.edge_symbol
        )
        self._edges = dict(zip(edge_keys.tolist(), automaton.edge_target.tolist()))
        self._length = automaton.length.tolist()
        self._link = automaton.link.tolist()
        self._min_words = min_words

        # The last ``min_words`` words of a match may occur earlier than the whole match does.
        # Their state is the last one on the suffix link path that is still long enough.
        suffix_state = np.where(
            automaton.length[automaton.link] >= min_words, automaton.link, states
        )
        while (suffix_state != suffix_state[suffix_state]).any():
            suffix_state = suffix_state[suffix_state]
        first_end = automaton.first_end[suffix_state]
        text_index = np.searchsorted(automaton.text_starts, first_end, "right") - 1
        self._first_id = automaton.text_ids[text_index]
        self._first_end = first_end - automaton.text_starts[text_index]

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each word."""
        edges = self._edges
        link = self._link
        vocab_size = len(self._symbols)
        lengths, states = [], []
        match_length = state = 0
        for symbol in map(self._symbols.get, words):
            if symbol is None:
                match_length = state = 0
            else:
                while (target := edges.get(state * vocab_size + symbol)) is None:
                    state = link[state]
                    match_length = self._length[state]
                match_length, state = match_length + 1, target
            lengths.append(match_length)
            states.append(state)
        return np.array(lengths, int), np.array(states, int)

    def repeated_spans(
        self, text_id: int, words: Sequence[bytes]
    ) -> list[tuple[int, int]]:
        """Return the maximal spans of matches of at least ``min_words`` that also occur earlier.

        Earlier means in a text with a smaller id, or at a lower position in the same text.
        """
        lengths, states = self.matching_statistics(words)
        first_id = self._first_id[states]
        first_end = self._first_end[states]
        ends_earlier = first_end < np.arange(len(words))
        is_repeat = (first_id < text_id) | (first_id == text_id) & ends_earlier
        ends = np.flatnonzero((lengths >= self._min_words) & is_repeat) + 1
        return merge_spans(ends - self._min_words, ends)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans. The input must be sorted by start."""
    if len(starts) == 0:
        return []
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    is_first = np.append(True, has_gap)
    is_last = np.append(has_gap, True)
    return list(zip(starts[is_first].tolist(), max_ends[is_last].tolist()))
