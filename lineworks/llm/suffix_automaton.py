"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from collections.abc import Iterable

import numpy as np

from lineworks.llm.words import sizes_to_offsets


class SuffixAutomaton:
    """Index of every contiguous word sequence in the passages and its first occurrence.

    Each passage is a tuple of (document key, index of its first word in the document, text). Construction and
    matching both take linear time.
    """

    def __init__(self, passages: Iterable[tuple[int, int, bytes]]):
        sorted_passages = [
            (key, start, text.split()) for key, start, text in sorted(passages)
        ]
        self.keys = np.array([key for key, _, _ in sorted_passages], np.int64)
        self.starts = np.array([start for _, start, _ in sorted_passages], np.int64)
        self.offsets = sizes_to_offsets(
            [len(words) + 1 for _, _, words in sorted_passages]
        )
        # Per state: transitions, suffix link, longest match length, and end position of the first occurrence.
        self.moves = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.first_ends = [0]
        # Words are never empty, so an empty separator prevents matches from crossing passage boundaries.
        self._build(word for _, _, words in sorted_passages for word in (*words, b""))

    def _build(self, words: Iterable[bytes]) -> None:
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        first_ends = self.first_ends
        last = 0
        for position, word in enumerate(words):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_ends.append(first_ends[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]

    def matching_statistics(
        self, words: Iterable[bytes], max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match ending at each word, and the end position of its first occurrence.

        Matches are capped at `max_length` words.
        """
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state, match_length, match_lengths, states = 0, 0, [], []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            if state and match_length < max_length:
                match_length += 1
            # The truncated match may belong to the suffix link's state and occur earlier than the full match.
            elif state and lengths[links[state]] >= max_length:
                state = links[state]
            match_lengths.append(match_length)
            states.append(state)
        return np.array(match_lengths, np.int64), np.array(
            [self.first_ends[state] for state in states], np.int64
        )

    def repeated_spans(
        self, key: int, start: int, text: bytes, window: int
    ) -> list[tuple[int, int]]:
        """Return the maximal spans of a passage covered by word windows that also occur earlier in the passages."""
        match_lengths, first_ends = self.matching_statistics(text.split(), window)
        ends = np.flatnonzero(match_lengths == window)
        source = np.searchsorted(self.offsets, first_ends[ends], "right") - 1
        source_keys = self.keys[source]
        source_ends = self.starts[source] + first_ends[ends] - self.offsets[source]
        stops = (
            start
            + 1
            + ends[
                (source_keys < key)
                | ((source_keys == key) & (source_ends < start + ends))
            ]
        )
        contiguous_groups = np.split(stops, np.flatnonzero(np.diff(stops) > window) + 1)
        return [
            (int(group[0]) - window, int(group[-1]))
            for group in contiguous_groups
            if len(group)
        ]
