"""Fuzzy matching of words against a lexicon by Levenshtein distance."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lineworks.llm.words import to_python_list

MAX_EDITS = 2
MAX_STATES = 100_000

# Leetspeak substitutions, which do not count towards the edit distance.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_DEAD, _START, _UNKNOWN = 0, 1, -1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for `term`. Short terms allow fewer edits to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 7 else MAX_EDITS


class LexiconAutomaton:
    """A lazily built DFA that intersects Levenshtein automata with the trie of `terms`.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance. States
    are created on demand and cached in a transition table, so a batch of words advances by one character in a
    single vectorised operation, regardless of lexicon size. The cache is reset once it exceeds `max_states`.
    """

    def __init__(self, terms: Sequence[str], max_states: int = MAX_STATES):
        self.max_states = max_states
        self.longest_match = max(map(len, terms), default=0) + MAX_EDITS
        alphabet = sorted(
            {LEETSPEAK_MAP.get(char, char) for term in terms for char in term}
        )
        # Symbol 0 is reserved for characters that appear in no term.
        symbols = {letter: symbol_id for symbol_id, letter in enumerate(alphabet, 1)}
        symbols |= {
            leet_char: symbols[letter]
            for leet_char, letter in LEETSPEAK_MAP.items()
            if letter in symbols
        }
        self.symbol_of = np.zeros(max(map(ord, symbols), default=0) + 2, np.int32)
        self.symbol_of[list(map(ord, symbols))] = list(symbols.values())
        self.n_symbols = len(alphabet) + 1

        # Each trie node stores its children and the largest edit budget of any term in its subtree.
        self.children = [{}]
        self.budgets = [MAX_EDITS]
        self.ends = {}
        for term_id, term in enumerate(terms):
            node = 0
            for char in term:
                node = self.children[node].setdefault(symbols[char], len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budgets.append(0)
                self.budgets[node] = max(self.budgets[node], allowed_edits(term))
            self.ends.setdefault(node, (term_id, allowed_edits(term)))
        self._start_afresh()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term (-1 if none matches) and its edit distance for each word.

        A term matches only within its own edit budget. Ties go to the earlier term.
        """
        if len(self.states) > self.max_states:
            self._start_afresh()
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(to_python_list(words)).encode("utf-32-le"), "<u4"
        )
        symbols = self.symbol_of.take(code_points, mode="clip")
        offsets = np.cumsum(lengths) - lengths
        states = np.where(lengths <= self.longest_match, _START, _DEAD)
        active = np.arange(len(words))
        for position in range(self.longest_match):
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
            states[active] = self._advance(
                states[active], symbols[offsets[active] + position]
            )
        edits, term_ids = self.accepted[states].T
        return term_ids, edits

    def _start_afresh(self) -> None:
        self.states, self.numbers = [], {}
        self.table, self.accepted = np.full(
            (2, self.n_symbols), _UNKNOWN, np.int32
        ), np.zeros((2, 2), np.int32)
        self._state([])
        self._state([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self.table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            frontier = []
            for node, edits in (
                np.frombuffer(self.states[state], np.int32).reshape(-1, 2).tolist()
            ):
                if symbol in self.children[node]:
                    frontier.append((self.children[node][symbol], edits))
                if edits < self.budgets[node]:
                    # Treat the character as an insertion or a substitution.
                    frontier += [
                        (target, edits + 1)
                        for target in (node, *self.children[node].values())
                    ]
            target = self._state(frontier)
            self.table[state, symbol] = target
        return self.table[states, symbols]

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for the `(node, edits)` pairs in `frontier` and those reachable by deletions."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.budgets[node] + 1):
                min_edits[node] = edits
                if edits < self.budgets[node]:
                    frontier += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        state = np.array(sorted(min_edits.items()), np.int32).tobytes()
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
            if state_id == len(self.table):
                self.table = np.vstack([self.table, np.full_like(self.table, _UNKNOWN)])
                self.accepted = np.vstack([self.accepted, self.accepted])
            candidates = (
                (edits, *self.ends[node])
                for node, edits in min_edits.items()
                if node in self.ends
            )
            matches = (
                (edits, term_id)
                for edits, term_id, max_edits in candidates
                if edits <= max_edits
            )
            self.accepted[state_id] = min(matches, default=(0, -1))
        return state_id
