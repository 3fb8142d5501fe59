"""Locate lexicon terms in texts and classify their context to distinguish direct use from quotation."""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lineworks.llm.words import Words, byte_class, index_in, sizes_to_offsets

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_WORDS = "you your yours yourself du dich dir dein deine tu toi vous votre tú usted eres".split()
REPORTING_WORDS = (
    "said says wrote called calling quoted word term phrase insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
).split()
# Maximum distance to a cue word and maximum quotation length, both in words.
CUE_WINDOW = 4
QUOTATION_WINDOW = 30

# Symbols used as letter substitutes count as word characters. Each quotation mark becomes a separate token.
_WORD_BYTES = byte_class(rb'[a-z0-9@$*"\x80-\xFF]')
_QUOTATION_MARKS = '["“”„«»]'
_OTHER_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Context(IntEnum):
    PLAIN = 0
    ADDRESSED = 1
    REPORTED = 2
    QUOTED = 3


class Passages:
    """Texts tokenized into lowercase, dictionary-encoded words: word `i` is `vocabulary[ids[i]]`."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _QUOTATION_MARKS, ' " '
        )
        self.words = Words(
            pc.replace_substring_regex(normalized, _OTHER_PUNCTUATION, " "), _WORD_BYTES
        )
        distinct_words, word_indices = self.words.encoded()
        trimmed = pc.ascii_ltrim(
            pc.ascii_rtrim(distinct_words.cast(pa.string()), "@$*"), "*"
        ).dictionary_encode()
        self.vocabulary = trimmed.dictionary
        self.ids = trimmed.indices.to_numpy()[word_indices]

    def first_uses(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Return the position of the first occurrence in each text of every word selected by `vocabulary_mask`."""
        positions = np.flatnonzero(vocabulary_mask[self.ids])
        row_word_keys = (
            self.words.rows[positions] * len(self.vocabulary) + self.ids[positions]
        )
        return positions[np.unique(row_word_keys, return_index=True)[1]]

    def phrases(self, positions: np.ndarray) -> pa.Array:
        """Return the words immediately before and after each position, joined by a space."""
        start, stop = self._text_bounds(positions)
        neighbours = np.maximum(positions - 1, start), np.minimum(
            positions + 1, stop - 1
        )
        return pc.binary_join_element_wise(
            *(self.vocabulary.take(self.ids[indices]) for indices in neighbours), " "
        )

    def contexts(self, positions: np.ndarray) -> np.ndarray:
        """Classify the `Context` of each position.

        In order of precedence: inside a quotation, after a reporting word, near a second-person word, or plain.
        """
        start, stop = self._text_bounds(positions)
        before = np.maximum(positions - CUE_WINDOW, start)
        after = np.minimum(positions + CUE_WINDOW + 1, stop)
        address_cumsum, report_cumsum = (
            sizes_to_offsets(self._is_one_of(cues))
            for cues in (SECOND_PERSON_WORDS, REPORTING_WORDS)
        )
        quotes = np.append(np.flatnonzero(self._is_one_of(['"'])), len(self.ids))
        next_quote = np.searchsorted(quotes, positions)
        is_open = (next_quote - np.searchsorted(quotes, start)) % 2 == 1
        is_quoted = (
            is_open
            & (quotes[next_quote] < stop)
            & (quotes[next_quote] - quotes[next_quote - 1] <= QUOTATION_WINDOW + 1)
        )
        conditions = [
            is_quoted,
            report_cumsum[positions] > report_cumsum[before],
            address_cumsum[after] > address_cumsum[before],
        ]
        return np.select(
            conditions,
            [Context.QUOTED, Context.REPORTED, Context.ADDRESSED],
            Context.PLAIN,
        )

    def _text_bounds(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.words.rows[positions]
        return self.words.bounds[rows], self.words.bounds[rows + 1]

    def _is_one_of(self, words: list[str]) -> np.ndarray:
        return (index_in(self.vocabulary, pa.array(words)) >= 0)[self.ids]
