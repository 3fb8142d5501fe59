"""Vectorized word tokenization for batches of texts, with span and hashing utilities."""

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lineworks.llm.tasks import to_list_array, to_struct_array

# Zero-based word index ranges within a text; `stop` is exclusive.
SPANS_TYPE = "array<struct<start: int, stop: int>>"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words:
    """A batch of UTF-8 `texts` tokenized into maximal runs of `word_bytes`. Null texts have no words.

    A word's position is its index across the whole batch. Text `i` covers positions `bounds[i]` to
    `bounds[i + 1]` (exclusive). If `lower` is set, ASCII letters are compared case-insensitively.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, *, lower: bool = False
    ):
        self.texts = texts.cast(pa.large_binary())
        filled = self.texts.fill_null(b"")
        joined = b" ".join([*filled.to_pylist(), b""])
        self.data = joined.lower() if lower else joined
        self.text_offsets = sizes_to_offsets(pc.binary_length(filled).to_numpy() + 1)
        # Alternating start and end byte offsets of the words.
        self.edges = np.flatnonzero(
            np.diff(np.frombuffer(self.data.translate(word_bytes), bool), prepend=False)
        )
        self.bounds = np.searchsorted(self.edges[::2], self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return int(self.bounds[-1])

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def numbers(self) -> np.ndarray:
        """The zero-based index of each word within its text."""
        return (np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)).astype(
            np.int32
        )

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as bytes and each word's index into it."""
        edges = np.append(self.edges, len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self.edges), 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, word_ids = self.encoded()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(vocabulary)),
            np.uint64,
            len(vocabulary),
        )[word_ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def mask_of(self, spans: pa.Array) -> np.ndarray:
        """Convert per-text `spans` to a boolean mask over the words. Spans may overlap."""
        text_starts = self.bounds[pc.list_parent_indices(spans).to_numpy()]
        flat_spans = spans.flatten()
        return covered(
            text_starts + flat_spans.field("start").to_numpy(),
            text_starts + flat_spans.field("stop").to_numpy(),
            len(self),
        )

    def spans_of(self, mask: np.ndarray) -> pa.Array:
        """Convert a boolean word `mask` to a list of maximal spans per text."""
        first, last = self._runs(mask)
        spans = to_struct_array(start=self.numbers[first], stop=self.numbers[last] + 1)
        return to_list_array(spans, self.rows[first], len(self.counts))

    def count_of(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(sizes_to_offsets(mask)[self.bounds])

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with the words selected by `mask` and their trailing separators removed."""
        first, last = self._runs(mask)
        starts = np.append(self.edges[::2], len(self.data))
        stops = np.minimum(starts[last + 1], self.text_offsets[self.rows[last] + 1] - 1)
        drop_ranges = np.column_stack([starts[first], stops])
        texts = self.texts.to_pylist()
        changed_rows, run_offsets = np.unique(self.rows[first], return_index=True)
        for row, (low, high) in zip(changed_rows, pairwise([*run_offsets, len(first)])):
            keep_offsets = [
                0,
                *(drop_ranges[low:high].ravel() - self.text_offsets[row]),
                None,
            ]
            texts[row] = b"".join(
                texts[row][start:stop]
                for start, stop in zip(keep_offsets[::2], keep_offsets[1::2])
            )
        return pa.array(texts, pa.binary()).view(pa.string())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last position of each run of selected words. Runs never cross text boundaries."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )


def to_python_list(words: pa.Array) -> list:
    """Convert a string or binary array to a list. Much faster than `to_pylist`, which builds a scalar per element."""
    return words.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def index_in(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is not found."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(_HASH_MULTIPLIER)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every window of `length` hashes, indexed by start position."""
    if length == 1 or len(hashes) < length:
        return hashes[: max(len(hashes) - length + 1, 0)]
    half = length // 2
    half_hashes = window_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_MULTIPLIER, half, 2**64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_MULTIPLIER) + hashes[length - 1 :]
        if length % 2
        else combined
    )
