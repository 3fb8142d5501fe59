"""Batch-encode texts to token ids using a `tokenizers` vocabulary file."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lineworks.llm.words import Words, byte_class, index_in, to_python_list

ID_TYPE = np.dtype("<u4")
# Cache capacity per Python worker. Each entry stores a word and its token ids, plus 8 bytes of overhead.
CACHED_WORDS = 800_000

# A pre-tokenizer with this pattern drops whitespace and never merges punctuation with the preceding letter.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_ASCII_LETTERS = np.frombuffer(byte_class(rb"[A-Za-z]"), bool)
_TRAILING_PUNCTUATION = np.frombuffer(byte_class(rb"[.,;:?!]"), bool)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Batch encoder that produces exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer encodes words independently, ids are cached per word, which is many times faster. The vocabulary
    file is read by the process that constructs the encoder. A broadcast encoder retains its cache between tasks.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self.definition = Path(path).read_text(encoding="utf-8")
        pre_tokenizers = (json.loads(self.definition)["pre_tokenizer"] or {}).get(
            "pretokenizers", []
        )
        self.by_word = pre_tokenizers[:1] == [_WORD_SPLIT]
        self.cached_words = cached_words
        self.known = _build_cache_entries([], [])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of little-endian uint32 token ids. Nulls are treated as empty."""
        if not self.by_word:
            encodings = (
                self.tokenizer.encode(text or "", add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
                pa.binary(),
            )
        words = Words(_separate_trailing_punctuation(Words(texts)))
        distinct_words, word_indices = words.encoded()
        ids = self._ids_of(distinct_words).take(word_indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds.astype(np.int32), ids), b""
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct `words`, encoding any cache misses.

        Cached words are looked up in `words`, so the cache itself needs no hash table.
        """
        word_indices = index_in(self.known["word"], words)
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_misses = np.delete(np.arange(len(words)), word_indices[cache_hits])
        new_entries = self._encoded(to_python_list(words.take(cache_misses)))
        ids = pa.concat_arrays([self.known["ids"].take(cache_hits), new_entries["ids"]])
        # Frequent words are seen early, so nothing is evicted once the cache is full.
        if remaining_capacity := self.cached_words - len(self.known):
            self.known = pa.concat_batches(
                [self.known, new_entries[:remaining_capacity]]
            )
        return ids.take(np.argsort(np.append(word_indices[cache_hits], cache_misses)))

    def _encoded(self, words: list[bytes]) -> pa.RecordBatch:
        ids_per_word = []
        for start in range(0, len(words), 256):
            batch = [word.decode() for word in words[start : start + 256]]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            ids_per_word += [
                ids[low:high] for low, high in pairwise(byte_offsets.tolist())
            ]
        return _build_cache_entries(words, ids_per_word)


def _build_cache_entries(words: list[bytes], ids: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"word": pa.array(words, pa.binary()), "ids": pa.array(ids, pa.binary())}
    )


def _separate_trailing_punctuation(words: Words) -> pa.Array:
    """Insert a space before each word's trailing punctuation mark, so `word` and `word,` share a cache entry."""
    data = np.frombuffer(words.data, np.uint8)
    last_positions = words.edges[1::2] - 1
    split_positions = last_positions[
        _TRAILING_PUNCTUATION[data[last_positions]]
        & _ASCII_LETTERS[data[last_positions - 1]]
    ]
    offsets = words.text_offsets + np.searchsorted(split_positions, words.text_offsets)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(data, split_positions, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
