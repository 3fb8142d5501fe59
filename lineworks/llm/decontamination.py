"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each document window is looked up in it, and
candidate matches are verified word by word, so hash collisions cannot cause false positives. The corpus is not shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.corpus import (
    pack_doc_struct,
    read_table,
    stored,
    unpack_doc_struct,
    unpack_with_updated_text,
)
from lineworks.llm.tasks import to_list_array, to_struct_array, make_text_udf
from lineworks.llm.words import (
    SPANS_TYPE,
    Words,
    byte_class,
    covered,
    index_in,
    mix64,
    concat_ranges,
    window_hashes,
)

WINDOW = 10
# Bytes of benchmark text per shard. The broadcast index is about five times as large.
SHARD_BYTES = 8 * 2**20

_LETTERS_AND_DIGITS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document as a `doc` struct with `n_words`, `n_hit`, the matched `spans` and the matched `items`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_size`
    consecutive words of a benchmark item, or the whole item if shorter. `n_hit` counts the words covered by any
    matching window. `items` holds the distinct IDs of the items with a matching window, as sorted strings.

    Null and empty texts have no words. Duplicate documents are preserved. An item with a null ID still matches but is
    omitted from `items`. A benchmark larger than `shard_bytes` is sharded, with one pass over the corpus per shard.
    """
    matches_df = pack_doc_struct(docs_df).withColumns(
        {"spans": F.array().cast(SPANS_TYPE), "items": F.array().cast("array<string>")}
    )
    for shard_idx, items in enumerate(_shard_benchmark(benchmark, shard_bytes)):
        index_bc = docs_df.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items, window_size)
        )
        scan_udf = make_text_udf(
            partial(_scan_for_contamination, index_bc),
            f"n_words long, n_hit long, spans {SPANS_TYPE}, items array<string>",
        )
        scanned_df = (stored(matches_df) if shard_idx else matches_df).withColumn(
            "scan", scan_udf("doc.text", "spans")
        )
        all_items = F.array_sort(F.array_union("items", "scan.items"))
        matches_df = scanned_df.select(
            "doc", "scan.n_words", "scan.n_hit", "scan.spans", all_items.alias("items")
        )
    return matches_df


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, window_size: int = WINDOW
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    return unpack_doc_struct(
        find_contamination(docs_df, benchmark, window_size).filter(F.col("n_hit") == 0)
    )


def cut_contamination(
    docs_df: DataFrame, benchmark: DataFrame, window_size: int = WINDOW
) -> DataFrame:
    """Remove contaminated spans from each document's text, keeping all rows."""
    remove_udf = make_text_udf(_remove_spans, "string")
    return unpack_with_updated_text(
        find_contamination(docs_df, benchmark, window_size).withColumn(
            "text", remove_udf("doc.text", "spans")
        )
    )


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, _LETTERS_AND_DIGITS, lower=True)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    """Yield distinct items in shards of at most `shard_bytes`, or one oversized item. Always yields at least once."""
    text = F.col("text").cast("string").cast("binary")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text.alias("text")
    ).filter(F.col("text").isNotNull())
    shard, total_bytes = [], 0
    for item in items_df.distinct().toLocalIterator():
        item_bytes = len(item.text) + len(item.item_id or "")
        if shard and total_bytes + item_bytes > shard_bytes:
            yield shard
            shard, total_bytes = [], 0
        shard.append(item)
        total_bytes += item_bytes
    yield shard


class _WindowSet:
    """Inverted index from distinct benchmark windows of one length, sorted by hash, to the items containing them."""

    def __init__(
        self, ids: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self.ids, self.length = ids, length
        hashes = window_hashes(mix64(ids), length)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = starts[order]
        items = items[order]
        is_new_window = np.append(True, ~self._equal(ids, starts[1:], starts[:-1]))
        is_new_item = is_new_window | np.append(True, items[1:] != items[:-1])
        self.hashes = hashes[is_new_window]
        self.starts = starts[is_new_window].astype(np.int32)
        self.items = items[is_new_item].astype(np.int32)
        self.item_bounds = np.append(
            np.flatnonzero(is_new_window[is_new_item]), len(self.items)
        ).astype(np.int32)
        # A hash-prefix filter rejects most corpus windows before the binary search.
        prefix_bits = max(16, len(self.hashes).bit_length() + 2)
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(2**prefix_bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def _equal(
        self, ids: np.ndarray, starts: np.ndarray, benchmark_starts: np.ndarray
    ) -> np.ndarray:
        return np.logical_and.reduce(
            [
                ids[starts + i] == self.ids[benchmark_starts + i]
                for i in range(self.length)
            ]
        )

    def occurrences(
        self, words: Words, ids: np.ndarray, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in `words` and the benchmark window index of each match."""
        hashes = window_hashes(word_hashes, self.length)
        starts = np.flatnonzero(self.occupied[(hashes >> self.shift).view(np.int64)])
        starts = starts[words.rows[starts] == words.rows[starts + self.length - 1]]
        first_candidate = np.searchsorted(self.hashes, hashes[starts], "left")
        candidate_counts = (
            np.searchsorted(self.hashes, hashes[starts], "right") - first_candidate
        )
        starts = np.repeat(starts, candidate_counts)
        window_indices = concat_ranges(first_candidate, candidate_counts)
        is_match = self._equal(ids, starts, self.starts[window_indices])
        return starts[is_match], window_indices[is_match]

    def items_of(
        self, row_indices: np.ndarray, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (row, window) index pairs into (row, item) index pairs."""
        row_indices, window_indices = np.divmod(
            np.unique(row_indices * len(self.hashes) + window_indices), len(self.hashes)
        )
        item_counts = (
            self.item_bounds[window_indices + 1] - self.item_bounds[window_indices]
        )
        return (
            np.repeat(row_indices, item_counts),
            self.items[concat_ranges(self.item_bounds[window_indices], item_counts)],
        )


class _BenchmarkIndex:
    """Index of a benchmark shard: its vocabulary and one `_WindowSet` per window length."""

    def __init__(self, items: list[Row], window_size: int):
        self.names = pa.array([item.item_id for item in items], pa.string())
        words = _split_words(pa.array([item.text for item in items], pa.binary()))
        self.vocabulary, ids = words.encoded()
        self.window_sets = []
        for length in np.unique(
            np.minimum(words.counts[words.counts > 0], window_size)
        ).tolist():
            starts = (
                words.window_starts(length)
                if length == window_size
                else words.bounds[:-1][words.counts == length]
            )
            self.window_sets.append(_WindowSet(ids, starts, words.rows[starts], length))


def _scan_for_contamination(
    shared: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    index, words = shared.value, _split_words(texts)
    distinct_words, word_indices = words.encoded()
    vocab_ids = index_in(distinct_words, index.vocabulary)
    ids = vocab_ids[word_indices]
    word_hashes = mix64(vocab_ids)[word_indices]
    hit_mask = words.mask_of(earlier_spans)
    encoded_pairs = [np.zeros(0, np.int64)]
    n_items = max(1, len(index.names))
    for window_set in index.window_sets:
        starts, window_indices = window_set.occurrences(words, ids, word_hashes)
        hit_mask |= covered(starts, starts + window_set.length, len(words))
        row_indices, item_indices = window_set.items_of(
            words.rows[starts], window_indices
        )
        encoded_pairs.append(row_indices * n_items + item_indices)
    row_indices, item_indices = np.divmod(
        np.unique(np.concatenate(encoded_pairs)), n_items
    )
    item_ids = index.names.take(item_indices)
    items_per_doc = to_list_array(
        item_ids.drop_null(),
        row_indices[item_ids.is_valid().to_numpy(zero_copy_only=False)],
        len(texts),
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=words.count_of(hit_mask),
        spans=words.spans_of(hit_mask),
        items=items_per_doc,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = _split_words(texts)
    return words.without(words.mask_of(spans))


def query_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, plus the count and hash of the matched item IDs."""
    matches_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches_df.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
