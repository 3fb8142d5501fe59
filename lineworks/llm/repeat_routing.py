"""Generate candidate passage pairs (routes) for deduplication, to avoid comparing every text with every shard.

Equal windows always have equal hashes, so hashing can cause false positives but never false negatives. Two filter
stages keep the shuffles small. The first samples about one hash per six words and eliminates most of the corpus; the
second hashes every remaining window. In both, a chunk of texts sends only one row per hash to that hash's task, so
very frequent passages do not cause skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.tasks import map_chunks
from lineworks.llm.words import Words, mix64, window_hashes

# Routes are split at multiples of this many words, which bounds passage size regardless of document length.
BLOCK_WORDS = 4096


def find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return `key, spans` covering the start of every duplicated window, with few false positives.

    `texts` has columns `key, text`. Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): a window's anchor is the
    minimum hash over its half-window n-grams, so equal windows always share an anchor and adjacent windows usually do.
    """
    schema = "anchor long, key long, start int, stop int, seen boolean"
    runs = map_chunks(texts, partial(_find_anchored_runs, window), schema)
    is_shared = F.col("seen") | (F.count("*").over(Window.partitionBy("anchor")) > 1)
    return merge_spans(runs.withColumn("is_shared", is_shared).filter("is_shared"))


def route_candidates(candidates: DataFrame, window: int) -> DataFrame:
    """Pair each candidate word range `key, start, stop` with the `source, source_start, source_stop` it may duplicate.

    `candidates` has columns `key, text, spans`. Every duplicate window is covered by a route that also contains an
    earlier occurrence.
    """
    schema = "hash long, key long, start int, seen_key long, seen_start int"
    windows = map_chunks(candidates, partial(_hash_windows, window), schema)
    by_hash = (
        Window.partitionBy("hash")
        .orderBy("key", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_source = windows.select(
        "key",
        "start",
        F.coalesce("seen_key", F.first("key").over(by_hash)).alias("source"),
        F.coalesce("seen_start", F.first("start").over(by_hash)).alias("source_start"),
    )
    blocks = F.expr(f"start div {BLOCK_WORDS} AS block"), F.expr(
        f"source_start div {BLOCK_WORDS} AS source_block"
    )
    return (
        with_source.filter(
            (F.col("source") != F.col("key"))
            | (F.col("source_start") != F.col("start"))
        )
        .groupBy("key", "source", *blocks)
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + window).alias("stop"),
            F.min("source_start").alias("source_start"),
            (F.max("source_start") + window).alias("source_stop"),
        )
    )


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping `key, start, stop` ranges and return `key, spans`."""
    by_key = Window.partitionBy("key").orderBy("start", "stop")
    max_stop = F.max("stop").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    with_starts = ranges.withColumn(
        "opening",
        F.when(max_stop.isNull() | (F.col("start") > max_stop), F.col("start")),
    )
    span_start = F.max("opening").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    spans = (
        with_starts.withColumn("start", span_start)
        .groupBy("key", "start")
        .agg(F.max("stop").alias("stop"))
    )
    return spans.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def _find_anchored_runs(window: int, chunk: pa.RecordBatch) -> dict:
    """Find runs of consecutive windows that share the same anchor position."""
    words = Words(chunk["text"])
    ngram_size = (window + 1) // 2
    starts = words.window_starts(window)
    ngram_hashes = mix64(window_hashes(words.hashes(), ngram_size))
    anchor_indices = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[starts]
    run_offsets = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
    run_lengths = np.diff(run_offsets, append=len(starts)).astype(np.int32)
    starts = starts[run_offsets]
    keys = chunk["key"].to_numpy()[words.rows[starts]]
    positions = words.numbers[starts]
    anchors, first_indices = _salt_repeated_hashes(
        ngram_hashes[anchor_indices[run_offsets]], keys, positions
    )
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return {
        "anchor": anchors,
        "key": keys,
        "start": positions,
        "stop": positions + run_lengths,
        "seen": is_repeated,
    }


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` values."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return indices


def _hash_windows(window: int, chunk: pa.RecordBatch) -> dict:
    chunk = chunk.sort_by("key")
    words = Words(chunk["text"])
    starts = np.flatnonzero(words.mask_of(chunk["spans"]))
    keys = chunk["key"].to_numpy()[words.rows[starts]]
    positions = words.numbers[starts]
    hashes, first_indices = _salt_repeated_hashes(
        window_hashes(words.hashes(), window)[starts], keys, positions
    )
    is_first = first_indices == np.arange(len(starts))
    seen_key, seen_start = (
        pa.array(values[first_indices], mask=is_first) for values in (keys, positions)
    )
    return {
        "hash": hashes,
        "key": keys,
        "start": positions,
        "seen_key": seen_key,
        "seen_start": seen_start,
    }


def _salt_repeated_hashes(
    hashes: np.ndarray, keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's shuffle key and the index of the first row with the same hash.

    All but the first occurrence of each hash are salted to avoid skew.
    """
    _, first_indices, groups = np.unique(hashes, return_index=True, return_inverse=True)
    shuffle_keys = mix64(mix64(keys) + positions.astype(np.uint64))
    shuffle_keys[first_indices] = hashes[first_indices]
    return shuffle_keys.view(np.int64), first_indices[groups]
