"""Exact substring deduplication using suffix automata built over reference shards.

The reference is the subset of the corpus that later text may duplicate. It is split into shards of bounded size, and
a suffix automaton is built for each shard. Texts are streamed through the automata they were routed to; the matching
statistics, which compare actual words rather than hashes, give the maximal spans to remove.

If their total size is below a threshold, the automata are built once and broadcast. Otherwise, each is built by the
tasks that use it, and hot shards (those that much of the corpus duplicates) are replicated to as many tasks as needed.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.corpus import (
    attach,
    with_unique_key,
    read_table,
    spread,
    stored,
    materialize_with_metrics,
    unpack_with_updated_text,
)
from lineworks.llm.repeat_routing import (
    merge_spans,
    route_candidates,
    find_candidate_windows,
)
from lineworks.llm.suffix_automaton import SuffixAutomaton
from lineworks.llm.tasks import (
    map_batches,
    map_chunks,
    to_struct_array,
    text_chunks,
    make_text_udf,
)
from lineworks.llm.words import SPANS_TYPE, Words

WINDOW = 20
# An automaton uses about 500 bytes of memory per word.
SHARD_WORDS = 50_000
# Maximum reference text size for broadcasting. Pickled automata add under 60 bytes per word on top of the text.
BROADCAST_TEXT_BYTES = 2 * 2**20
STREAMED_WORDS_PER_TASK = 1_000_000

_SPAN_SCHEMA = pa.schema(
    [("key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]
)


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    *,
    shard_words: int = SHARD_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
    words_per_task: int = STREAMED_WORDS_PER_TASK,
) -> DataFrame:
    """Return each row as a `doc` struct, with `n_words, n_removed`, the removed `spans` and the deduplicated `text`.

    Words are split on whitespace and compared exactly. A word is removed if it belongs to a run of `window` words
    that also starts earlier, either in a document with a smaller id or in the same document. Matching uses the
    original text, not the deduplicated output, and the remaining text keeps its whitespace.

    Null and empty texts have no words and are returned unchanged. Rows with duplicate ids are treated as separate,
    consecutive documents, and null ids sort last.
    """
    rows = with_unique_key(docs)
    texts = rows.select("key", "doc.text")
    candidates = stored(
        attach(texts, stored(find_candidate_windows(texts, window)), ["key"])
    )
    slices = _plan_passages(
        stored(route_candidates(candidates, window)), shard_words, words_per_task
    )
    schema = (
        "shard int, copy int, is_streamed boolean, key long, start int, text binary"
    )
    passages, metrics = materialize_with_metrics(
        map_chunks(
            attach(candidates.drop("spans"), slices, ["key"]), _extract_passages, schema
        ),
        reference=F.sum(F.when(~F.col("is_streamed"), F.length("text"))),
    )
    match_fn = (
        _match_broadcast
        if (metrics["reference"] or 0) <= broadcast_text_bytes
        else _match_by_shard
    )
    spans = stored(merge_spans(match_fn(passages, window)))

    with_spans = attach(rows, spans, ["key"], "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "n_words long, n_removed long, text string"
    )
    return with_spans.withColumn("left", remove_spans_udf("doc.text", "spans")).select(
        "doc", "spans", "left.*"
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the spans found by `find_repeats` from `docs`, dropping documents whose words are all removed."""
    deduped = find_repeats(docs, window)
    return unpack_with_updated_text(
        deduped.filter(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        )
    )


def _plan_passages(
    routes: DataFrame, shard_words: int, words_per_task: int
) -> DataFrame:
    """Return `key, cuts`, the word ranges to extract from each text.

    Each range is assigned to one replica of one shard, on either the build side or the stream side.
    """
    references, metrics = materialize_with_metrics(
        routes.groupBy("source", "source_block").agg(
            F.min("source_start").alias("start"), F.max("source_stop").alias("stop")
        ),
        words=F.sum(F.col("stop") - F.col("start")),
    )
    n_shards = max(1, math.ceil((metrics["words"] or 0) / shard_words))
    shard = (
        F.pmod(F.xxhash64("source", "source_block"), F.lit(n_shards))
        .cast("int")
        .alias("shard")
    )
    streamed = routes.groupBy("key", "block", shard).agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    n_tasks = F.ceil(F.sum(F.col("stop") - F.col("start")) / words_per_task).cast("int")
    replica_counts = stored(streamed.groupBy("shard").agg(n_tasks.alias("copies")))

    stream_side = attach(streamed, replica_counts, ["shard"]).withColumns(
        {
            "copy": F.pmod(F.hash("key", "block"), F.col("copies")),
            "is_streamed": F.lit(True),
        }
    )
    build_side = attach(
        references.select(F.col("source").alias("key"), shard, "start", "stop"),
        replica_counts,
        ["shard"],
    )
    build_side = build_side.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    slices = stream_side.drop("block").unionByName(
        build_side.withColumn("is_streamed", F.lit(False))
    )
    slice_struct = F.struct("shard", "copy", "is_streamed", "start", "stop")
    return stored(slices.groupBy("key").agg(F.collect_list(slice_struct).alias("cuts")))


def _extract_passages(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    slices = chunk["cuts"].flatten()
    rows = chunk["cuts"].value_parent_indices().to_numpy()
    starts, stops = (
        words.bounds[rows] + slices.field(name).to_numpy() for name in ("start", "stop")
    )
    texts = [
        words.data[low:high]
        for low, high in zip(words.edges[2 * starts], words.edges[2 * stops - 1])
    ]
    return {
        **{name: slices.field(name) for name in ("shard", "copy", "is_streamed")},
        "key": chunk["key"].take(rows),
        "start": slices.field("start"),
        "text": pa.array(texts, pa.binary()),
    }


def _match_broadcast(passages: DataFrame, window: int) -> DataFrame:
    references = spread(
        passages.filter(~F.col("is_streamed") & (F.col("copy") == 0)), "shard"
    )
    automata_df = map_batches(
        references.sortWithinPartitions("shard"), _build, "shard long, automaton binary"
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))
    streamed = passages.filter("is_streamed").sortWithinPartitions("shard", "copy")
    return map_batches(
        streamed,
        partial(_match_passages, window, automata),
        "key long, start int, stop int",
    )


def _match_by_shard(passages: DataFrame, window: int) -> DataFrame:
    references_first = spread(passages, "shard", "copy").sortWithinPartitions(
        "shard", "copy", "is_streamed"
    )
    return map_batches(
        references_first,
        partial(_match_passages, window, None),
        "key long, start int, stop int",
    )


def _iter_passage_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, Iterator]]:
    """Yield `(shard, is_streamed, passages)` for each group of consecutive rows, without buffering the group."""
    rows = (row for chunk in text_chunks(batches) for row in chunk.to_pylist())
    for (shard, _, is_streamed), group in groupby(
        rows, itemgetter("shard", "copy", "is_streamed")
    ):
        yield shard, is_streamed, map(itemgetter("key", "start", "text"), group)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, _, passages in _iter_passage_groups(batches):
        yield pa.record_batch(
            {"shard": [shard], "automaton": [pickle.dumps(SuffixAutomaton(passages))]}
        )


def _match_passages(
    window: int, automata: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream passages through their shard's automaton and yield the duplicate spans.

    Uses the broadcast automata if provided; otherwise builds each automaton from the preceding reference rows.
    """
    automaton = None
    for shard, is_streamed, passages in _iter_passage_groups(batches):
        if not is_streamed:
            automaton = SuffixAutomaton(passages)
            continue
        if automata:
            automaton = pickle.loads(automata.value[shard])
        spans = [
            {"key": key, "start": span_start, "stop": span_stop}
            for key, start, text in passages
            for span_start, span_stop in automaton.repeated_spans(
                key, start, text, window
            )
        ]
        yield pa.RecordBatch.from_pylist(spans, _SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    is_removed = words.mask_of(spans)
    return to_struct_array(
        n_words=words.counts,
        n_removed=words.count_of(is_removed),
        text=words.without(is_removed),
    )


def query_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, with a SHA-256 digest of the remaining words."""
    deduped = find_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
