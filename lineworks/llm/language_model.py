"""Score documents by log probability under a language model trained on the corpus itself.

Each text is tokenized into words with A-Z lowercased, followed by an end token. The most frequent tokens get dedicated
units in a log-bilinear model. All others are hashed by suffix into shared units and split the unit's probability in
proportion to count + 1; each shared unit reserves one pseudocount for out-of-vocabulary words. Probabilities therefore
sum to 1 for any context.

Counting and training use the full training set. The network and the most frequent token counts have fixed sizes and
are broadcast. The long tail of the vocabulary, which grows with the corpus, stays in a DataFrame and is joined.
"""

import copy
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.corpus import (
    attach,
    in_fold,
    read_table,
    stored,
    materialize_with_metrics,
)
from lineworks.llm.log_bilinear import CONTEXT, LogBilinear
from lineworks.llm.tasks import (
    to_list_array,
    map_batches,
    to_struct_array,
    text_chunks,
    make_text_udf,
)
from lineworks.llm.words import Words, index_in

DEDICATED_UNITS = 3072
SHARED_UNITS = 1024
DIMENSIONS = 24
# Maximum number and byte length of the tokens whose counts are broadcast.
COMMON_TOKENS = 2**17
COMMON_TOKEN_BYTES = 64
# Tasks train independently, and their weights are averaged after these cumulative fractions of the data. Early steps
# are short because the replicas diverge fastest at the start.
TRAINING_STEPS = (1 / 16, 1 / 4, 1)

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_SUFFIX_BYTES = 3
_CHUNKS_PER_AGGREGATION = 6


@dataclass(frozen=True)
class Vocabulary:
    """The common tokens (end token first, then by descending count) and the token-to-unit mapping."""

    tokens: pa.Array
    counts: np.ndarray
    # Unit IDs for the most frequent tokens and for the suffix hash buckets, respectively.
    own_units: np.ndarray
    shared_units: np.ndarray
    # For each unit, the sum of count + 1 over its tokens.
    unit_sizes: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in the common tokens (-1 if absent) and its unit ID."""
        vocab_ids = index_in(words, self.tokens)
        suffixes = pc.binary_slice(words, -_SUFFIX_BYTES).dictionary_encode()
        suffix_hashes = np.fromiter(
            map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64
        )
        units = self.shared_units[suffix_hashes % len(self.shared_units)][
            suffixes.indices.to_numpy()
        ]
        has_dedicated_unit = (vocab_ids >= 0) & (vocab_ids < len(self.own_units))
        units[has_dedicated_unit] = self.own_units[vocab_ids[has_dedicated_unit]]
        return vocab_ids, units


@dataclass(frozen=True)
class LanguageModel:
    # `token, count` for every training token, with `token` stored as binary.
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    docs_df: DataFrame,
    *,
    own_units: int = DEDICATED_UNITS,
    shared_units: int = SHARED_UNITS,
    dimensions: int = DIMENSIONS,
    epochs: int = 1,
    common_tokens: int = COMMON_TOKENS,
) -> LanguageModel:
    """Train on the full `text` of every row, including duplicates. A null text yields only the end token.

    With empty input, the model is uniform over the end token and the shared units.
    """
    texts_df = docs_df.select(F.col("text").cast("string"))
    partial_counts_df = map_batches(texts_df, _count_tokens, "token binary, count long")
    counts_df, totals = materialize_with_metrics(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=F.count("*"),
    )
    vocabulary = _build_vocabulary(counts_df, own_units, shared_units, common_tokens)
    vocabulary_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    network = LogBilinear(vocabulary.unit_sizes, dimensions)
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**20)) / 2**20
    for low, high in [*pairwise((0, *TRAINING_STEPS)), *[(0, 1)] * (epochs - 1)]:
        _train_and_average(
            texts_df.filter((sample_key >= low) & (sample_key < high)),
            vocabulary_bc,
            network,
        )
    return LanguageModel(
        counts_df, totals["tokens"] or 0, totals["distinct"], vocabulary, network
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, base_score, score` for every row, including duplicates and null IDs.

    `score` is the model's log10 probability of the whole text, and `base_score` is that of a unigram baseline with
    add-one smoothing. `n_known` counts the tokens seen in training. A null text is treated as empty.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    schema = "n_tokens long, n_known long, log_counts double, log_units double, rare array<binary>"
    score_udf = make_text_udf(partial(_score, model_bc), schema)
    scored_df = docs_df.select(
        "doc_id", score_udf(F.col("text").cast("string")).alias("sums")
    )
    scored_df = stored(
        scored_df.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )

    rare_tokens_df = attach(
        scored_df.select("row", F.explode("rare").alias("token")),
        model.counts,
        ["token"],
    )
    rare_totals_df = rare_tokens_df.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )

    def add_rare_total(common_col: str, rare_col: str) -> Column:
        return F.col(common_col) + F.coalesce(rare_col, F.lit(0))

    log_counts = add_rare_total("log_counts", "rare_log_counts")
    return (
        scored_df.drop("rare")
        .join(rare_totals_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            add_rare_total("n_known", "rare_known").alias("n_known"),
            (
                log_counts
                - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
            ).alias("base_score"),
            (log_counts + F.col("log_units")).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary-encoded token IDs and the token count of each text."""
    words = Words(texts, lower=True)
    distinct_words, word_ids = words.encoded()
    token_ids = np.insert(word_ids, words.bounds[1:], len(distinct_words))
    return (
        pa.concat_arrays([distinct_words, pa.array([_END_TOKEN])]),
        token_ids,
        words.counts + 1,
    )


def _build_contexts(
    units: np.ndarray, lengths: np.ndarray, end_unit: int
) -> np.ndarray:
    """Build a matrix whose row `d` holds the unit at lag `d + 1` for each token, left-padding texts with `end_unit`."""
    positions = np.arange(len(units)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.stack(
        [
            np.where(positions >= lag, np.roll(units, lag), end_unit)
            for lag in range(1, CONTEXT + 1)
        ]
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenized = (_tokenize(chunk["text"]) for chunk in text_chunks(batches))
    chunk_counts = (
        pa.table({"token": distinct_tokens, "n": np.bincount(ids)})
        for distinct_tokens, ids, _ in tokenized
    )
    while tables := list(islice(chunk_counts, _CHUNKS_PER_AGGREGATION)):
        totals = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from pa.table(
            {"token": totals["token"], "count": totals["n_sum"]}
        ).to_batches()


def _most_frequent_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the end token and the most frequent short tokens. A log2 count histogram avoids sorting the long tail."""
    short_tokens_df = counts_df.filter(F.length("token") <= COMMON_TOKEN_BYTES)
    is_end = F.length("token") == 0
    log2_bucket = F.floor(F.log2("count"))
    histogram = sorted(
        short_tokens_df.groupBy(log2_bucket).count().collect(), reverse=True
    )
    cumulative_counts = zip(
        (bucket for bucket, _ in histogram),
        accumulate(n_tokens for _, n_tokens in histogram),
    )
    min_bucket = next(
        (bucket for bucket, n_tokens in cumulative_counts if n_tokens >= limit), 0
    )
    return (
        short_tokens_df.filter(is_end | (log2_bucket >= min_bucket))
        .orderBy(~is_end, F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _build_vocabulary(
    counts_df: DataFrame, own_units: int, shared_units: int, common_tokens: int
) -> Vocabulary:
    top_tokens = _most_frequent_tokens(counts_df, common_tokens)
    if not top_tokens.num_rows:
        top_tokens = pa.table({"token": [_END_TOKEN], "count": [0]})
    tokens = top_tokens["token"].combine_chunks()
    token_counts = top_tokens["count"].to_numpy()

    suffix_bucket = (
        F.crc32(F.substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES)) % shared_units
    ).alias("ending")
    shared_sizes = np.ones(shared_units, np.int64)
    dedicated_sizes = token_counts[:own_units] + 1
    for bucket, size in (
        counts_df.groupBy(suffix_bucket).agg(F.sum(F.col("count") + 1)).collect()
    ):
        shared_sizes[bucket] += size
    for token, count in zip(tokens[:own_units].to_pylist(), token_counts):
        shared_sizes[zlib.crc32(token[-_SUFFIX_BYTES:]) % shared_units] -= (
            count + 1 if count else 0
        )

    sizes = np.append(dedicated_sizes, shared_sizes)
    descending_order = np.argsort(-sizes, kind="stable")
    units = np.argsort(descending_order).astype(np.int32)
    return Vocabulary(
        tokens,
        token_counts,
        units[: len(dedicated_sizes)],
        units[len(dedicated_sizes) :],
        sizes[descending_order],
    )


def _train_and_average(
    texts: DataFrame, vocabulary: Broadcast, network: LogBilinear
) -> None:
    """Train one replica of `network` per partition, then update `network` in place with the averaged weights.

    Each row of the weight matrix is averaged in proportion to how much training it received in each replica.
    """
    network_bc = texts.sparkSession.sparkContext.broadcast(network)
    weight_cols = [f"d{dim}" for dim in range(network.weights.shape[1])]
    schema = ", ".join(
        ["row long", "seen double", *(f"{name} float" for name in weight_cols)]
    )
    replicas_df = map_batches(
        texts, partial(_train_partition, vocabulary, network_bc), schema
    )
    weighted_means = (
        (F.sum(F.col(name) * F.col("seen")) / F.sum("seen")).alias(name)
        for name in weight_cols
    )
    averaged = replicas_df.groupBy("row").agg(*weighted_means).toArrow()
    network.weights[averaged["row"].to_numpy()] = np.column_stack(
        [averaged[name].to_numpy() for name in weight_cols]
    )
    network_bc.unpersist()


def _train_partition(
    vocabulary: Broadcast, start: Broadcast, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    network = copy.deepcopy(start.value)
    rng = np.random.default_rng(TaskContext.get().partitionId())
    squared_grads = np.ones_like(network.weights)
    for chunk in text_chunks(batches):
        distinct_tokens, ids, lengths = _tokenize(chunk["text"])
        units = vocabulary.value.look_up(distinct_tokens)[1][ids]
        network.train(
            _build_contexts(units, lengths, vocabulary.value.own_units[0]),
            units,
            squared_grads,
            rng,
        )
    averaging_weights = (squared_grads - 1).sum(axis=1, dtype=float)
    updated_rows = np.flatnonzero(averaging_weights)
    weight_cols = {
        f"d{dim}": values for dim, values in enumerate(network.weights[updated_rows].T)
    }
    yield pa.record_batch(
        {"row": updated_rows, "seen": averaging_weights[updated_rows], **weight_cols}
    )


def _score(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """For each text, sum log10(count + 1) over its common tokens and log10(P(unit) / unit size) over all tokens."""
    vocabulary, network = shared.value
    distinct_tokens, ids, lengths = _tokenize(texts)
    vocab_ids, units = vocabulary.look_up(distinct_tokens)
    counts = np.where(vocab_ids >= 0, vocabulary.counts[vocab_ids], 0)
    units = units[ids]
    unit_log_probs = network.log_probabilities(
        _build_contexts(units, lengths, vocabulary.own_units[0]), units
    ) / math.log(10)
    row_indices = np.repeat(np.arange(len(texts)), lengths)
    rare_positions = np.flatnonzero((vocab_ids < 0)[ids])
    return to_struct_array(
        n_tokens=lengths,
        n_known=np.bincount(row_indices[(counts > 0)[ids]], minlength=len(texts)),
        log_counts=np.bincount(row_indices, np.log10(counts + 1)[ids]),
        log_units=np.bincount(
            row_indices, unit_log_probs - np.log10(vocabulary.unit_sizes)[units]
        ),
        rare=to_list_array(
            distinct_tokens.take(ids[rare_positions]),
            row_indices[rare_positions],
            len(texts),
        ),
    )


def query_text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on six of seven folds and return the log probability of every document."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs_df.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores_df = score_documents(docs_df, model).withColumn("held_out", held_out)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
