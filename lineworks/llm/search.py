"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector component is treated as a term. Documents are split into blocks of consecutive ids, and each block stores
the maximum and minimum weight of every term. Summed over a query's terms, these give an upper bound on the block's
scores. A query scans blocks in descending order of upper bound and stops once the bound falls below its k-th score.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.llm.corpus import read_table, spread
from lineworks.llm.tasks import prepare_workers

_INT64_INFO = np.iinfo(np.int64)
# The number of queries searched together, and the maximum documents scored per query between pruning checks.
_QUERY_BATCH_SIZE = 512
_DOCUMENT_BATCH_SIZE = 2048


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component x to floor(scale * x) and return `id, weights`.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    weights = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select(
        F.col("vec_id").cast("long").alias("id"), weights.alias("weights")
    )


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_size: int = 32,
    shard_rows: int = 16_384,
    batch_rows: int = 16_384,
) -> DataFrame:
    """Return the top `k` documents by inner product for each query, breaking ties by smallest id.

    Both inputs have columns `id, weights` with integer weights. Returns `query_id, rank, id, score,
    blocks_scored_share`; the last is the fraction of blocks in the result's shard that the query could not prune.
    Each pair of a shard (about `shard_rows` documents) and a batch (about `batch_rows` queries) is searched in one
    task, so neither input has to fit in memory.

    Rows with a null id or null weights are dropped. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    """
    prepare_workers(documents.sparkSession)
    queries, documents = (
        df.select("id", "weights").dropna() for df in (queries, documents)
    )
    n_batches = max(1, math.ceil(queries.count() / batch_rows))
    n_shards = max(1, math.ceil(documents.count() / shard_rows))

    def group_by_tile(df, id_name, **tile_keys):
        vectors = df.groupBy(F.col("id").alias(id_name)).agg(
            F.min("weights").alias("weights")
        )
        keyed = vectors.select(
            "*", *(value.alias(name) for name, value in tile_keys.items())
        )
        return spread(keyed, "shard", "batch").groupBy("shard", "batch")

    def hash_bucket(n_buckets, value):
        return F.pmod(F.xxhash64(value), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets):
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    query_tiles = group_by_tile(
        queries,
        "query_id",
        shard=explode_buckets(n_shards),
        batch=hash_bucket(n_batches, "query_id"),
    )
    doc_tiles = group_by_tile(
        documents,
        "id",
        shard=hash_bucket(n_shards, F.expr(f"id div {block_size}")),
        batch=explode_buckets(n_batches),
    )
    search = partial(_search_tile, k=k, block_size=block_size, skip_own_id=skip_own_id)
    hits = query_tiles.cogroup(doc_tiles).applyInArrow(
        lambda left, right: search(left, right),
        "query_id long, id long, score long, blocks_scored_share double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), "id", "score", "blocks_scored_share"
    ).filter(F.col("rank") <= k)


def _search_tile(
    queries: pa.Table, documents: pa.Table, k: int, block_size: int, skip_own_id: bool
) -> pa.Table:
    documents = documents.sort_by("id")
    ids = documents["id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    hits = [(ids[:0], ids[:0], ids[:0], np.zeros(0))]
    if len(ids) and len(query_ids):
        query_weights, doc_weights = _to_matrices(
            queries["weights"], documents["weights"]
        )
        index = _BlockIndex(doc_weights, block_size)
        excluded_rows = np.where(
            np.isin(query_ids, ids) & skip_own_id, np.searchsorted(ids, query_ids), -1
        )
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, scores, scored_fractions = index.search(
                query_weights[batch], excluded_rows[batch], k
            )
            query, rank = np.nonzero(rows < len(ids))
            hits.append(
                (
                    query_ids[batch][query],
                    ids[rows[query, rank]],
                    scores[query, rank],
                    scored_fractions[query],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))),
        ["query_id", "id", "score", "blocks_scored_share"],
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width, in the fastest dtype with exact inner products."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
    score_bound = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    dtype = (
        np.float64
        if score_bound < 2**53
        else np.int64 if score_bound < 2**63 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _as_long(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(_INT64_INFO.min, _INT64_INFO.max)
        if values.dtype == object
        else values
    ).astype(np.int64)


class _BlockIndex:
    """A forward index of document blocks, with each term's minimum and maximum weight per block."""

    def __init__(self, weights: np.ndarray, block_size: int):
        self.size = len(weights)
        self.block_size = block_size
        padded = np.pad(weights, [(0, -len(weights) % block_size), (0, 0)], mode="edge")
        self.forward = padded.reshape(-1, block_size, weights.shape[1])
        self.maxima, self.minima = self.forward.max(axis=1), self.forward.min(axis=1)

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k row indices, their scores, and the fraction of blocks scored.

        Missing results use `size` as a sentinel row index.
        """
        bounds = _as_long(
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        order = np.argsort(~bounds, axis=1, kind="stable")
        best_rows = np.full((len(queries), k), self.size)
        best_scores = np.full((len(queries), k), _INT64_INFO.min)
        active = np.arange(len(queries))
        blocks_scored = np.zeros(len(queries))
        offset, step = 0, 1
        while offset < len(self.forward):
            # A block whose bound equals the k-th score may still win the tie-break, so it cannot be pruned.
            active = active[
                bounds[active, order[active, offset]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = order[active, offset : offset + step]
            scores = self._score(queries[active], blocks)
            rows = (
                blocks[:, :, None] * self.block_size + np.arange(self.block_size)
            ).reshape(scores.shape)
            is_excluded = (rows >= self.size) | (rows == excluded_rows[active, None])
            rows[is_excluded], scores[is_excluded] = self.size, _INT64_INFO.min
            best_rows[active], best_scores[active] = _merge_top_k(
                best_rows[active], best_scores[active], rows, scores
            )
            blocks_scored[active] += blocks.shape[1]
            offset = offset + step
            step = min(2 * step, max(1, _DOCUMENT_BATCH_SIZE // self.block_size))
        return best_rows, best_scores, blocks_scored / len(self.forward)

    def _score(self, queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Score each query against its row of `blocks`, batching queries into one matrix multiplication per block."""
        order = np.argsort(blocks, axis=None)
        unique_blocks, group_starts = np.unique(
            blocks.ravel()[order], return_index=True
        )
        scores = np.empty((blocks.size, self.block_size), queries.dtype)
        for block, indices in zip(unique_blocks, np.split(order, group_starts[1:])):
            scores[indices] = (
                queries[indices // blocks.shape[1]] @ self.forward[block].T
            )
        return _as_long(scores).reshape(len(queries), -1)


def _merge_top_k(best_rows, best_scores, rows, scores) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored candidates into each query's top-k rows and scores."""
    kth_row = best_rows[:, -1:]
    kth_score = best_scores[:, -1:]
    is_better = (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
    n_queries, k = best_rows.shape
    query_indices = np.concatenate(
        [np.repeat(np.arange(n_queries), k), np.nonzero(is_better)[0]]
    )
    rows = np.append(best_rows, rows[is_better])
    scores = np.append(best_scores, scores[is_better])
    order = np.lexsort((rows, ~scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]


def query_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    neighbours = top_k(vectors.filter(F.col("id") % 100 == 0), vectors)
    return neighbours.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
