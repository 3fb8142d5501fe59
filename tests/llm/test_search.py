"""Tests for block-max top-k search against brute-force scoring of all pairs."""

import random
from operator import mul

import pytest

from lineworks.llm.search import query_nearest_vectors, top_k
from lineworks.operators.frames import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_matches_spec


def create_vectors_df(spark, rows):
    return create_small_dataframe(spark, rows, "id long, weights array<long>")


def brute_force_top_k(queries, documents, k):
    for query_id, query in queries:
        scores = {
            doc_id: sum(map(mul, query, weights))
            for doc_id, weights in documents
            if doc_id != query_id
        }
        top_matches = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), doc_id)
            for doc_id, score in scores.items()
        )[:k]
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_matches, 1)
        )


def test_query_matches_reference_sql(spark, any_corpus):
    assert_matches_spec(
        query_nearest_vectors(spark, any_corpus), any_corpus, "nearest_vectors"
    )


@pytest.mark.parametrize("magnitude", [1, 2**29, 2**40])
def test_handles_ties_and_large_weights_across_shards_and_batches(spark, magnitude):
    rng = random.Random(magnitude)
    rows = [
        (i * 3, [rng.randint(-magnitude, magnitude) for _ in range(4)])
        for i in range(200)
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(100)]
    size_options = {"block_size": 4, "shard_rows": 70, "batch_rows": 12}
    result = top_k(
        create_vectors_df(spark, rows[::10]),
        create_vectors_df(spark, rows),
        5,
        **size_options
    )
    assert_same_rows(
        result.drop("blocks_scored_share"), brute_force_top_k(rows[::10], rows, 5)
    )


def test_prunes_irrelevant_blocks(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, [rng.randint(1, 9) * (term == doc_id // 100) for term in range(20)])
        for doc_id in range(2000)
    ]
    result = top_k(
        create_vectors_df(spark, rows[::150]), create_vectors_df(spark, rows)
    ).toArrow()
    assert_same_rows(
        result.drop("blocks_scored_share"), brute_force_top_k(rows[::150], rows, 10)
    )
    assert max(result["blocks_scored_share"].to_pylist()) < 0.15


def test_handles_duplicates_nulls_and_fewer_than_k_documents(spark):
    vectors = create_vectors_df(
        spark, [(1, [2]), (1, [2]), (2, [3]), (2, [5]), (None, [9]), (3, None)]
    )
    assert_same_rows(
        top_k(vectors, vectors).drop("blocks_scored_share"),
        [(1, 1, 2, 6), (2, 1, 1, 6)],
    )
    assert top_k(vectors, vectors, skip_own_id=False).count() == 4
