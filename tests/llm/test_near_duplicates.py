"""Tests for banded alignment and near-duplicate clustering against full LCS and all-pairs references."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lineworks.llm import alignment, near_duplicates
from lineworks.llm.components import components
from lineworks.llm.corpus import stored
from lineworks.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from lineworks.llm.tasks import make_text_udf
from lineworks.operators.frames import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns


def lcs_length(left, right) -> int:
    row = np.zeros(len(right) + 1, int)
    for item in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (np.asarray(right) == item))
        )
    return int(row[-1])


def brute_force_clusters(rows) -> list[tuple]:
    def hash_shingles(doc_text):
        words = (doc_text or "").encode().lower().split()
        return np.array(
            [
                hash(tuple(words[start : start + 5]))
                for start in range(max(1, len(words) - 4))
            ]
        )

    shingles_by_id = {doc_id: hash_shingles(doc_text) for doc_id, doc_text in rows}
    shingle_sets, clusters = {
        doc_id: set(hashes) for doc_id, hashes in shingles_by_id.items()
    }, {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (a, left), (b, right) in combinations(shingles_by_id.items(), 2):
        is_candidate = b not in clusters[a] and 2 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= len(shingle_sets[a] | shingle_sets[b])
        if is_candidate and 9 * lcs_length(left, right) >= 4 * (len(left) + len(right)):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), doc_id != min(members))
        for doc_id, members in clusters.items()
    ]


def apply_random_edits(words: list, num_edits: int, rng: random.Random) -> list:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


@pytest.mark.parametrize("strip_rows", [1, 7, 1024])
def test_banded_alignment_matches_full_lcs(monkeypatch, strip_rows):
    monkeypatch.setattr(alignment, "_STRIP_ROWS", strip_rows)
    rng = np.random.default_rng(strip_rows)
    for _ in range(300):
        left, right = (
            rng.integers(0, rng.integers(2, 7), rng.integers(1, 50)) for _ in range(2)
        )
        matches = lcs_length(left, right)
        similarity = matches / (len(left) + len(right) - matches)
        assert alignment.are_sequences_similar(
            left, right, similarity
        ) and not alignment.are_sequences_similar(left, right, similarity + 1e-4)


def test_signatures_are_sensitive_to_order_and_repetition():
    parts = [text(i, 200) for i in range(8)]
    texts = [
        " ".join(parts),
        " ".join([*parts, "more"]),
        " ".join(parts[::-1]),
        parts[0],
        f"{parts[0]} " * 3,
    ]
    signatures = np.array(
        OrderMinHash(signatures=200)
        .sketch(pa.array(texts))
        .field("signatures")
        .to_pylist()
    )
    match_rates = [
        (signatures[a] == signatures[b]).mean() for a, b in ((0, 1), (0, 2), (3, 4))
    ]
    assert match_rates[0] > 0.95 and match_rates[1] < 0.05 and match_rates[2] < 0.05


def test_shared_padding_does_not_make_texts_similar():
    left, right = (pa.array([text(seed, 20) + " la" * 2000]) for seed in (1, 2))
    assert OrderMinHash().alike(left, right).to_pylist() == [False]


def test_similarity_counts_every_occurrence_of_repeated_passage(spark):
    # Synthetic data: a periodic text, a copy missing its first tenth, a much shorter copy, and one with two words replaced.
    periodic = generate_words("chant", 32) * 5
    edited = [*periodic[:110], "one", *periodic[111:140], "two", *periodic[141:]]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(
            [periodic, periodic[16:], periodic[:100], edited]
        )
    ]
    expected = [(0, 0, False), (1, 0, True), (2, 2, False), (3, 0, True)]
    assert brute_force_clusters(rows) == expected
    assert_same_rows(
        near_duplicates.near_duplicate_classes(documents(spark, rows)), expected
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_finds_near_duplicates_among_texts_with_shared_padding(spark, crowd):
    # Synthetic data: 60 unrelated prefixes and near-duplicates of ten of them, all padded with the same word.
    rows = [
        (doc_id, text(doc_id % 60, 20) + " la" * (500 + doc_id // 60))
        for doc_id in range(70)
    ]
    clusters = near_duplicates.near_duplicate_classes(
        documents(spark, rows), crowd=crowd
    )
    assert_same_rows(
        clusters, [(doc_id, doc_id % 60, doc_id >= 60) for doc_id in range(70)]
    )


@pytest.mark.parametrize("links_per_task", [1000, 50])
def test_connected_components_within_and_across_tasks(spark, links_per_task):
    nodes = random.Random(0).sample(range(-500, 500), 100)
    chains = nodes[:90], nodes[90:]
    edges = create_small_dataframe(
        spark, [(7, 7), *pairwise(chains[0]), *pairwise(chains[1])], "a long, b long"
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(components(edges, links_per_task), expected)


def test_query_matches_brute_force_clusters(spark, any_corpus):
    rows = list(
        zip(
            *pq.read_table(
                f"{any_corpus}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )
    assert_same_rows(
        near_duplicates.query_near_duplicate_classes(spark, any_corpus),
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_clusters_match_brute_force_for_variants_chains_and_boilerplate(
    spark, request, crowd
):
    if crowd == 2:
        request.getfixturevalue("many_partitions")
    rng = random.Random(0)
    chain = [generate_words("chain", 128)]
    while len(chain) < 25:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [
        apply_random_edits(generate_words("family", 100), rng.randrange(5), rng)
        for _ in range(60)
    ]
    boilerplate = [
        generate_words("notice", 70) + generate_words(i, rng.choice([5, 9, 14, 30]))
        for i in range(60)
    ]
    periodic = [(generate_words("chant", 32) * 5)[offset:] for offset in (0, 16)]
    texts = [
        " ".join(words)
        for words in [
            *chain,
            *variants,
            *boilerplate,
            *periodic,
            *[generate_words("copied", 30)] * 70,
        ]
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    clusters = near_duplicates.near_duplicate_classes(
        documents(spark, rows), crowd=crowd
    )
    assert_same_rows(clusters, brute_force_clusters(rows))


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    long_doc_words = generate_words(0, 400_000)
    unique_rows = [
        (1, text(1, 50)),
        (1, text(2, 50)),
        (None, text(3, 50)),
        (2, None),
        (4, " ".join(long_doc_words)),
    ]
    duplicate_rows = [
        unique_rows[0],
        (None, text(1, 50)),
        (3, " "),
        (5, " ".join(apply_random_edits(long_doc_words, 50, random.Random(0)))),
    ]
    docs = with_conflicting_columns(documents(spark, duplicate_rows + unique_rows))
    result = near_duplicates.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text", "key"), [(*row, "key") for row in unique_rows]
    )


def test_merges_clusters_when_best_candidate_pair_does_not_match(spark):
    parts = [generate_words(i, 100) for i in range(2)]
    # The second text has nearly all the shingles of the first, but in a different order.
    texts = [
        parts[0] + parts[1],
        parts[1] + parts[0],
        parts[0] + parts[1] + generate_words("more", 30),
    ]
    texts = create_small_dataframe(
        spark,
        [(key, " ".join(words)) for key, words in enumerate(texts)],
        "key long, text string",
    )
    minhash = OrderMinHash()
    group_col = F.least("key", F.lit(1)).alias("group")
    sketches = texts.withColumn(
        "sketch", make_text_udf(minhash.sketch, SKETCH_SCHEMA)("text")
    )
    members = stored(
        sketches.select(
            F.lit(0).alias("bucket"), "key", "sketch.size", "sketch.parity", group_col
        )
    )
    merger = near_duplicates._ClusterMerger(
        texts, minhash, near_duplicates.LARGE_BUCKET_SIZE
    )
    merger.groups_by_key = members.select("key", "group")
    merger._link(members, members.filter("key = 0"))
    assert_same_rows(merger.groups_by_key, [(0, 0), (1, 0), (2, 0)])


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(1000, numPartitions=10).withColumn(
        "bucket", F.least("id", F.lit(1))
    )
    top_n = near_duplicates._top_n_per_group(df, ["bucket"], [F.desc("id")], 2)
    top_n.explain()
    assert re.search(
        "Exchange hashpartitioning.*WindowGroupLimit.*Partial",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert_same_rows(top_n, [(0, 0), (999, 1), (998, 1)])
