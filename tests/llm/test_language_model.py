"""Tests for unigram counts and the log-bilinear model's gradient, normalisation and held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lineworks.llm import language_model
from lineworks.llm.log_bilinear import CLASS_SIZE, CONTEXT, NOISE_SAMPLES, LogBilinear
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, text


def tokens(doc_text: str | None) -> list:
    return [*(doc_text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, training_texts):
    counts = Counter(token for doc_text in training_texts for token in tokens(doc_text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, doc_text in rows:
        freqs = [counts[token] for token in tokens(doc_text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 1) / denominator) for count in freqs
        )


def test_query_matches_reference_unigram_scores(spark, any_corpus, small_plant):
    rows = list(
        zip(
            *pq.read_table(
                f"{any_corpus}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )
    training = {
        doc_id: doc_text
        for doc_id, doc_text in rows
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    result = language_model.query_text_probabilities(spark, any_corpus).toArrow()
    expected = reference_unigram_scores(rows, training.values())
    assert_same_rows(
        result.select(["doc_id", "n_tokens", "n_known", "base_score"]), expected
    )
    scores = result.to_pandas()
    assert (
        scores.held_out != scores.doc_id.isin(training)
    ).all() and scores.score.between(-1e9, 0).all()
    assert (
        scores.train_tokens
        == sum(len(tokens(doc_text)) for doc_text in training.values())
    ).all()
    if any_corpus == small_plant:
        assert (
            scores.score[scores.held_out].sum()
            > scores.base_score[scores.held_out].sum()
        )


def test_scoring_joins_rare_tokens_and_handles_duplicates_and_nulls(spark):
    rows = [
        (1, text(1, 300)),
        (1, text(1, 300)),
        (1, text(2, 50)),
        (None, "Z" * 500),
        (None, None),
        (2, "z" * 500),
    ]
    model = language_model.train_language_model(
        documents(spark, rows[1:5]), own_units=3, common_tokens=5
    )
    scores = language_model.score_documents(documents(spark, rows), model)
    assert_same_rows(
        scores.drop("score"),
        reference_unigram_scores(rows, [doc_text for _, doc_text in rows[1:5]]),
    )


def test_smoothed_token_counts_sum_to_unit_sizes(spark):
    model = language_model.train_language_model(
        documents(spark, [(1, f"{text(1, 500)} a bb é")]),
        own_units=20,
        shared_units=7,
        common_tokens=50,
    )
    counts = model.counts.toArrow()
    units = model.vocabulary.look_up(counts["token"].combine_chunks())[1]
    unit_totals = np.bincount(units, counts["count"].to_numpy() + 1)
    unit_totals[model.vocabulary.shared_units] += 1
    assert (unit_totals == model.vocabulary.unit_sizes).all()


def test_model_learns_word_order(spark):
    rng = random.Random(0)

    def make_sequence() -> list[str]:
        start = rng.randrange(100)
        return [f"w{(start + step) % 100}" for step in range(200)]

    model = language_model.train_language_model(
        documents(spark, [(n, " ".join(make_sequence())) for n in range(1500)])
    )
    words = make_sequence()
    held_out_docs = documents(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    ordered, shuffled = (
        language_model.score_documents(held_out_docs, model).orderBy("doc_id").collect()
    )
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )


@pytest.fixture
def network() -> LogBilinear:
    model = LogBilinear(np.arange(150, 0, -1), 6)
    model.weights = np.random.default_rng(1).normal(0, 0.5, model.weights.shape)
    return model


def test_probabilities_sum_to_one_for_each_context(network):
    for context in ([0, 0, 0], [5, 149, 70]):
        contexts = np.tile(np.array(context)[:, None], 150)
        assert np.exp(
            network.log_probabilities(contexts, np.arange(150))
        ).sum() == pytest.approx(1)


def test_contrastive_gradient_matches_finite_difference(network):
    rng = np.random.default_rng(2)
    units = np.array([[3, 3, 9], [70, 71, 99]])
    contexts = rng.integers(0, 150, (CONTEXT, 2, 3))
    valid_mask = units != 99
    class_and_noise = network._class_and_noise(units[:, 0] // CLASS_SIZE, rng)

    def log_likelihood() -> float:
        total = 0
        for group, token in zip(*np.nonzero(valid_mask)):
            predicted = network._predict(
                network._context_vectors(contexts[:, group, token])
            )
            odds = (
                np.exp(
                    network.weights[[units[group, token], *class_and_noise[group]]]
                    @ predicted
                )
                / NOISE_SAMPLES
            )
            total += np.log(odds[:2] / (1 + odds[:2])).sum() - np.log1p(odds[2:]).sum()
        return total

    gradient = network._gradient(contexts, units, valid_mask, class_and_noise)
    baseline = log_likelihood()
    step = rng.normal(0, 1e-6, network.weights.shape)
    network.weights += step
    assert log_likelihood() - baseline == pytest.approx(
        (gradient * step).sum(), rel=1e-3
    )
