"""Tests for the rule ensemble's recovery of a known rule and the quality classifier's held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lineworks.llm import quality
from lineworks.llm.logistic import fit_logistic, sigmoid
from lineworks.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    evaluate_rule,
    fit_rule_ensemble,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, text, with_conflicting_columns


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 8))
    labels = rng.random(2000) < sigmoid(2 * features[:, 0] - features[:, 1] + 0.5)
    intercept, weights = fit_logistic(features, labels, l1=60, l2=0)
    gradient = features.T @ (labels - sigmoid(intercept + features @ weights))
    assert (
        gradient[:2] == pytest.approx([60, -60], abs=0.2)
        and not weights[2:].any()
        and (abs(gradient[2:]) < 60).all()
    )


def test_sparse_ensemble_recovers_conjunction_and_spark_matches_numpy(spark):
    rng = np.random.default_rng(0)
    train, held_out = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def compute_labels(features):
        return (features["a"] > 0.6) & (features["b"] < 0.5)

    model = fit_rule_ensemble(train, compute_labels(train), penalty=0.1)
    margins = model.intercept + sum(
        weight * evaluate_rule(rule, held_out) for rule, weight in model.weights.items()
    )
    assert (
        ((margins > 0) == compute_labels(held_out)).mean() > 0.99
        and len(model.weights) < 30
        and " and " in str(model)
    )
    spark_scores = spark.createDataFrame(pd.DataFrame(held_out)).select(
        model.probability(F.struct(*"abcd"))
    )
    assert spark_scores.toArrow()[0].to_numpy() == pytest.approx(sigmoid(margins))


def test_statistics_match_hand_computed_values(spark):
    stats_df = quality.with_statistics(
        documents(spark, [(1, "Go go go!\n\nOK, 12#.\nOK, 12#."), (2, None), (3, "")])
    )
    stats, null_stats, empty_stats = (
        row.statistics for row in stats_df.orderBy("doc.doc_id").collect()
    )
    assert (stats.words, stats.distinct_word_share, stats.echoed_word_share) == (
        7,
        5 / 7,
        0,
    )
    assert (
        stats.distinct_line_share,
        stats.finished_line_share,
        stats.capital_share,
    ) == (2 / 3, 2 / 3, 5 / 28)
    assert set(null_stats) == set(empty_stats) == {0}


def test_filter_preserves_schema_and_duplicates_without_python_udfs(spark, capsys):
    model = RuleEnsemble(1.0, {(Condition("words", False, 2.5),): -2.0})
    long_text = text(1, 300_000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, long_text), (None, "a b c"), (None, "a b c"), (2, "a"), (3, None)],
        )
    )
    filtered = quality.drop_low_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(
        filtered.select("text", "score"),
        [(long_text, "score"), ("a b c", "score"), ("a b c", "score")],
    )
    filtered.explain()
    assert "Python" not in capsys.readouterr().out


def test_query_scores_every_document(spark, any_corpus):
    scores = quality.query_quality_scores(spark, any_corpus).toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(
        pd.read_parquet(f"{any_corpus}/documents.parquet").doc_id
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )


def test_held_out_accuracy(spark, medium_plant):
    scores = (
        quality.query_quality_scores(spark, medium_plant)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    labelled = scores.merge(pd.read_parquet(f"{medium_plant}/labels.parquet"))
    assert (labelled.predicted == labelled.quality).mean() > 0.97
