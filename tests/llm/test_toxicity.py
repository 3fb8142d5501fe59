"""Tests for the lexicon automaton against reference edit distance and the toxicity classifier on held-out texts.

The toxic terms are synthetic.
"""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lineworks.llm import toxicity
from lineworks.llm.lexicon import LexiconAutomaton, allowed_edits
from lineworks.llm.term_hits import Context, Passages
from lineworks.operators.frames import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns
from tests.test_spellings import edit_distance

INSULTS = ["gronkwit", "dulpish", "zworf"]


@pytest.mark.parametrize("max_states", [5, 100_000])
def test_automaton_finds_nearest_term_within_max_edit_distance(max_states):
    rng = random.Random(0)
    terms = list(
        dict.fromkeys(
            "".join(rng.choices("bcé", k=rng.randint(2, 9))) for _ in range(40)
        )
    )
    automaton = LexiconAutomaton(terms, max_states)
    for _ in range(3):
        words = [
            "".join(rng.choices("bbccééx🙂", k=rng.randint(0, 12))) for _ in range(400)
        ]
        expected = []
        for word in words:
            distances = (
                (edit_distance(word, term), term_id)
                for term_id, term in enumerate(terms)
            )
            candidates = (
                (edits, term_id)
                for edits, term_id in distances
                if edits <= allowed_edits(terms[term_id])
            )
            expected.append(min(candidates, default=(0, -1)))
        term_ids, edits = automaton.match(pa.array(words))
        assert list(zip(edits, term_ids)) == expected and set(edits) == {0, 1, 2}


def test_empty_lexicon_matches_nothing():
    assert list(LexiconAutomaton([]).match(pa.array(["", "a", "word"]))[0]) == [
        -1,
        -1,
        -1,
    ]


def test_context_detection_respects_window_and_document_boundaries():
    cases = {
        "what a zworf": Context.PLAIN,
        "You are a ZWORF!": Context.ADDRESSED,
        'the sign read “go home, zworf” and then "': Context.QUOTED,
        'zworf " they said': Context.PLAIN,
        "zworf": Context.PLAIN,
        "they called me a zworf": Context.REPORTED,
        '"fine" zworf "fine"': Context.PLAIN,
        "you and one two three zworf": Context.PLAIN,
    }
    passages = Passages(pa.array(cases))
    positions = np.flatnonzero(
        passages.ids == passages.vocabulary.index("zworf").as_py()
    )
    assert dict(zip(cases, passages.contexts(positions))) == cases


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = (
            generate_words(doc_id, 40)
            + ["dulfish"] * (doc_id % 3 == 0)
            + rng.choices(INSULTS, k=2) * (doc_id % 8 == 0)
        )
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))), int(doc_id % 8 == 0))
        )
    rows += [(1000 + i, f"innocent bystander zworf dulpish {i}", 1) for i in range(30)]
    rows += [rows[0], (None, "x", 1), (2000, None, None)]
    labelled = create_small_dataframe(
        spark, rows, "doc_id long, text string, toxic int"
    )
    return toxicity.train_toxicity_model(labelled, labelled)


def test_lexicon_excludes_benign_words_from_duplicated_toxic_text(model):
    assert sorted(model.lexicon.terms) == sorted(INSULTS)


def test_flags_misspellings_but_not_quotations_or_benign_words(spark, model):
    long_text = text(1, 400_000)
    toxic = [
        "you gronkwit zworf",
        "gr0nkw1t and zw0rf",
        "gronnkwitt, zworff, gr*nkwit",
        f"{long_text} zworf zworf",
    ]
    clean = [
        None,
        "",
        "dulfish dulfish",
        'the note read "gronkwit"',
        "they called him zworf",
        text(2, 5000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, doc_text) for doc_text in toxic + clean + clean])
    )
    filtered = toxicity.drop_toxic(docs, model)
    assert filtered.schema == docs.schema
    assert_same_rows(filtered.select("text"), zip(clean + clean))


def test_learned_lexicon_is_not_truncated(spark):
    # Synthetic data: 20,736 toxic terms, too short to be matched as misspellings of each other.
    rng = random.Random(0)
    insults = ["".join(letters) for letters in product("bcdfghjklmnp", repeat=4)]
    rows = [
        (doc_id, " ".join(rng.sample(insults, len(insults))), 1) for doc_id in range(10)
    ]
    rows += [(doc_id, text(doc_id, 5000), 0) for doc_id in range(10, 50)]
    labelled = create_small_dataframe(
        spark, rows, "doc_id long, text string, toxic int"
    )
    model = toxicity.train_toxicity_model(labelled, labelled)
    assert len(model.lexicon.terms) == len(insults)
    hits = (
        documents(spark, [(0, " ".join(insults))]).select(model.hits("text")).first()[0]
    )
    assert [hit.term for hit in hits if hit.weight > toxicity.MIN_STRENGTH] == insults


def test_query_scores_every_document(spark, any_corpus):
    scores = toxicity.query_toxicity_scores(spark, any_corpus).toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(
        pd.read_parquet(f"{any_corpus}/documents.parquet").doc_id
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )


def test_held_out_recall_and_false_positive_rate(spark, large_plant):
    scores = (
        toxicity.query_toxicity_scores(spark, large_plant)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    labelled = scores.merge(pd.read_parquet(f"{large_plant}/labels.parquet"))
    assert (
        labelled.predicted[labelled.toxic == 1].mean() > 0.9
        and labelled.predicted[labelled.toxic == 0].mean() < 0.01
    )
