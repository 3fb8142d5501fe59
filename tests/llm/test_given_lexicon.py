"""Tests for toxicity scoring and term hits with a user-supplied lexicon. The toxic terms are synthetic."""

from lineworks.llm.toxicity import drop_toxic, build_model_from_terms
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, text, with_conflicting_columns

MODEL = build_model_from_terms(
    ["Gronkwit", "zworf", "zworf", ""], ordinary_words=["Dworf"]
)


def test_drops_abusive_documents_and_keeps_quotations(spark):
    abusive = [
        (1, "you GRONKWIT"),
        (2, "what a gr0nkwt"),
        (3, f"{text(3, 50_000)} zworff"),
    ]
    harmless = [
        (4, 'The sign read "gronkwit".'),
        (5, "They said zworf"),
        (6, "a dworf"),
        (6, "a dworf"),
    ]
    harmless += [(7, ""), (None, None)]
    docs = with_conflicting_columns(documents(spark, abusive + harmless))
    assert_same_rows(drop_toxic(docs, MODEL).select("doc_id", "text"), harmless)


def test_hits_include_spelling_term_and_context(spark):
    docs = documents(
        spark, [(1, 'You gronkwt! We never print "zworf".'), (2, None), (3, "fine")]
    )
    first_hits, *other_hits = (
        hits for _, hits in sorted(docs.select("doc_id", MODEL.hits("text")).collect())
    )
    assert first_hits == [
        ("gronkwt", "gronkwit", 1, "addressed", 0.9),
        ("zworf", "zworf", 0, "quoted", 0.1),
    ]
    assert other_hits == [[], []]


def test_empty_lexicon_flags_no_documents(spark):
    model = build_model_from_terms([])
    docs = documents(spark, [(1, "you gronkwit")])
    score, hits = docs.select(model.score("text"), model.hits("text")).first()
    assert score < 0.5 and hits == []
