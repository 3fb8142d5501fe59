"""Score document toxicity by fuzzy matching against a lexicon that is either supplied or learned from labels.

A hit's weight is the product of its term's abusiveness, the confidence in that spelling, and a context score, which
is high for direct address and low for quotation. Logistic regression converts a text's hits into a probability.
Scoring is a single scan with a broadcast model whose size is bounded by the labelled sample.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.corpus import (
    attach,
    in_fold,
    sample_labelled_docs,
    select_predictions,
    read_table,
    stored,
    materialize_with_metrics,
)
from lineworks.llm.lexicon import MAX_EDITS, LexiconAutomaton
from lineworks.llm.logistic import fit_logistic, sigmoid
from lineworks.llm.tasks import (
    to_list_array,
    map_chunks,
    to_struct_array,
    make_text_udf,
)
from lineworks.llm.term_hits import Context, Passages
from lineworks.llm.words import index_in

MAX_TRAINING_ROWS = 40_000
MAX_TERM_CHARS = 32
STEM_CHARS = 5
MIN_STRENGTH = 0.2
# Number of most frequent words to exclude from fuzzy matching.
ORDINARY_WORDS = 50_000

# Priors: the number of abusive terms, the fraction of their occurrences that are in toxic texts, and hit weights
# by edit distance and by `Context`.
EXPECTED_TERMS = 200
TOXIC_SHARES = np.array([0.6, 0.9, 0.99])
PRIOR_SPELLING_TRUST = np.array([1.0, 0.9, 0.7])
PRIOR_CONTEXT_SCORES = np.array([0.9, 1.0, 0.2, 0.1])
# Logistic parameters for a lexicon without labels: a single hit with a weight of at least 0.5 rejects the text.
PRIOR_INTERCEPT = -4.0
PRIOR_COEFFICIENTS = np.array([8.0, 1.0])

HITS_TYPE = "array<struct<word: string, term: string, edits: int, context: string, weight: double>>"

_NUM_FOLDS = 5
_FEATURES = ("strongest_hit", "log_other_hits")


class Lexicon:
    """Terms to match, with an allowlist of ordinary words that must not be treated as misspellings of them."""

    def __init__(self, terms: Sequence[str], ordinary_words: pa.Array):
        self.terms = list(terms)
        self.ordinary_words = ordinary_words
        self.automaton = LexiconAutomaton(self.terms)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's matching term index (-1 if none) and its edit distance from that term."""
        terms, edits = self.automaton.match(words)
        misspelled = np.flatnonzero(edits)
        terms[
            misspelled[index_in(words.take(misspelled), self.ordinary_words) >= 0]
        ] = -1
        return terms, edits


@dataclass(frozen=True)
class HitWeights:
    by_term_and_edits: np.ndarray
    by_context: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: HitWeights
    intercept: float
    coefficients: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score the same as texts with no hits."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return make_text_udf(partial(_score, broadcast_model), "double")(
            _to_valid_utf8(text)
        )

    def hits(self, text: Column | str) -> Column:
        """Return the hits that explain a score, as `HITS_TYPE` in text order. Null and empty texts have no hits."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return make_text_udf(partial(_list_hits, broadcast_model), HITS_TYPE)(
            _to_valid_utf8(text)
        )


def build_model_from_terms(
    terms: Iterable[str], ordinary_words: Iterable[str] = ()
) -> ToxicityModel:
    """Build a case-insensitive model from known abusive single-word terms, without labels.

    `ordinary_words` are excluded from fuzzy matching. If `terms` is empty, every score is below 0.5.
    """
    terms = sorted({term.lower() for term in terms if term})
    lexicon = Lexicon(
        terms, pa.array([word.lower() for word in ordinary_words], pa.string())
    )
    weights = HitWeights(
        np.tile(PRIOR_SPELLING_TRUST, (len(terms), 1)), PRIOR_CONTEXT_SCORES
    )
    return ToxicityModel(lexicon, weights, PRIOR_INTERCEPT, PRIOR_COEFFICIENTS)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving duplicates."""
    return docs.where(model.score("text") < threshold)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` on a deterministic sample of at most `max_rows` labelled documents.

    Evidence is deduplicated by phrase, so many copies of one toxic text do not mark all of its words as abusive.
    The logistic regression is fitted using out-of-fold hit weights, to match how unseen texts are scored. With no
    toxic examples, the lexicon is empty and every score is below 0.5.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_FOLDS)).alias("fold")
    sample, char_counts = materialize_with_metrics(
        sample_labelled_docs(docs, labels, "toxic", max_rows).select(
            "doc_id", _to_valid_utf8("text").alias("text"), "label", fold
        ),
        toxic=F.sum(F.when(F.col("label"), F.length("text"))),
        total=F.sum(F.length("text")),
    )
    base_rate = float(
        np.clip(
            (char_counts["toxic"] or 0) / (char_counts["total"] or 1), 1e-3, 1 - 1e-3
        )
    )
    lexicon, prior_odds = _learn_lexicon(sample, base_rate)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    evidence = _count_evidence(
        sample, lambda words: broadcast_lexicon.value.match(words)
    )
    estimate_weights = partial(
        _estimate_hit_weights, base_rate=base_rate, prior_odds=prior_odds
    )

    weights_by_fold = [
        estimate_weights(evidence[evidence.fold != fold]) for fold in range(_NUM_FOLDS)
    ]
    schema = "doc_id long, label boolean, features array<double>"
    training_docs = sample.withColumn("doc_id", F.col("doc_id").cast("long"))
    examples = map_chunks(
        training_docs,
        partial(_compute_held_out_features, broadcast_lexicon, weights_by_fold),
        schema,
    )
    examples = (
        examples.groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_FEATURES))
    )
    # Add one synthetic clean example with no hits, so a model with no evidence rejects nothing.
    features = np.pad(features, [(0, 1), (0, 0)])
    is_toxic = np.append(np.asarray(examples["label"], bool), False)
    return ToxicityModel(
        lexicon, estimate_weights(evidence), *fit_logistic(features, is_toxic, l2=0.1)
    )


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _learn_lexicon(sample: DataFrame, base_rate: float) -> tuple[Lexicon, np.ndarray]:
    """Learn a lexicon from `sample` and return it with each term's prior odds of being abusive."""
    doc_counts = map_chunks(
        sample, _count_documents, "word string, toxic long, clean long"
    )
    vocabulary, metrics = materialize_with_metrics(
        doc_counts.where(F.length("word").between(2, MAX_TERM_CHARS))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        words=F.count("*"),
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    default_odds = EXPECTED_TERMS / max(metrics["words"], 100 * EXPECTED_TERMS)

    def log_likelihood_ratio(toxic_count: Column, clean_count: Column) -> Column:
        """Return the log-likelihood ratio of an abusive term, at the lowest prior toxic rate, to an ordinary word."""
        toxic_rate = TOXIC_SHARES.min()
        return toxic_count * math.log(toxic_rate / base_rate) + clean_count * math.log(
            (1 - toxic_rate) / (1 - base_rate)
        )

    # A term seen only once is still a candidate if many other words with the same stem occur only in toxic texts.
    stemmed = vocabulary.withColumn("stem", F.substring("word", 1, STEM_CHARS))
    stem_scores = stemmed.groupBy("stem").agg(
        log_likelihood_ratio(F.count_if(clean == 0), F.count_if(clean > 0)).alias(
            "family"
        )
    )
    scored = attach(
        stemmed,
        stored(stem_scores.where(F.col("family") > -math.log(default_odds / 10))),
        ["stem"],
        "left",
    )
    has_toxic_stem = F.col("family").isNotNull()
    scored = scored.where((toxic > clean) & ((toxic >= 2) | has_toxic_stem))
    scored = scored.withColumn(
        "odds", F.when(has_toxic_stem, 1.0).otherwise(default_odds)
    )
    scored = scored.select(
        "word",
        "odds",
        (log_likelihood_ratio(toxic, clean) + F.log("odds")).alias("log_odds"),
    )
    ranked = scored.toArrow().sort_by(
        [("log_odds", "descending"), ("word", "ascending")]
    )
    candidates = ranked["word"].combine_chunks()
    prior_odds = ranked["odds"].to_numpy()

    evidence = _count_evidence(
        sample,
        lambda words: (index_in(words, candidates), np.zeros(len(words), np.int32)),
    )
    strengths = _estimate_hit_weights(
        evidence, base_rate, prior_odds
    ).by_term_and_edits[:, 0]
    selected = np.argsort(-strengths, kind="stable")[
        : np.count_nonzero(strengths > MIN_STRENGTH)
    ]
    frequent_clean_words = vocabulary.where((clean >= 2) & (clean > 2 * toxic)).orderBy(
        clean.desc(), "word"
    )
    ordinary_words = frequent_clean_words.limit(ORDINARY_WORDS).toArrow()["word"]
    return (
        Lexicon(candidates.take(selected).to_pylist(), ordinary_words.combine_chunks()),
        prior_odds[selected],
    )


def _count_documents(chunk: pa.RecordBatch) -> dict:
    passages = Passages(chunk["text"])
    vocabulary_size = len(passages.vocabulary)
    positions = passages.first_uses(np.ones(vocabulary_size, bool))
    ids = passages.ids[positions]
    is_toxic = np.asarray(chunk["label"])[passages.words.rows[positions]]
    toxic_counts, clean_counts = (
        np.bincount(ids[mask], minlength=vocabulary_size)
        for mask in (is_toxic, ~is_toxic)
    )
    return {"word": passages.vocabulary, "toxic": toxic_counts, "clean": clean_counts}


def _count_evidence(sample: DataFrame, match) -> pd.DataFrame:
    """Count distinct phrases in `toxic` and `clean` texts by `term, edits, context, fold` (up to 60 rows per term)."""
    schema = (
        "term int, edits int, context long, phrase string, label boolean, fold long"
    )
    hits = map_chunks(sample, partial(_extract_labelled_hits, match), schema)
    phrases = hits.groupBy("term", "edits", "context", "phrase", "label").agg(
        F.min("fold").alias("fold")
    )
    counts = F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias(
        "clean"
    )
    return (
        phrases.groupBy("term", "edits", "context", "fold")
        .agg(*counts)
        .toArrow()
        .to_pandas()
    )


def _extract_labelled_hits(match, chunk: pa.RecordBatch) -> dict:
    passages = Passages(chunk["text"])
    terms, edits = match(passages.vocabulary)
    positions = passages.first_uses(terms >= 0)
    ids = passages.ids[positions]
    rows = passages.words.rows[positions]
    return {
        "term": terms[ids],
        "edits": edits[ids],
        "context": passages.contexts(positions),
        "phrase": passages.phrases(positions),
        "label": chunk["label"].take(rows),
        "fold": chunk["fold"].take(rows),
    }


def _estimate_hit_weights(
    evidence: pd.DataFrame, base_rate: float, prior_odds: np.ndarray
) -> HitWeights:
    counts = np.zeros((2, len(prior_odds), MAX_EDITS + 1, len(Context)))
    for label_counts, label in zip(counts, ("toxic", "clean")):
        np.add.at(
            label_counts,
            (evidence.term, evidence.edits, evidence.context),
            evidence[label],
        )

    def estimate_confidence(toxic, clean, prior):
        """Return the toxic rate's excess over the base rate, scaled to [0, 1].

        The estimate is smoothed towards `prior` with a pseudocount of two phrases.
        """
        excess = (toxic - base_rate * (toxic + clean)) / (1 - base_rate)
        return np.clip((excess + 2 * prior) / (toxic + clean + 2), 0, 1)

    # Posterior probability that a term is abusive, rather than an ordinary word that occurs in toxic texts by chance.
    toxic, clean = counts[:, :, 0].sum(axis=2, keepdims=True)
    log_ratios = toxic * np.log(TOXIC_SHARES / base_rate) + clean * np.log(
        (1 - TOXIC_SHARES) / (1 - base_rate)
    )
    posterior = sigmoid(
        np.logaddexp.reduce(log_ratios, axis=1) + np.log(prior_odds / len(TOXIC_SHARES))
    )
    by_term_and_edits = posterior[:, None] * estimate_confidence(
        *counts.sum(axis=3), PRIOR_SPELLING_TRUST
    )
    return HitWeights(
        by_term_and_edits,
        estimate_confidence(
            *(by_term_and_edits[:, 0] @ counts[:, :, 0]), PRIOR_CONTEXT_SCORES
        ),
    )


class _Hits:
    """Lexicon matches in `texts`, stored as parallel arrays in text order."""

    def __init__(self, lexicon: Lexicon, weights: HitWeights, texts: pa.Array):
        passages = Passages(texts)
        terms, edits = lexicon.match(passages.vocabulary)
        positions = np.flatnonzero((terms >= 0)[passages.ids])
        ids = passages.ids[positions]
        self.rows = passages.words.rows[positions]
        self.words = passages.vocabulary.take(ids)
        self.terms = terms[ids]
        self.edits = edits[ids]
        self.contexts = passages.contexts(positions)
        self.weights = (
            weights.by_term_and_edits[self.terms, self.edits]
            * weights.by_context[self.contexts]
        )


def _list_hits(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = shared.value
    hits = _Hits(model.lexicon, model.weights, texts)
    hit_structs = to_struct_array(
        word=hits.words,
        term=pa.array(model.lexicon.terms, pa.string()).take(hits.terms),
        edits=hits.edits,
        context=pa.array([context.name.lower() for context in Context]).take(
            hits.contexts
        ),
        weight=hits.weights,
    )
    return to_list_array(hit_structs, hits.rows, len(texts))


def _compute_features(
    lexicon: Lexicon, weights: HitWeights, texts: pa.Array
) -> np.ndarray:
    hits = _Hits(lexicon, weights, texts)
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, hits.rows, hits.weights)
    # Square the weights so that many weak hits in a long text do not add up to a strong hit.
    other_sum_squares = (
        np.bincount(hits.rows, hits.weights**2, len(texts)) - max_weights**2
    )
    return np.column_stack([max_weights, max_weights * np.log1p(other_sum_squares)])


def _compute_held_out_features(
    lexicon: Broadcast, by_fold: list[HitWeights], chunk: pa.RecordBatch
) -> dict:
    features = np.zeros((len(chunk), len(_FEATURES)))
    for fold, weights in enumerate(by_fold):
        rows = np.flatnonzero(chunk["fold"].to_numpy() == fold)
        features[rows] = _compute_features(
            lexicon.value, weights, chunk["text"].take(rows)
        )
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "features": features.tolist(),
    }


def _score(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = shared.value
    return pa.array(
        sigmoid(
            model.intercept
            + _compute_features(model.lexicon, model.weights, texts)
            @ model.coefficients
        )
    )


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return select_predictions(
        docs.select("doc_id", model.score("text").alias("score")), is_held_out
    )
