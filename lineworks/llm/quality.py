"""Classify document quality with a small rule ensemble trained on document-level text statistics.

The statistics and the rules are both column expressions, so scoring is a single scan in the JVM with no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.corpus import (
    in_fold,
    sample_labelled_docs,
    pack_doc_struct,
    select_predictions,
    read_table,
    unpack_doc_struct,
)
from lineworks.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

MAX_TRAINING_ROWS = 30_000


def with_statistics(docs: DataFrame) -> DataFrame:
    """Return each row as a `doc` struct, with its text features in a `statistics` struct.

    All statistics are 0 for null or empty text.
    """
    text = F.coalesce("doc.text", F.lit(""))
    tokenized = pack_doc_struct(docs).select(
        "doc",
        F.length(text).alias("chars"),
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.regexp_extract_all(text, F.lit(r"\S[^\n]*"), 0).alias("lines"),
        # Prose is mostly lowercase letters and whitespace. Stripping them first makes the other counts cheap.
        F.regexp_replace(text, r"[ \p{Ll}\p{Lo}\p{M}\s]+", "").alias("others"),
    )
    chars = F.col("chars")
    words = F.size("words")
    lines = F.size("lines")

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("others", f"[^{char_class}]+", ""))

    line_lengths = F.transform("lines", lambda line: F.length(line))
    statistics = {
        "words": words,
        "chars_per_word": ratio(chars, words),
        "words_per_line": ratio(words, lines),
        "distinct_word_share": ratio(F.size(F.array_distinct("words")), words),
        "short_word_share": ratio(
            F.size(F.filter("words", lambda word: F.length(word).between(2, 3))), words
        ),
        "echoed_word_share": ratio(
            F.size(F.filter("words", lambda word, i: word == F.get("words", i - 1))),
            words,
        ),
        "distinct_line_share": ratio(F.size(F.array_distinct("lines")), lines),
        "distinct_line_char_share": ratio(
            F.length(F.array_join(F.array_distinct("lines"), "\n")), chars
        ),
        "longest_line_share": ratio(
            F.coalesce(F.array_max(line_lengths), F.lit(0)), chars
        ),
        "finished_line_share": ratio(
            F.size(F.filter("lines", lambda line: line.substr(-2, 2).rlike("[.?]"))),
            lines,
        ),
        "capital_share": ratio(count_chars(r"\p{Lu}"), chars),
        "digit_share": ratio(count_chars(r"\p{N}"), chars),
        "symbol_share": ratio(count_chars(r"\p{S}#%&*@_\\{}"), chars),
        "stops_per_word": ratio(count_chars(".?"), words),
        "commas_per_word": ratio(count_chars(",;:"), words),
        "exclamations_per_word": ratio(count_chars("!"), words),
    }
    fields = (value.cast("double").alias(name) for name, value in statistics.items())
    return tokenized.select("doc", F.struct(*fields).alias("statistics"))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` on a deterministic sample of at most `max_rows` labelled documents.

    Only the sample's statistics are collected to the driver. Examples are deduplicated by id. With no labels, the
    model scores every document 0.5.
    """
    featurized = with_statistics(
        sample_labelled_docs(docs, labels, "quality", max_rows)
    )
    examples = featurized.groupBy("doc.doc_id", "doc.label").agg(
        F.min("statistics").alias("statistics")
    )
    sample = (
        examples.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return fit_rule_ensemble(features, np.asarray(sample["label"], bool))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row as a `doc` struct, with the probability that it is high quality as `score`.

    Duplicate rows are preserved. Null text is scored as empty text.
    """
    return with_statistics(docs).select(
        "doc", model.probability(F.col("statistics")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`."""
    # With a plain filter, predicate pushdown would recompute the statistics for every rule condition.
    passing_doc = F.when(F.col("score") >= threshold, F.array("doc"))
    return unpack_doc_struct(
        score_quality(docs, model).select(F.explode(passing_doc).alias("doc"))
    )


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(3, 1)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return select_predictions(
        score_quality(docs, model).select("doc.doc_id", "score"), is_holdout
    )
