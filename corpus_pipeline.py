"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

`TABLES` holds `documents`, `labels` and `benchmark` as Parquet. Each stage takes `(spark, docs, sf_dir)` and processes
the full output of the previous stage. Every stage except the last preserves the columns of `docs`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lineworks.llm.corpus import read_table, stored
from lineworks.llm.decontamination import drop_contaminated
from lineworks.llm.near_duplicates import drop_near_duplicates
from lineworks.llm.packing import VOCABULARY_FILE, pack_documents
from lineworks.llm.substrings import remove_repeats
from lineworks.llm.tokenizing import resolve_tokenizer_path
from lineworks.llm.toxicity import drop_toxic, train_toxicity_model
from lineworks.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. A no-op without toxic labels."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words, keeping the first occurrence. Drop documents left empty."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(VOCABULARY_FILE))


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("tables", help="the folder of the Parquet tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
