"""Shared Spark helpers for the LLM operators: table reads, folds, row keys, sampling, materialization and joins."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.skew import ROWS_PER_TASK, join_lookup
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize_and_measure

# Lower than the library's default broadcast threshold, because Python workers share executor memory here.
BROADCAST_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ParquetSource(spark, data_dir).stored(name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. False for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    """Threshold a classifier's `score` at 0.5 and return `doc_id, held_out, score, predicted`."""
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return `doc_id, text, label` for a deterministic sample of at most `max_ids` labelled IDs.

    Null labels are ignored, and an ID with conflicting labels is treated as positive.
    """
    labels_df = labels_df.filter(F.col(label_col).isNotNull())
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    # Pre-filter by hash so that only about twice the requested number of IDs are sorted.
    (id_count,) = labels_df.agg(F.approx_count_distinct("doc_id")).first()
    candidates_df = (
        labels_df.filter(sample_key * id_count <= 2 * max_ids)
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col) > 0).alias("label"))
    )
    sample_df = candidates_df.orderBy(sample_key, "doc_id").limit(max_ids)
    return docs_df.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sample_df), "doc_id"
    )


def pack_doc_struct(docs_df: DataFrame) -> DataFrame:
    """Pack each row into a `doc` struct so that input column names cannot collide with intermediate columns."""
    return docs_df.withColumn("text", F.col("text").cast("string")).select(
        F.struct("*").alias("doc")
    )


def unpack_doc_struct(df: DataFrame, **overrides: Column) -> DataFrame:
    """Unpack the `doc` struct into columns, applying `overrides` to the fields that exist."""
    field_names = df.schema["doc"].dataType.names
    return df.select(
        *(overrides.get(name, F.col("doc")[name]).alias(name) for name in field_names)
    )


def unpack_with_updated_text(df: DataFrame) -> DataFrame:
    """Unpack `doc` using the top-level `text` column, and recompute `n_chars` where the text changed."""
    n_chars = F.when(
        F.col("text").eqNullSafe(F.col("doc.text")), F.col("doc.n_chars")
    ).otherwise(F.length("text"))
    return unpack_doc_struct(df, text=F.col("text"), n_chars=n_chars)


def with_unique_key(docs_df: DataFrame) -> DataFrame:
    """Return `key, doc`, where `key` is a unique integer that follows `doc_id` order.

    The key is `doc_id` if the IDs are unique and non-null. Otherwise a surrogate key is generated, so rows with
    duplicate or null IDs remain separate documents. Null IDs sort last.
    """
    row_count, id_count = docs_df.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if row_count == id_count:
        return pack_doc_struct(docs_df).select(
            F.col("doc.doc_id").cast("long").alias("key"), "doc"
        )
    # Including the input partition ID in the sort key avoids skew from heavily duplicated rows.
    sort_keys = F.asc_nulls_last("doc.doc_id"), F.xxhash64("doc.text"), "origin"
    sorted_df = (
        pack_doc_struct(docs_df)
        .withColumn("origin", F.spark_partition_id())
        .orderBy(*sort_keys)
    )
    return stored(sorted_df.select(F.monotonically_increasing_id().alias("key"), "doc"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up its upstream shuffle files."""
    return materialize_with_metrics(df, rows_written=F.count("*"))[0]


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` like `stored`, and evaluate `aggregates` during the same write."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_and_measure(df, **aggregates)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a lookup that grows with the corpus. Broadcast it if its measured size is small; otherwise salt hot keys."""
    return join_lookup(
        df,
        lookup_df,
        keys,
        how,
        broadcast_bytes=BROADCAST_BYTES,
        rows_per_task=rows_per_task,
    )


def join_skewed(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join similarly sized DataFrames with a high per-row cost, salting hot keys into small tasks."""
    return join_lookup(
        df, lookup_df, keys, "inner", broadcast_bytes=0, rows_per_task=10_000
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise coalesce into too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
