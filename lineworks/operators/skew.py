"""Operators for skewed data, where a single key may account for a large share of the rows."""

import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lineworks.functions.figures import sum_or_zero
from lineworks.operators.frames import column
from lineworks.workspace import materialize, materialize_and_measure

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
# Maximum number of rows per key assigned to a single task.
ROWS_PER_TASK = 250_000
# Any key outside the top MAX_HOT_KEYS holds under 0.01% of the rows and does not need splitting.
MAX_HOT_KEYS = 10_000
# Rows sampled per task's worth of data to detect hot keys. Affects only partitioning, not results.
SAMPLE_ROWS_PER_TASK = 100
# Rows per task for aggregations on nearly unique keys, at roughly 400 bytes per row.
GROUPED_PER_TASK = 500_000
# Each key sets four bits in one 64-bit Bloom filter word. This load keeps the false positive rate under 1%.
KEYS_PER_WORD = 4
# Caps the Bloom filter so that it can be broadcast. Additional keys only send more false positives to the join.
MAX_FILTER_WORDS = BROADCAST_THRESHOLD_BYTES // 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` as 8 bytes per field and per row, plus variable-length data."""
    return df.agg(F.sum(_struct_size_bytes(df.schema, column))).first()[0] or 0


def _struct_size_bytes(
    schema: StructType, get_field: Callable[[str], Column]
) -> Column:
    sizes = (
        _variable_length_bytes(get_field(field.name), field.dataType)
        for field in schema
    )
    return reduce(operator.add, sizes, F.lit(8 * (len(schema) + 1)).cast("long"))


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Return the number of bytes a value occupies beyond its fixed 8-byte slot."""
    zero = F.lit(0).cast("long")
    if isinstance(data_type, StructType):
        return _struct_size_bytes(data_type, value.getField)
    if isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            zero,
            lambda acc, item: acc
            + 8
            + _variable_length_bytes(item, data_type.elementType),
        )
        return F.coalesce(size, zero)
    return (
        F.coalesce(F.octet_length(value), zero)
        if isinstance(data_type, (StringType, BinaryType))
        else zero
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join an unaggregated `df` to a `lookup` that grows with the data. Supports inner and left-sided joins.

    The lookup is broadcast if its estimated size is within `broadcast_bytes` and the session allows broadcasts.
    Otherwise each hot key in `df` is salted across as many tasks as it needs, and only its lookup rows are replicated.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        broadcast_enabled
        and broadcast_bytes
        and estimate_size_bytes(lookup) <= broadcast_bytes
    ):
        return df.join(F.broadcast(lookup), list(keys), how)

    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, SAMPLE_ROWS_PER_TASK / rows_per_task)
    # Materialize the hot keys, because both sides of the join must be salted from the same estimate.
    hot_keys, metrics = materialize_and_measure(
        df.select(key_hash.alias("_key_hash"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .agg(
            F.ceil(F.count("*") / (fraction * rows_per_task))
            .cast("int")
            .alias("_parts")
        )
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), "_key_hash")
        .limit(MAX_HOT_KEYS),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return df.join(lookup, list(keys), how)
    num_salts = F.coalesce("_parts", F.lit(1))

    def add_salt(side_df, salt):
        with_num_salts = side_df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_num_salts.withColumn("_salt", salt).drop("_key_hash", "_parts")

    # The input partition ID spreads even identical rows. Unlike a random salt, this is stable across task retries.
    salted = add_salt(
        df,
        F.pmod(F.xxhash64(*df.columns) % num_salts + F.spark_partition_id(), num_salts),
    )
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Split:
    """Holds `marked`, a DataFrame with an `is_suspect` flag. Unpacks into the flagged and unflagged rows."""

    marked: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        is_suspect = F.col("is_suspect")
        return (
            self.marked.filter(condition).drop("is_suspect")
            for condition in (is_suspect, ~is_suspect)
        )


def split_by_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[Column | str],
    *,
    lookup_size: int | None = None,
) -> Split:
    """Split `df`, without shuffling it, into rows whose `keys` may be in `lookup` and definite non-matches.

    Uses a broadcast Bloom filter of bounded size. Useful when few rows match, as only the candidates need joining.
    Each output scans `df`. `lookup` is scanned twice, or once if its row count is passed as `lookup_size`. Keys
    are compared exactly and must have the same types on both sides.
    """
    lookup_size = lookup.count() if lookup_size is None else lookup_size
    num_words = min(max(1, math.ceil(lookup_size / KEYS_PER_WORD)), MAX_FILTER_WORDS)
    word_index = F.pmod(F.shiftright("_key_hash", 24), F.lit(num_words))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )

    def add_bloom_columns(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_key_hash", F.xxhash64(*keys)).withColumns(
            {"_word": word_index, "_bits": bitmask}
        )

    bloom_filter = materialize(
        add_bloom_columns(lookup).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    probed = add_bloom_columns(df).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.col("_bits").bitwiseAND(F.col("_set")).eqNullSafe(F.col("_bits"))
    return Split(probed.select(*map(column, df.columns), may_match.alias("is_suspect")))


def count_with_key_sample(
    df: DataFrame, keys: Sequence[str], *group_cols: Column | str
) -> DataFrame:
    """Count rows by `group_cols`, with a small sample counted separately by the `hash` of its `keys`.

    A single pass thus gives the caller its totals, plus the `size` and `sample` arguments for grouping by `keys`.
    """
    sampled_hash = F.when(
        F.rand(seed=0) < SAMPLE_ROWS_PER_TASK / GROUPED_PER_TASK,
        F.xxhash64(*map(column, keys)),
    )
    projected = df.select(*group_cols, sampled_hash.alias("hash"))
    return projected.groupBy(*projected.columns).count()


def group_in_partitions(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    *,
    ranged: bool = False,
    size: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute `agg_fn(df)` for nearly unique `keys`. `agg_fn` must only combine rows with equal keys.

    On such keys, Spark's map-side hash aggregation spills without reducing the data. Instead, the rows are counted and
    repartitioned by key into partitions of bounded size, using the one shuffle that `agg_fn` needs anyway. Hot keys
    are detected from a sample and still get map-side aggregation. `ranged` selects range partitioning.
    `df` should be cheap to rescan. Passing its row count as `size` and its materialized `count_with_key_sample`
    result as `sample` saves one pass each; both affect only partitioning.
    """
    return _group_with_known_size(
        df, df.count() if size is None else size, keys, agg_fn, ranged, sample
    )


def _group_with_known_size(
    df: DataFrame,
    size: int,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    ranged: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    key_cols = list(map(column, keys))
    if size <= GROUPED_PER_TASK:
        return agg_fn(df.repartitionByRange(*key_cols) if ranged else df)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(size / (parallelism * GROUPED_PER_TASK))
    key_hash = F.xxhash64(*key_cols)
    if sample is None:
        sample_counts = (
            df.sample(min(1.0, SAMPLE_ROWS_PER_TASK * num_partitions / size), seed=0)
            .groupBy(key_hash.alias("hash"))
            .count()
        )
        samples_per_partition = SAMPLE_ROWS_PER_TASK
    else:
        sample_counts = (
            sample.filter(F.col("hash").isNotNull())
            .groupBy("hash")
            .agg(F.sum("count").alias("count"))
        )
        samples_per_partition = (
            SAMPLE_ROWS_PER_TASK * size / (num_partitions * GROUPED_PER_TASK)
        )
    # A key is hot if it fills more than about a fifth of a partition. Sample counts of one or two are noise.
    frequent = sample_counts.filter(
        F.col("count") > max(2, samples_per_partition / 5)
    ).orderBy(F.desc("count"), "hash")
    hot_keys = [row.hash for row in frequent.limit(MAX_HOT_KEYS).collect()]
    non_hot_df = df.filter(~key_hash.isin(hot_keys))
    grouped = agg_fn(
        non_hot_df.repartitionByRange(num_partitions, *key_cols)
        if ranged
        else non_hot_df.repartition(num_partitions, *key_cols)
    )
    return (
        grouped.union(agg_fn(df.filter(key_hash.isin(hot_keys))))
        if hot_keys
        else grouped
    )


def group_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    alone: Mapping[str, Column] | None = None,
    *,
    ranged: bool = False,
    size: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Aggregate like `group_in_partitions`, but without shuffling rows whose `keys` are unique.

    `alone` holds the columns that `agg_fn` adds to such a row, or is None if `agg_fn` drops it. A task that writes to
    many partitions buffers all its output in memory, so only key hashes are shuffled. Candidate duplicates are then
    grouped by their actual values, so hash collisions are harmless. If most rows are duplicates, all are grouped.
    """
    size = df.count() if size is None else size
    if size <= GROUPED_PER_TASK:
        return _group_with_known_size(df, size, keys, agg_fn, ranged)

    hashed = df.withColumn("_hash", F.xxhash64(*map(column, keys)))
    # The next aggregation uses the hash itself as its key, so rehash the key sample to match.
    rehashed_sample = sample and sample.filter(F.col("hash").isNotNull()).withColumn(
        "hash", F.xxhash64("hash")
    )
    hash_counts = _group_with_known_size(
        hashed.select("_hash"),
        size,
        ["_hash"],
        lambda subset: subset.groupBy("_hash").count(),
        sample=rehashed_sample,
    )
    duplicate_hashes, metrics = materialize_and_measure(
        hash_counts.filter(F.col("count") > 1),
        size=sum_or_zero("count"),
        hashes=F.count("*"),
    )
    if metrics["size"] > size / 2:
        return _group_with_known_size(df, size, keys, agg_fn, ranged, sample)

    split = split_by_lookup(
        hashed, duplicate_hashes, ["_hash"], lookup_size=metrics["hashes"]
    )
    candidate_df, unique_df = (subset.drop("_hash") for subset in split)
    candidate_df, metrics = materialize_and_measure(candidate_df, size=F.count("*"))
    grouped = _group_with_known_size(
        candidate_df, metrics["size"], keys, agg_fn, ranged, sample
    )
    return (
        grouped
        if alone is None
        else grouped.unionByName(unique_df.withColumns(dict(alone)))
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and larger groups (None if there are none). Keys must be non-null."""
    oversized = (
        df.groupBy(*keys).count().filter(F.col("count") > rows_per_task).select(*keys)
    )
    hot_keys, metrics = materialize_and_measure(oversized, groups=F.count("*"))
    if not metrics["groups"]:
        return df, None
    return join_lookup(df, hot_keys, keys, "left_anti"), join_lookup(
        df, hot_keys, keys, "left_semi"
    )


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given by `count_col`, splitting large counts across tasks."""
    num_copies = F.col(count_col)
    chunked = (
        df.filter(num_copies > rows_per_task)
        .withColumn(
            "_done",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(rows_per_task))),
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_done", *df.columns
        )
        .withColumn(
            count_col, F.least(num_copies - F.col("_done"), F.lit(rows_per_task))
        )
        .drop("_done")
    )
    bounded = df.filter(num_copies.between(1, rows_per_task)).unionByName(chunked)
    return bounded.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), num_copies))
    ).drop("_copy", count_col)
