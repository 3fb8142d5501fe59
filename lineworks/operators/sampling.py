"""Deterministic sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.skew import join_lookup
from lineworks.workspace import materialize

NUM_HASH_BUCKETS = 32


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit row hash. `xxhash64` skips nulls, so each column's null flag is hashed as well."""
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))


def stratified_sample(
    df: DataFrame, stratum: Column, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per stratum without replacement. Duplicate rows count separately.

    The first pass only counts rows per stratum and hash bucket. The counts assign each draw to a bucket, and only
    those buckets are shuffled to select the rows. The result is independent of row order and partitioning.
    """
    hashed = df.withColumns({"stratum": stratum, "_row_hash": row_hash(*df.columns)})
    bucketed = hashed.withColumn(
        "_bucket",
        F.xxhash64(row_hash("stratum"), F.pmod("_row_hash", F.lit(NUM_HASH_BUCKETS))),
    )
    bucket_counts = bucketed.groupBy("stratum", "_bucket").count()
    bucket_counts = bucket_counts.withColumn(
        "stratum_rows", F.sum("count").over(Window.partitionBy("stratum"))
    )
    draws = _sample_without_replacement(bucket_counts, "stratum", "_bucket", size, seed)
    draws = materialize(
        draws.select(
            "stratum",
            "stratum_rows",
            "_bucket",
            F.col("_place").alias("draw_no"),
            "_copy",
        )
    )

    candidates = join_lookup(
        bucketed, draws.select("_bucket"), ["_bucket"], "left_semi"
    )
    row_counts = candidates.groupBy("_bucket", "_row_hash", *df.columns).count()
    sampled = _sample_without_replacement(
        row_counts, "_bucket", "_row_hash", size, seed
    ).withColumn("_copy", F.col("_place"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return draws.join(sampled, ["_bucket", "_copy"]).select(
        "stratum", "draw_no", "stratum_rows", weight.alias("sample_weight"), *df.columns
    )


def _sample_without_replacement(
    counts_df: DataFrame, group_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` units per group, adding each unit's index in its row (`_copy`) and its rank (`_place`).

    Each row represents n = `count` units with exponential arrival times derived from a hash of `id_col`. Only a
    row's first `size` arrivals are generated: the k-th inter-arrival time is Exp(1) / (n - k + 1).
    """
    num_units = F.col("count")

    def draw_interarrival_time(index: int) -> Column:
        random_bits = F.shiftrightunsigned(
            F.xxhash64(id_col, F.lit(seed), F.lit(index)), 11
        )
        return F.when(
            F.col("_copy") > index,
            -F.log((random_bits + 1) / 2.0**53) / (num_units - index),
        ).otherwise(0.0)

    return (
        counts_df.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least(num_units, F.lit(size))))
        )
        .withColumn("_arrival", sum(map(draw_interarrival_time, range(size))))
        # Spark also applies this limit before the shuffle, so a hot group sends at most `size` rows per task.
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(group_col).orderBy("_arrival")),
        )
        .filter(F.col("_place") <= size)
    )
