"""Hot keys must be distributed across tasks without changing any result."""

import pytest
from pyspark.sql import functions as F

from lineworks.operators.checks import count_by_key
from lineworks.operators.frames import create_small_dataframe
from lineworks.operators.skew import (
    group_in_partitions,
    group_duplicate_keys,
    join_lookup,
    estimate_size_bytes,
    repeat_rows,
    split_by_lookup,
)
from tests.comparison import assert_same_rows


def max_partition_row_count(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def rows(spark):
    key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 25 != 0, (F.col("id") % 100).cast("string")
    )
    return spark.range(4000, numPartitions=40).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    return create_small_dataframe(
        spark,
        [("hot", 1), ("7", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, rate int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_join_lookup_matches_plain_join(rows, lookup, how, broadcast_bytes):
    joined_df = join_lookup(
        rows, lookup, ["key"], how, broadcast_bytes=broadcast_bytes, rows_per_task=50
    )
    assert_same_rows(joined_df, rows.join(lookup, "key", how))


def test_join_lookup_reduces_skew_when_lookup_is_too_large_to_broadcast(
    rows, lookup, many_partitions
):
    assert max_partition_row_count(rows.join(lookup, "key", "left")) >= 2000
    assert (
        max_partition_row_count(
            join_lookup(rows, lookup, ["key"], broadcast_bytes=0, rows_per_task=50)
        )
        < 1000
    )


def test_join_lookup_broadcasts_only_within_size_limit(rows, lookup, capsys):
    size_bytes = estimate_size_bytes(lookup)
    for limit, expect_salted in ((size_bytes, False), (size_bytes - 1, True)):
        join_lookup(
            rows, lookup, ["key"], broadcast_bytes=limit, rows_per_task=50
        ).explain()
        assert ("_salt" in capsys.readouterr().out) == expect_salted


def test_size_estimate_uses_actual_byte_lengths(spark):
    assert (
        estimate_size_bytes(
            create_small_dataframe(spark, [("é" * 5000,), (None,)], "remark string")
        )
        == 10_000 + 2 * 16
    )
    nested_df = create_small_dataframe(
        spark,
        [(b"abc", [{"word": "four"}] * 10)],
        "digest binary, words array<struct<word: string>>",
    )
    assert estimate_size_bytes(nested_df) == 24 + 3 + 10 * (8 + 16 + 4)


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts = [
        ("none", 0),
        ("few", 3),
        ("one task", 100),
        ("just over", 101),
        ("hot", 5050),
    ]
    repeated_df = repeat_rows(
        create_small_dataframe(spark, counts, "name string, times bigint"),
        "times",
        rows_per_task=100,
    )
    assert_same_rows(repeated_df.groupBy("name").count(), counts[1:])
    assert (
        spark.sparkContext.defaultParallelism == 1
        or max_partition_row_count(repeated_df) < 5050
    )


@pytest.mark.parametrize("words, most_suspects", [(1000, 1300), (100, 4000)])
def test_split_by_lookup_has_no_false_negatives_even_with_undersized_filter(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr("lineworks.operators.skew.MAX_FILTER_WORDS", words)
    split_dfs = split_by_lookup(spark.range(20_000), spark.range(0, 20_000, 20), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert (
        all(row_id % 20 for row_id in unmatched_ids)
        and len(candidate_ids) < most_suspects
    )


@pytest.mark.parametrize("ranged", [False, True])
def test_group_in_partitions_bounds_partition_size_and_preaggregates_hot_key(
    spark, monkeypatch, ranged
):
    monkeypatch.setattr("lineworks.operators.skew.GROUPED_PER_TASK", 500)
    row_id, input_dfs = F.col("id"), []
    key = (
        F.when(row_id % 4 == 0, 0.0)
        .when(row_id % 4 == 1, -0.0)
        .when(row_id % 1000 != 2, row_id % 3000 + 0.5)
    )
    df = spark.range(8000, numPartitions=2).select(key.alias("a.key"))

    def capture_and_count(input_df):
        input_dfs.append(input_df)
        return input_df.groupBy("`a.key`").count()

    assert_same_rows(
        group_in_partitions(df, ["a.key"], capture_and_count, ranged=ranged),
        df.groupBy("`a.key`").count(),
    )
    repartitioned_df, hot_key_df = input_dfs
    assert (
        max_partition_row_count(repartitioned_df) <= 500 and hot_key_df.count() == 4000
    )


@pytest.mark.parametrize("copies, most_grouped", [(0, 50), (1000, 1050), (3000, 5008)])
def test_group_duplicate_keys_matches_plain_group_by(
    spark, monkeypatch, copies, most_grouped
):
    monkeypatch.setattr("lineworks.operators.skew.GROUPED_PER_TASK", 500)
    # Spark's hash functions skip nulls, so the first two keys are distinct but have the same hash.
    edge_cases = [
        (None, 1.0),
        (1.0, None),
        (0.0, 2.0),
        (-0.0, 2.0),
        *[(float("nan"), 2.0), (None, None)] * 2,
    ]
    values = edge_cases + [(n + 0.5, 3.0) for n in range(2000)] + [(4.0, 4.0)] * copies
    input_dfs = []
    df = create_small_dataframe(spark, values, "`a.key` double, other double")

    def capture_and_count(input_df):
        input_dfs.append(input_df)
        return input_df.groupBy("`a.key`", "other").count()

    counts_df = group_duplicate_keys(
        df, df.columns, capture_and_count, {"count": F.lit(1)}
    )
    assert sorted(map(repr, counts_df.collect())) == sorted(
        map(repr, df.groupBy("`a.key`", "other").count().collect())
    )
    assert sum(input_df.count() for input_df in input_dfs) <= most_grouped


def test_count_by_key_groups_rare_variant_with_hot_key_under_collation(
    spark, monkeypatch
):
    monkeypatch.setattr("lineworks.operators.skew.GROUPED_PER_TASK", 100)
    df = create_small_dataframe(
        spark,
        [("Oven", 1)] * 300 + [("OVEN ", 1), ("Oven", 2)],
        "name string, line int",
    )
    counts_df = count_by_key(df, ["name", "line"], "UTF8_LCASE_RTRIM")
    assert_same_rows(counts_df.select("line", "occurrences"), [(1, 301), (2, 1)])
