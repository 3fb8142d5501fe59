"""Tests that validate sketches and samples against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lineworks.plans import estimates
from lineworks.plans.profiling import audit_sample, query_audit_sample
from lineworks.schema import FACT, FACT_COLUMNS, START, STATE, TOTAL
from lineworks.sources.tables import ParquetSource
from lineworks.specs import render_spec_sql
from tests.comparison import assert_same_rows, run_sql, to_tuples
from tests.samples import create_table_df, record


@pytest.fixture(params=["medium_plant", "awkward_plant"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def cleaned(folder) -> list[dict]:
    return run_sql(folder, render_spec_sql("clean_fact")).to_pylist()


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_profile(spark, folder):
    records = to_tuples(run_sql(folder, "FROM fact_oee"))
    values_by_column = {
        name: [row[index] for row in records if row[index] is not None]
        for index, name in enumerate(FACT_COLUMNS)
    }
    values_by_column["machine_product"] = [
        (row[0], row[-1]) for row in records if None not in (row[0], row[-1])
    ]
    values_by_column["whole_row"] = records
    profile = to_tuples(estimates.query_distinct_profile_approx(spark, folder))
    assert_same_rows(
        [row[:2] for row in profile],
        [(column, len(values)) for column, values in values_by_column.items()],
    )
    assert all(
        is_within_tolerance(estimate, len(set(values_by_column[column])))
        for column, _, estimate in profile
    )


def test_duration_quantiles(spark, folder, cleaned):
    durations = defaultdict(list)
    for row in cleaned:
        if (row["duration"] or 0) > 0:
            durations[row[STATE], row["product"]].append(row["duration"])
    for state, product, count, *quantiles in to_tuples(
        estimates.query_duration_quantiles_approx(spark, folder)
    ):
        values = sorted(durations.pop((state, product)))
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
            )
            assert any(
                abs(rank - probability * count) <= 1 + count / 100 for rank in ranks
            )
    assert not durations


def test_frequent_values(spark, folder, cleaned):
    columns = ("machine", "product", STATE, "machine_product_key")
    exact_counts = Counter(
        (column, row[column])
        for row in cleaned
        for column in columns
        if row[column] is not None
    )
    actual = to_tuples(estimates.query_frequent_values_approx(spark, folder))
    assert {
        value for value, count in exact_counts.items() if 100 * count >= len(cleaned)
    } <= {row[:2] for row in actual}
    for column, value, estimate, row_count in actual:
        assert row_count == len(cleaned)
        assert (
            exact_counts[column, value] >= 0.009 * row_count
            and abs(estimate - exact_counts[column, value]) <= 0.001 * row_count
        )


def test_finds_value_at_exactly_one_percent_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    bucket = F.col("id") % 1000
    machine_col = (
        F.when(bucket < 10, "one percent")
        .when(bucket < 18, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    other_cols = (
        F.lit(value).alias(column)
        for column, value in zip(FACT_COLUMNS[1:], record()[1:])
    )
    fact_df = spark.range(200_000, numPartitions=5).select(
        machine_col.alias("machine"), *other_cols
    )
    ((value, estimate, _),) = to_tuples(
        estimates.find_frequent_values(fact_df)
        .filter("column_name = 'machine'")
        .drop("column_name")
    )
    assert value == "one percent" and 2000 <= estimate <= 2200


def test_active_machines(spark, folder, cleaned):
    machines_by_product_day = defaultdict(list)
    for row in cleaned:
        if (
            row["machine_product_key"] is not None
            and row[START]
            and (row[TOTAL] or 0) > 0
        ):
            machines_by_product_day[row["product"], row[START].date()].append(
                row["machine"]
            )
    rows = to_tuples(estimates.query_active_machines_approx(spark, folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(machines)) for key, machines in machines_by_product_day.items()],
    )
    for product, day, _, *approx_counts in rows:
        for window_days, estimate in zip((1, 7, 28), approx_counts):
            active_machines = {
                machine
                for offset in range(window_days)
                for machine in machines_by_product_day.get(
                    (product, day - timedelta(offset)), []
                )
            }
            assert is_within_tolerance(estimate, len(active_machines))


def test_sample_is_subset_of_input_and_independent_of_row_order(spark, folder, cleaned):
    sample = to_tuples(query_audit_sample(spark, folder))
    stratum_sizes = Counter(row["machine"] for row in cleaned)
    expected_draws = [
        (name, draw + 1, size, size / min(size, 3))
        for name, size in stratum_sizes.items()
        for draw in range(min(size, 3))
    ]
    assert_same_rows([row[:4] for row in sample], expected_draws)
    assert Counter(row[4:] for row in sample) <= Counter(
        to_tuples(run_sql(folder, "FROM fact_oee"))
    )
    assert_same_rows(
        audit_sample(ParquetSource(spark, folder).fact.repartition(5, "duration")),
        sample,
    )


def test_sample_gives_each_duplicate_row_equal_probability(spark):
    num_machines = 1500
    products = ["Copied"] * 6 + ["A", "B", "C", "D"]
    fact_df = create_table_df(
        spark,
        FACT,
        [
            record(f"M{i}", product=name)
            for i in range(num_machines)
            for name in products
        ],
    )
    duplicate_counts_df = (
        audit_sample(fact_df)
        .groupBy("stratum")
        .agg(F.count_if(F.col("product") == "Copied").alias("copies"))
    )
    observed = dict(to_tuples(duplicate_counts_df.groupBy("copies").count()))
    for num_duplicates in range(4):
        expected = (
            num_machines
            * math.comb(6, num_duplicates)
            * math.comb(4, 3 - num_duplicates)
            / math.comb(10, 3)
        )
        assert abs(observed[num_duplicates] - expected) < 4 * math.sqrt(expected)
