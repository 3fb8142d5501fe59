"""Compare order statistics with plain Python references, at task sizes where no, some or all groups count as large."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lineworks.operators.frames import create_small_dataframe
from lineworks.operators.robust import (
    sigma_clip,
    compute_weighted_quantiles,
    with_median_and_mad,
)
from lineworks.plans.speeds import query_stable_speed_baseline
from lineworks.specs import render_spec_sql
from tests.comparison import assert_same_rows, run_sql, to_tuples

PARAMETRIZE_ROWS_PER_TASK = pytest.mark.parametrize("rows_per_task", [10_000, 50, 0])


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(1)
    return {
        "hot": [float(rng.randrange(90, 110)) for _ in range(400)]
        + [135.0, 400.0, 5000.0, -900.0],
        "layered": [10.0, 11.0] * 10 + [30.0, 300.0, 3000.0],
        "equal": [0.1] * 70,
        "equal but one": [0.1] * 20 + [5.0],
        "two": [1.0, 4.0],
        "one": [7.0],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    weighted_rows = [
        (key, value, weight(index))
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    return create_small_dataframe(
        spark, weighted_rows, "key string, value double, weight double"
    )


def weight(index: int) -> float:
    return 0.25 * (1 + index // 2 % 7)


def sigma_clipped_stats(values: list[float]) -> tuple:
    """Return the count, mean and standard deviation after iterative three-sigma clipping."""
    while len(values) > 1:
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if inliers == values:
            return len(inliers), mean, stddev
        values = inliers
    return 1, values[0], None


@PARAMETRIZE_ROWS_PER_TASK
def test_weighted_quantiles(groups, rows, many_partitions, rows_per_task):
    def compute_expected_stats(values):
        sorted_pairs = sorted(
            (value, weight(index)) for index, value in enumerate(values)
        )
        cum_weights = list(
            itertools.accumulate(row_weight for _, row_weight in sorted_pairs)
        )
        quantile_candidates = [
            [
                value
                for (value, _), cum_weight in zip(sorted_pairs, cum_weights)
                if 100 * cum_weight >= p * cum_weights[-1]
            ]
            for p in (50, 90)
        ]
        return cum_weights[-1], *map(min, quantile_candidates)

    result_df = compute_weighted_quantiles(
        rows, ["key"], "value", "weight", {"p50": 50, "p90": 90}, rows_per_task
    )
    assert_same_rows(
        result_df,
        [(key, *compute_expected_stats(values)) for key, values in groups.items()],
    )


@PARAMETRIZE_ROWS_PER_TASK
def test_median_and_mad(groups, rows, many_partitions, rows_per_task):
    expected = []
    for key, values in groups.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected += [(key, value, len(values), median, mad) for value in values]
    assert_same_rows(
        with_median_and_mad(rows.drop("weight"), ["key"], "value", rows_per_task),
        expected,
    )


@PARAMETRIZE_ROWS_PER_TASK
def test_sigma_clip(groups, rows, many_partitions, rows_per_task):
    expected = [
        (key, len(values), *sigma_clipped_stats(values))
        for key, values in groups.items()
    ]
    assert_same_rows(sigma_clip(rows, ["key"], "value", 3, rows_per_task), expected)


@pytest.mark.parametrize("rows_per_task", [10_000, 0])
def test_sigma_clip_keeps_boundary_values_regardless_of_order_and_group_size(
    spark, rows_per_task
):
    rng = random.Random(0)
    group_stats = [(6075, 19)] * 20 + [
        (rng.randrange(1000, 90_000), rng.randrange(1, 200)) for _ in range(200)
    ]
    values = [
        (str(key), float(value))
        for key, (mean, stddev) in enumerate(group_stats)
        for value in rng.sample(
            [mean] * 17 + [mean - 3 * stddev, mean + 3 * stddev], 19
        )
    ]
    result_df = sigma_clip(
        create_small_dataframe(spark, values, "key string, value double"),
        ["key"],
        "value",
        3,
        rows_per_task,
    )
    assert_same_rows(
        result_df, [(str(key), 19, 19, *stats) for key, stats in enumerate(group_stats)]
    )


@pytest.mark.parametrize("rows_per_task", [1_000_000, 1000])
def test_accumulated_rounding_error_does_not_clip_nearly_equal_values(
    spark, rows_per_task
):
    value = F.when(F.col("id") % 2 == 0, 0.1).otherwise(math.nextafter(0.1, 1))
    df = spark.range(200_000).select(F.lit("steady").alias("key"), value.alias("value"))
    assert_same_rows(
        sigma_clip(df, ["key"], "value", 3, rows_per_task),
        [("steady", 200_000, 200_000, 0.1, 0.0)],
    )


@pytest.mark.parametrize("plant", ["medium_plant", "awkward_plant"])
def test_stable_speed_baseline(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    speeds = defaultdict(list)
    expected = []
    for *pair, speed in to_tuples(
        run_sql(data_dir, render_spec_sql("record_speeds")).select(
            ["machine", "product", "speed"]
        )
    ):
        if speed > 0:
            speeds[tuple(pair)].append(speed)
    for pair, values in speeds.items():
        inlier_count, mean, stddev = sigma_clipped_stats(values)
        limits = (
            (None, None) if stddev is None else (mean - 3 * stddev, mean + 3 * stddev)
        )
        expected.append(
            (*pair, inlier_count, len(values) - inlier_count, mean, *limits)
        )
    assert_same_rows(query_stable_speed_baseline(spark, data_dir), expected)
