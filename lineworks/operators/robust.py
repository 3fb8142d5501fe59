"""Exact order statistics and outlier removal per group, for groups of any size.

Group sizes are computed first. Groups that fit in one task are processed in a single shuffle; larger ones
are distributed across tasks. Keys and values must be non-null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.figures import clamp
from lineworks.operators.frames import union_all
from lineworks.operators.sequences import with_running_totals
from lineworks.operators.skew import ROWS_PER_TASK, join_lookup, split_by_group_size
from lineworks.workspace import materialize, materialize_and_measure

# Allows for floating-point error: 0.3 must count as half of 0.1 + 0.2 + 0.3, which sums to slightly over 0.6.
_PERCENT_TOLERANCE = 1e-12
# Keeps values that lie exactly on a clipping bound, despite rounding error in the standard deviation.
_LIMIT_TOLERANCE = 1e-9


def compute_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each group's total weight and the lowest value whose cumulative weight reaches each percentile."""
    small_df, large_df = split_by_group_size(df, keys, rows_per_task)
    running = F.col(f"running_{weight_col}")
    total = F.col(f"all_{weight_col}")
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative = small_df.withColumns(
        {
            f"running_{weight_col}": F.sum(weight_col).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            f"all_{weight_col}": F.sum(weight_col).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    if large_df is not None:
        distinct_values = large_df.groupBy(*keys, value_col).agg(
            F.sum(weight_col).alias(weight_col)
        )
        cumulative = union_all(
            [
                cumulative,
                with_running_totals(
                    distinct_values, keys, F.asc(value_col), [weight_col]
                ),
            ]
        )
    return cumulative.groupBy(*keys).agg(
        F.max(total).alias(weight_col),
        *(
            F.min(
                F.when(
                    100 * running >= (percentile - _PERCENT_TOLERANCE) * total,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def with_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the `group_size`, `median` and `spread` (median absolute deviation) of each row's group."""
    small_df, large_df = split_by_group_size(df, keys, rows_per_task)
    abs_deviation = F.abs(F.col(value_col) - F.col("median"))
    window = Window.partitionBy(*keys)
    small_stats = small_df.withColumns(
        {
            "group_size": F.count("*").over(window),
            "median": F.median(value_col).over(window),
        }
    )
    small_stats = small_stats.withColumn("spread", F.median(abs_deviation).over(window))
    if large_df is None:
        return small_stats
    large_df = materialize(large_df)
    with_median = join_lookup(
        large_df, _compute_large_group_medians(large_df, keys, F.col(value_col)), keys
    )
    mads = _compute_large_group_medians(with_median, keys, abs_deviation).select(
        *keys, F.col("median").alias("spread")
    )
    return small_stats.unionByName(join_lookup(with_median, mads, keys))


def _compute_large_group_medians(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute the exact median of each group, sorting only the middle 1% of its values.

    Approximate percentiles with a rank error of at most 0.1% give lower and upper bounds on the median. Clamping
    to these bounds preserves the median and collapses each tail into a single count.
    """
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(value, [0.495, 0.505], 1000).alias("_bounds")
    )
    bounds = materialize(
        bounds.select(
            *keys, F.col("_bounds")[0].alias("_low"), F.col("_bounds")[1].alias("_high")
        )
    )
    clamped = join_lookup(df, bounds, keys).withColumn(
        "_value", clamp(value, F.col("_low"), F.col("_high"))
    )
    value_counts = with_running_totals(
        clamped.groupBy(*keys, "_value").count(), keys, F.asc("_value"), ["count"]
    )
    midpoint_offset = 2 * F.col("running_count") - F.col("all_count")
    lower_median = F.min(F.when(midpoint_offset >= 0, F.col("_value")))
    upper_median = F.min(F.when(midpoint_offset > 0, F.col("_value")))
    return materialize(
        value_counts.groupBy(*keys).agg(
            F.max("all_count").alias("group_size"),
            ((lower_median + upper_median) / 2).alias("median"),
        )
    )


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Drop values more than `sigmas` sample standard deviations from the group mean, iterating until convergence.

    Returns `keys`, `group_size`, and the count (`kept`), `mean` and `deviation` of the remaining values.
    The clipping bounds only tighten, so a dropped value is never included again.
    """
    small_df, large_df = split_by_group_size(df, keys, rows_per_task)
    clipped = (
        small_df.groupBy(*keys)
        .agg(
            F.count("*").alias("group_size"), F.collect_list(value_col).alias("_values")
        )
        .select(
            *keys,
            "group_size",
            F.inline(F.array(_clip_array(F.col("_values"), sigmas))),
        )
    )
    if large_df is not None:
        clipped = union_all(
            [clipped, _clip_large_groups(large_df, keys, value_col, sigmas)]
        )
    return clipped.select(*keys, "group_size", "kept", "mean", "deviation")


def _clip_threshold(stddev: Column, sigmas: float) -> Column:
    """Return the maximum allowed distance from the mean, for both small and large groups."""
    return stddev * (sigmas * (1 + _LIMIT_TOLERANCE))


def _clip_array(values: Column, sigmas: float) -> Column:
    def update_moments(moments: Column, value: Column) -> Column:
        """Apply Welford's update, which keeps the mean exact when all values are equal."""
        count = moments["kept"] + 1
        delta = value - moments["mean"]
        mean = moments["mean"] + delta / count
        m2 = moments["squares"] + delta * (value - mean)
        return F.struct(count.alias("kept"), mean.alias("mean"), m2.alias("squares"))

    def clip_once(state: Column, _: Column) -> Column:
        def compute_next_state(moments: Column) -> Column:
            stddev = F.sqrt(F.try_divide(moments["squares"], moments["kept"] - 1))
            return F.struct(
                moments["kept"].alias("kept"),
                moments["mean"].alias("mean"),
                stddev.alias("deviation"),
                F.greatest(
                    state["low"], moments["mean"] - _clip_threshold(stddev, sigmas)
                ).alias("low"),
                F.least(
                    state["high"], moments["mean"] + _clip_threshold(stddev, sigmas)
                ).alias("high"),
                (moments["kept"] == state["kept"]).alias("settled"),
            )

        inliers = F.filter(
            values, lambda value: value.between(state["low"], state["high"])
        )
        zero_moments = F.expr("struct(0L AS kept, 0D AS mean, 0D AS squares)")
        return F.when(state["settled"], state).otherwise(
            F.aggregate(inliers, zero_moments, update_moments, compute_next_state)
        )

    initial_state = F.expr(
        "struct(0L AS kept, 0D AS mean, 0D AS deviation,"
        " double('-inf') AS low, double('inf') AS high, false AS settled)"
    )
    # Every iteration except the last drops a value, so the array length bounds the number of iterations.
    return F.aggregate(values, initial_state, clip_once)


def _clip_large_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Sigma-clip large groups, running one distributed aggregation per iteration over the unconverged groups."""
    values = materialize(df.select(*keys, value_col))
    inlier = F.when(
        F.col(value_col).between(F.col("low"), F.col("high")), F.col(value_col)
    )
    # Centre on the previous mean to keep accumulated rounding error well below the standard deviation.
    mean = F.first("mean") + F.avg(inlier - F.col("mean"))
    low = F.greatest(F.min(inlier), mean - _clip_threshold(F.stddev(inlier), sigmas))
    high = F.least(F.max(inlier), mean + _clip_threshold(F.stddev(inlier), sigmas))
    has_converged = (F.min(inlier) == F.max(inlier)) | (
        (low == F.min(inlier)) & (high == F.max(inlier))
    )

    active_groups = materialize(
        values.groupBy(*keys).agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            F.avg(value_col).alias("mean"),
        )
    )
    converged_dfs = []
    while True:
        active_values = join_lookup(
            values, active_groups.select(*keys, "low", "high", "mean"), keys, "inner"
        )
        aggregated = active_values.groupBy(*keys).agg(
            F.count("*").alias("group_size"),
            F.count(inlier).alias("kept"),
            mean.alias("mean"),
            F.stddev(inlier).alias("deviation"),
            low.alias("low"),
            high.alias("high"),
            has_converged.alias("settled"),
        )
        group_stats, metrics = materialize_and_measure(
            aggregated, unsettled=F.count_if(~F.col("settled"))
        )
        converged_dfs.append(group_stats.filter("settled"))
        if not metrics["unsettled"]:
            return union_all(converged_dfs)
        active_groups = group_stats.filter(~F.col("settled"))
