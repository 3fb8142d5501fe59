"""Detect anomalous machine-days among those that pass the data quality audit.

Each day has three metrics: speed relative to target, reject rate and downtime share. Baselines are estimated
per machine and shrunk toward the machine type's mean when history is short. The anomaly score is the
Mahalanobis distance from the baseline, so it detects unusual combinations as well as unusual single values.
"""

from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import start_date
from lineworks.functions.figures import alias_columns, safe_divide, sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import (
    violates_logic_rules,
    has_missing_value,
    all_not_null,
)
from lineworks.functions.states import is_down, is_running
from lineworks.operators.sequences import with_running_totals
from lineworks.operators.skew import join_lookup
from lineworks.plans.cleaning import get_positive_target_rates, with_machine_type
from lineworks.schema import GOOD, MACHINE_PRODUCT_KEY, START, TOTAL
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, materialize_and_measure

# 99.9th percentile of the Mahalanobis distance under a normal distribution, keyed by number of dimensions.
OUTLIER_DISTANCE_THRESHOLDS = {3: 4.03, 2: 3.72, 1: 3.29}
SCORE_THRESHOLD = OUTLIER_DISTANCE_THRESHOLDS[3]
PRIOR_DAYS = 3
# Metrics are compared as log(value + offset); differences smaller than the offset are considered noise.
LOG_OFFSETS = {"speed_ratio": 0.01, "reject_rate": 0.002, "downtime_share": 0.05}
_MIN_VARIANCE = 1e-6


def _compute_valid_daily_metrics(
    fact_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compute metrics for each machine-day with planned time and no invalid records. Undefined metrics are null."""
    day_window, pair_window, machine_window = (
        Window.partitionBy("machine", *extra_keys)
        for extra_keys in (["start_date"], ["product"], [])
    )
    run_minutes = F.col("run")
    total_units = F.col("total")
    has_target = all_not_null("rate")
    # Impute a missing target so that the pair's average speed-to-target ratio matches the machine's other products.
    avg_speed_ratio = safe_divide(
        60 * F.sum(F.when(has_target, total_units)).over(machine_window),
        F.sum(run_minutes * F.col("rate")).over(machine_window),
    )
    avg_speed = safe_divide(
        60 * F.sum(total_units).over(pair_window), F.sum(run_minutes).over(pair_window)
    )
    return (
        fact_df.filter(all_not_null("machine", START))
        .groupBy(*map(trimmed, MACHINE_PRODUCT_KEY), start_date())
        .agg(
            F.count_if(has_missing_value() | violates_logic_rules()).alias("faults"),
            sum_or_zero("duration", is_running()).alias("run"),
            sum_or_zero("duration", is_down()).alias("down"),
            sum_or_zero(TOTAL, is_running()).alias("total"),
            sum_or_zero(GOOD, is_running()).alias("good"),
        )
        .join(get_positive_target_rates(targets_df), MACHINE_PRODUCT_KEY, "left")
        .withColumn("faults", F.sum("faults").over(day_window))
        .filter(F.col("faults") == 0)
        .withColumn(
            "rate",
            F.coalesce("rate", safe_divide(avg_speed, avg_speed_ratio), avg_speed),
        )
        .groupBy("machine", "start_date")
        .agg(
            safe_divide(
                F.sum(total_units), F.sum(run_minutes * F.col("rate")) / 60
            ).alias("speed_ratio"),
            (1 - safe_divide(F.sum("good"), F.sum(total_units))).alias("reject_rate"),
            safe_divide(F.sum("down"), F.sum("down") + F.sum(run_minutes)).alias(
                "downtime_share"
            ),
        )
        .filter(all_not_null("downtime_share"))
    )


def _with_deviations(daily_df: DataFrame) -> DataFrame:
    """Add `<metric>_departure`, each metric's log-scale deviation from the machine's baseline."""
    log_metrics = {
        f"{metric}_level": F.log(F.col(metric) + offset)
        for metric, offset in LOG_OFFSETS.items()
    }
    type_means_df = materialize(
        daily_df.groupBy("machine_type").agg(
            *(F.avg(expr).alias(name) for name, expr in log_metrics.items())
        )
    )
    machine_stats_df = daily_df.groupBy("machine_type", "machine").agg(
        *(F.count(expr).alias(f"{name}_days") for name, expr in log_metrics.items()),
        *(F.sum(expr).alias(f"{name}_sum") for name, expr in log_metrics.items()),
    )
    smoothed_means = {
        name: (F.col(f"{name}_sum") + PRIOR_DAYS * F.col(name))
        / (F.col(f"{name}_days") + PRIOR_DAYS)
        for name in log_metrics
    }
    baseline_df = join_lookup(machine_stats_df, type_means_df, ["machine_type"]).select(
        "machine", *alias_columns(smoothed_means)
    )
    return daily_df.join(baseline_df, "machine").withColumns(
        {
            f"{metric}_departure": log_metrics[f"{metric}_level"]
            - F.col(f"{metric}_level")
            for metric in LOG_OFFSETS
        }
    )


def _mahalanobis(deviations: list[Column], covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance, or null if any deviation is null.

    Variances are clipped to a lower bound because they were estimated on different days.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    whitening = (
        eigenvectors
        / np.sqrt(
            np.maximum(eigenvalues, _MIN_VARIANCE + 0.01 * covariance.diagonal().min())
        )
    ).T.tolist()
    return F.sqrt(
        sum(
            sum(weight * deviation for weight, deviation in zip(row, deviations)) ** 2
            for row in whitening
        )
    )


def _score(deviations: list[Column], covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance over the non-null metrics.

    The distance is rescaled so that the threshold has the same tail probability for any number of metrics.
    """
    return F.coalesce(
        *(
            _mahalanobis(
                [deviations[i] for i in indices], covariance[np.ix_(indices, indices)]
            )
            * SCORE_THRESHOLD
            / threshold
            for num_metrics, threshold in OUTLIER_DISTANCE_THRESHOLDS.items()
            for indices in combinations(range(len(deviations)), num_metrics)
        )
    )


def detect_machine_day_anomalies(
    fact_df: DataFrame,
    machines_df: DataFrame,
    targets_df: DataFrame,
    score_threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Rank the machine-days that score above `score_threshold` and report the metric that deviates most.

    Every day with planned time and no invalid records is scored. Days with no run time use only downtime share.
    """
    deviations = [F.col(f"{metric}_departure") for metric in LOG_OFFSETS]
    cross_products = {
        f"{first}_by_{second}": F.col(f"{first}_departure")
        * F.col(f"{second}_departure")
        for first, second in product(LOG_OFFSETS, repeat=2)
    }
    daily_df, moments = materialize_and_measure(
        _with_deviations(
            materialize(
                with_machine_type(
                    _compute_valid_daily_metrics(fact_df, targets_df), machines_df
                )
            )
        ),
        **{name: F.zeroifnull(F.avg(expr)) for name, expr in cross_products.items()},
    )
    covariance = np.reshape(
        [moments[name] for name in cross_products], (len(deviations), -1)
    )
    stddevs = np.sqrt(covariance.diagonal() + _MIN_VARIANCE).tolist()

    abs_z_scores = (
        F.struct(
            (F.abs(deviation) / stddev).alias("size"), F.lit(metric).alias("figure")
        )
        for metric, deviation, stddev in zip(LOG_OFFSETS, deviations, stddevs)
    )
    anomalies_df = daily_df.select(
        "machine",
        "machine_type",
        "start_date",
        *LOG_OFFSETS,
        F.greatest(*abs_z_scores)["figure"].alias("main_departure"),
        _score(deviations, covariance).alias("score"),
    ).filter(F.col("score") > score_threshold)
    sort_key = F.struct(-F.col("score"), "machine", "start_date")
    ranked_df = with_running_totals(
        anomalies_df.withColumn("days", F.lit(1)), [], sort_key, ["days"]
    )
    return ranked_df.select(
        *anomalies_df.columns, F.col("running_days").alias("unusual_rank")
    )


def query_unusual_machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the machine-days that pass validation but deviate from the machine's baseline."""
    tables = ParquetSource(spark, data_dir)
    return detect_machine_day_anomalies(tables.fact, tables.machines, tables.targets)
