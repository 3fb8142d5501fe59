"""Actual production speeds per machine and product, computed from records in the running state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import safe_divide, speed
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import is_running
from lineworks.operators.robust import (
    sigma_clip,
    compute_weighted_quantiles,
    with_median_and_mad,
)
from lineworks.plans.cleaning import get_positive_target_rates
from lineworks.schema import MACHINE_PRODUCT_KEY, START, TOTAL
from lineworks.sources.tables import ParquetSource

# Scale factor and conventional threshold for the Iglewicz-Hoaglin modified z-score.
MODIFIED_Z_SCALE = 0.6745
MODIFIED_Z_THRESHOLD = 3.5
MIN_RECORDS_TO_SCORE = 10
CONTROL_SIGMAS = 3


def _compute_record_speeds(fact: DataFrame) -> DataFrame:
    running_records = fact.filter(
        is_running()
        & (F.col("duration") > 0)
        & all_not_null(*MACHINE_PRODUCT_KEY, TOTAL)
    )
    return running_records.select(
        *map(trimmed, MACHINE_PRODUCT_KEY), START, "duration", speed().alias("speed")
    )


def detect_speed_outliers(fact: DataFrame) -> DataFrame:
    """Find speed outliers within each machine-product pair using the robust modified z-score."""
    z_score = safe_divide(
        MODIFIED_Z_SCALE * (F.col("speed") - F.col("median")), F.col("spread")
    )
    return (
        with_median_and_mad(
            _compute_record_speeds(fact).drop("duration"), MACHINE_PRODUCT_KEY, "speed"
        )
        .filter(
            (F.col("group_size") >= MIN_RECORDS_TO_SCORE)
            & (F.abs(z_score) > MODIFIED_Z_THRESHOLD)
        )
        .select(
            *MACHINE_PRODUCT_KEY,
            START,
            "speed",
            F.col("median").alias("median_speed"),
            z_score.alias("score"),
        )
    )


def compute_demonstrated_speed(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute duration-weighted p50 and p90 speeds per machine-product pair and join the target rate.

    An `attainment` far from 1 suggests that the target needs revising.
    """
    speeds = _compute_record_speeds(fact.filter(F.col(TOTAL) > 0))
    return (
        compute_weighted_quantiles(
            speeds,
            MACHINE_PRODUCT_KEY,
            "speed",
            "duration",
            {"speed_p50": 50, "speed_p90": 90},
        )
        .join(get_positive_target_rates(targets), MACHINE_PRODUCT_KEY, "left")
        .withColumn("attainment", F.col("speed_p90") / F.col("rate"))
        .withColumnsRenamed({"duration": "run_min", "rate": "target_per_hour"})
    )


def compute_stable_speed_baseline(fact: DataFrame) -> DataFrame:
    """Compute the mean speed and control limits per machine-product pair after sigma clipping to convergence."""
    clipped_stats = sigma_clip(
        _compute_record_speeds(fact.filter(F.col(TOTAL) > 0)),
        MACHINE_PRODUCT_KEY,
        "speed",
        CONTROL_SIGMAS,
    )
    mean = F.col("mean")
    margin = CONTROL_SIGMAS * F.col("deviation")
    return clipped_stats.select(
        *MACHINE_PRODUCT_KEY,
        F.col("kept").alias("kept_count"),
        (F.col("group_size") - F.col("kept")).alias("dropped_count"),
        mean.alias("mean_speed"),
        (mean - margin).alias("lower_limit"),
        (mean + margin).alias("upper_limit"),
    )


def query_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with an abnormally high or low speed."""
    return detect_speed_outliers(ParquetSource(spark, data_dir).fact)


def query_demonstrated_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine-product pair's demonstrated speeds with its target."""
    tables = ParquetSource(spark, data_dir)
    return compute_demonstrated_speed(tables.fact, tables.targets)


def query_stable_speed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline speed and control limits for each machine-product pair."""
    return compute_stable_speed_baseline(ParquetSource(spark, data_dir).fact)
