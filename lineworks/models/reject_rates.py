"""Predict the daily reject rate per machine and product, so that orders can allow for scrap.

The log rate is modelled as a plant-wide intercept plus a machine effect and a product effect. The effects are
saved as tables and applied with joins, because their number grows with machine and product cardinality.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.clock import start_date
from lineworks.functions.figures import clamp, reject_rate
from lineworks.functions.names import trimmed
from lineworks.functions.rules import has_valid_counts, all_not_null
from lineworks.functions.states import is_running
from lineworks.models.training import DEFAULT_CUTOFF, starts_before
from lineworks.operators.frames import create_small_dataframe
from lineworks.operators.skew import join_lookup
from lineworks.schema import MACHINE_PRODUCT_KEY
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize_and_measure, new_scratch_path

# Added to the rate to avoid log(0) on days with no rejects.
RATE_OFFSET = 0.002
# Shrink each effect toward zero with a pseudo-count of this many days at the plant-wide mean.
PRIOR_DAYS = 2


def _compute_daily_reject_rates(fact_df: DataFrame) -> DataFrame:
    valid_df = fact_df.filter(
        is_running() & has_valid_counts() & all_not_null(*MACHINE_PRODUCT_KEY)
    )
    return valid_df.groupBy(*map(trimmed, MACHINE_PRODUCT_KEY), start_date()).agg(
        reject_rate().alias("actual_rate")
    )


def train_reject_model(
    fact_df: DataFrame, path: str, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train on the records that start before `cutoff`, and save the `plant`, `machine` and `product` tables."""
    spark = fact_df.sparkSession
    num_days = F.col("days")
    pairs_df, plant_stats = materialize_and_measure(
        _compute_daily_reject_rates(fact_df.filter(starts_before(cutoff)))
        .groupBy(*MACHINE_PRODUCT_KEY)
        .agg(
            F.count("*").alias("days"),
            F.avg(F.log(F.col("actual_rate") + RATE_OFFSET)).alias("log_rate"),
        ),
        level=F.sum(num_days * F.col("log_rate")) / F.sum(num_days),
    )
    intercept = (
        math.log(RATE_OFFSET) if plant_stats["level"] is None else plant_stats["level"]
    )
    create_small_dataframe(spark, [(intercept,)], "level double").write.mode(
        "overwrite"
    ).parquet(f"{path}/plant")

    # Backfitting: alternately fit each factor to the other's residuals. More iterations give little improvement.
    fitted_df = pairs_df.withColumn("effect", F.lit(0.0))
    for factor in ("product", "machine", "product", "machine"):
        residual = F.col("log_rate") - intercept - F.col("effect")
        effects_df = fitted_df.groupBy(factor).agg(
            (F.sum(num_days * residual) / (F.sum(num_days) + PRIOR_DAYS)).alias(
                "effect"
            )
        )
        effects_df.write.mode("overwrite").parquet(f"{path}/{factor}")
        fitted_df = join_lookup(
            pairs_df,
            spark.read.schema(effects_df.schema).parquet(f"{path}/{factor}"),
            [factor],
        )


def predict_reject_rates(
    fact_df: DataFrame, path: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return `actual_rate` and the saved model's `predicted_rate` for dates on or after `cutoff`.

    Machines and products not seen in training get an effect of zero.
    """
    read_parquet = fact_df.sparkSession.read.parquet
    rates_df = _compute_daily_reject_rates(fact_df.filter(~starts_before(cutoff)))
    scored_df = rates_df.withColumn(
        "log_rate", F.lit(read_parquet(f"{path}/plant").first()["level"])
    )
    for factor in MACHINE_PRODUCT_KEY:
        scored_df = join_lookup(scored_df, read_parquet(f"{path}/{factor}"), [factor])
        scored_df = scored_df.withColumn(
            "log_rate", F.col("log_rate") + F.zeroifnull("effect")
        ).drop("effect")
    predicted_rate = clamp(F.exp("log_rate") - RATE_OFFSET, 0, 1)
    return scored_df.select(*rates_df.columns, predicted_rate.alias("predicted_rate"))


def query_reject_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, then predict the held-out days' reject rates."""
    fact_df = ParquetSource(spark, data_dir).fact
    path = new_scratch_path(spark, "model")
    train_reject_model(fact_df, path)
    return predict_reject_rates(fact_df, path)
