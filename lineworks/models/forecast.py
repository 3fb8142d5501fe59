"""Forecast each product's daily good output a week ahead, for planning packaging and transport.

Daily output per product is noisy, but plant-wide weekly seasonality is stable. The forecast is therefore the
plant's mean output for the weekday times the product's share of output, both exponentially weighted by recency.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.models.training import DEFAULT_CUTOFF
from lineworks.operators.frames import explode_rows
from lineworks.plans.yields import daily_good_output
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize

HALF_LIFE_DAYS = 56


def forecast_product_output(
    fact_df: DataFrame, cutoff: date = DEFAULT_CUTOFF, horizon_days: int = 7
) -> DataFrame:
    """Return `forecast_output` and `actual_output` for `horizon_days` days starting at `cutoff`.

    Only products made before `cutoff` are included.
    """
    daily_df = materialize(daily_good_output(fact_df))
    history_df = daily_df.filter(F.col("start_date") < cutoff)
    weight = F.pow(0.5, F.datediff(F.lit(cutoff), "start_date") / HALF_LIFE_DAYS)
    weighted_output = F.sum(weight * F.col("good_output"))

    weekday_totals = (
        history_df.groupBy("start_date")
        .agg(F.sum("good_output").alias("good_output"))
        .groupBy(F.weekday("start_date").alias("weekday"))
        .agg(weighted_output.alias("output"), F.sum(weight).alias("weight"))
        .collect()
    )
    plant_output = sum(row["output"] for row in weekday_totals)
    weekday_factors = {
        row["weekday"]: row["output"] / row["weight"] / plant_output
        for row in weekday_totals
    }

    forecast_dates = [cutoff + timedelta(offset) for offset in range(horizon_days)]
    forecast_rows = (
        {
            "start_date": day,
            "forecast_output": weighted_output
            * weekday_factors.get(day.weekday(), 0.0),
        }
        for day in forecast_dates
    )
    forecast_df = history_df.groupBy("product").agg(explode_rows(forecast_rows))
    return forecast_df.join(daily_df, ["product", "start_date"], "left").select(
        "product",
        F.col("start_date").alias("forecast_date"),
        F.zeroifnull("good_output").alias("actual_output"),
        "forecast_output",
    )


def query_product_output_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of good output per product, with actuals for comparison."""
    return forecast_product_output(ParquetSource(spark, data_dir).fact)
