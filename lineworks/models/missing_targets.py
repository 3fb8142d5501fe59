"""Estimate a target speed for every machine-product pair, mainly to impute missing targets.

For a pair with run history, the estimate is its observed speed times the typical ratio of listed target to
observed speed (the headroom). Other pairs use the machine's typical target, scaled by the product's relative
speed on other machines. Both use hierarchical shrinkage across plant, machine type and machine. The pair's
own target is always left out, so estimates for listed pairs can be evaluated without target leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import alias_columns, safe_divide, speed
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import is_running
from lineworks.operators.skew import join_lookup
from lineworks.plans.cleaning import get_max_target_rates, with_machine_type
from lineworks.schema import MACHINE_PRODUCT_KEY
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, materialize_and_measure

# Shrinkage weight of the parent level's estimate, as a pseudo-count of pairs.
PRIOR_PAIRS = 0.5
_ESTIMATED_COLUMNS = ("log_headroom", "log_rate")
# Decimal sums are exact, so subtracting a pair's own value leaves no rounding error.
_DECIMAL_TYPE = "decimal(12, 8)"


def _sum_and_count_aggregates(level: str) -> dict[str, Column]:
    return {
        f"{level}_{agg_func}_{col_name}": F.call_function(agg_func, F.col(col_name))
        for col_name in _ESTIMATED_COLUMNS
        for agg_func in ("sum", "count")
    }


def _leave_one_out_mean(col_name: str) -> Column:
    """Return the machine's leave-one-out mean of `col_name`, shrunk toward the machine type and plant means."""

    def leave_one_out_totals(level: str) -> tuple[Column, Column]:
        total = F.zeroifnull(f"{level}_sum_{col_name}") - F.zeroifnull(col_name)
        return total.cast("double"), F.col(f"{level}_count_{col_name}") - all_not_null(
            col_name
        ).cast("int")

    mean = safe_divide(*leave_one_out_totals("plant"))
    for level in ("machine_type", "machine"):
        total, count = leave_one_out_totals(level)
        mean = (total + PRIOR_PAIRS * mean) / (count + PRIOR_PAIRS)
    return mean


def estimate_target_speeds(
    fact_df: DataFrame, machines_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return `machine, product, listed_rate, estimated_rate` for every pair in the fact or targets table."""
    observed_df = (
        fact_df.filter(all_not_null(*MACHINE_PRODUCT_KEY))
        .groupBy(*map(trimmed, MACHINE_PRODUCT_KEY))
        .agg(
            F.avg(F.when(is_running() & (F.col("duration") > 0), F.log(speed()))).alias(
                "log_speed"
            )
        )
    )
    # The log of a non-positive rate or speed is null, which excludes it from every mean.
    log_columns = {
        "log_rate": F.log("rate"),
        "log_headroom": F.log("rate") - F.col("log_speed"),
    }
    pairs_df, plant_stats = materialize_and_measure(
        with_machine_type(
            observed_df.join(
                get_max_target_rates(targets_df), MACHINE_PRODUCT_KEY, "full"
            ),
            machines_df,
        ).withColumns(
            {name: expr.cast(_DECIMAL_TYPE) for name, expr in log_columns.items()}
        ),
        **_sum_and_count_aggregates("plant"),
    )

    type_stats_df = pairs_df.groupBy("machine_type").agg(
        *alias_columns(_sum_and_count_aggregates("machine_type"))
    )
    machine_stats_df = pairs_df.groupBy("machine").agg(
        *alias_columns(_sum_and_count_aggregates("machine")),
        F.avg("log_speed").alias("machine_speed"),
    )
    enriched_df = pairs_df.join(machine_stats_df, "machine")
    product_effects_df = enriched_df.groupBy("product").agg(
        (
            F.sum(F.col("log_speed") - F.col("machine_speed"))
            / (F.count("log_speed") + PRIOR_PAIRS)
        ).alias("ease")
    )
    enriched_df = join_lookup(enriched_df, materialize(type_stats_df), ["machine_type"])
    enriched_df = join_lookup(enriched_df, materialize(product_effects_df), ["product"])

    speed_based_estimate = F.col("log_speed") + _leave_one_out_mean("log_headroom")
    fallback_estimate = _leave_one_out_mean("log_rate") + F.zeroifnull("ease")
    return enriched_df.withColumns(
        {name: F.lit(value or 0) for name, value in plant_stats.items()}
    ).select(
        *MACHINE_PRODUCT_KEY,
        F.when(F.col("rate") > 0, F.col("rate")).alias("listed_rate"),
        F.exp(F.coalesce(speed_based_estimate, fallback_estimate)).alias(
            "estimated_rate"
        ),
    )


def query_missing_target_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated target speed for every machine-product pair, with its listed target if any."""
    tables = ParquetSource(spark, data_dir)
    return estimate_target_speeds(tables.fact, tables.machines, tables.targets)
