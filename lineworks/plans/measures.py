"""Plant-level KPIs, as defined by the dashboard.

These measures read the cleaned tables and include every record, even duplicate and implausible ones. Values are
not rounded or capped, and a sum over no values is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_minutes_in_state, safe_divide, sum_or_zero
from lineworks.functions.states import (
    CHANGEOVER,
    MAINTENANCE,
    NO_ORDER,
    in_state,
    is_down,
    is_planned,
)
from lineworks.operators.skew import join_lookup
from lineworks.plans.cleaning import clean_fact, clean_target_speeds
from lineworks.schema import GOOD, MACHINE_PRODUCT_KEY, STATE, TOTAL
from lineworks.sources.tables import ParquetSource


def _time_and_output_aggregates() -> list[Column]:
    return [
        sum_minutes_in_state(is_planned()).alias("planned_min"),
        sum_minutes_in_state(is_down()).alias("downtime_min"),
        F.sum(TOTAL).alias("total_output"),
        F.sum(GOOD).alias("good_output"),
    ]


def oee_totals(clean: DataFrame) -> DataFrame:
    """Return one row with planned time, downtime, run time (their difference) and output across all states."""
    run_min = (F.col("planned_min") - F.col("downtime_min")).alias("run_min")
    return clean.agg(*_time_and_output_aggregates()).select(
        "planned_min", "downtime_min", run_min, "total_output", "good_output"
    )


def output_by_category(clean: DataFrame) -> DataFrame:
    """Aggregate time and output by exact state label, exposing output recorded while machines were stopped."""
    return clean.groupBy(STATE).agg(
        F.count("*").alias("record_count"),
        F.sum("duration").alias("total_minutes"),
        F.sum(TOTAL).alias("total_output"),
        F.sum(GOOD).alias("good_output"),
    )


def stopped_output(clean: DataFrame) -> DataFrame:
    """Find machines that recorded output while down or without an order, with its share of their total output."""
    has_stopped_output = in_state(CHANGEOVER, MAINTENANCE, NO_ORDER) & (
        F.col(TOTAL) > 0
    )
    stopped_units = sum_or_zero(TOTAL, has_stopped_output)
    machine_totals = clean.groupBy("machine").agg(
        F.count_if(has_stopped_output).alias("record_count"),
        stopped_units.alias("stopped_output"),
        F.sum(TOTAL).alias("total_output"),
        safe_divide(stopped_units, F.sum(TOTAL)).alias("stopped_share"),
    )
    return machine_totals.filter(F.col("record_count") > 0)


def downtime_breakdown(clean: DataFrame) -> DataFrame:
    """Return one row with changeover and maintenance minutes, total downtime in hours and the share of each."""
    changeover = sum_minutes_in_state(in_state(CHANGEOVER))
    maintenance = sum_minutes_in_state(in_state(MAINTENANCE))
    downtime = changeover + maintenance
    return clean.agg(
        changeover.alias("cc_minutes"),
        maintenance.alias("pm_minutes"),
        (downtime / 60).alias("downtime_hours"),
        F.try_divide(changeover, downtime).alias("cc_share"),
        F.try_divide(maintenance, downtime).alias("pm_share"),
    )


def attach_target_speed(clean: DataFrame, clean_targets: DataFrame) -> DataFrame:
    """Enrich each record with `target_per_hour` (0 if missing) and the `expected_output` for its planned time.

    Duplicate machine-product keys in the targets fan out the join; `target_coverage` finds such keys.
    """
    rates = clean_targets.select(*MACHINE_PRODUCT_KEY, "target_biscuits_per_hour")
    rate = F.coalesce("target_biscuits_per_hour", F.lit(0))
    # A negative duration with no rate yields -0.0; adding 0.0 normalizes it to 0.0.
    expected_output = F.when(
        is_planned(), F.col("duration") * rate / 60 + 0.0
    ).otherwise(0.0)
    return join_lookup(clean, rates, MACHINE_PRODUCT_KEY).select(
        *clean.columns,
        rate.alias("target_per_hour"),
        expected_output.alias("expected_output"),
    )


def machine_sums(clean: DataFrame, clean_targets: DataFrame) -> DataFrame:
    """Compute the per-machine totals of `attach_target_speed` without a row-level join.

    Both sides are pre-aggregated by machine and product, which reduces a hot key to one row before the join.
    A key with n target rows is counted n times, as it would be in the row-level join.
    """
    fact_totals = clean.groupBy(*MACHINE_PRODUCT_KEY).agg(
        *_time_and_output_aggregates()
    )
    target_totals = clean_targets.groupBy(*MACHINE_PRODUCT_KEY).agg(
        F.count("*").alias("listings"),
        F.sum("target_biscuits_per_hour").alias("summed_rate"),
    )
    pair_totals = fact_totals.join(target_totals, MACHINE_PRODUCT_KEY, "left").fillna(
        {"listings": 1, "summed_rate": 0}
    )
    return pair_totals.groupBy("machine").agg(
        *(
            F.sum(F.col(name) * F.col("listings")).alias(name)
            for name in fact_totals.drop(*MACHINE_PRODUCT_KEY).columns
        ),
        (F.sum(F.col("planned_min") * F.col("summed_rate")) / 60).alias(
            "expected_output"
        ),
    )


def performance() -> Column:
    """Return the ratio of actual to expected output, or 0 where no output was expected."""
    return safe_divide(F.col("total_output"), F.col("expected_output")).otherwise(0.0)


def machine_performance(clean: DataFrame, clean_targets: DataFrame) -> DataFrame:
    """Rank machines by the ratio of actual output to expected output at target speed, highest first.

    This uses the dashboard's formula rather than standard OEE: expected output covers all planned time, including
    downtime, and actual output includes unplanned states. See `oee_machine_day` for the standard OEE factors.
    """
    machine_totals = machine_sums(clean, clean_targets)
    return machine_totals.withColumn("performance", performance()).orderBy(
        F.desc("performance"), "machine"
    )


def query_oee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plant's planned time, downtime, run time and output."""
    return oee_totals(clean_fact(ParquetSource(spark, data_dir).fact))


def query_output_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time and output by machine state."""
    return output_by_category(clean_fact(ParquetSource(spark, data_dir).fact))


def query_stopped_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that recorded output while stopped."""
    return stopped_output(clean_fact(ParquetSource(spark, data_dir).fact))


def query_downtime_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split downtime into changeover cleaning and maintenance."""
    return downtime_breakdown(clean_fact(ParquetSource(spark, data_dir).fact))


def query_attach_target_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its target rate and expected output."""
    tables = ParquetSource(spark, data_dir)
    return attach_target_speed(
        clean_fact(tables.fact), clean_target_speeds(tables.targets)
    )


def query_machine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machines by actual versus expected output at target speed."""
    tables = ParquetSource(spark, data_dir)
    return machine_performance(
        clean_fact(tables.fact), clean_target_speeds(tables.targets)
    )
