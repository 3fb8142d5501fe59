"""Yield reports: reject rate trends, their causes, and the packaging breakdown of good output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import DAY, start_date, to_seconds
from lineworks.functions.figures import reject_rate, sum_or_zero, sum_columns
from lineworks.functions.names import trimmed
from lineworks.functions.rules import has_valid_counts, all_not_null
from lineworks.functions.states import MAINTENANCE, in_state, is_running
from lineworks.operators.effects import fit_two_way_effects
from lineworks.operators.frames import union_all
from lineworks.operators.sequences import lookup_marks_asof
from lineworks.plans.cleaning import get_pack_sizes, with_machine_type
from lineworks.schema import END, GOOD, MACHINE_PRODUCT_KEY, START, TOTAL
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize_and_measure

# Standard individuals (I-MR) chart constant: three standard deviations in units of the mean moving range.
MOVING_RANGE_FACTOR = 2.66


def reject_control_chart(fact_df: DataFrame) -> DataFrame:
    """Compute each product's daily reject rate and flag the days above its upper control limit."""
    product_window = Window.partitionBy("product")
    rate = F.col("reject_rate")
    mean_rate = F.avg(rate).over(product_window)
    return (
        fact_df.filter(all_not_null("product", START) & has_valid_counts())
        .groupBy(trimmed("product"), start_date())
        .agg(reject_rate().alias("reject_rate"))
        .withColumn(
            "moving_range",
            F.abs(rate - F.lag(rate).over(product_window.orderBy("start_date"))),
        )
        .withColumns(
            {
                # Floating-point error can put the mean of equal rates just below them, which would flag every day.
                "centre_rate": F.greatest(mean_rate, F.min(rate).over(product_window)),
                "margin": MOVING_RANGE_FACTOR
                * F.avg("moving_range").over(product_window),
            }
        )
        .withColumn("upper_limit", F.col("centre_rate") + F.col("margin"))
        .withColumn(
            "out_of_control", F.coalesce(rate > F.col("upper_limit"), F.lit(False))
        )
        .drop("moving_range", "margin")
    )


def compute_output_since_maintenance(fact_df: DataFrame) -> DataFrame:
    """Aggregate running records with valid counts by machine and start time, and look up the preceding maintenance.

    Returns `machine`, `at`, `records`, the total and good counts, and `maintained_at` (null if no prior maintenance).
    """
    is_production = is_running() & has_valid_counts() & all_not_null(START)
    is_maintenance = in_state(MAINTENANCE) & all_not_null(END)
    maintenance_end = F.when(is_maintenance, to_seconds(END))
    events_df = fact_df.filter(
        all_not_null("machine") & (is_production | is_maintenance)
    ).select(
        trimmed("machine"),
        F.coalesce(maintenance_end, to_seconds(START)).alias("at"),
        maintenance_end.alias("mark"),
        TOTAL,
        GOOD,
    )
    is_output = F.col("mark").isNull()
    aggregations = {
        "records": F.count_if(is_output),
        **{column: sum_or_zero(column, is_output) for column in (TOTAL, GOOD)},
    }
    asof_df = lookup_marks_asof(
        events_df,
        ["machine"],
        aggregations,
        inclusive=True,
        wanted=F.col("records") > 0,
    )
    return asof_df.select(
        "machine", "at", *aggregations, F.col("previous_mark").alias("maintained_at")
    )


def compute_quality_since_maintenance(
    fact_df: DataFrame, machines_df: DataFrame
) -> DataFrame:
    """Compute the reject rate by machine type and whole days since the last maintenance ended, to measure wear."""
    days_since = F.floor((F.col("at") - F.col("maintained_at")) / DAY).alias(
        "days_since"
    )
    by_machine_df = (
        compute_output_since_maintenance(fact_df)
        .groupBy("machine", days_since)
        .agg(*sum_columns("records", TOTAL, GOOD))
    )
    return (
        with_machine_type(by_machine_df, machines_df)
        .groupBy("machine_type", "days_since")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(TOTAL).alias("total_output"),
            reject_rate().alias("reject_rate"),
        )
    )


def estimate_machine_product_effects(fact_df: DataFrame) -> DataFrame:
    """Estimate the quality of each machine on an average product, and of each product on an average machine.

    Raw quality is biased against machines that run difficult products. This models each pair's quality as
    the mean of all pairs plus a machine effect plus a product effect, each shrunk towards zero.
    """
    pair_quality_df, metrics = materialize_and_measure(
        fact_df.filter(all_not_null(*MACHINE_PRODUCT_KEY) & has_valid_counts())
        .groupBy(F.trim("machine").alias("row"), F.trim("product").alias("column"))
        .agg((F.sum(GOOD) / F.sum(TOTAL)).alias("value")),
        base=F.avg("value"),
    )
    grand_mean = F.lit(metrics["base"]).cast("double")
    machine_effects_df, product_effects_df = fit_two_way_effects(
        pair_quality_df.withColumn("value", F.col("value") - grand_mean)
    )
    return union_all(
        effects_df.select(
            F.lit(entity_type).alias("name_kind"),
            F.col(entity_col).alias("entity_name"),
            F.col("cells").alias("pair_count"),
            (grand_mean + F.col("effect")).alias("adjusted_quality"),
        )
        for entity_type, entity_col, effects_df in [
            ("machine", "row", machine_effects_df),
            ("product", "column", product_effects_df),
        ]
    )


def daily_good_output(fact_df: DataFrame) -> DataFrame:
    """Return `product, start_date, good_output`, summed over records with good units regardless of state."""
    produced_df = fact_df.filter(all_not_null("product", START) & (F.col(GOOD) > 0))
    return produced_df.groupBy(trimmed("product"), start_date()).agg(
        F.sum(GOOD).alias("good_output")
    )


def packed_output(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Break down each product's daily good output into full pallets, then cases, then packs, then loose units.

    All four are null for a product without a complete set of sizes. If it has several sets, the largest is used.
    """
    size_cols = {
        "pallets": "bsicuits_per_pallet",
        "cases": "biscuits_per_case",
        "packs": "biscuits_per_pack",
    }
    remainder = F.col("good_output")
    container_counts = []
    for container, size_col in size_cols.items():
        container_counts.append(
            F.call_function("div", remainder, F.col(size_col)).alias(container)
        )
        remainder %= F.col(size_col)
    daily_df = daily_good_output(fact_df)
    with_sizes_df = daily_df.join(get_pack_sizes(products_df), "product", "left")
    return with_sizes_df.select(
        *daily_df.columns, *container_counts, remainder.alias("loose_units")
    )


def query_reject_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily reject rate against its control limit."""
    return reject_control_chart(ParquetSource(spark, data_dir).fact)


def query_quality_since_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reject rate by days since maintenance."""
    source = ParquetSource(spark, data_dir)
    return compute_quality_since_maintenance(source.fact, source.machines)


def query_machine_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report machine quality adjusted for product mix, and product quality adjusted for machine mix."""
    return estimate_machine_product_effects(ParquetSource(spark, data_dir).fact)


def query_packed_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily good output as pallets, cases, packs and loose units."""
    source = ParquetSource(spark, data_dir)
    return packed_output(source.fact, source.products)
