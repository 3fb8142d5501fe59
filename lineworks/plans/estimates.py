"""Approximate data profiling. Each profile scans the fact table once and shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import start_date
from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.operators.frames import explode_rows
from lineworks.operators.sampling import row_hash
from lineworks.plans.cleaning import clean_fact
from lineworks.schema import FACT_COLUMNS, MACHINE_PRODUCT_KEY, START, STATE, TOTAL
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import new_scratch_path

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch of this capacity has a count error below 0.09% of the row count.
TRACKED_VALUES = 3000
MIN_FREQUENT_SHARE = 0.01
COUNT_ERROR_SHARE = 0.0009
# Pre-merge partial sketches across this many tasks so that no single task merges a sketch from every input split.
MERGE_TASKS = 256


def _merge_task_id() -> Column:
    return (F.spark_partition_id() % MERGE_TASKS).alias("merge_task")


def estimate_distinct_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct counts for each column, for machine-product pairs and for whole rows."""
    hash_exprs = {
        name: F.when(all_not_null(name), F.xxhash64(name)) for name in FACT_COLUMNS
    }
    hash_exprs["machine_product"] = F.when(
        all_not_null(*MACHINE_PRODUCT_KEY), F.xxhash64(*MACHINE_PRODUCT_KEY)
    )
    hash_exprs["whole_row"] = row_hash(*FACT_COLUMNS)
    partial_sketches = (
        fact.select(
            _merge_task_id(), *(expr.alias(name) for name, expr in hash_exprs.items())
        )
        .groupBy("merge_task")
        .agg(
            *(F.count(name).alias(f"{name}_count") for name in hash_exprs),
            *(
                F.hll_sketch_agg(name, HLL_PRECISION).alias(f"{name}_sketch")
                for name in hash_exprs
            ),
        )
    )
    return partial_sketches.agg(
        explode_rows(
            {
                "column_name": name,
                "value_count": sum_or_zero(f"{name}_count"),
                "distinct_estimate": F.hll_sketch_estimate(
                    F.hll_union_agg(f"{name}_sketch")
                ),
            }
            for name in hash_exprs
        )
    )


def estimate_duration_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive durations per state and product. Results are observed values, not interpolated."""
    quantiles = F.percentile_approx(
        "duration", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        fact.filter(F.col("duration") > 0)
        .groupBy(STATE, trimmed("product"))
        .agg(
            F.count("*").alias("record_count"),
            *(
                quantiles[index].alias(f"p{percentile}_min")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_values(fact: DataFrame) -> DataFrame:
    """Find hot keys that can cause skew: machines, products, states and pairs estimated to occur in at least 1% of rows."""
    columns = [*MACHINE_PRODUCT_KEY, STATE, "machine_product_key"]
    # Request two more items than can reach the threshold, because null also takes a top-k slot.
    top_k = int(1 / (MIN_FREQUENT_SHARE - COUNT_ERROR_SHARE)) + 2
    most_frequent = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_VALUES}), {top_k})"
    )
    return (
        clean_fact(fact)
        .select(_merge_task_id(), *columns)
        .groupBy("merge_task")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.expr(f"approx_top_k_accumulate({name}, {TRACKED_VALUES})").alias(name)
                for name in columns
            ),
        )
        .unpivot("rows", columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("table_rows"), most_frequent.alias("most_frequent"))
        .select(
            "column_name",
            F.inline("most_frequent").alias("found_value", "count_estimate"),
            "table_rows",
        )
        # The sketch never undercounts a tracked value, so this filter has no false negatives.
        .filter(
            all_not_null("found_value")
            & (F.col("count_estimate") / F.col("table_rows") >= MIN_FREQUENT_SHARE)
        )
    )


def build_daily_machine_sketches(fact: DataFrame) -> DataFrame:
    """Count records with positive output and build an HLL sketch of their machines, per product and start date."""
    return (
        fact.filter(all_not_null(*MACHINE_PRODUCT_KEY, START) & (F.col(TOTAL) > 0))
        .groupBy(trimmed("product"), start_date())
        .agg(
            F.count("*").alias("record_count"),
            # Hash the name first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64(F.trim("machine")), HLL_PRECISION).alias(
                "machines"
            ),
        )
    )


def estimate_active_machines(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct machines per product over trailing windows, using only `build_daily_machine_sketches` output."""
    product_window = Window.partitionBy("product").orderBy("day")
    estimates = {
        f"machines_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("machines").over(product_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return (
        sketches.withColumn("day", F.unix_date("start_date"))
        .withColumns(estimates)
        .drop("day", "machines")
    )


def query_distinct_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each fact table column."""
    return estimate_distinct_counts(ParquetSource(spark, data_dir).fact)


def query_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate duration percentiles per state and product."""
    return estimate_duration_quantiles(ParquetSource(spark, data_dir).fact)


def query_frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values estimated to occur in at least 1% of fact table rows."""
    return find_frequent_values(ParquetSource(spark, data_dir).fact)


def query_active_machines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of active machines per product over trailing 1-, 7- and 28-day windows."""
    sketch_path = new_scratch_path(spark, "machine-sketches")
    build_daily_machine_sketches(ParquetSource(spark, data_dir).fact).write.parquet(
        sketch_path
    )
    return estimate_active_machines(spark.read.parquet(sketch_path))
