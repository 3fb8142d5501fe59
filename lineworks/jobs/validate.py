"""Validate the fact table and split it into accepted rows and quarantined rows with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import has_missing_value, logic_rules
from lineworks.jobs.reports import save_reports
from lineworks.operators.skew import group_duplicate_keys, join_lookup, repeat_rows
from lineworks.plans.cleaning import trim_names
from lineworks.schema import (
    END,
    FACT_COLUMNS,
    GOOD,
    MACHINE_PRODUCT_KEY,
    START,
    STATE,
    TOTAL,
)
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, new_scratch_path


def _validate_rows(
    fact_df: DataFrame, machines_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return distinct rows with their count (`copies`), first failed check (`fault`) and whether one is `accepted`."""
    df = _deduplicate_rows(fact_df)
    checks = {"missing_value": has_missing_value(), **logic_rules()}
    for dim_name, dim_df in (("machine", machines_df), ("product", products_df)):
        join_key = f"trimmed_{dim_name}"
        match_col = f"{dim_name}_is_listed"
        lookup_df = dim_df.select(
            F.trim(f"{dim_name}_name").alias(join_key), F.lit(True).alias(match_col)
        ).distinct()
        df = join_lookup(
            df.withColumn(join_key, F.trim(dim_name)), lookup_df, [join_key]
        )
        checks[f"unknown_{dim_name}"] = F.col(match_col).isNull()

    first_failure = F.coalesce(
        *(F.when(is_invalid, check_name) for check_name, is_invalid in checks.items())
    )
    is_accepted = first_failure.isNull() & F.col("is_first")
    return df.select(
        *FACT_COLUMNS,
        first_failure.alias("fault"),
        "copies",
        is_accepted.alias("accepted"),
    )


def _deduplicate_rows(fact_df: DataFrame) -> DataFrame:
    """Return distinct rows with a `copies` count; `is_first` flags one of each set that is equal after trimming."""
    hashed_df = fact_df.select(
        *FACT_COLUMNS, F.xxhash64(*map(F.trim, MACHINE_PRODUCT_KEY)).alias("names")
    )
    # These keys co-locate duplicates and whitespace variants in one shuffle. A DoubleType key would add a second one.
    partition_keys = ["names", START, END, TOTAL, GOOD, STATE]
    unique_row_defaults = {"copies": F.lit(1).cast("long"), "is_first": F.lit(True)}
    return group_duplicate_keys(
        hashed_df, partition_keys, _count_duplicates, unique_row_defaults
    ).drop("names")


def _count_duplicates(rows: DataFrame) -> DataFrame:
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    # Exact duplicates are already aggregated, so each window partition holds only one record's whitespace variants.
    window = Window.partitionBy(
        *(
            F.trim(name) if name in MACHINE_PRODUCT_KEY else name
            for name in rows.columns
        )
    )
    return counts_df.withColumn(
        "is_first", F.row_number().over(window.orderBy(*MACHINE_PRODUCT_KEY)) == 1
    )


def fact_validate_quarantine(
    fact_df: DataFrame, machines_df: DataFrame, products_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write valid rows to `<output_dir>/accepted` and rejected rows to `<output_dir>/quarantine`.

    Accepted rows have their names trimmed. Quarantined rows are unchanged except for a `verdict` naming the
    first failed check, in this order: missing value, each logic rule, unknown machine, unknown product, and
    duplicate of an accepted row after trimming. A rerun overwrites both outputs. Returns the row count and
    total output per machine and verdict, covering both accepted and quarantined rows.
    """
    spark = fact_df.sparkSession
    validated_df = materialize(_validate_rows(fact_df, machines_df, products_df))
    rejected_df = validated_df.select(
        *FACT_COLUMNS,
        F.coalesce("fault", F.lit("duplicate")).alias("verdict"),
        (F.col("copies") - F.col("accepted").cast("int")).alias("copies"),
    )
    outputs = {
        "accepted": trim_names(validated_df.filter("accepted").select(*FACT_COLUMNS)),
        "quarantine": repeat_rows(rejected_df, "copies"),
    }
    save_reports(spark, outputs, output_dir)

    accepted_df, quarantine_df = (
        spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in outputs.items()
    )
    return (
        quarantine_df.unionByName(accepted_df.withColumn("verdict", F.lit("accepted")))
        .groupBy(trimmed("machine"), "verdict")
        .agg(F.count("*").alias("row_count"), sum_or_zero(TOTAL).alias("total_output"))
    )


def query_fact_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fact table into accepted and quarantined rows, and count them by machine and verdict."""
    tables = ParquetSource(spark, data_dir)
    return fact_validate_quarantine(
        tables.fact,
        tables.machines,
        tables.products,
        new_scratch_path(spark, "validated"),
    )
