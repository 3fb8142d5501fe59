"""Data quality reports for the loaded tables. Checks run on raw values without deduplication."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions import rules
from lineworks.functions.clock import minutes_between
from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import is_padded, trimmed
from lineworks.functions.states import is_planned
from lineworks.operators import checks
from lineworks.operators.frames import union_all
from lineworks.operators.skew import group_duplicate_keys
from lineworks.plans.cleaning import trim_names
from lineworks.schema import (
    END,
    FACT,
    FACT_COLUMNS,
    MACHINES,
    MACHINE_PRODUCT_KEY,
    PRODUCTS,
    RECORD_KEY,
    START,
    STATE,
    TARGETS,
    TOTAL,
)
from lineworks.sources.tables import ParquetSource

CANDIDATE_KEYS = {
    MACHINES: ["machine_name"],
    PRODUCTS: ["product_name"],
    TARGETS: MACHINE_PRODUCT_KEY,
    FACT: RECORD_KEY,
}
# Join keys between the fact table and the machine and product dimensions.
NAME_COLUMNS = {
    FACT: MACHINE_PRODUCT_KEY,
    MACHINES: ["machine_name"],
    PRODUCTS: ["product_name"],
}
# Timestamps have minute precision while durations are more precise, so valid records can differ by this much.
DURATION_TOLERANCE_MINUTES = 1


def invalid_time_rows(fact: DataFrame) -> DataFrame:
    """Return records that end before they start or have a negative duration. Unlike the scorecard, this allows zero durations."""
    return fact.filter(rules.end_before_start() | (F.col("duration") < 0))


def good_exceeds_total_rows(fact: DataFrame) -> DataFrame:
    """Return records whose good output exceeds their total output."""
    return fact.filter(rules.good_exceeds_total())


def negative_output_rows(fact: DataFrame) -> DataFrame:
    """Return records with negative total or good output."""
    return fact.filter(rules.negative_output())


def find_duration_mismatches(fact: DataFrame) -> DataFrame:
    """Return records whose stored duration, used by all time measures, does not match their start and end times."""
    elapsed_min = minutes_between(START, END)
    compared = fact.withColumns(
        {
            "clock_minutes": elapsed_min,
            "excess_minutes": F.col("duration") - elapsed_min,
        }
    )
    return compared.filter(F.abs("excess_minutes") > DURATION_TOLERANCE_MINUTES)


def count_logic_errors(fact: DataFrame) -> DataFrame:
    """Return one row with the violation count for each logic rule. A record can violate multiple rules."""
    counts = fact.agg(
        *(
            F.count_if(is_violation).alias(name)
            for name, is_violation in rules.logic_rules().items()
        )
    )
    return counts.select(
        "end_before_start",
        "good_exceeds_total",
        "non_positive_duration",
        "negative_output",
    )


def duplicate_rows(fact: DataFrame, collation: str | None = None) -> DataFrame:
    """Return records that are duplicated across all eight columns, with their `occurrences`."""
    return checks.find_duplicate_keys(fact, FACT_COLUMNS, collation)


def duplicate_group_count(fact: DataFrame, collation: str | None = None) -> DataFrame:
    """Count the distinct records that have duplicates. The scorecard counts the extra copies instead."""
    return duplicate_rows(fact, collation).agg(F.count("*").alias("duplicate_groups"))


def conflicting_records(fact: DataFrame) -> DataFrame:
    """Find record keys (machine, start, end) that occur more than once with conflicting values.

    Deduplication does not remove these, so the measures count every version. Names are trimmed before comparison.
    `differing_columns` lists the conflicting columns; null is treated as different from any non-null value.
    """

    def has_conflict(name):
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    value_columns = [name for name in FACT_COLUMNS if name not in RECORD_KEY]
    # Compare strings by hash to reduce shuffle size and avoid a sort-based aggregation.
    hash_exprs = {
        name: F.when(rules.all_not_null(name), F.xxhash64(name))
        for name in (STATE, "product")
    }
    records = trim_names(fact.filter(rules.all_not_null(*RECORD_KEY))).withColumns(
        hash_exprs
    )
    aggregations = [
        F.count("*").alias("record_count"),
        F.concat_ws(
            ",", *(F.when(has_conflict(name), name) for name in value_columns)
        ).alias("differing_columns"),
        (F.max(TOTAL) - F.min(TOTAL)).alias("output_spread"),
    ]

    def find_conflicts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*RECORD_KEY)
            .agg(*aggregations)
            .filter(F.col("differing_columns") != "")
        )

    return group_duplicate_keys(records, RECORD_KEY, find_conflicts)


def duplicate_machine_keys(
    machines: DataFrame, collation: str | None = None
) -> DataFrame:
    return checks.find_duplicate_keys(machines, CANDIDATE_KEYS[MACHINES], collation)


def duplicate_product_keys(
    products: DataFrame, collation: str | None = None
) -> DataFrame:
    return checks.find_duplicate_keys(products, CANDIDATE_KEYS[PRODUCTS], collation)


def primary_key_candidates(
    tables: Mapping[str, DataFrame], collation: str | None = None
) -> DataFrame:
    """Check whether the candidate key of each star schema table is unique."""
    return union_all(
        checks.check_primary_key_candidate(df, CANDIDATE_KEYS[table], collation).select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(CANDIDATE_KEYS[table])).alias("key_columns"),
            "*",
        )
        for table, df in tables.items()
    )


def padded_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct names with leading or trailing spaces in the fact table and the machine and product dimensions."""
    return union_all(
        checks.padded_values(tables[table], columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in NAME_COLUMNS.items()
        if table in tables
    )


def padding_status(fact: DataFrame) -> DataFrame:
    """Return distinct machine-product pairs in which either name is padded, with a padding status for each name."""

    def label_padding(name):
        return (
            F.when(is_padded(name), "PADDED")
            .otherwise("NORMAL")
            .alias(f"{name}_status")
        )

    padded_pairs = (
        fact.filter(is_padded("machine") | is_padded("product"))
        .select(*MACHINE_PRODUCT_KEY)
        .distinct()
    )
    return padded_pairs.select(
        "machine", label_padding("machine"), "product", label_padding("product")
    )


def casing_variants(products: DataFrame) -> DataFrame:
    """Return names in the product dimension that differ only in case or padding."""
    return checks.find_spelling_variants(products, "product_name")


def orphan_machines(
    fact: DataFrame, machines: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return machines in the fact table that have no match in the machine dimension after trimming."""
    return checks.find_orphan_keys(fact, "machine", machines, "machine_name", collation)


def orphan_products(
    fact: DataFrame, products: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return products in the fact table that have no match in the product dimension after trimming."""
    return checks.find_orphan_keys(fact, "product", products, "product_name", collation)


def target_coverage(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the target speed status of every machine-product pair in the fact or target table.

    A missing target inflates a machine's performance, and a duplicate target double-counts the pair's records.
    """
    fact_pairs = (
        fact.filter(rules.all_not_null(*MACHINE_PRODUCT_KEY))
        .groupBy(*map(trimmed, MACHINE_PRODUCT_KEY))
        .agg(
            F.count("*").alias("record_count"),
            sum_or_zero("duration", is_planned()).alias("planned_min"),
        )
    )
    target_pairs = (
        targets.filter(rules.all_not_null(*MACHINE_PRODUCT_KEY))
        .groupBy(*map(trimmed, MACHINE_PRODUCT_KEY))
        .agg(
            F.count("*").alias("target_rows"),
            F.min("target_biscuits_per_hour").alias("min_rate"),
            F.max("target_biscuits_per_hour").alias("max_rate"),
        )
    )
    status = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(F.coalesce("max_rate", F.lit(0)) <= 0, "unusable")
        .when(F.col("min_rate") != F.col("max_rate"), "conflicting")
        .when(F.col("target_rows") > 1, "repeated")
        .when(F.col("record_count") == 0, "unused")
        .otherwise("ok")
    )
    all_pairs = fact_pairs.join(target_pairs, MACHINE_PRODUCT_KEY, "full").fillna(
        0, ["record_count", "planned_min", "target_rows"]
    )
    return all_pairs.withColumn("status", status)


def query_invalid_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that end before they start or have a negative duration."""
    return invalid_time_rows(ParquetSource(spark, data_dir).fact)


def query_good_exceeds_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose good output exceeds their total output."""
    return good_exceeds_total_rows(ParquetSource(spark, data_dir).fact)


def query_negative_output_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with negative total or good output."""
    return negative_output_rows(ParquetSource(spark, data_dir).fact)


def query_duration_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose duration does not match their start and end times."""
    return find_duration_mismatches(ParquetSource(spark, data_dir).fact)


def query_logic_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each logic rule."""
    return count_logic_errors(ParquetSource(spark, data_dir).fact)


def query_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate records with their occurrence counts."""
    return duplicate_rows(ParquetSource(spark, data_dir).fact)


def query_duplicate_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct records that have duplicates."""
    return duplicate_group_count(ParquetSource(spark, data_dir).fact)


def query_conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record keys that occur more than once with conflicting values."""
    return conflicting_records(ParquetSource(spark, data_dir).fact)


def query_duplicate_machine_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate names in the machine dimension."""
    return duplicate_machine_keys(ParquetSource(spark, data_dir).machines)


def query_duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate names in the product dimension."""
    return duplicate_product_keys(ParquetSource(spark, data_dir).products)


def query_primary_key_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the product name can serve as the product dimension's primary key."""
    result = checks.check_primary_key_candidate(
        ParquetSource(spark, data_dir).products, CANDIDATE_KEYS[PRODUCTS]
    )
    return result.select("duplicate_keys", "is_candidate")


def query_primary_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table's candidate key can serve as its primary key."""
    tables = ParquetSource(spark, data_dir)
    return primary_key_candidates(
        {table: tables.read(table) for table in CANDIDATE_KEYS}
    )


def query_padded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct names with leading or trailing spaces, along with their table and column."""
    tables = ParquetSource(spark, data_dir)
    return padded_values({table: tables.read(table) for table in NAME_COLUMNS})


def query_padding_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machine-product pairs in the fact table with leading or trailing spaces in either name."""
    return padding_status(ParquetSource(spark, data_dir).fact)


def query_casing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names in the product dimension that differ only in case or padding."""
    return casing_variants(ParquetSource(spark, data_dir).products)


def query_orphan_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machines in the fact table that are missing from the machine dimension."""
    tables = ParquetSource(spark, data_dir)
    return orphan_machines(tables.fact, tables.machines)


def query_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products in the fact table that are missing from the product dimension."""
    tables = ParquetSource(spark, data_dir)
    return orphan_products(tables.fact, tables.products)


def query_target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target speed status of every machine-product pair."""
    tables = ParquetSource(spark, data_dir)
    return target_coverage(tables.fact, tables.targets)
