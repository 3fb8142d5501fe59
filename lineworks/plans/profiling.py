"""Profile newly loaded tables: schema, size, date range, null counts, and machine and product rankings."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lineworks.functions.figures import sum_columns
from lineworks.functions.names import trimmed
from lineworks.operators.checks import count_nulls, null_profile, preview
from lineworks.operators.frames import create_small_dataframe
from lineworks.operators.sampling import stratified_sample
from lineworks.plans.scorecard import row_checks
from lineworks.schema import END, FACT_COLUMNS, GOOD, MACHINE_PRODUCT_KEY, START, TOTAL
from lineworks.sources.tables import ParquetSource


def build_pair_profile(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact table by raw machine and product in one pass, for reuse across reports.

    The earliest start, latest end and summed measures keep their source column names, so a report only needs a
    different row count expression, based on `records`. Also counts nulls and row-level scorecard violations.
    """
    return fact.groupBy(*MACHINE_PRODUCT_KEY).agg(
        F.count("*").alias("records"),
        F.min(START).alias(START),
        F.max(END).alias(END),
        *sum_columns("duration", TOTAL, GOOD),
        *(
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in FACT_COLUMNS
        ),
        *(
            F.count_if(is_violation).alias(check)
            for check, is_violation in row_checks().items()
        ),
    )


def fact_overview(fact: DataFrame, count_expr: Column | None = None) -> DataFrame:
    """Return one row with the record count, earliest start, latest end and their difference in calendar days."""
    first_start, last_end = F.min(START), F.max(END)
    return fact.agg(
        (F.count("*") if count_expr is None else count_expr).alias("row_count"),
        first_start.alias("first_start"),
        last_end.alias("last_end"),
        F.datediff(last_end.cast("date"), first_start.cast("date"))
        .cast("bigint")
        .alias("days_observed"),
    )


def machine_activity(fact: DataFrame, count_expr: Column | None = None) -> DataFrame:
    """Rank machines by logged time across all states. Minutes and hours are rounded to two decimals."""
    minutes = F.sum("duration")
    return (
        fact.groupBy(trimmed("machine"))
        .agg(
            (F.count("*") if count_expr is None else count_expr).alias("record_count"),
            F.round(minutes, 2).alias("total_minutes"),
            F.round(minutes / 60, 2).alias("total_hours"),
        )
        .orderBy(F.desc("total_hours"), "machine")
    )


def product_quality(fact: DataFrame) -> DataFrame:
    """Rank products by their percentage of good output, lowest first.

    Values are not clamped: a quality above 100 indicates bad source data.
    """
    total, good = F.sum(TOTAL), F.sum(GOOD)
    return (
        fact.groupBy(trimmed("product"))
        .agg(
            total.alias("total_output"),
            good.alias("good_output"),
            (total - good).alias("reject_output"),
            F.round(F.try_divide(100.0 * good, total), 2).alias("quality_pct"),
        )
        .orderBy("quality_pct", "product")
    )


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the columns of `tables` with their types and declared maximum lengths, ordered by table and position."""
    columns = [
        (
            table,
            field.name,
            field.dataType.simpleString(),
            _declared_length(field),
            ordinal,
        )
        for table in sorted(tables)
        for ordinal, field in enumerate(tables[table].schema, start=1)
    ]
    return create_small_dataframe(
        spark,
        columns,
        "table_name string, column_name string, data_type string, max_length int, ordinal int",
    )


def _declared_length(field: StructField) -> int | None:
    # Spark presents CHAR(n) and VARCHAR(n) columns as strings and keeps the declaration in their metadata.
    length_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
    )
    return int(length_match.group(1)) if length_match else None


def get_latest_records(fact: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest records by start time, breaking ties on the other columns for a deterministic preview."""
    return preview(
        fact,
        count,
        [F.desc(START), *(F.desc(name) for name in FACT_COLUMNS if name != START)],
    )


def audit_sample(
    fact: DataFrame, rows_per_machine: int = 3, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample, stratified by machine and weighted to estimate plant totals."""
    return stratified_sample(fact, F.trim("machine"), rows_per_machine, seed)


def query_fact_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and date range."""
    return fact_overview(ParquetSource(spark, data_dir).fact)


def query_machine_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machines by logged time."""
    return machine_activity(ParquetSource(spark, data_dir).fact)


def query_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their share of good units, lowest first."""
    return product_quality(ParquetSource(spark, data_dir).fact)


def query_fact_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the null count of each fact table column."""
    return count_nulls(ParquetSource(spark, data_dir).fact)


def query_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of each table."""
    return null_profile(ParquetSource(spark, data_dir).star())


def query_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored columns and types of each table."""
    return schema_report(spark, ParquetSource(spark, data_dir).star())


def query_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest records by start time."""
    return get_latest_records(ParquetSource(spark, data_dir).fact)


def query_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of three records per machine."""
    return audit_sample(ParquetSource(spark, data_dir).fact)
