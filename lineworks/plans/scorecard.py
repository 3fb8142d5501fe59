"""Seven OK/ERROR data quality checks on the raw fact table, run individually, as a scorecard or per day.

Strings are compared exactly, without trimming, unless a `collation` is given. Duplicate rows are each counted.
A name is unknown if it is null or missing from its dimension table.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions import rules
from lineworks.functions.clock import start_date
from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import is_padded, normalize_for_comparison
from lineworks.operators.checks import (
    flag_orphan_keys,
    count_by_key,
    check_primary_key_candidate,
)
from lineworks.operators.frames import explode_rows, union_all
from lineworks.operators.skew import group_in_partitions
from lineworks.schema import FACT_COLUMNS, MACHINE_PRODUCT_KEY, STATE
from lineworks.sources.tables import ParquetSource

_TEXT_COLUMNS = [*MACHINE_PRODUCT_KEY, STATE]


class Check(NamedTuple):
    name: str
    description: str


# Checks keyed by the metric they report. Dashboards depend on the check names, so they must not change.
CHECKS = {
    "null_rows": Check("Fact_OEE - Null Values", "Rows with a NULL in any column"),
    "surplus_rows": Check(
        "Fact_OEE - Duplicate Rows", "Surplus copies of identical rows"
    ),
    "invalid_duration": Check(
        "Fact_OEE - Invalid Duration", "Rows with a zero or negative duration"
    ),
    "good_exceeds_total": Check(
        "Fact_OEE - Logical Error (Good > Total)",
        "Rows with good output above total output",
    ),
    "padded_cells": Check(
        "Database - Trailing/Leading Spaces", "Names with a leading or trailing space"
    ),
    "unknown_machine": Check(
        "Referential Integrity - Machine", "Rows with an unknown machine"
    ),
    "unknown_product": Check(
        "Referential Integrity - Product", "Rows with an unknown product"
    ),
}


def row_checks() -> dict[str, Column]:
    """Return the failure condition for each row-level check."""
    return {
        "null_rows": rules.has_missing_value(),
        "invalid_duration": rules.non_positive_duration(),
        "good_exceeds_total": rules.good_exceeds_total(),
    }


def _status(error_count: Column) -> Column:
    return F.when(error_count == 0, "OK").otherwise("ERROR")


def _build_check_results(
    df: DataFrame, error_counts: Mapping[str, Column]
) -> DataFrame:
    """Build one scorecard row per check in `error_counts`, whose values are aggregate expressions over `df`."""
    return df.agg(
        explode_rows(
            {
                "check_name": CHECKS[check].name,
                "description": CHECKS[check].description,
                "error_count": count,
                "status": _status(count),
            }
            for check, count in error_counts.items()
        )
    )


def _count_padded_cells(*column_names: str) -> Column:
    """Return an aggregate that counts values with a leading or trailing space across `column_names`."""
    return sum(F.count_if(is_padded(name)) for name in column_names).alias(
        "padded_cells"
    )


def _count_padded_dimension_cells(
    machines: DataFrame, products: DataFrame
) -> list[DataFrame]:
    return [
        machines.agg(_count_padded_cells("machine_name")),
        products.agg(_count_padded_cells("product_name")),
    ]


def check_null_rows(fact: DataFrame) -> DataFrame:
    return _build_check_results(
        fact, {"null_rows": F.count_if(rules.has_missing_value())}
    )


def check_duplicate_rows(fact: DataFrame, collation: str | None = None) -> DataFrame:
    return _build_check_results(
        check_primary_key_candidate(fact, FACT_COLUMNS, collation),
        {"surplus_rows": F.sum("surplus_rows")},
    )


def check_invalid_duration(fact: DataFrame) -> DataFrame:
    return _build_check_results(
        fact, {"invalid_duration": F.count_if(rules.non_positive_duration())}
    )


def check_good_exceeds_total(fact: DataFrame) -> DataFrame:
    return _build_check_results(
        fact, {"good_exceeds_total": F.count_if(rules.good_exceeds_total())}
    )


def check_padding(
    fact: DataFrame, machines: DataFrame, products: DataFrame
) -> DataFrame:
    counts = union_all(
        [
            fact.agg(_count_padded_cells(*MACHINE_PRODUCT_KEY)),
            *_count_padded_dimension_cells(machines, products),
        ]
    )
    return _build_check_results(counts, {"padded_cells": F.sum("padded_cells")})


def check_machine_fk(
    fact: DataFrame, machines: DataFrame, collation: str | None = None
) -> DataFrame:
    return _check_foreign_key(fact, "machine", machines, collation)


def check_product_fk(
    fact: DataFrame, products: DataFrame, collation: str | None = None
) -> DataFrame:
    return _check_foreign_key(fact, "product", products, collation)


def _check_foreign_key(
    fact: DataFrame, key_col: str, dimension: DataFrame, collation: str | None
) -> DataFrame:
    check = f"unknown_{key_col}"
    return _build_check_results(
        _count_name_defects(fact, key_col, dimension, collation),
        {check: sum_or_zero(check)},
    )


def _count_name_defects(
    fact: DataFrame,
    key_col: str,
    dimension: DataFrame,
    collation: str | None = None,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Return partial `unknown_<key_col>` and `padded_cells` counts per `by`, aggregating before the dimension join."""
    return _name_defects_from_counts(
        fact.groupBy(key_col, *by).count(), key_col, dimension, collation
    )


def _name_defects_from_counts(
    key_counts: DataFrame,
    key_col: str,
    dimension: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    flagged = flag_orphan_keys(
        key_counts, key_col, dimension, f"{key_col}_name", "unlisted", collation
    )
    defect_conditions = {
        f"unknown_{key_col}": F.col("unlisted"),
        "padded_cells": is_padded(key_col),
    }
    counts = {
        check: F.when(condition, F.col("count"))
        for check, condition in defect_conditions.items()
    }
    return flagged.withColumns(counts).drop(key_col, "count", "unlisted")


def _count_record_defects(
    deduplicated: DataFrame, by: Sequence[Column] = ()
) -> DataFrame:
    """Count rows, duplicates and row-level violations per `by`, weighting each deduplicated row by its `copies`."""
    copies = F.col("copies")
    return deduplicated.groupBy(*by).agg(
        F.sum(copies).alias("row_count"),
        F.sum(copies - 1).alias("surplus_rows"),
        *(
            sum_or_zero(copies, is_violation).alias(check)
            for check, is_violation in row_checks().items()
        ),
    )


def _deduplicate_with_counts(
    fact: DataFrame, collation: str | None = None
) -> DataFrame:
    return count_by_key(fact, FACT_COLUMNS, collation).withColumnRenamed(
        "occurrences", "copies"
    )


def quality_scorecard(
    fact: DataFrame,
    machines: DataFrame,
    products: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    """Return `check_name, description, error_count, status` for all seven checks, even for empty tables.

    Full rows are shuffled only once, to find duplicates, and row-level violations are counted in the same pass.
    The name checks scan one column each, since regrouping the shuffled rows by name would cost more.
    """
    counts = [_count_record_defects(_deduplicate_with_counts(fact, collation))]
    counts += [
        _count_name_defects(fact, "machine", machines, collation),
        _count_name_defects(fact, "product", products, collation),
    ]
    return _build_scorecard(counts, machines, products)


def build_scorecard_from_profile(
    pair_profile: DataFrame,
    duplicates: DataFrame,
    machines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build the `quality_scorecard` result from precomputed `build_pair_profile` and `duplicate_rows` outputs."""
    counts = [
        pair_profile.select(*row_checks()),
        duplicates.select((F.col("occurrences") - 1).alias("surplus_rows")),
    ]
    for key_col, dimension in zip(MACHINE_PRODUCT_KEY, (machines, products)):
        counts.append(
            _name_defects_from_counts(
                pair_profile.groupBy(key_col).agg(F.sum("records").alias("count")),
                key_col,
                dimension,
            )
        )
    return _build_scorecard(counts, machines, products)


def _build_scorecard(
    fact_counts: list[DataFrame], machines: DataFrame, products: DataFrame
) -> DataFrame:
    counts = union_all(
        [*fact_counts, *_count_padded_dimension_cells(machines, products)]
    )
    return _build_check_results(counts, {check: sum_or_zero(check) for check in CHECKS})


def daily_quality_trend(
    fact: DataFrame, machines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the fact table's scorecard counts per start date, to show when data quality issues occurred."""
    by = [start_date()]
    counts = [
        _count_record_defects(_deduplicate_with_counts(fact), by),
        _count_name_defects(fact, "machine", machines, by=by),
        _count_name_defects(fact, "product", products, by=by),
    ]
    grouped_by_date = union_all(counts).groupBy("start_date")
    return grouped_by_date.agg(
        *(sum_or_zero(metric).alias(metric) for metric in ["row_count", *CHECKS])
    )


def scorecard_loose_match(
    fact: DataFrame, machines: DataFrame, products: DataFrame
) -> DataFrame:
    """Run the three checks that depend on string equality with both exact and loose matching.

    Loose matching ignores case and trailing spaces. The difference between the counts shows the impact of
    migrating between Spark and a database with such a collation.
    """
    normalized_cols = [
        normalize_for_comparison(name) if name in _TEXT_COLUMNS else F.col(name)
        for name in FACT_COLUMNS
    ]

    def count_duplicates(partition: DataFrame) -> DataFrame:
        normalized_groups = (
            partition.groupBy(*FACT_COLUMNS).count().groupBy(*normalized_cols)
        )
        return normalized_groups.agg(
            F.sum(F.col("count") - 1).alias("exact"),
            (F.sum("count") - 1).alias("loose"),
        )

    def count_orphans(key_col: str, dimension: DataFrame) -> DataFrame:
        dim_key = f"{key_col}_name"
        key_counts = (
            fact.groupBy(key_col)
            .count()
            .withColumn("loose_name", normalize_for_comparison(key_col))
        )
        key_counts = flag_orphan_keys(key_counts, key_col, dimension, dim_key, "exact")
        key_counts = flag_orphan_keys(
            key_counts,
            "loose_name",
            dimension.withColumn(dim_key, normalize_for_comparison(dim_key)),
            dim_key,
            "loose",
        )
        return key_counts.select(
            *(
                F.when(F.col(match_type), F.col("count")).alias(match_type)
                for match_type in ("exact", "loose")
            )
        )

    error_counts = {
        "surplus_rows": group_in_partitions(
            fact,
            [name for name in FACT_COLUMNS if name not in _TEXT_COLUMNS],
            count_duplicates,
        ),
        "unknown_machine": count_orphans("machine", machines),
        "unknown_product": count_orphans("product", products),
    }
    return union_all(
        counts.agg(
            F.lit(CHECKS[check].name).alias("check_name"),
            sum_or_zero("exact").alias("exact_count"),
            sum_or_zero("loose").alias("loose_count"),
            _status(sum_or_zero("loose")).alias("status"),
        )
        for check, counts in error_counts.items()
    )


def query_check_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for records with a null in any column."""
    return check_null_rows(ParquetSource(spark, data_dir).fact)


def query_check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate rows."""
    return check_duplicate_rows(ParquetSource(spark, data_dir).fact)


def query_check_invalid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for zero or negative durations."""
    return check_invalid_duration(ParquetSource(spark, data_dir).fact)


def query_check_good_exceeds_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for records whose good output exceeds their total output."""
    return check_good_exceeds_total(ParquetSource(spark, data_dir).fact)


def query_check_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for names with leading or trailing spaces."""
    tables = ParquetSource(spark, data_dir)
    return check_padding(tables.fact, tables.machines, tables.products)


def query_check_machine_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity against the machine dimension."""
    tables = ParquetSource(spark, data_dir)
    return check_machine_fk(tables.fact, tables.machines)


def query_check_product_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity against the product dimension."""
    tables = ParquetSource(spark, data_dir)
    return check_product_fk(tables.fact, tables.products)


def query_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven data quality checks and report each as OK or ERROR."""
    tables = ParquetSource(spark, data_dir)
    return quality_scorecard(tables.fact, tables.machines, tables.products)


def query_daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard counts for each day."""
    tables = ParquetSource(spark, data_dir)
    return daily_quality_trend(tables.fact, tables.machines, tables.products)


def query_scorecard_loose_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the scorecard changes when case and trailing spaces are ignored."""
    tables = ParquetSource(spark, data_dir)
    return scorecard_loose_match(tables.fact, tables.machines, tables.products)
