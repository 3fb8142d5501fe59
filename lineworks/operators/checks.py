"""Generic data quality checks.

String comparisons are exact unless a Spark `collation` is given; `UTF8_LCASE_RTRIM` emulates a database
that ignores case and trailing spaces. Nulls are grouped together and never match a lookup key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import with_collation, normalize_name, is_padded
from lineworks.operators.frames import explode_rows, column, union_all
from lineworks.operators.skew import group_duplicate_keys


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with a `null_<column>` count for every column in the schema."""
    return df.agg(
        *(
            F.count_if(column(col_name).isNull()).alias(f"null_{col_name}")
            for col_name in df.columns
        )
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name, column_name, null_count` for every column of every table, scanning each table once."""
    return union_all(
        count_nulls(df).select(
            explode_rows(
                {
                    "table_name": table_name,
                    "column_name": col_name,
                    "null_count": column(f"null_{col_name}"),
                }
                for col_name in df.columns
            )
        )
        for table_name, df in tables.items()
    )


def count_by_key(
    df: DataFrame, keys: Sequence[str], collation: str | None = None
) -> DataFrame:
    """Return each distinct value of `keys` with its row count as `occurrences`."""
    key_types = dict(df.select(*map(column, keys)).dtypes)
    key_exprs = [
        with_collation(column(key), collation if dtype == "string" else None).alias(key)
        for key, dtype in key_types.items()
    ]

    def count_occurrences(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*map(column, key_types)).agg(
            F.count("*").alias("occurrences")
        )

    # Strings that are equal under a collation may hash differently, so split rows on the non-collated keys only.
    keys_df = df.select(*key_exprs)
    uncollated_keys = [key for key, dtype in keys_df.dtypes if "collate" not in dtype]
    return (
        group_duplicate_keys(
            keys_df,
            uncollated_keys,
            count_occurrences,
            {"occurrences": F.lit(1).cast("long")},
        )
        if uncollated_keys
        else count_occurrences(keys_df)
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], collation: str | None = None
) -> DataFrame:
    """Return the values of `keys` that occur in more than one row, with their `occurrences`."""
    return count_by_key(df, keys, collation).filter(F.col("occurrences") > 1)


def check_primary_key_candidate(
    df: DataFrame, keys: Sequence[str], collation: str | None = None
) -> DataFrame:
    """Return a single row with the duplicate key count, the surplus row count and whether `keys` is unique."""
    return find_duplicate_keys(df, keys, collation).agg(
        F.count("*").alias("duplicate_keys"),
        sum_or_zero(F.col("occurrences") - 1).alias("surplus_rows"),
        (F.count("*") == 0).alias("is_candidate"),
    )


def padded_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name, value` for each distinct value in `columns` with leading or trailing spaces."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(is_padded("value"))
        .distinct()
    )


def find_spelling_variants(df: DataFrame, col_name: str) -> DataFrame:
    """Find values of `col_name` that differ only in case or padding, listing the spelling from every row."""
    spelling_counts_df = (
        df.filter(F.col(col_name).isNotNull())
        .groupBy(col_name)
        .agg(F.count("*").cast("int").alias("_rows"))
    )
    all_spellings = F.flatten(F.collect_list(F.array_repeat(col_name, F.col("_rows"))))
    return (
        spelling_counts_df.groupBy(normalize_name(col_name).alias("normalized_name"))
        .agg(
            F.count("*").alias("variant_count"),
            F.array_join(F.sort_array(all_spellings), ", ").alias("variants"),
        )
        .filter(F.col("variant_count") > 1)
    )


def find_orphan_keys(
    df: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    collation: str | None = None,
) -> DataFrame:
    """Return the distinct `foreign_key` values, including null, with no match in `lookup_df`. Both keys are trimmed."""
    keys_df = df.select(
        with_collation(F.trim(foreign_key), collation).alias(foreign_key)
    ).distinct()
    return keys_df.join(
        lookup_df.select(
            with_collation(F.trim(lookup_key), collation).alias(foreign_key)
        ),
        foreign_key,
        "left_anti",
    )


def flag_orphan_keys(
    df: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    flag_col: str,
    collation: str | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose `foreign_key` has no match in `lookup_df`.

    Duplicate lookup keys do not cause join fan-out. Aggregate `df` first to avoid skew from hot keys.
    """
    lookup_keys_df = lookup_df.select(
        with_collation(F.col(lookup_key), collation).alias("_listed")
    ).distinct()
    joined_df = df.join(
        lookup_keys_df,
        with_collation(F.col(foreign_key), collation) == F.col("_listed"),
        "left",
    )
    return joined_df.withColumn(flag_col, F.col("_listed").isNull()).drop("_listed")


def preview(
    df: DataFrame, num_rows: int = 3, order_by: Sequence | None = None
) -> DataFrame:
    """Return up to `num_rows` rows for manual inspection. Pass `order_by` for a reproducible result."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
