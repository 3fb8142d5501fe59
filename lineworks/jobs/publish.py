"""Publish a star schema for a dashboard, whose relationships require valid primary keys and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.operators.checks import count_by_key
from lineworks.operators.frames import union_all
from lineworks.operators.skew import join_lookup
from lineworks.plans.cleaning import (
    get_pack_sizes,
    trim_names,
    get_positive_target_rates,
    with_machine_type,
)
from lineworks.schema import MACHINE_PRODUCT_KEY, TOTAL
from lineworks.sources.catalog import (
    create_scratch_database,
    overwrite_table,
    read_catalog_table,
)
from lineworks.sources.tables import ParquetSource, Tables
from lineworks.workspace import materialize, run_concurrently

PAIR_KEY = ["machine_key", "product_key"]
PRIMARY_KEYS = {
    "model_machine": ["machine_key"],
    "model_product": ["product_key"],
    "model_target": PAIR_KEY,
}
MODEL_FACT = "model_fact"


class ModelIntegrityError(ValueError):
    """Raised before anything is published if a primary key is duplicated or null, or a foreign key has no match."""


def key_of(name: str) -> Column:
    """Hash a trimmed name, or null, into a surrogate key. Hashing needs no join and is deterministic across runs."""
    return F.md5(F.coalesce(F.concat(F.lit(":"), F.col(name)), F.lit(""))).alias(
        f"{name}_key"
    )


def publish_reporting_model(tables: Tables, database: str) -> DataFrame:
    """Overwrite `model_machine`, `model_product`, `model_target` and `model_fact` in `database`, and summarize them.

    Both dimensions get a row for every trimmed name found in any table, plus one for null. The target is the highest
    positive rate per machine-product pair. All fact records are kept, with surrogate keys replacing their names.
    Primary and foreign keys are validated before any table is overwritten.
    """
    spark = tables.spark
    fact_pairs_df = materialize(
        tables.fact.select(*map(trimmed, MACHINE_PRODUCT_KEY)).distinct()
    )
    referenced_df = union_all(
        [fact_pairs_df, tables.targets.select(*map(trimmed, MACHINE_PRODUCT_KEY))]
    )
    rates_df = get_positive_target_rates(tables.targets)
    products = _build_dimension("product", tables.products, referenced_df).join(
        get_pack_sizes(tables.products), "product", "left"
    )
    dimensions = {
        "model_machine": with_machine_type(
            _build_dimension("machine", tables.machines, referenced_df), tables.machines
        ),
        "model_product": products.withColumnRenamed(
            "bsicuits_per_pallet", "units_per_pallet"
        ),
        "model_target": rates_df.select(
            *map(key_of, MACHINE_PRODUCT_KEY), F.col("rate").alias("target_per_hour")
        ),
    }
    dimensions = dict(
        zip(dimensions, run_concurrently(spark, materialize, dimensions.values()))
    )
    validate_model(
        {
            **dimensions,
            MODEL_FACT: fact_pairs_df.select(*map(key_of, MACHINE_PRODUCT_KEY)),
        }
    )

    run_concurrently(
        spark,
        lambda table: overwrite_table(dimensions[table], database, table),
        dimensions,
    )
    overwrite_table(
        trim_names(tables.fact)
        .select(*map(key_of, MACHINE_PRODUCT_KEY), "*")
        .drop(*MACHINE_PRODUCT_KEY),
        database,
        MODEL_FACT,
    )
    return describe_model(spark, database)


def _build_dimension(
    name: str, dimension_df: DataFrame, referenced_df: DataFrame
) -> DataFrame:
    """Return `<name>_key, <name>, <name>_listed` for each listed or referenced name, plus a null member."""
    listed_df = dimension_df.select(
        F.trim(f"{name}_name").alias(name), all_not_null(f"{name}_name").alias("listed")
    )
    null_member_df = dimension_df.sparkSession.range(1).select(
        F.lit(False).alias("listed")
    )
    members_df = union_all(
        [
            listed_df,
            referenced_df.select(name, F.lit(False).alias("listed")),
            null_member_df,
        ]
    )
    return (
        members_df.groupBy(name)
        .agg(F.max("listed").alias(f"{name}_listed"))
        .select(key_of(name), "*")
    )


def validate_model(model: Mapping[str, DataFrame]) -> None:
    """Raise `ModelIntegrityError` unless every primary key is unique and non-null, and every foreign key resolves."""
    violations = {
        f"the key of {table}": count_by_key(model[table], key).filter(
            (F.col("occurrences") > 1) | ~all_not_null(*key)
        )
        for table, key in PRIMARY_KEYS.items()
    }
    for table in ("model_target", MODEL_FACT):
        for name, key in zip(MACHINE_PRODUCT_KEY, PAIR_KEY):
            foreign_keys_df = model[table].select(key).distinct()
            violations[f"{table}.{key}"] = foreign_keys_df.join(
                model[f"model_{name}"], key, "left_anti"
            )
    counts_df = (
        union_all(
            df.select(F.lit(constraint).alias("what"))
            for constraint, df in violations.items()
        )
        .groupBy("what")
        .count()
    )
    if failures := sorted(counts_df.collect()):
        raise ModelIntegrityError(
            "; ".join(
                f"{constraint} has {count} bad values" for constraint, count in failures
            )
        )


def describe_model(spark: SparkSession, database: str) -> DataFrame:
    """Summarize the published fact table per machine-product pair, joining the dimensions as a dashboard would."""
    machines, products, targets, fact = (
        read_catalog_table(spark, database, table)
        for table in (*PRIMARY_KEYS, MODEL_FACT)
    )
    pair_totals_df = fact.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("record_count"), sum_or_zero(TOTAL).alias("total_output")
    )
    joined_df = pair_totals_df.join(targets, PAIR_KEY, "left").join(
        machines, "machine_key"
    )
    return join_lookup(joined_df, products, ["product_key"], "inner").select(
        *MACHINE_PRODUCT_KEY,
        "machine_type",
        "machine_listed",
        "product_listed",
        "units_per_pallet",
        "target_per_hour",
        "record_count",
        "total_output",
    )


def query_publish_reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dimension and fact tables with validated keys, and summarize each machine-product pair."""
    return publish_reporting_model(
        ParquetSource(spark, data_dir), create_scratch_database(spark)
    )
