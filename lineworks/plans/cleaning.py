"""Clean the fact and target tables used by the measures, and deduplicate the manually maintained dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import violates_logic_rules, all_not_null
from lineworks.functions.states import is_down, is_planned
from lineworks.operators.checks import count_by_key
from lineworks.operators.frames import explode_rows
from lineworks.schema import (
    FACT,
    FACT_COLUMNS,
    GOOD,
    MACHINE_PRODUCT_KEY,
    TARGETS,
    TOTAL,
    get_table_schema,
)
from lineworks.sources.tables import ParquetSource

CLEANED_VIEWS = {FACT: "fact_oee_cleaned", TARGETS: "dim_targetspeeds_cleaned"}
UNKNOWN_TYPE = "Unknown"


def _cleaning_expressions(table: str) -> list[str]:
    """Build the cleaning expressions as SQL so that DataFrames and catalog views share one definition."""
    columns = [
        f"trim({name}) AS {name}" if name in MACHINE_PRODUCT_KEY else name
        for name in get_table_schema(table).names
    ]
    return [
        *columns,
        "concat(trim(machine), '|', trim(product)) AS machine_product_key",
    ]


def trim_names(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.trim(name) for name in MACHINE_PRODUCT_KEY})


def clean_fact(
    fact: DataFrame, drop_duplicates: bool = False, drop_invalid: bool = False
) -> DataFrame:
    """Trim machine and product names and add `machine_product_key`, which is null if either name is null.

    All rows are kept by default. `drop_duplicates` deduplicates after trimming; `drop_invalid` drops logic rule violations.
    """
    if drop_invalid:
        fact = fact.filter(~violates_logic_rules())
    if drop_duplicates:
        fact = trim_names(fact.select(*FACT_COLUMNS)).distinct()
    return fact.selectExpr(*_cleaning_expressions(FACT))


def clean_target_speeds(targets: DataFrame) -> DataFrame:
    """Apply the same trimming and join key as `clean_fact` to the target speeds. Duplicate pairs are kept."""
    return targets.selectExpr(*_cleaning_expressions(TARGETS))


def create_cleaned_views(spark: SparkSession, database: str) -> None:
    """Create or replace both cleaned views in `database` for dashboards and SQL users."""
    for table, view in CLEANED_VIEWS.items():
        columns = ", ".join(_cleaning_expressions(table))
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT {columns} FROM {database}.{table}"
        )


def get_max_target_rates(targets: DataFrame) -> DataFrame:
    """Return the maximum target `rate` for each trimmed `machine` and `product` pair."""
    grouped = targets.filter(all_not_null(*MACHINE_PRODUCT_KEY)).groupBy(
        *map(trimmed, MACHINE_PRODUCT_KEY)
    )
    return grouped.agg(F.max("target_biscuits_per_hour").alias("rate"))


def get_positive_target_rates(targets: DataFrame) -> DataFrame:
    """Return `get_max_target_rates` for the pairs with a positive target rate."""
    return get_max_target_rates(targets.filter(F.col("target_biscuits_per_hour") > 0))


def with_machine_type(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Add `machine_type` to rows aggregated by trimmed `machine`, using the first type in sort order, or 'Unknown' if missing."""
    machine_types = machines.groupBy(F.trim("machine_name").alias("machine")).agg(
        F.min("machine_type").alias("machine_type")
    )
    return df.join(machine_types, "machine", "left").fillna(
        {"machine_type": UNKNOWN_TYPE}
    )


def get_pack_sizes(products: DataFrame) -> DataFrame:
    """Return the largest (pallet, case, pack) unit counts per trimmed `product`, among rows where all three are positive."""
    size_columns = ["bsicuits_per_pallet", "biscuits_per_case", "biscuits_per_pack"]
    valid_products = products.filter(
        all_not_null(*size_columns) & (F.least(*size_columns) > 0)
    )
    max_sizes = valid_products.groupBy(F.trim("product_name").alias("product")).agg(
        F.max(F.struct(*size_columns)).alias("sizes")
    )
    return max_sizes.select("product", "sizes.*")


def cleaning_impact(fact: DataFrame) -> DataFrame:
    """Compute plant totals for all four combinations of `clean_fact` options with one shuffle of the fact table."""
    distinct_rows = count_by_key(trim_names(fact), FACT_COLUMNS).withColumn(
        "valid", (~violates_logic_rules()).cast("int")
    )
    occurrences = F.col("occurrences")
    is_valid = F.col("valid")
    weights_by_mode = {
        "none": occurrences,
        "drop_duplicates": F.lit(1),
        "drop_invalid": occurrences * is_valid,
        "drop_both": is_valid,
    }

    def build_totals(mode, weight):
        planned_min = sum_or_zero(weight * F.col("duration"), is_planned())
        downtime_min = sum_or_zero(weight * F.col("duration"), is_down())
        return {
            "cleaning": mode,
            "row_count": sum_or_zero(weight),
            "planned_min": planned_min,
            "downtime_min": downtime_min,
            "run_min": planned_min - downtime_min,
            "total_output": sum_or_zero(weight * F.col(TOTAL)),
            "good_output": sum_or_zero(weight * F.col(GOOD)),
        }

    return distinct_rows.agg(
        explode_rows(
            build_totals(mode, weight) for mode, weight in weights_by_mode.items()
        )
    )


def query_clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with trimmed names and register it as the temp view `fact_oee_cleaned`."""
    clean_fact(ParquetSource(spark, data_dir).fact).createOrReplaceTempView(
        CLEANED_VIEWS[FACT]
    )
    return spark.table(CLEANED_VIEWS[FACT])


def query_clean_target_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target speeds with trimmed names and register them as the temp view `dim_targetspeeds_cleaned`."""
    clean_target_speeds(ParquetSource(spark, data_dir).targets).createOrReplaceTempView(
        CLEANED_VIEWS[TARGETS]
    )
    return spark.table(CLEANED_VIEWS[TARGETS])


def query_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dropping duplicate or invalid records would affect the plant totals."""
    return cleaning_impact(ParquetSource(spark, data_dir).fact)
