"""Audit and profile the loaded tables. Data-quality findings are reported and never fail the job."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_or_zero
from lineworks.functions.rules import violates_logic_rules, logic_rules
from lineworks.jobs.reports import save_reports
from lineworks.operators import checks
from lineworks.operators.frames import (
    explode_rows,
    column,
    create_empty_dataframe,
    create_small_dataframe,
    union_all,
)
from lineworks.plans import defects, profiling
from lineworks.plans.scorecard import build_scorecard_from_profile
from lineworks.schema import (
    FACT,
    FACT_COLUMNS,
    MACHINES,
    MACHINE_PRODUCT_KEY,
    PRODUCTS,
    STAR_TABLES,
    get_table_schema,
)
from lineworks.sources.catalog import register_external_tables
from lineworks.sources.tables import Database, ParquetSource
from lineworks.workspace import materialize, run_concurrently, new_scratch_path

_FINDING_SCHEMA = "check_name string, table_name string, column_name string, found_value string, finding_count bigint"
# The dimension table referenced by each foreign key of the fact table.
_DIMENSION_TABLES = {"machine": MACHINES, "product": PRODUCTS}


def quality_audit_report(spark: SparkSession, database: str) -> DataFrame:
    """Run `audit_findings` on the tables of a catalog database."""
    return audit_findings(spark, Database(spark, database).star())


def audit_findings(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per finding: nulls, duplicates, invalid values, padded names and orphan keys.

    A table that does not exist is reported as `missing_table`, and the checks that depend on it are skipped.
    """
    missing_table_rows = [
        ("missing_table", table, None, None, None)
        for table in STAR_TABLES
        if table not in tables
    ]
    findings = [create_small_dataframe(spark, missing_table_rows, _FINDING_SCHEMA)]
    for table, df in tables.items():
        findings += (
            _fact_findings(df, tables)
            if table == FACT
            else _dimension_findings(table, df)
        )
    return union_all(findings)


def _to_findings(
    df: DataFrame, check: str, table: str, **columns: Column | str
) -> DataFrame:
    fields = {"check_name": check, "table_name": table, **columns}
    return df.select(*(F.lit(value).alias(name) for name, value in fields.items()))


def _padding_findings(table: str, df: DataFrame) -> DataFrame:
    padded_df = checks.padded_values(df, defects.NAME_COLUMNS[table])
    return _to_findings(
        padded_df,
        "padded_value",
        table,
        column_name=F.col("column_name"),
        found_value=F.col("value"),
    )


def _dimension_findings(table: str, df: DataFrame) -> Iterator[DataFrame]:
    null_counts_df = checks.null_profile({table: df}).filter(F.col("null_count") > 0)
    yield _to_findings(
        null_counts_df,
        "null_values",
        table,
        column_name=F.col("column_name"),
        finding_count=F.col("null_count"),
    )
    for key in defects.NAME_COLUMNS.get(table, []):
        finding_columns = {
            "column_name": key,
            "found_value": F.col(key),
            "finding_count": F.col("occurrences"),
        }
        yield _to_findings(
            checks.find_duplicate_keys(df, [key]),
            "duplicate_key",
            table,
            **finding_columns,
        )
        yield _padding_findings(table, df)


def _fact_findings(
    fact: DataFrame, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield fact table findings. All counts share the duplicate-detection pass; other checks use distinct names."""
    occurrences = F.col("occurrences")
    counts = [
        ("duplicate_groups", None, F.count_if(occurrences > 1)),
        *(
            (rule, None, sum_or_zero(occurrences, is_violated))
            for rule, is_violated in logic_rules().items()
        ),
        *(
            ("null_values", name, sum_or_zero(occurrences, column(name).isNull()))
            for name in fact.columns
        ),
    ]
    findings_expr = explode_rows(
        {
            "check_name": check,
            "table_name": FACT,
            "column_name": name,
            "finding_count": count,
        }
        for check, name, count in counts
    )
    is_finding = (F.col("finding_count") > 0) | (F.col("check_name") != "null_values")
    yield checks.count_by_key(fact, fact.columns).agg(findings_expr).filter(is_finding)

    pairs_df = materialize(fact.select(*MACHINE_PRODUCT_KEY).distinct())
    yield _padding_findings(FACT, pairs_df)
    for name, dimension_table in _DIMENSION_TABLES.items():
        if dimension_table in tables:
            orphans_df = checks.find_orphan_keys(
                pairs_df, name, tables[dimension_table], f"{name}_name"
            )
            yield _to_findings(
                orphans_df, "orphan", FACT, column_name=name, found_value=F.col(name)
            )


def profiling_report_run(
    spark: SparkSession, database: str, output_dir: str
) -> DataFrame:
    """Save the eighteen profiling and audit reports under `output_dir` and return their row counts.

    A missing table is omitted from the schema report and treated as empty by the other reports.
    """
    existing_tables = Database(spark, database).star()
    tables = {
        table: create_empty_dataframe(spark, get_table_schema(table))
        for table in STAR_TABLES
    } | existing_tables
    fact = tables[FACT]
    machines = tables[MACHINES]
    products = tables[PRODUCTS]
    # Materialize the inputs that several reports share: machine-product aggregates, duplicates and invalid records.
    shared_dfs = [
        profiling.build_pair_profile(fact),
        defects.duplicate_rows(fact),
        fact.filter(violates_logic_rules()),
    ]
    profile_df, duplicates_df, invalid_df = run_concurrently(
        spark, materialize, shared_dfs
    )
    record_count = sum_or_zero("records")
    reports = {
        "fact_rows": fact,
        "quality_scorecard": build_scorecard_from_profile(
            profile_df, duplicates_df, machines, products
        ),
        "duplicate_rows": duplicates_df,
        "primary_key_candidates": defects.primary_key_candidates(tables),
        "fact_overview": profiling.fact_overview(profile_df, record_count),
        "machine_activity": profiling.machine_activity(profile_df, record_count),
        "product_quality": profiling.product_quality(profile_df),
        "fact_null_counts": profile_df.agg(
            *(
                sum_or_zero(f"null_{name}").alias(f"null_{name}")
                for name in FACT_COLUMNS
            )
        ),
        "invalid_time_rows": defects.invalid_time_rows(invalid_df),
        "good_exceeds_total_rows": defects.good_exceeds_total_rows(invalid_df),
        "negative_output_rows": defects.negative_output_rows(invalid_df),
        "orphan_machines": defects.orphan_machines(profile_df, machines),
        "orphan_products": defects.orphan_products(profile_df, products),
        "padding_status": defects.padding_status(profile_df),
        "duplicate_machine_keys": defects.duplicate_machine_keys(machines),
        "duplicate_product_keys": defects.duplicate_product_keys(products),
        "casing_variants": defects.casing_variants(products),
        "schema_report": profiling.schema_report(spark, existing_tables),
    }
    return create_small_dataframe(
        spark,
        save_reports(spark, reports, output_dir).items(),
        "report_name string, row_count bigint",
    )


def query_quality_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every data-quality finding in the four tables."""
    return quality_audit_report(
        spark, register_external_tables(ParquetSource(spark, data_dir))
    )


def query_profiling_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the eighteen profiling reports and count their rows."""
    return profiling_report_run(
        spark,
        register_external_tables(ParquetSource(spark, data_dir)),
        new_scratch_path(spark, "reports"),
    )
