"""Reconcile the headline measures across reports and against dashboard values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_or_zero
from lineworks.functions.states import is_down, is_planned
from lineworks.jobs.reports import unpivot_reports, read_saved_reports, save_reports
from lineworks.operators.frames import union_all
from lineworks.operators.skew import join_lookup
from lineworks.plans import measures
from lineworks.plans.cleaning import (
    CLEANED_VIEWS,
    clean_fact,
    clean_target_speeds,
    create_cleaned_views,
)
from lineworks.schema import DASHBOARD, FACT, TARGETS, get_table_schema
from lineworks.sources.catalog import register_external_tables, read_catalog_table
from lineworks.sources.csv_files import apply_schema, normalize_column_names, read_cells
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, new_scratch_path

# Comfortably covers the floating-point error from summing the same doubles in a different order.
RELATIVE_TOLERANCE = 1e-9
# Lets a value exactly on a rounding boundary match the displayed value despite floating-point error.
ROUNDING_TOLERANCE = 1e-12
FIGURE_KEY = ["scope", "subject", "measure"]
_SUMMED_MEASURES = ["planned_min", "downtime_min", "total_output", "good_output"]


def build_measure_reports(
    clean_df: DataFrame, clean_targets: DataFrame
) -> dict[str, DataFrame]:
    return {
        "oee_totals": measures.oee_totals(clean_df),
        "output_by_category": measures.output_by_category(clean_df),
        "machine_performance": measures.machine_performance(clean_df, clean_targets),
        "downtime_breakdown": measures.downtime_breakdown(clean_df),
    }


def build_measure_reports_from_views(
    spark: SparkSession, database: str
) -> dict[str, DataFrame]:
    """Create the cleaned views in `database` and build the four measure reports from them."""
    create_cleaned_views(spark, database)
    return build_measure_reports(
        *(
            read_catalog_table(spark, database, CLEANED_VIEWS[table])
            for table in (FACT, TARGETS)
        )
    )


def measure_verification_run(
    spark: SparkSession, database: str, output_dir: str
) -> DataFrame:
    """Save the four measure reports under `output_dir`, then reconcile the saved totals.

    Each plant total is recomputed from the per-state and per-machine reports. Duplicate machine/product keys
    in the target speeds inflate the per-machine value; this is reported as `agrees = false` and does not raise.
    """
    reports = build_measure_reports_from_views(spark, database)
    save_reports(spark, reports, output_dir)
    saved_reports = read_saved_reports(reports, output_dir)
    minutes = F.col("total_minutes")
    sources = {
        "plant_value": saved_reports["oee_totals"],
        "state_value": saved_reports["output_by_category"].withColumns(
            {
                "planned_min": F.when(is_planned(), minutes),
                "downtime_min": F.when(is_down(), minutes),
            }
        ),
        "machine_value": saved_reports["machine_performance"],
    }

    def compute_totals(source: str) -> DataFrame:
        totals_df = sources[source].agg(
            *(sum_or_zero(name).cast("double").alias(name) for name in _SUMMED_MEASURES)
        )
        totals_df = totals_df.withColumn(
            "run_min", F.col("planned_min") - F.col("downtime_min")
        )
        return totals_df.unpivot([], totals_df.columns, "measure", source)

    comparison_df = (
        union_all(map(compute_totals, sources))
        .groupBy("measure")
        .agg(*(F.max(name).alias(name) for name in sources))
    )
    tolerance = RELATIVE_TOLERANCE * F.greatest(F.abs("plant_value"), F.lit(1))
    return comparison_df.withColumn(
        "agrees", F.greatest(*sources) - F.least(*sources) <= tolerance
    )


def recompute_figures(clean_df: DataFrame, clean_targets: DataFrame) -> DataFrame:
    """Recompute the four measure reports and unpivot them to `scope, subject, measure, recomputed_value`.

    `scope` is `plant`, `state` or `machine`, and `subject` is the state label or machine name.
    """
    report_name = F.col("report_name")
    scope = F.when(report_name == "output_by_category", "state").when(
        report_name == "machine_performance", "machine"
    )
    return unpivot_reports(build_measure_reports(clean_df, clean_targets)).select(
        scope.otherwise("plant").alias("scope"),
        "subject",
        "measure",
        F.col("figure").alias("recomputed_value"),
    )


def read_dashboard_figures(spark: SparkSession, path: str) -> DataFrame:
    """Read dashboard figures from a CSV export. The `figure_id` column is optional."""
    raw_df = normalize_column_names(read_cells(spark, path))
    if "figure_id" not in map(str.lower, raw_df.columns):
        raw_df = raw_df.withColumn("figure_id", F.lit(None).cast("string"))
    return apply_schema(raw_df, get_table_schema(DASHBOARD))


def dashboard_reconciliation(
    clean_df: DataFrame, clean_targets: DataFrame, dashboard_df: DataFrame
) -> DataFrame:
    """Compare the recomputed figures with a dashboard's `figure_id, scope, subject, measure, shown_value, decimals`.

    Returns one row per dashboard row, plus a `NOT_SHOWN` row for each recomputed figure missing from the dashboard.
    A dashboard figure is `NOT_COMPUTED` if it is missing from the reports. It is a `MATCH` if both values are null or
    differ by at most half a unit in the last displayed decimal place (null `decimals` means 0), and a `MISMATCH`
    otherwise. Dashboard machine names are trimmed; all other strings must match exactly.
    """
    subject = F.when(F.col("scope") == "machine", F.trim("subject")).otherwise(
        F.col("subject")
    )
    # A struct key makes the join null-safe, so plant-level rows match despite their null subject.
    join_key = F.struct(*FIGURE_KEY).alias("figure")
    actual_df = dashboard_df.withColumn("subject", subject).select(
        "figure_id", join_key, "shown_value", "decimals"
    )
    expected_df = recompute_figures(clean_df, clean_targets).select(
        join_key, "recomputed_value", F.lit(True).alias("computed")
    )
    expected_df = materialize(expected_df)

    recomputed_value = F.col("recomputed_value")
    shown_value = F.col("shown_value")
    tolerance = 0.5 * F.pow(
        10.0, -F.zeroifnull("decimals")
    ) + ROUNDING_TOLERANCE * F.abs(recomputed_value)
    status = (
        F.when(F.col("computed").isNull(), "NOT_COMPUTED")
        .when(
            shown_value.eqNullSafe(recomputed_value)
            | (F.abs(shown_value - recomputed_value) <= tolerance),
            "MATCH",
        )
        .otherwise("MISMATCH")
    )
    shown_df = join_lookup(actual_df, expected_df, ["figure"]).withColumn(
        "status", status
    )
    not_shown_df = expected_df.join(
        actual_df.select("figure").distinct(), "figure", "left_anti"
    )
    comparison_df = union_all(
        [shown_df, not_shown_df.withColumn("status", F.lit("NOT_SHOWN"))]
    )
    return comparison_df.select(
        "figure_id", "figure.*", shown_value, recomputed_value, "status"
    )


def query_measure_verification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the measure reports and check that their totals agree."""
    return measure_verification_run(
        spark,
        register_external_tables(ParquetSource(spark, data_dir)),
        new_scratch_path(spark, "reports"),
    )


def query_dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dashboard figure with the value recomputed from the fact table."""
    tables = ParquetSource(spark, data_dir)
    clean_df = clean_fact(tables.fact)
    clean_targets = clean_target_speeds(tables.targets)
    return dashboard_reconciliation(clean_df, clean_targets, tables.read(DASHBOARD))
