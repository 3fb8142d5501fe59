"""Helpers to write, read and unpivot reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lineworks.operators.frames import union_all
from lineworks.schema import STATE
from lineworks.workspace import run_concurrently

# The key column of each multi-row report. Reports not listed here have a single row.
SUBJECT_COLUMNS = {
    "quality_scorecard": "check_name",
    "output_by_category": STATE,
    "machine_performance": "machine",
}


def save_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], reports_dir: str
) -> dict[str, int]:
    """Overwrite `<reports_dir>/<name>` with each report as Parquet and return the row counts."""

    def write_report(name: str) -> int:
        metrics = Observation()
        reports[name].observe(metrics, F.count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(f"{reports_dir}/{name}")
        return metrics.get["rows"]

    return dict(zip(reports, run_concurrently(spark, write_report, reports)))


def read_saved_reports(
    reports: Mapping[str, DataFrame], reports_dir: str
) -> dict[str, DataFrame]:
    """Read the reports written by `save_reports`, using the schemas of `reports`."""
    return {
        name: df.sparkSession.read.schema(df.schema).parquet(f"{reports_dir}/{name}")
        for name, df in reports.items()
    }


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports' numeric columns to `report_name, subject, measure, figure`, keeping null values."""

    def unpivot_report(name: str, report_df: DataFrame) -> DataFrame:
        subject = (
            F.col(SUBJECT_COLUMNS[name])
            if name in SUBJECT_COLUMNS
            else F.lit(None).cast("string")
        )
        measures = (
            field.name
            for field in report_df.schema
            if isinstance(field.dataType, NumericType)
        )
        value_cols = (
            F.col(measure).cast("double").alias(measure) for measure in measures
        )
        wide_df = report_df.select(
            F.lit(name).alias("report_name"), subject.alias("subject"), *value_cols
        )
        return wide_df.unpivot(["report_name", "subject"], None, "measure", "figure")

    return union_all(
        unpivot_report(name, report_df) for name, report_df in reports.items()
    )
