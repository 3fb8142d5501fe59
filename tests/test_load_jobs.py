"""Load, audit and refresh jobs: their outputs, and how they handle missing inputs and failures."""

import logging

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lineworks.jobs import publish, refresh, validate, verify
from lineworks.plans import cleaning, measures
from lineworks.plans.profiling import schema_report
from lineworks.schema import FACT, FACT_COLUMNS, MACHINES, TARGETS
from lineworks.sources import catalog, jdbc
from lineworks.sources.tables import Database, ParquetSource
from lineworks.specs import render_spec_sql
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import create_table_df, record, write_sheet


@pytest.fixture
def database(spark):
    return catalog.create_scratch_database(spark)


@pytest.fixture
def export(tmp_path):
    """Create an export directory without the product sheet."""
    export_dir = tmp_path / "export"
    write_sheet(
        export_dir,
        "fact",
        *["Oven ,3/1/24 8:00,3/1/24 9:00,60,540,500,Producing,Wafer"] * 4,
        "Oven ,soon",
    )
    write_sheet(export_dir, "machine", "Oven ,Baking")
    write_sheet(export_dir, "target_speeds", "Oven ,Wafer,600")
    return export_dir


def test_overwrite_table_replaces_data_and_schema(spark, database):
    assert (
        catalog.overwrite_table(spark.range(5), database, "things", stamp="first") == 5
    )
    assert catalog.get_table_stamp(spark, database, "things") == "first"
    assert (
        catalog.overwrite_table(
            spark.range(2).select(F.lit("x").alias("name")), database, "things"
        )
        == 2
    )
    assert to_tuples(catalog.read_catalog_table(spark, database, "things")) == [
        ("x",),
        ("x",),
    ]
    assert catalog.get_table_stamp(spark, database, "things") is None


def test_overwrite_table_preserves_files_not_registered_in_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE occupied LOCATION '{tmp_path}'")
    spark.range(3).write.parquet(str(tmp_path / "things"))
    for row_count in (5, 6, 7):
        catalog.overwrite_table(spark.range(row_count), "occupied", "things")
        assert (
            catalog.read_catalog_table(spark, "occupied", "things").count() == row_count
        )
    assert spark.read.parquet(str(tmp_path / "things")).count() == 3


def test_overwrite_table_alternates_blue_green_directories_under_database_location(
    spark, tmp_path
):
    spark.sql(f"CREATE DATABASE spaced LOCATION '{tmp_path}/plant data'")
    for row_count in (1, 2, 3):
        catalog.overwrite_table(spark.range(row_count), "spaced", "things")
    assert {path.name for path in (tmp_path / "plant data").iterdir()} == {
        "things.blue",
        "things.green",
    }


def test_schema_report_includes_declared_varchar_lengths(spark, database):
    spark.sql(
        f"CREATE TABLE {database}.{MACHINES} (machine_name VARCHAR(40), machine_type STRING) USING parquet"
    )
    assert to_tuples(schema_report(spark, Database(spark, database).star())) == [
        (MACHINES, "machine_name", "string", 40, 1),
        (MACHINES, "machine_type", "string", None, 2),
    ]


@pytest.mark.parametrize("table", [FACT, MACHINES])
def test_jdbc_round_trip_preserves_schema_and_rows(spark, awkward_plant, table):
    source_df = ParquetSource(spark, awkward_plant).read(table)
    url = jdbc.get_jdbc_url(spark)
    for _ in range(2):
        jdbc.write_jdbc_table(source_df, url, table)
    result_df = jdbc.read_jdbc_table(spark, url, table)
    assert (
        result_df.dtypes == source_df.dtypes
        and result_df.select(F.spark_partition_id()).distinct().count() > 1
    )
    assert_same_rows(result_df, source_df)


def test_jdbc_write_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    original_write = DataFrameWriter.jdbc
    attempts = []

    def write_twice_on_first_attempt(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if not attempts:
            original_write(writer, url, table, "append", properties)
        attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice_on_first_attempt)
    url = jdbc.get_jdbc_url(spark)
    jdbc.write_jdbc_table(spark.range(5), url, "things")
    assert (
        len(attempts) == 2 and jdbc.read_jdbc_table(spark, url, "things").count() == 5
    )


def test_refresh_reprocesses_changed_export(spark, export, database):
    assert (
        refresh.export_to_measures_refresh(spark, str(export), database)
        .first()
        .performance
        == 0.9
    )
    write_sheet(export, "target_speeds", "Oven ,Wafer,1080")
    assert (
        refresh.export_to_measures_refresh(spark, str(export), database)
        .first()
        .performance
        == 0.5
    )
    assert catalog.read_catalog_table(spark, database, "quality_scorecard").count() == 7


def test_validation_accounts_for_every_row_and_accepts_its_own_output(
    spark, awkward_plant, tmp_path
):
    source = ParquetSource(spark, awkward_plant)
    for _ in range(2):
        validate.fact_validate_quarantine(
            source.fact, source.machines, source.products, str(tmp_path)
        )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        *FACT_COLUMNS
    )
    assert_same_rows(
        cleaning.trim_names(source.fact.exceptAll(quarantine_df)), accepted_df
    )
    revalidated_df = validate.fact_validate_quarantine(
        accepted_df, source.machines, source.products, str(tmp_path / "again")
    )
    assert {row.verdict for row in revalidated_df.collect()} == {"accepted"}


def test_reconciliation_tolerates_only_display_rounding(spark, tmp_path):
    # These dashboard figures are synthetic. The actual performance is 6/7.
    (tmp_path / "figures.csv").write_text(
        "Scope,Subject,Measure,Shown Value,Decimals\n"
        "machine,Oven,performance,0.86,2\n"
        "machine,Oven,expected_output,700.1,1\n"
        "machine,Ghost,performance,1,2\n"
        "plant,,planned_min,60,\n"
        "plant,,cc_share,,2\n"
        "state,Producing,good_output,,0\n"
    )
    reconciliation_df = verify.dashboard_reconciliation(
        create_table_df(spark, FACT, [record()]),
        create_table_df(spark, TARGETS, [("Oven", "Wafer", 700)]),
        verify.read_dashboard_figures(spark, str(tmp_path)),
    )
    statuses = {
        (row.subject, row.measure): row.status for row in reconciliation_df.collect()
    }
    assert len(statuses) == 21
    assert {
        figure: status for figure, status in statuses.items() if status != "NOT_SHOWN"
    } == {
        ("Oven", "performance"): "MATCH",
        ("Oven", "expected_output"): "MISMATCH",
        ("Ghost", "performance"): "NOT_COMPUTED",
        (None, "planned_min"): "MATCH",
        (None, "cc_share"): "MATCH",
        ("Producing", "good_output"): "MISMATCH",
    }


def test_reconciliation_detects_incorrect_formula(spark, small_plant, monkeypatch):
    def count_downtime_matches() -> int:
        reconciliation_df = verify.query_dashboard_reconciliation(spark, small_plant)
        return reconciliation_df.filter(
            "measure = 'downtime_min' AND status = 'MATCH'"
        ).count()

    baseline_matches = count_downtime_matches()
    monkeypatch.setattr(measures, "is_down", measures.is_planned)
    assert count_downtime_matches() < baseline_matches / 2


def test_unreachable_database_raises_instead_of_appearing_empty(spark):
    with pytest.raises(Exception, match="not found"):
        jdbc.JdbcSource(
            spark, jdbc.get_jdbc_url(spark).removesuffix(";create=true")
        ).star()


def test_republish_replaces_model_unless_key_integrity_check_fails(
    spark, awkward_plant, database, monkeypatch
):
    source = ParquetSource(spark, awkward_plant)
    for _ in range(2):
        publish.publish_reporting_model(source, database)
    machines_df = catalog.read_catalog_table(spark, database, "model_machine")
    assert {None, "", "Unused", "Slow"} <= {
        row.machine for row in machines_df.collect()
    }
    monkeypatch.setattr(
        publish, "key_of", lambda name: F.lower(name).alias(f"{name}_key")
    )
    with pytest.raises(
        publish.ModelIntegrityError,
        match="model_fact.machine_key.*the key of model_machine",
    ):
        publish.publish_reporting_model(source, database)
    assert_matches_sql(
        publish.describe_model(spark, database),
        awkward_plant,
        render_spec_sql("publish_reporting_model"),
    )
