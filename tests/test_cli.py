"""End-to-end tests for the command-line interface."""

import pytest

from lineworks.cli import main
from lineworks.queries import all_queries
from lineworks.sources.catalog import create_scratch_database
from lineworks.sources.jdbc import get_jdbc_url
from lineworks.specs import render_spec_sql
from tests.comparison import assert_matches_sql
from tests.samples import write_sheet


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_list_shows_description_for_every_query(run):
    lines = run("list").splitlines()
    assert len(lines) == len(all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_pipeline_from_export_to_reports(spark, run, tmp_path, awkward_plant):
    export_dir = tmp_path / "export"
    database = create_scratch_database(spark)
    fact_dir = write_sheet(
        export_dir, "fact", "Oven ,3/1/24 8:00,3/1/24 9:00,60,540,500,Producing,Wafer"
    )
    write_sheet(export_dir, "machine", "Oven ,Baking")
    write_sheet(export_dir, "product", "Wafer,8,2,4,2")
    write_sheet(export_dir, "target_speeds", "Oven ,Wafer,600")
    (tmp_path / "figures.csv").write_text(
        "scope,subject,measure,shown_value,decimals\nplant,,run_min,61,0"
    )

    assert run("load", export_dir, database).count("LOADED") == 4
    assert "multiline_count" in run("load", export_dir, database, "--hand-edited")
    assert "machine_type" in run(
        "load-external", export_dir, url := get_jdbc_url(spark)
    )
    assert "planned_min" in run("checkup", url, tmp_path / "checkup")
    assert "Baking" in run("publish", database, create_scratch_database(spark))
    assert "padded_value" in run("audit", database)
    assert "casing_variants" in run("profile", database, tmp_path / "profile")
    assert run("verify", database, tmp_path / "measures").count("true") == 5
    assert run("reconcile", database, tmp_path / "figures.csv").count("MISMATCH") == 1
    assert "0.9" in run("refresh", export_dir, database)
    assert "accepted" in run("validate", database, tmp_path / "validated")
    summary_args = ("--summary", tmp_path / "summary")
    changes_path = f"{awkward_plant}/fact_changes.parquet"
    assert "2024-03-01" in run("store", database, tmp_path / "log", *summary_args)
    assert "2024-03-20" in run(
        "merge", tmp_path / "log", changes_path, tmp_path / "keyless", *summary_args
    )
    date_range = "2024-03-20", "2024-03-21"
    assert "2024-03-20" not in run(
        "reload",
        tmp_path / "log",
        fact_dir,
        *date_range,
        tmp_path / "strays",
        *summary_args,
    )
    run("read", tmp_path / "summary", "--save", tmp_path / "days")
    run("records", tmp_path / "log", "--save", tmp_path / "records")
    (summary_record_count,) = (
        spark.read.parquet(str(tmp_path / "days")).groupBy().sum("record_count").first()
    )
    assert summary_record_count == spark.read.parquet(str(tmp_path / "records")).count()
    assert "Wafer" in run("history-start", database, tmp_path / "history")
    run("history-add", tmp_path / "history", changes_path, tmp_path / "keyless")
    assert run("as-of", tmp_path / "history", "1960-01-01T00:00").count("Oven") == 1


def test_load_accepts_custom_glob_for_known_sheets_only(spark, run, tmp_path):
    (tmp_path / "Week 9 - Machines.csv").write_text(
        "Machine Name,Machine Type\nOven ,Baking"
    )
    output = run(
        "load",
        tmp_path,
        create_scratch_database(spark),
        "--sheet",
        "machine=*Machines.csv",
    )
    assert (output.count("LOADED"), output.count("SKIPPED")) == (1, 3)
    with pytest.raises(ValueError, match="machines"):
        run("load", tmp_path, "unused", "--sheet", "machines=*.csv")


@pytest.mark.parametrize(
    "command", [("query", "stream_current_state"), ("stream", "current_state")]
)
def test_results_can_be_saved(spark, run, tmp_path, awkward_plant, command):
    job_dir_args = [tmp_path / "job"] if command[0] == "stream" else []
    run(*command, awkward_plant, *job_dir_args, "--save", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        awkward_plant,
        render_spec_sql("stream_current_state"),
    )
