"""Command-line interface. Run with `python -m lineworks <command>` or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lineworks.jobs import (
    audit,
    checkup,
    history,
    incremental,
    load,
    publish,
    refresh,
    validate,
    verify,
)
from lineworks.plans.cleaning import clean_fact, clean_target_speeds
from lineworks.queries import all_queries
from lineworks.schema import CHANGES, FACT, get_table_schema
from lineworks.session import build_session
from lineworks.sources.csv_files import csv_scan
from lineworks.sources.partitioned import read_stored_table
from lineworks.sources.streams import small_splits
from lineworks.sources.tables import Database, ParquetSource
from lineworks.streaming import alerts, boards, corrections, ingest

MAX_DISPLAY_ROWS = 50
# Streaming jobs whose tasks sort their entire input.
_SORTING_STREAMS = {"dedup_records", "correction_deltas"}

# Streaming jobs by name. Each takes the input source, plus its output directory and trigger interval as keywords.
_STREAM_JOBS: dict[str, Callable] = {
    "csv_ingest": lambda source, **kwargs: ingest.ingest_csv_files(
        source.spark, source.folder, **kwargs
    ),
    "dedup_records": lambda source, **kwargs: ingest.deduplicate_records(
        source.stream(FACT), **kwargs
    ),
    "hourly_output": lambda source, **kwargs: boards.track_hourly_output(
        source.stream(FACT), **kwargs
    ),
    "current_state": lambda source, **kwargs: boards.track_current_state(
        source.stream(FACT), **kwargs
    ),
    "machine_performance": lambda source, **kwargs: boards.track_machine_performance(
        source.stream(FACT), source.targets, **kwargs
    ),
    "quality_monitor": lambda source, **kwargs: alerts.monitor_quality(
        source.stream(FACT), **kwargs
    ),
    "long_stop_alerts": lambda source, **kwargs: alerts.alert_on_long_stops(
        source.stream(FACT), **kwargs
    ),
    "apply_changes": lambda source, **kwargs: corrections.track_changed_records(
        source.stream(CHANGES), **kwargs
    ),
    "correction_deltas": lambda source, **kwargs: corrections.match_corrections(
        source.stream(FACT), source.stream(CHANGES), **kwargs
    ),
}

_ARGUMENTS = {
    "export": {
        "help": "folder with the sub-folders fact, machine, product and target_speeds of CSV files"
    },
    "database": {"help": "database in the Spark catalog"},
    "url": {"help": "JDBC address"},
    "output": {"help": "folder to write to"},
    "figures": {
        "help": "CSV file of scope, subject, measure, shown_value and decimals"
    },
    "log": {"help": "folder of the stored log"},
    "history": {"help": "folder of the stored history"},
    "table": {
        "help": "folder of a stored table, such as a summary or <stream folder>/table"
    },
    "model": {"help": "database to publish the dashboard's tables in"},
    "time": {
        "help": "a time of receipt, such as 2024-03-31T18:00",
        "type": datetime.fromisoformat,
    },
    "changes": {"help": "Parquet table of changes"},
    "records": {"help": "CSV files of exported records"},
    "first": {"help": "first start date to replace", "type": date.fromisoformat},
    "last": {"help": "last start date to replace", "type": date.fromisoformat},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "tables": {
        "help": "folder of <table>.parquet inputs; for csv_ingest, of CSV files"
    },
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "a name that `list` shows",
    },
    "stream": {"choices": sorted(_STREAM_JOBS)},
    "--sheet": {
        "help": "where a sheet lies within the export instead, such as fact='*Log.csv'; may be repeated",
        "metavar": "SHEET=GLOB",
        "type": lambda text: text.partition("=")[::2],
        "action": "append",
    },
    "--hand-edited": {
        "help": "allow line breaks in quoted cells, and columns in any order",
        "action": "store_true",
    },
    "--summary": {
        "help": "folder of a machine-day summary to keep in step with the log"
    },
    "--every": {
        "help": "interval such as '1 minute'; without it, work off the backlog and end"
    },
    "--save": {
        "help": f"write the whole result here as Parquet, not {MAX_DISPLAY_ROWS} rows to the screen"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lineworks", description="Load, audit and measure a machine-state log."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for argument in (*arguments, "--save"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    subparsers.add_parser("list", help="List the queries and what each is for.")
    add_command(
        "load",
        "Load a CSV export into catalog tables.",
        "export",
        "database",
        "--sheet",
        "--hand-edited",
    )
    add_command(
        "load-external",
        "Load a CSV export into a JDBC database and read it back.",
        "export",
        "url",
        "--sheet",
    )
    add_command("audit", "List every data-quality finding.", "database")
    add_command(
        "checkup",
        "Audit and measure the tables of a JDBC database where they lie.",
        "url",
        "output",
    )
    add_command("publish", "Publish keyed tables for a dashboard.", "database", "model")
    add_command("profile", "Save the eighteen profiling reports.", "database", "output")
    add_command(
        "verify",
        "Save the four measure reports and check that they agree.",
        "database",
        "output",
    )
    add_command(
        "reconcile",
        "Compare the measures with a dashboard's figures.",
        "database",
        "figures",
    )
    add_command(
        "refresh",
        "Load an export, then save its scorecard and measures.",
        "export",
        "database",
        "--sheet",
    )
    add_command(
        "validate",
        "Split the log into accepted rows and a quarantine.",
        "database",
        "output",
    )
    add_command(
        "store",
        "Start a date-partitioned log from the loaded one.",
        "database",
        "log",
        "--summary",
    )
    add_command(
        "merge",
        "Apply changes to the stored log.",
        "log",
        "changes",
        "quarantine",
        "--summary",
    )
    add_command(
        "reload",
        "Replace some stored days.",
        "log",
        "records",
        "first",
        "last",
        "quarantine",
        "--summary",
    )
    add_command("records", "Read the stored log.", "log")
    add_command(
        "read",
        "Read a stored summary, or a table that a stream keeps current.",
        "table",
    )
    add_command(
        "history-start",
        "Start a history of versions from the loaded log.",
        "database",
        "history",
    )
    add_command(
        "history-add",
        "Add a delivery of changes to the history.",
        "history",
        "changes",
        "quarantine",
    )
    add_command(
        "as-of", "Give the log as it stood at an earlier time.", "history", "time"
    )
    add_command(
        "query",
        "Run any report, model or job on a folder of Parquet tables.",
        "query",
        "tables",
    )
    add_command(
        "stream",
        "Start or resume a streaming job.",
        "stream",
        "tables",
        "output",
        "--every",
    )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database(spark, args.database) if "database" in args else None
    manifest = load.star_manifest(**dict(vars(args).get("sheet") or []))
    match args.command:
        case "load":
            job = (
                load.load_multiline_export
                if args.hand_edited
                else load.load_star_schema
            )
            return job(spark, args.export, manifest, args.database)
        case "load-external":
            return load.load_external_database(spark, args.export, args.url, manifest)
        case "audit":
            return audit.quality_audit_report(spark, args.database)
        case "checkup":
            return checkup.external_database_checkup(spark, args.url, args.output)
        case "publish":
            return publish.publish_reporting_model(database, args.model)
        case "profile":
            return audit.profiling_report_run(spark, args.database, args.output)
        case "verify":
            return verify.measure_verification_run(spark, args.database, args.output)
        case "reconcile":
            cleaned_dfs = clean_fact(database.fact), clean_target_speeds(
                database.targets
            )
            return verify.dashboard_reconciliation(
                *cleaned_dfs, verify.read_dashboard_figures(spark, args.figures)
            )
        case "refresh":
            return refresh.export_to_measures_refresh(
                spark, args.export, args.database, manifest
            )
        case "validate":
            return validate.fact_validate_quarantine(
                database.fact, database.machines, database.products, args.output
            )
        case "store":
            fact_table = incremental.store_fact(database.fact, args.log)
            if args.summary:
                incremental.store_summary(fact_table.read(), args.summary)
            return incremental.daily_totals(fact_table.read())
        case "merge":
            fact_table = incremental.FactTable(spark, args.log)
            changes = spark.read.parquet(args.changes)
            incremental.merge_changes(fact_table, changes, args.quarantine)
            if args.summary:
                incremental.refresh_summary(
                    incremental.get_summary_table(spark, args.summary),
                    fact_table.read,
                    changes,
                )
            return incremental.daily_totals(fact_table.read())
        case "reload":
            fact_table = incremental.FactTable(spark, args.log)
            export_df = csv_scan(spark, args.records, get_table_schema(FACT))
            incremental.reload_days(
                fact_table, export_df, args.first, args.last, args.quarantine
            )
            if args.summary:
                summary = incremental.get_summary_table(spark, args.summary)
                incremental.refresh_summary_days(
                    summary, fact_table, args.first, args.last
                )
            return incremental.daily_totals(fact_table.read())
        case "records":
            return incremental.FactTable(spark, args.log).read()
        case "read":
            return read_stored_table(spark, args.table)
        case "history-start":
            history.HistoryTable(spark, args.history).start(database.fact)
            return history.HistoryTable(spark, args.history).versions()
        case "history-add":
            history.HistoryTable(spark, args.history).add(
                spark.read.parquet(args.changes), args.quarantine
            )
            return history.HistoryTable(spark, args.history).versions()
        case "as-of":
            return history.HistoryTable(spark, args.history).as_of(args.time)
        case "stream":
            with (
                small_splits(spark)
                if args.stream in _SORTING_STREAMS
                else nullcontext()
            ):
                return _STREAM_JOBS[args.stream](
                    ParquetSource(spark, args.tables),
                    folder=args.output,
                    every=args.every,
                ).result()
        case _:
            return all_queries()[args.query](spark, args.tables)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:28} {query.__doc__}\n"
                for name, query in sorted(all_queries().items())
            ),
            end="",
        )
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lineworks").setLevel(logging.INFO)
    # Catalog tables must persist across runs, so commands that take a database use the Hive metastore.
    spark = spark or build_session(
        settings=(
            {"spark.sql.catalogImplementation": "hive"} if "database" in args else {}
        )
    )
    result_df = _run_command(spark, args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
