"""Resumable refresh of the star schema tables, quality scorecard and measure reports from a CSV export."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.jobs.load import STAR_MANIFEST, ManifestEntry
from lineworks.jobs.verify import build_measure_reports_from_views
from lineworks.operators.frames import create_empty_dataframe
from lineworks.plans.scorecard import quality_scorecard
from lineworks.schema import get_table_schema
from lineworks.sources.catalog import (
    create_scratch_database,
    overwrite_table,
    read_catalog_table,
    get_table_stamp,
)
from lineworks.sources.csv_files import NoFilesError
from lineworks.sources.line_archive import unpack_export
from lineworks.sources.tables import Database, ParquetSource
from lineworks.workspace import run_concurrently

log = logging.getLogger(__name__)


def compute_export_fingerprint(
    spark: SparkSession, export_dir: str, manifest: Sequence[ManifestEntry]
) -> str:
    """Hash the manifest and file metadata to detect added, removed or modified files without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(export_dir)
    )
    file_hash = F.xxhash64(
        "path", "length", "modificationTime", F.lit(repr(tuple(manifest)))
    )
    file_count, digest = files_df.agg(F.count("*"), F.hex(F.bit_xor(file_hash))).first()
    return f"{file_count}-{digest}"


def export_to_measures_refresh(
    spark: SparkSession,
    export_dir: str,
    database: str,
    manifest: Sequence[ManifestEntry] = STAR_MANIFEST,
) -> DataFrame:
    """Overwrite the star schema tables, `quality_scorecard` and the four measure reports in `database`.

    Each table is fully replaced and tagged with the export's fingerprint, so a rerun after an interruption
    rebuilds only the tables without that fingerprint. A table with no source files keeps its existing data.
    Failed scorecard checks do not abort the run. Returns the saved `machine_performance` table.
    """
    fingerprint = compute_export_fingerprint(spark, export_dir, manifest)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = Database(spark, database)

    def refresh_stale_tables(loaders: Mapping[str, Callable[[], DataFrame]]) -> None:
        def write_table(table: str) -> None:
            try:
                overwrite_table(loaders[table](), database, table, fingerprint)
            except NoFilesError as error:
                log.warning("Not refreshing %s: there is no file at %s.", table, error)
                if not tables.exists(table):
                    overwrite_table(
                        create_empty_dataframe(spark, get_table_schema(table)),
                        database,
                        table,
                    )

        run_concurrently(
            spark,
            write_table,
            [
                table
                for table in loaders
                if get_table_stamp(spark, database, table) != fingerprint
            ],
        )

    refresh_stale_tables(
        {entry.table: partial(entry.read, spark, export_dir) for entry in manifest}
    )
    reports = {
        "quality_scorecard": quality_scorecard(
            tables.fact, tables.machines, tables.products
        ),
        **build_measure_reports_from_views(spark, database),
    }
    refresh_stale_tables({name: partial(reports.get, name) for name in reports})
    return read_catalog_table(spark, database, "machine_performance")


def query_export_to_measures_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, save its scorecard and measures, and return machine performance."""
    export_dir = unpack_export(ParquetSource(spark, data_dir).export_lines)
    return export_to_measures_refresh(spark, export_dir, create_scratch_database(spark))
