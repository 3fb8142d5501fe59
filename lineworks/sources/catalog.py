"""Read and write tables in the Spark catalog."""

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.frames import create_small_dataframe, union_all
from lineworks.schema import STAR_TABLES
from lineworks.sources import files
from lineworks.sources.tables import Database, ParquetSource
from lineworks.workspace import new_scratch_path

_STAMP_PROPERTY = "lineworks.stamp"


def overwrite_table(
    df: DataFrame, database: str, table: str, stamp: str | None = None
) -> int:
    """Overwrite a table's schema and data, creating the database if needed, and return the row count.

    Uses a blue/green swap: data is written to the inactive directory and the catalog is then pointed
    at it, so no files move, and a failed or interrupted write leaves the existing table intact.
    `stamp` is stored as a table property once the write completes; see `get_table_stamp`.
    """
    spark = df.sparkSession
    qualified_name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    active_location = (
        _get_table_location(spark, qualified_name)
        if spark.catalog.tableExists(qualified_name)
        else ""
    )
    folders = [f"/{table.lower()}.{slot}" for slot in ("blue", "green")]
    inactive_folder = next(
        folder for folder in folders if not active_location.endswith(folder)
    )
    new_location = (
        unquote(spark.catalog.getDatabase(database).locationUri) + inactive_folder
    )

    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.mode("overwrite").parquet(
        new_location
    )
    if (
        active_location.endswith(tuple(folders))
        and spark.table(qualified_name).dtypes == df.dtypes
    ):
        spark.sql(
            f"ALTER TABLE {qualified_name} UNSET TBLPROPERTIES IF EXISTS ('{_STAMP_PROPERTY}')"
        )
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{new_location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(qualified_name, new_location, "parquet", df.schema)
    if stamp:
        spark.sql(
            f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ('{_STAMP_PROPERTY}' = '{stamp}')"
        )
    return observation.get["rows"]


def _get_table_location(spark: SparkSession, table: str) -> str:
    (description,) = spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()
    return json.loads(description)["location"]


def get_table_stamp(spark: SparkSession, database: str, table: str) -> str | None:
    """Return the stamp from the table's last write, or None if the table is missing or has no stamp."""
    if not Database(spark, database).exists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {database}.{table}").collect()).get(
        _STAMP_PROPERTY
    )


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read all rows and columns of a catalog table."""
    return Database(spark, database).stored(table)


def check_tables_exist(
    spark: SparkSession,
    database: str,
    tables: Iterable[str] = STAR_TABLES,
    with_counts: bool = False,
) -> DataFrame:
    """Return `table_name, is_present` for each table, preserving the caller's spelling. Reads only catalog metadata.

    `with_counts` adds a `row_count` for each existing table, computed in a single job.
    """
    exists_by_table = {
        table: Database(spark, database).exists(table) for table in tables
    }
    presence_df = create_small_dataframe(
        spark, exists_by_table.items(), "table_name string, is_present boolean"
    )
    if not with_counts:
        return presence_df
    count_dfs = (
        read_catalog_table(spark, database, table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in filter(exists_by_table.get, exists_by_table)
    )
    empty_counts_df = create_small_dataframe(
        spark, [], "table_name string, row_count bigint"
    )
    return presence_df.join(
        union_all([empty_counts_df, *count_dfs]), "table_name", "left"
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in scratch space and return its name."""
    database = f"lineworks_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION '{new_scratch_path(spark, 'database')}'"
    )
    return database


def register_external_tables(source: ParquetSource) -> str:
    """Register the source's star schema tables as external tables in a new scratch database, and return its name."""
    spark = source.spark
    database = create_scratch_database(spark)
    for table in filter(source.exists, STAR_TABLES):
        spark.catalog.createTable(
            f"{database}.{table}",
            files.qualify_path(spark, source.path(table)),
            "parquet",
        )
    return database
