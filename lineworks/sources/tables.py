"""Access to the plant's tables in Parquet or in the Spark catalog."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from lineworks.schema import (
    CHANGES,
    EXPORT_LINES,
    FACT,
    MACHINES,
    PRODUCTS,
    STAR_TABLES,
    TARGETS,
    get_table_schema,
)
from lineworks.sources import files
from lineworks.sources.streams import read_parquet_stream

log = logging.getLogger(__name__)


class Tables(ABC):
    """Base class for lazy access to the star schema tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, table: str) -> bool: ...

    @abstractmethod
    def stored(self, table: str) -> DataFrame:
        """Read the table with its stored schema."""

    def read(self, table: str) -> DataFrame:
        """Read the table with only the columns in its declared schema."""
        return self.stored(table).select(*get_table_schema(table).names)

    def star(self) -> dict[str, DataFrame]:
        """Return the existing star schema tables as stored. Log their names and warn about missing tables."""
        existing_tables = {
            table: self.stored(table) for table in STAR_TABLES if self.exists(table)
        }
        log.info("Tables present: %s", ", ".join(existing_tables) or "none")
        for table in STAR_TABLES:
            if table not in existing_tables:
                log.warning("Table %s does not exist.", table)
        return existing_tables

    @property
    def fact(self) -> DataFrame:
        return self.read(FACT)

    @property
    def machines(self) -> DataFrame:
        return self.read(MACHINES)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def targets(self) -> DataFrame:
        return self.read(TARGETS)

    @property
    def changes(self) -> DataFrame:
        return self.read(CHANGES)

    @property
    def export_lines(self) -> DataFrame:
        return self.read(EXPORT_LINES)


class ParquetSource(Tables):
    """Tables stored in a folder, each as a `<table>.parquet` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def exists(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_table_schema(table)).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        return read_parquet_stream(
            self.spark, self.path(table), get_table_schema(table)
        )


class Database(Tables):
    """Tables stored in a Spark catalog database."""

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark)
        self.name = name

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def stored(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")
