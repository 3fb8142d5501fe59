"""Streaming ingestion and deduplication of records."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineworks.functions.clock import start_date
from lineworks.functions.figures import sum_or_zero
from lineworks.functions.rules import all_not_null
from lineworks.operators.frames import (
    create_empty_dataframe,
    create_small_dataframe,
    union_all,
)
from lineworks.operators.skew import (
    group_in_partitions,
    group_duplicate_keys,
    count_with_key_sample,
)
from lineworks.plans.cleaning import trim_names
from lineworks.schema import END, FACT, START, TOTAL, get_table_schema
from lineworks.sources import files
from lineworks.sources.csv_files import (
    HeaderError,
    apply_schema,
    files_by_header,
    read_alike_files,
)
from lineworks.sources.line_archive import unpack_table
from lineworks.sources.partitioned import (
    HIGH_CARDINALITY_PARQUET_OPTIONS,
    is_clustered_by_partition,
    partition_label,
    read_folders,
    read_if_written,
)
from lineworks.sources.streams import stream_file_paths, small_splits
from lineworks.sources.tables import ParquetSource
from lineworks.streaming.sinks import StreamJob, append_batches, for_each_batch
from lineworks.workspace import new_scratch_path

log = logging.getLogger(__name__)

BACKLOG_BATCHES = 3


def ingest_csv_files(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamJob:
    """Ingest each CSV file in `input_dir` exactly once, appending its typed records with their `file_name`.

    Columns are resolved from each file's header. A file with a missing column is listed in `<folder>/quarantine`
    with the reason, without failing the stream.
    """
    schema = StructType(
        [*StructType.fromDDL("file_name string"), *get_table_schema(FACT)]
    )

    def read_batch(arrived: DataFrame, batch_id: int) -> DataFrame:
        parsed_dfs = [create_empty_dataframe(spark, schema)]
        rejected_files = []
        for paths in files_by_header(
            spark, [files.escape_glob(path) for (path,) in arrived.collect()]
        ):
            try:
                parsed_dfs.append(
                    apply_schema(
                        read_alike_files(spark, input_dir, paths),
                        get_table_schema(FACT),
                    )
                )
            except HeaderError as error:
                log.error("Not ingesting %s: %s", ", ".join(paths), error)
                rejected_files += [(path, str(error)) for path in paths]
        if rejected_files:
            quarantine_df = create_small_dataframe(
                spark, rejected_files, "path string, reason string"
            )
            quarantine_df.write.mode("overwrite").parquet(
                f"{folder}/quarantine/batch={batch_id}"
            )
        return union_all(parsed_dfs)

    return append_batches(
        stream_file_paths(spark, input_dir, files_per_batch),
        schema,
        folder,
        every,
        read_batch,
    )


def summarize_ingested_files(records: DataFrame) -> DataFrame:
    """Summarize the ingested records per file, for reconciliation with the source system's counts."""
    return records.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(~all_not_null(START, END)).alias("untimed_rows"),
        F.min(START).alias("first_start"),
        F.max(END).alias("last_end"),
        sum_or_zero(TOTAL).alias("total_output"),
    )


def deduplicate_records(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Trim names and append each distinct record once, regardless of how late a duplicate arrives.

    Records are deduplicated against the output table, so the stream is stateless. The table is partitioned by start
    `day`, and each batch is compared only with earlier batches' output for the same days. Batches are scanned several
    times without being materialized, so `records` should be cheap to reread, such as a file source.
    """
    spark = records.sparkSession
    path = f"{folder}/table"
    day = partition_label(start_date())

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        with _profile_batch(batch_df) as profile:
            counts_by_day = dict(
                profile.groupBy(partition_label(F.col("_date"))).sum("count").collect()
            )
            day_paths = [f"{path}/day={label}" for label in counts_by_day]
            current_batch_dir = f"batch={batch_id}"
            previous_paths = [
                f"{day_path}/{name}"
                for day_path in day_paths
                for name in files.list_names(spark, day_path)
                if name != current_batch_dir
            ]
            existing_df = read_folders(spark, previous_paths, batch_df.schema)
            row_count = sum(counts_by_day.values()) + (
                existing_df.count() if previous_paths else 0
            )
            new_records = _find_new_records(
                batch_df, existing_df, profile, row_count
            ).withColumn("day", day)
        # Sort by machine so that compression does not degrade as the number of machines grows.
        writer = (
            new_records.withColumn("batch", F.lit(batch_id))
            .sortWithinPartitions("day", "batch", "machine")
            .write
        )
        writer.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **HIGH_CARDINALITY_PARQUET_OPTIONS
        )
        writer.partitionBy("day", "batch").parquet(path)

    query = for_each_batch(
        trim_names(records), append_new_records, folder, every, reread=True
    )
    return StreamJob([query], partial(read_if_written, spark, path, records.schema))


def _deduplication_keys(records: DataFrame) -> list[str]:
    return [
        "_date",
        "machine",
        *(name for name in records.columns if name != "machine"),
    ]


@contextmanager
def _profile_batch(arrived: DataFrame) -> Iterator[DataFrame]:
    """Yield a small, cached `count_with_key_sample` profile of the batch by `task` and `_date`.

    The profile gives the batch's dates, row count, partition layout and hot keys.
    """
    dated_df = arrived.withColumn("_date", start_date())
    partition_id = F.spark_partition_id().alias("task")
    parallelism = arrived.sparkSession.sparkContext.defaultParallelism
    # Spark does not automatically coalesce the small shuffle partitions of a cached result.
    profile = (
        count_with_key_sample(
            dated_df, _deduplication_keys(arrived), partition_id, "_date"
        )
        .repartition(parallelism, "task")
        .persist()
    )
    try:
        yield profile
    finally:
        profile.unpersist()


def _find_new_records(
    arrived: DataFrame, existing_df: DataFrame, profile: DataFrame, row_count: int
) -> DataFrame:
    """Return the distinct records in `arrived` that are not in `existing_df`, clustered by date.

    If `arrived` is already clustered by date, only potential duplicates are shuffled. Otherwise, all records are
    range-partitioned by date and machine in one shuffle. `profile` is the `_profile_batch` result for `arrived`,
    and `row_count` is the total number of records in both inputs.
    """
    combined_df = arrived.withColumn("is_new", F.lit(True)).union(
        existing_df.withColumn("is_new", F.lit(False))
    )
    combined_df = combined_df.withColumn("_date", start_date())
    keys = _deduplication_keys(arrived)

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.bool_and("is_new").alias("is_new"))

    # `existing_df` is already deduplicated, so hot keys can only come from the incoming batch.
    if is_clustered_by_partition(profile, F.col("_date"), counted=True):
        deduplicated_df = group_duplicate_keys(
            combined_df,
            keys,
            deduplicate,
            alone={},
            ranged=True,
            size=row_count,
            sample=profile,
        )
    else:
        deduplicated_df = group_in_partitions(
            combined_df, keys, deduplicate, ranged=True, size=row_count, sample=profile
        )
    return deduplicated_df.filter("is_new").select(*arrived.columns)


def query_stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fact table's CSV exports in a few micro-batches and return a summary per file."""
    input_dir = unpack_table(ParquetSource(spark, data_dir).export_lines, FACT)
    file_count = spark.read.format("binaryFile").load(input_dir).count()
    files_per_batch = max(1, math.ceil(file_count / BACKLOG_BATCHES))
    return summarize_ingested_files(
        ingest_csv_files(
            spark, input_dir, new_scratch_path(spark, "stream"), files_per_batch
        ).result()
    )


def query_stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return the deduplicated records."""
    with small_splits(spark):
        return deduplicate_records(
            ParquetSource(spark, data_dir).stream(FACT),
            new_scratch_path(spark, "stream"),
        ).result()
