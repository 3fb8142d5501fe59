"""File sources for Structured Streaming."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lineworks.sources import files

# By default Spark ignores a new file whose modification time is over a week older than the latest file's.
UNLIMITED_FILE_AGE = "36500d"
BATCH_BYTES_PER_CORE = 512 * 2**20
# Records are about 15 times larger in memory than in Parquet.
SMALL_SPLIT_BYTES = 32 * 2**20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input splits to what a task can sort in memory, unless the session already sets a split size.

    Splits are recomputed for each micro-batch, so a stream must run inside this context, not just start in it.
    """
    if spark.conf.get(_SPLIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_SPLIT_SETTING)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, in micro-batches sized to the cluster."""
    if files.is_file(spark, path):
        # The file source accepts only a directory or a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the `path` of each existing or new file in `input_dir` without reading its contents."""
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        reader.schema(schema).load(input_dir, recursiveFileLookup=True).select("path")
    )
