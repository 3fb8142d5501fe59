"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.sources import files
from lineworks.workspace import new_scratch_path

# Intermediate arrays use roughly 30 times as much memory as the input text.
CHUNK_BYTES = 2 * 2**20
# Batches are stored off-heap and copied several times in transit between the JVM and Python.
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, "package") + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def _release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS.

    Workers outlive their tasks and would otherwise retain their peak memory while idle.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices of about `CHUNK_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (
        (np.cumsum(sizes) - sizes)
        * round(sizes.sum() / CHUNK_BYTES)
        // (sizes.sum() + 1)
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that processes its input in chunks.

    `func` takes Arrow arrays, with the text column first, and returns one value per row. Columns not passed to the
    UDF stay in the JVM, so their names and types do not matter.
    """
    prepare_workers(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in chunk_slices(columns[0])
            ]
        )
        _release_memory()
        return values

    # The UDF is deterministic, but marking it otherwise stops Spark evaluating it in both a filter and a projection.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package first and releasing unused memory after each partition."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks based on the byte size of the `text` column."""
    return (batch[rows] for batch in batches for rows in chunk_slices(batch["text"]))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of a DataFrame with a `text` column.

    `func` returns any number of rows as a dict of column names to arrays.
    """
    return map_batches(
        df,
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in text_chunks(batches)
        ),
        schema,
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, row_indices: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` gives each value's row and must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
