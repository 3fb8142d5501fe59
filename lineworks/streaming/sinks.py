"""Sinks that maintain a table from a streaming query.

Each job owns one `folder` on shared storage, with its output in `table` and its offsets and state in
`checkpoint`. Restarting with the same folder resumes the job. If `every` is a trigger interval such as
"1 minute", the job runs until stopped; otherwise it processes the available data and terminates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lineworks.sources.partitioned import PartitionedTable, read_if_written
from lineworks.workspace import is_local

# Without a watermark, state is never evicted, so it must be stored on disk and checkpointed incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MACHINE_BUCKETS = 16


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries and a reader for the current contents of its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and read the output table."""
        try:
            # Poll every query so that a failure is raised even while the others are still running.
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def machine_bucket() -> Column:
    """Return the hash bucket used to partition tables with one row per machine."""
    return F.pmod(F.hash("machine"), F.lit(MACHINE_BUCKETS))


def _start(
    stream_df: DataFrame, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    spark = stream_df.sparkSession
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session config on start, so the defaults can be unset immediately afterwards.
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_rows(stream_df: DataFrame, folder: str, every: str | None) -> StreamJob:
    """Append a stream to a Parquet table. The file sink's metadata log guarantees exactly-once output."""
    path = f"{folder}/table"
    query = _start(
        stream_df,
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        every,
    )
    return StreamJob(
        [query], lambda: read_if_written(stream_df.sparkSession, path, stream_df.schema)
    )


def append_batches(
    stream_df: DataFrame,
    schema: StructType,
    folder: str,
    every: str | None,
    transform: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
) -> StreamJob:
    """Apply `transform` to each micro-batch of new or updated rows and append the result.

    Writes are idempotent: a replayed batch overwrites its own partition.
    """
    path = f"{folder}/table"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform(batch_df, batch_id).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}"
        )

    query = _start(
        stream_df,
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        folder,
        every,
    )
    return StreamJob(
        [query], lambda: read_if_written(stream_df.sparkSession, path, schema)
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    *,
    reread: bool = False,
) -> StreamingQuery:
    """Call `handler` on each micro-batch of new or updated rows. The last batch may be replayed after a restart.

    Each batch is first passed through `preprocess` and materialized, so `handler` can read it repeatedly
    without rescanning the source or updating streaming state again. With `reread`, every read scans the source
    instead, which avoids the extra write for stateless file streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = preprocess(batch_df)
        if not reread:
            prepared_df.write.mode("overwrite").parquet(f"{folder}/batch")
            prepared_df = stream_df.sparkSession.read.schema(
                prepared_df.schema
            ).parquet(f"{folder}/batch")
        handler(prepared_df, batch_id)

    return _start(
        stream_df,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        every,
    )


def upsert_latest(
    updates: DataFrame,
    keys: Sequence[str],
    partition_value: Column,
    folder: str,
    every: str | None,
) -> StreamJob:
    """Upsert the output of a streaming aggregation into a table, keeping the latest row per key."""
    table = PartitionedTable(
        updates.sparkSession, f"{folder}/table", updates.schema, partition_value
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(keys, batch_df, batch_df)

    return StreamJob([for_each_batch(updates, upsert_batch, folder, every)], table.read)
