"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet so that they survive executor loss. They are
read lazily, so cleanup is left to the cluster's retention policy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_JOBS = 6


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lineworks-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/lineworks/{sc.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, the table gives Spark size statistics for join planning and supports
    column pruning in downstream steps.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect `aggregates` as observed metrics during the same write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def with_ids(rows: DataFrame) -> DataFrame:
    """Add a unique, monotonically increasing `id`, materialized so that recomputation cannot change it."""
    return materialize(rows.withColumn("id", F.monotonically_increasing_id()))


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to each item in a thread pool, so that small Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
