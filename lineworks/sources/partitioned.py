"""A partitioned Parquet table whose updates write only the affected partitions, once, and commit atomically."""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineworks.operators.frames import create_empty_dataframe, join_null_safe
from lineworks.operators.skew import Split, split_by_lookup
from lineworks.sources import files
from lineworks.workspace import materialize

NULL_PARTITION = "none"
# Concurrent partition writers per task, at a few MB each. A task that needs more sorts its remaining rows.
OPEN_FILES = 100
# Shuffle before writing if output files would average fewer rows than this.
MIN_FILE_ROWS = 10_000
# Compaction interval in commits. Compaction also rebalances unchanged rows, so small files do not accumulate.
COMPACT_EVERY = 10
# By default Parquet falls back from dictionary to plain encoding once a file has about 30,000 distinct names, or if
# few repeat in its first 20,000 rows. Bytes per record would then grow with the number of machines in a plant.
HIGH_CARDINALITY_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 32 * 2**20,
    "parquet.page.size": 8 * 2**20,
    "parquet.page.row.count.limit": 200_000,
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path` with `schema`, or return an empty DataFrame if it does not exist."""
    return read_folders(spark, [path] if files.exists(spark, path) else [], schema)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return create_empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


def partition_label(value: Column) -> Column:
    """Convert a date or bucket number to its string partition label."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


def is_clustered_by_partition(
    df: DataFrame, partition_value: Column, *, counted: bool = False
) -> bool:
    """Return whether `df` can be written without a shuffle: few partitions per task, and large enough files on average.

    If `counted` is set, `df` is pre-aggregated and each row represents `count` rows in its `task`.
    """
    task_id, row_count = (
        (F.col("task"), F.sum("count"))
        if counted
        else (F.spark_partition_id(), F.count("*"))
    )
    labeled_df = df.withColumns({"task": task_id, "partition": partition_value})
    file_stats_df = labeled_df.groupBy("task", "partition").agg(
        row_count.alias("count")
    )
    task_stats_df = file_stats_df.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    is_clustered = (F.max("files") < OPEN_FILES) & (
        F.sum("rows") >= MIN_FILE_ROWS * F.sum("files")
    )
    return bool(task_stats_df.agg(is_clustered).first()[0])


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so a task with few partitions skips the sort by partition."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: the active directory of each partition and details of the last commit."""

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    changed: Sequence[str] = ()
    batch_id: int | None = None
    columns: str = ""
    # Rows updated by `revise` are stored in a second directory, separate from the unchanged rows it copies.
    revised: dict[str, str] = field(default_factory=dict)

    @property
    def compaction_due(self) -> bool:
        return (self.version + 1) % COMPACT_EVERY == 0

    def locate(self, path: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of `partitions`, or of all partitions by default."""
        entries = sorted([*self.folders.items(), *self.revised.items()])
        return [
            f"{path}/_slots/{folder}"
            for label, folder in entries
            if partitions is None or label in partitions
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "_Manifest":
        versions = [
            int(name) for name in files.list_names(spark, f"{path}/_manifest/current")
        ]
        if not versions:
            return cls()
        return cls(
            **json.loads(
                files.read_text(spark, f"{path}/_manifest/{max(versions) % 2}.json")
            )
        )

    def publish(self, spark: SparkSession, path: str) -> None:
        """Commit this manifest. The current version is the name of an empty marker file, since renames are atomic."""
        files.write_text(
            spark, f"{path}/_manifest/{self.version % 2}.json", json.dumps(asdict(self))
        )
        marker_dir = f"{path}/_manifest/current"
        if self.version == 1:
            files.write_text(spark, f"{marker_dir}/1", "")
        else:
            files.rename(
                spark,
                f"{marker_dir}/{self.version - 1}",
                f"{marker_dir}/{self.version}",
            )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any `PartitionedTable`, such as the stored log or a stream's board table."""
    manifest = _Manifest.load(spark, path)
    if not manifest.version:
        raise FileNotFoundError(f"There is no stored table at {path}.")
    return read_folders(
        spark, manifest.locate(path), StructType.fromDDL(manifest.columns)
    )


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A Parquet table at `path`, partitioned by `partition_value` (a date or a bucket number).

    Each partition alternates between two directories (slots). An update writes to the inactive slots and then commits
    a small manifest, so it is atomic even if interrupted. The directories are hidden from plain Parquet readers,
    which would otherwise read both slots. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_value: Column

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = _Manifest.load(self.spark, self.path).locate(self.path, partitions)
        return read_folders(self.spark, folders, self.schema)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition labels in `df`, at most one per date or bucket."""
        return [
            label
            for (label,) in df.select(partition_label(self.partition_value))
            .distinct()
            .collect()
        ]

    def create(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Write the initial data. Set `gathered` to skip the shuffle if `df` is already clustered by partition."""
        if _Manifest.load(self.spark, self.path).locate(self.path):
            raise FileExistsError(f"{self.path} already holds rows.")
        if gathered:
            self.replace([], self.read([]), kept=df)
        else:
            self.replace([], df)

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        batch_id: int | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions`, and any others present in `df`, with `df`, which may read from this table.

        `kept` adds rows that are already clustered by partition, such as rows read from this table's own files.
        They are copied without a shuffle or a sort.
        """
        manifest = _Manifest.load(self.spark, self.path)
        columns = [
            *self.schema.names,
            partition_label(self.partition_value).alias("partition"),
        ]
        output_df = df.select(columns)
        if kept is not None and manifest.compaction_due:
            output_df = output_df.union(kept.select(columns))
            kept = None
        # Rebalancing writes one file per small partition and splits a skewed partition across many tasks.
        output_df = output_df.hint("rebalance", "partition")
        if kept is not None:
            output_df = output_df.union(kept.select(columns))
        with nullcontext() if kept is None else _concurrent_output_writers(self.spark):
            folders = self._write(output_df, manifest.folders)
        self._switch(manifest, partitions, folders, revised={}, batch_id=batch_id)

    def revise(
        self,
        partitions: Collection[str],
        split: Split,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to the candidate rows in `split`, the existing data of `partitions`, and keep the rest.

        A single pass copies the unchanged rows and stages the candidates (`is_suspect`), so `transform` can read them
        cheaply. `transform` must return only rows that belong to these partitions.
        """
        manifest = _Manifest.load(self.spark, self.path)
        slots_dir = f"{self.path}/_slots"
        if manifest.compaction_due:
            candidates_df, unchanged_df = split
            self.replace(
                partitions, transform(materialize(candidates_df)), kept=unchanged_df
            )
            return

        label = partition_label(self.partition_value)
        # A write has only one destination, so stage the candidates as an extra partition.
        with files.temporary_folder(
            self.spark, slots_dir, "partition=suspects-"
        ) as staging_folder:
            staging_label = staging_folder.removeprefix("partition=")
            partition_col = (
                F.when(F.col("is_suspect"), staging_label)
                .otherwise(label)
                .alias("partition")
            )
            with _concurrent_output_writers(self.spark):
                folders = self._write(
                    split.marked.select(*self.schema.names, partition_col),
                    manifest.folders,
                )
            folders.pop(staging_label, None)
            updated_df = transform(
                read_folders(self.spark, [f"{slots_dir}/{staging_folder}"], self.schema)
            )
            output_df = updated_df.select(
                *self.schema.names, label.alias("partition")
            ).hint("rebalance", "partition")
            revised = self._write(output_df, manifest.revised, first_slot=2)
        self._switch(manifest, partitions, folders, revised)

    def _write(
        self, df: DataFrame, active_folders: dict[str, str], first_slot: int = 0
    ) -> dict[str, str]:
        """Write each `partition` to its inactive slot, and return the new directories by partition label."""
        observation = Observation()
        first_slot_labels = [
            label
            for label, folder in active_folders.items()
            if folder.endswith(f"slot={first_slot}")
        ]
        df = df.observe(observation, F.collect_set("partition").alias("labels"))
        writer = df.withColumn(
            "slot", first_slot + F.col("partition").isin(first_slot_labels).cast("int")
        ).write
        writer.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **HIGH_CARDINALITY_PARQUET_OPTIONS
        )
        writer.partitionBy("partition", "slot").parquet(f"{self.path}/_slots")
        return {
            label: f"partition={label}/slot={first_slot + (label in first_slot_labels)}"
            for label in observation.get["labels"]
        }

    def _switch(
        self,
        manifest: _Manifest,
        partitions: Collection[str],
        folders: dict[str, str],
        revised: dict[str, str],
        batch_id: int | None = None,
    ) -> None:
        """Commit a new manifest in which `folders` and `revised` replace all previous data in their partitions."""
        replaced = {*partitions, *folders, *revised}
        folders = folders | {
            label: folder
            for label, folder in manifest.folders.items()
            if label not in replaced
        }
        revised = revised | {
            label: folder
            for label, folder in manifest.revised.items()
            if label not in replaced
        }
        last_batch_id = manifest.batch_id if batch_id is None else batch_id
        new_manifest = _Manifest(
            manifest.version + 1,
            folders,
            list(partitions),
            last_batch_id,
            self.schema.toDDL(),
            revised,
        )
        new_manifest.publish(self.spark, self.path)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[
            [DataFrame], DataFrame | tuple[DataFrame, DataFrame | None]
        ],
        batch_id: int | None = None,
    ) -> Collection[str]:
        """Rewrite `partitions` by applying `transform` to their rows, and return the partitions replaced.

        `transform` returns either the new rows or a `(df, kept)` pair to pass to `replace`.
        Streaming callers pass `batch_id` for idempotency, so a batch replayed after a restart is not applied twice.
        """
        manifest = _Manifest.load(self.spark, self.path)
        if batch_id is not None and batch_id == manifest.batch_id:
            return manifest.changed
        if partitions:
            result = transform(self.read(partitions))
            updated_df, unchanged_df = (
                result if isinstance(result, tuple) else (result, None)
            )
            self.replace(partitions, updated_df, batch_id, unchanged_df)
        return partitions

    def upsert(
        self, keys: Sequence[str], affected_keys_df: DataFrame, updates_df: DataFrame
    ) -> None:
        """Delete the rows whose unique `keys` appear in `affected_keys_df`, and insert `updates_df`.

        The keys must determine the partition. Other rows in the affected partitions are copied without a shuffle.
        `affected_keys_df` is read several times, and its key columns must match the table's types.
        """

        def merge_updates(existing_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
            candidates_df, unchanged_df = (
                (existing_df, None)
                if existing_df.isEmpty()
                else split_by_lookup(existing_df, affected_keys_df, keys)
            )
            return (
                join_null_safe(
                    candidates_df, affected_keys_df.select(*keys), keys, "left_anti"
                ).unionByName(updates_df),
                unchanged_df,
            )

        self.rewrite(self.partitions_of(affected_keys_df), merge_updates)
