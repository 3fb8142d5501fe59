"""Track every record version with its validity period (SCD Type 2), so that earlier reports can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineworks.functions.clock import start_date
from lineworks.jobs.incremental import quarantine_keyless
from lineworks.operators.frames import union_all
from lineworks.operators.skew import join_lookup, split_by_lookup
from lineworks.plans.changes import change_key, has_key, is_delete
from lineworks.schema import END, FACT, FACT_COLUMNS, START, get_table_schema
from lineworks.sources.partitioned import PartitionedTable, partition_label
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, new_scratch_path

NUM_CHANGE_BATCHES = 3

_KEY = ["trimmed_machine", START, END]
_INITIAL_LOAD_PARTITION = "loaded"
_VERSION_SCHEMA = "change_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, withdrawn boolean"


class HistoryTable:
    """Version history at `path`, with the initial load in one partition and changes partitioned by start date.

    The initial load is written once, so the cost of a change batch does not grow with the fact table. Each initial
    record is valid until the first stored change for its key. Deletes are stored as tombstones rather than versions,
    because they may end the validity period of a late-arriving change.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(
            [*get_table_schema(FACT), *StructType.fromDDL(_VERSION_SCHEMA)]
        )
        partition_expr = F.when(
            F.col("change_id").isNull(), _INITIAL_LOAD_PARTITION
        ).otherwise(partition_label(start_date()))
        self.table = PartitionedTable(spark, path, schema, partition_expr)

    def start(self, fact: DataFrame) -> None:
        """Initialize the history from a full load. These initial versions have a null `valid_from`."""
        self.table.create(
            union_all(
                [self.table.read([]), fact.withColumn("withdrawn", F.lit(False))]
            ),
            gathered=True,
        )

    def add(self, changes: DataFrame, quarantine: str) -> None:
        """Add a change batch, rewriting only the affected partitions. Changes with incomplete keys go to `quarantine`.

        The operation is idempotent, and the result does not depend on how changes are batched or ordered.
        """
        quarantine_keyless(changes, quarantine)
        incoming_df = changes.filter(has_key()).select(
            *FACT_COLUMNS,
            "change_id",
            F.col("received_at").alias("valid_from"),
            is_delete().alias("withdrawn"),
        )
        partitions = self.table.partitions_of(incoming_df)
        # Initial-load records in date partitions move to their own partition. Include it to preserve its existing rows.
        initial_df, _ = _split_loaded_and_changes(self.table.read(partitions))
        if not initial_df.isEmpty():
            partitions.append(_INITIAL_LOAD_PARTITION)
        self.table.rewrite(
            partitions,
            lambda existing_df: _with_validity_periods(existing_df, incoming_df),
        )

    def versions(self) -> DataFrame:
        """Return every version with its `change_id`, `valid_from` and `valid_to`, each null where not applicable."""
        history_df = self.table.read()
        initial_df, changes = _split_loaded_and_changes(history_df)
        first_changes_df = materialize(
            _with_trimmed_machine(changes)
            .groupBy(*_KEY)
            .agg(F.min("valid_from").alias("valid_to"))
        )
        candidates_df, unchanged_df = split_by_lookup(
            initial_df.drop("valid_to"), changes, change_key()
        )
        versions_df = union_all(
            [
                changes,
                join_lookup(
                    _with_trimmed_machine(candidates_df), first_changes_df, _KEY
                ),
                unchanged_df,
            ]
        ).select(*history_df.columns)
        return versions_df.filter(~F.col("withdrawn")).drop("withdrawn")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the fact table, including changes received at or before `timestamp`."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
        return (
            self.versions()
            .filter(has_started & not_expired)
            .select(*FACT_COLUMNS, "change_id")
        )


def _with_trimmed_machine(df: DataFrame) -> DataFrame:
    return df.withColumn(_KEY[0], F.trim("machine"))


def _split_loaded_and_changes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("change_id").isNull()), df.filter(
        F.col("change_id").isNotNull()
    )


def _with_validity_periods(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Combine existing and incoming rows, setting each change's `valid_to` to the next `valid_from` for its key."""
    initial_df, changes = _split_loaded_and_changes(
        union_all([existing_df.drop("valid_to"), incoming_df])
    )
    # Partition the window by received date as well as key, so that a hot key is not sorted in a single task.
    changes = _with_trimmed_machine(changes.distinct()).withColumn(
        "day", F.col("valid_from").cast("date")
    )
    day_window = Window.partitionBy(*_KEY, "day").orderBy("valid_from", "change_id")
    changes = materialize(
        changes.withColumn("next_that_day", F.lead("valid_from").over(day_window))
    )

    daily_first_df = changes.groupBy(*_KEY, "day").agg(
        F.min("valid_from").alias("first")
    )
    next_day_df = daily_first_df.withColumn(
        "first", F.lead("first").over(Window.partitionBy(*_KEY).orderBy("day"))
    )
    # Most keys change on only one day, so dropping rows with no later day keeps the lookup small.
    next_day_df = materialize(next_day_df.filter(F.col("first").isNotNull()))
    versioned_df = join_lookup(changes, next_day_df, [*_KEY, "day"]).withColumn(
        "valid_to", F.coalesce("next_that_day", "first")
    )
    return union_all([initial_df, versioned_df])


def query_fact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table, add the changes in batches, and return every version with its validity period."""
    tables = ParquetSource(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "history")
    history = HistoryTable(spark, f"{scratch_dir}/versions")
    history.start(tables.fact)
    for batch_id in range(NUM_CHANGE_BATCHES):
        history.add(
            tables.changes.filter(
                F.pmod("change_id", F.lit(NUM_CHANGE_BATCHES)) == batch_id
            ),
            f"{scratch_dir}/quarantine",
        )
    return history.versions()
