"""Process the change data capture (CDC) feed, handling out-of-order and duplicate delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineworks.functions.clock import start_date, week_start
from lineworks.functions.names import trimmed
from lineworks.operators.frames import union_all
from lineworks.operators.skew import (
    group_in_partitions,
    join_lookup,
    repeat_rows,
    split_by_lookup,
)
from lineworks.plans.changes import PRECEDENCE_COLUMNS, has_key, is_delete
from lineworks.plans.cleaning import trim_names
from lineworks.schema import (
    CHANGES,
    END,
    FACT,
    FACT_COLUMNS,
    GOOD,
    RECORD_KEY,
    START,
    TOTAL,
)
from lineworks.sources.partitioned import (
    PartitionedTable,
    is_clustered_by_partition,
    read_if_written,
)
from lineworks.sources.streams import small_splits
from lineworks.sources.tables import ParquetSource
from lineworks.streaming.sinks import (
    StreamJob,
    append_batches,
    append_rows,
    for_each_batch,
)
from lineworks.workspace import materialize, new_scratch_path

CORRECTION_WINDOW_DAYS = 7
# Batches below this size are cheap to shuffle, and shuffling them produces fewer output files.
LARGE_BATCH_ROWS = 500_000
_RECORD, _CORRECTION = "record", "correction"
_CORRECTION_DELTA_SCHEMA = (
    "change_id bigint, machine string, startdatetime timestamp_ntz, enddatetime timestamp_ntz,"
    " total_delta bigint, good_delta bigint"
)


def _get_latest_versions(distinct_changes: DataFrame) -> DataFrame:
    value_columns = [name for name in FACT_COLUMNS if name not in RECORD_KEY]
    return (
        distinct_changes.groupBy(*RECORD_KEY)
        .agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS, "change_kind", *value_columns)).alias(
                "winner"
            ),
            F.count("*").alias("change_count"),
        )
        .select(*RECORD_KEY, "winner.*", "change_count")
        .filter(~is_delete())
        .select(*FACT_COLUMNS, "change_id", "change_count")
    )


def track_changed_records(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain the latest version of each changed record, with its count of distinct changes.

    Deduplicated changes are stored in `<folder>/changes` rather than the state store, and each batch recomputes only
    the affected start dates from that history. An older change arriving after a delete therefore cannot restore the
    record. Changes with an incomplete key are written to `<folder>/quarantine`.
    """
    spark = changes.sparkSession
    valid_changes = trim_names(changes.filter(has_key()))
    history_table = PartitionedTable(
        spark, f"{folder}/changes", valid_changes.schema, start_date()
    )
    latest_table = PartitionedTable(
        spark,
        f"{folder}/table",
        _get_latest_versions(history_table.read([])).schema,
        start_date(),
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = history_table.rewrite(
            history_table.partitions_of(batch_df),
            lambda existing_df: existing_df.unionByName(batch_df).distinct(),
            batch_id,
        )
        latest_table.replace(
            affected_days, _get_latest_versions(history_table.read(affected_days))
        )

    quarantine_job = append_rows(
        changes.filter(~has_key()), f"{folder}/quarantine", every
    )
    return StreamJob(
        [
            for_each_batch(valid_changes, apply_batch, folder, every),
            *quarantine_job.queries,
        ],
        latest_table.read,
    )


def match_corrections(
    records: DataFrame, changes: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Join corrections to their records and append the total and good count deltas for each match.

    Only corrections received within seven days of the record's end time apply, but either side may arrive
    first, with unbounded delay. A stream-stream join would therefore hold the entire fact table as executor
    state, with all duplicates of a record in one task. Instead, each batch is appended to `<folder>/arrivals`
    and joined with the stored rows for the same weeks.
    """
    spark = records.sparkSession
    within_window = F.col("received_at").between(
        F.col(END), F.col(END) + F.make_dt_interval(F.lit(CORRECTION_WINDOW_DAYS))
    )
    common_columns = [
        trimmed("machine"),
        START,
        END,
        TOTAL,
        GOOD,
        week_start(start_date()).alias("week"),
    ]
    corrections = changes.filter(has_key() & ~is_delete() & within_window)
    events = union_all(
        [
            records.filter(has_key()).select(
                F.lit(_RECORD).alias("side"), *common_columns
            ),
            corrections.select(
                F.lit(_CORRECTION).alias("side"), *common_columns, "change_id"
            ),
        ]
    )
    stored_schema = StructType(
        [*events.schema, *StructType.fromDDL("copies bigint, batch bigint")]
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        writer = (
            _cluster_by_week_and_machine(batch_df)
            .write.mode("overwrite")
            .partitionBy("side", "week")
        )
        writer.parquet(f"{folder}/arrivals/batch={batch_id}")
        return _compute_new_deltas(
            read_if_written(spark, f"{folder}/arrivals", stored_schema), batch_id
        )

    return append_batches(
        events, StructType.fromDDL(_CORRECTION_DELTA_SCHEMA), folder, every, match_batch
    )


def _cluster_by_week_and_machine(batch_df: DataFrame) -> DataFrame:
    """Cluster the batch by week and machine, adding `copies`, the number of input rows each row represents.

    A large batch already clustered by week skips the shuffle. Its duplicates remain separate rows,
    and the join handles any resulting skew.
    """
    if batch_df.count() >= LARGE_BATCH_ROWS and is_clustered_by_partition(
        batch_df, F.struct("side", "week")
    ):
        return batch_df.withColumn(
            "copies", F.lit(1).cast("long")
        ).sortWithinPartitions("side", "week", "machine")

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    return group_in_partitions(
        batch_df,
        ["week", "machine", START, END, TOTAL, GOOD],
        count_duplicates,
        ranged=True,
    )


def _compute_new_deltas(events: DataFrame, batch_id: int) -> DataFrame:
    """Compute deltas for matches whose record or correction first arrived in batch `batch_id`."""
    side = F.col("side")
    is_new = F.col("batch") == batch_id
    records = events.filter(side == _RECORD).drop("change_id")

    def get_distinct_corrections(predicate: Column) -> DataFrame:
        return (
            events.filter((side == _CORRECTION) & predicate)
            .groupBy(
                "change_id",
                *RECORD_KEY,
                "week",
                F.col(TOTAL).alias("new_total"),
                F.col(GOOD).alias("new_good"),
            )
            .agg(F.min("batch").alias("batch"))
        )

    def build_affected_weeks_filter(side_name: str) -> Column:
        return F.col("week").isin(
            events.filter(is_new & (side == side_name))
            .agg(F.collect_set("week"))
            .first()[0]
        )

    in_correction_weeks = build_affected_weeks_filter(_CORRECTION)
    in_record_weeks = build_affected_weeks_filter(_RECORD)
    join_inputs = [
        (
            records.filter(in_correction_weeks),
            get_distinct_corrections(in_correction_weeks).filter(is_new),
        ),
        (records.filter(is_new), get_distinct_corrections(in_record_weeks & ~is_new)),
    ]
    matches = union_all(
        _join_corrections(left, right.drop("week", "batch"))
        for left, right in join_inputs
    )
    return repeat_rows(matches, "copies").select(
        "change_id",
        *RECORD_KEY,
        (F.col("new_total") - F.col(TOTAL)).alias("total_delta"),
        (F.col("new_good") - F.col(GOOD)).alias("good_delta"),
    )


def _join_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Inner join records to corrections. Few records match, so prefilter them to reduce the shuffle."""
    corrections = materialize(corrections)
    if corrections.isEmpty():
        return records.limit(0).join(corrections, RECORD_KEY)
    candidates, _ = split_by_lookup(records, corrections, RECORD_KEY)
    return join_lookup(candidates, corrections, RECORD_KEY, "inner")


def query_stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return the latest version of each record that has not been deleted."""
    return track_changed_records(
        ParquetSource(spark, data_dir).stream(CHANGES),
        new_scratch_path(spark, "stream"),
    ).result()


def query_stream_correction_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and the change feed, and return the count deltas for each correction."""
    tables = ParquetSource(spark, data_dir)
    with small_splits(spark):
        return match_corrections(
            tables.stream(FACT),
            tables.stream(CHANGES),
            new_scratch_path(spark, "stream"),
        ).result()
