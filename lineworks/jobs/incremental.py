"""Incrementally update the fact table and its daily summary without a full reload.

Both tables are partitioned by start date, and every job here writes only the affected partitions.
"""

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineworks.functions.clock import start_date
from lineworks.functions.figures import additive_measures, alias_columns, sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.operators.frames import union_all
from lineworks.operators.skew import split_by_lookup
from lineworks.plans.changes import (
    apply_changes,
    change_key,
    has_key,
    is_delete,
    get_latest_changes,
    without_changed,
)
from lineworks.schema import FACT, FACT_COLUMNS, GOOD, TOTAL, get_table_schema
from lineworks.sources.line_archive import exported_records
from lineworks.sources.partitioned import (
    PartitionedTable,
    is_clustered_by_partition,
    read_if_written,
)
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, new_scratch_path

MACHINE_DAY_KEY = ["machine", "start_date"]
DEFAULT_RELOAD_PERIOD = (date(2024, 3, 28), date(2024, 4, 4))


class FactTable:
    """Fact table at `path` that also tracks the latest change applied to each key.

    Deletes and changes superseded by a reload are retained as tombstones (`is_record` is false), so that later
    merges can detect duplicate or stale changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        metadata_schema = StructType.fromDDL(
            "change_id bigint, received_at timestamp_ntz, is_record boolean"
        )
        self.table = PartitionedTable(
            spark,
            path,
            StructType([*get_table_schema(FACT), *metadata_schema]),
            start_date(),
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read active records for the given start dates (default: all). `change_id` is the source change, if any."""
        return (
            self.table.read(days).filter("is_record").select(*FACT_COLUMNS, "change_id")
        )


def _with_load_metadata(records: DataFrame) -> DataFrame:
    null_change_columns = {
        "change_id": F.lit(None).cast("bigint"),
        "received_at": F.lit(None).cast("timestamp_ntz"),
    }
    return records.select(*FACT_COLUMNS).withColumns(
        {**null_change_columns, "is_record": F.lit(True)}
    )


def store_fact(fact: DataFrame, path: str) -> FactTable:
    """Create the fact table from a full load, shuffling only if the input is not already clustered by date."""
    log = FactTable(fact.sparkSession, path)
    log.table.create(
        _with_load_metadata(fact),
        gathered=is_clustered_by_partition(fact, log.table.partition_value),
    )
    return log


def quarantine_keyless(changes: DataFrame, quarantine: str) -> None:
    """Append changes with incomplete keys to the table at `quarantine`, skipping duplicates."""
    quarantined_df = read_if_written(changes.sparkSession, quarantine, changes.schema)
    missing_key_df = (
        changes.filter(~has_key())
        .distinct()
        .join(quarantined_df, "change_id", "left_anti")
    )
    missing_key_df.write.mode("append").parquet(quarantine)


def merge_changes(log: FactTable, changes: DataFrame, quarantine: str) -> None:
    """Merge the changes that supersede those already applied. Changes with incomplete keys go to `quarantine`.

    The merge is idempotent, and the result does not depend on how changes are batched or ordered.
    """
    quarantine_keyless(changes, quarantine)
    valid_changes_df = changes.filter(has_key())
    observation = Observation()
    days = log.table.partitions_of(
        valid_changes_df.observe(observation, F.count("*").alias("size"))
    )
    if not days:
        return

    def merge(candidates_df: DataFrame) -> DataFrame:
        latest_df = materialize(
            get_latest_changes(
                changes, applied=candidates_df.filter(F.col("change_id").isNotNull())
            )
        )
        return union_all(
            [
                without_changed(candidates_df, latest_df),
                latest_df.withColumn("is_record", ~is_delete()),
            ]
        )

    # The candidates include every existing row that matches an incoming key, including previously applied changes.
    split_dfs = split_by_lookup(
        log.table.read(days),
        valid_changes_df,
        change_key(),
        lookup_size=observation.get["size"],
    )
    log.table.revise(days, split_dfs, merge)


def reload_days(
    log: FactTable, export_df: DataFrame, first: date, last: date, quarantine: str
) -> None:
    """Overwrite the date partitions from `first` to `last` with the export. Dates missing from it end up empty.

    Exported records with a null or out-of-range start date go to the period's directory under `quarantine`.
    Changes merged before the reload are not reapplied after it.
    """
    export_df = materialize(export_df)
    in_period = F.coalesce(start_date().between(first, last), F.lit(False))
    export_df.filter(~in_period).write.mode("overwrite").parquet(
        f"{quarantine}/period={first}_{last}"
    )

    def replace_records(existing_df: DataFrame) -> DataFrame:
        superseded_df = existing_df.filter(F.col("change_id").isNotNull()).withColumn(
            "is_record", F.lit(False)
        )
        return superseded_df.unionByName(
            _with_load_metadata(export_df.filter(in_period))
        )

    log.table.rewrite(_days(first, last), replace_records)


def _days(first: date, last: date) -> list[str]:
    return [str(first + timedelta(offset)) for offset in range((last - first).days + 1)]


def daily_totals(fact: DataFrame) -> DataFrame:
    """Compute control totals per start date, for reconciling a load against its source."""
    return fact.groupBy(start_date()).agg(
        F.count("*").alias("row_count"),
        sum_or_zero("duration").alias("total_minutes"),
        sum_or_zero(TOTAL).alias("total_output"),
        sum_or_zero(GOOD).alias("good_output"),
    )


def _summarize(records: DataFrame, refreshed: bool) -> DataFrame:
    daily_df = records.groupBy(trimmed("machine"), start_date()).agg(
        *alias_columns(additive_measures())
    )
    return daily_df.withColumn("refreshed", F.lit(refreshed))


def get_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of measures per machine and start date. `refreshed` flags rows that were recomputed."""
    schema = StructType.fromDDL(
        "machine string, start_date date, record_count bigint, planned_min double, downtime_min double,"
        " total_output bigint, good_output bigint, refreshed boolean"
    )
    return PartitionedTable(spark, path, schema, F.col("start_date"))


def store_summary(fact: DataFrame, path: str) -> PartitionedTable:
    """Create the summary table from the full fact table."""
    table = get_summary_table(fact.sparkSession, path)
    table.create(_summarize(fact, refreshed=False))
    return table


def refresh_summary(
    summary: PartitionedTable,
    read_fact: Callable[[Collection[str]], DataFrame],
    changes: DataFrame,
) -> None:
    """Recompute the machine-days affected by `changes`, and delete those with no remaining records.

    `read_fact` must return the post-merge records for at least the given start dates. `FactTable.read` returns
    exactly those dates.
    """
    affected_keys_df = materialize(
        changes.filter(has_key()).select(trimmed("machine"), start_date()).distinct()
    )
    records = read_fact(summary.partitions_of(affected_keys_df))
    candidates_df, _ = split_by_lookup(
        records.select("*", start_date()),
        affected_keys_df,
        [F.trim("machine"), "start_date"],
    )
    # Aggregate before the exact semi join, so that it shuffles machine-day totals instead of individual records.
    daily_df = _summarize(candidates_df.drop("start_date"), refreshed=True)
    summary.upsert(
        MACHINE_DAY_KEY,
        affected_keys_df,
        daily_df.join(affected_keys_df, MACHINE_DAY_KEY, "left_semi"),
    )


def refresh_summary_days(
    summary: PartitionedTable, log: FactTable, first: date, last: date
) -> None:
    """Recompute the summary partitions from `first` to `last` after those dates were reloaded in the fact table."""
    days = _days(first, last)
    summary.replace(days, _summarize(log.read(days), refreshed=True))


def query_fact_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table, merge the changes into it, and return the merged rows."""
    tables = ParquetSource(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "merge")
    fact_table = store_fact(tables.fact, f"{scratch_dir}/fact")
    merge_changes(fact_table, tables.changes, f"{scratch_dir}/quarantine")
    return fact_table.read()


def query_fact_reload_days(
    spark: SparkSession,
    data_dir: str,
    period: tuple[date, date] = DEFAULT_RELOAD_PERIOD,
) -> DataFrame:
    """Store the fact table, reload the dates in `period` from the export, and return daily control totals."""
    tables = ParquetSource(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "reload")
    fact_table = store_fact(tables.fact, f"{scratch_dir}/fact")
    reload_days(
        fact_table,
        exported_records(tables.export_lines),
        *period,
        f"{scratch_dir}/quarantine",
    )
    return daily_totals(fact_table.read())


def query_daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the machine-day summary, refresh the rows affected by the changes, and return the summary."""
    tables = ParquetSource(spark, data_dir)
    summary = store_summary(tables.fact, new_scratch_path(spark, "summary"))
    merged_df = apply_changes(
        tables.fact, materialize(get_latest_changes(tables.changes))
    )
    refresh_summary(summary, lambda _: merged_df, tables.changes)
    return summary.read()
