"""Apply the change data capture (CDC) feed of late-arriving records, updates and deletes to the fact table.

Changes match records on trimmed machine name, start time and end time. If a key has multiple changes,
the most recently received takes precedence, with ties broken by the highest `change_id`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import start_date
from lineworks.functions.rules import all_not_null
from lineworks.operators.frames import union_all
from lineworks.operators.skew import join_lookup, split_by_lookup
from lineworks.schema import END, FACT_COLUMNS, RECORD_KEY, START
from lineworks.sources.tables import ParquetSource

PRECEDENCE_COLUMNS = ["received_at", "change_id"]


def has_key() -> Column:
    return all_not_null(*RECORD_KEY)


def change_key() -> list[Column]:
    return [F.trim("machine"), F.col(START), F.col(END)]


def is_delete() -> Column:
    return F.col("change_kind") == "delete"


def get_latest_changes(
    changes: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return the latest change per key, skipping keys for which `applied` already has the same or a later change."""
    candidates = changes.filter(has_key()).withColumn("is_new", F.lit(True))
    if applied is not None:
        candidates = union_all(
            [
                candidates,
                applied.select(
                    *RECORD_KEY, *PRECEDENCE_COLUMNS, F.lit(False).alias("is_new")
                ),
            ]
        )
    latest_first = Window.partitionBy(*change_key()).orderBy(
        *map(F.desc, PRECEDENCE_COLUMNS), "is_new"
    )
    ranked = candidates.withColumn("place", F.row_number().over(latest_first))
    return ranked.filter((F.col("place") == 1) & F.col("is_new")).drop(
        "place", "is_new"
    )


def without_changed(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the records with no matching key in `latest_changes`."""
    machine_key = F.trim("machine")
    changed_keys = latest_changes.select(
        machine_key.alias("trimmed_machine"), START, END
    )
    unchanged = join_lookup(
        records.withColumn("trimmed_machine", machine_key),
        changed_keys,
        changed_keys.columns,
        "left_anti",
    )
    return unchanged.select(*records.columns)


def apply_changes(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Remove the records matching `latest_changes`, then add the upserted rows with their `change_id`."""
    upserts = latest_changes.filter(~is_delete()).select(*FACT_COLUMNS, "change_id")
    candidate_matches, unchanged = split_by_lookup(
        records, latest_changes, change_key()
    )
    return union_all(
        [upserts, without_changed(candidate_matches, latest_changes), unchanged]
    )


def compute_change_latency(changes: DataFrame) -> DataFrame:
    """Count changes by kind and calendar days from record start to receipt, with the cumulative share per kind.

    Use this to size the lookback window for reloads and to decide when a day's metrics are final.
    """
    days_late = F.datediff(F.col("received_at").cast("date"), start_date()).alias(
        "days_late"
    )
    kind_window = Window.partitionBy("change_kind")
    cumulative_share = F.sum("change_count").over(
        kind_window.orderBy("days_late")
    ) / F.sum("change_count").over(kind_window)
    grouped = changes.filter(has_key()).groupBy("change_kind", days_late)
    return grouped.agg(F.count_distinct("change_id").alias("change_count")).withColumn(
        "cumulative_share", cumulative_share
    )


def query_change_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of change arrival latency in days."""
    return compute_change_latency(ParquetSource(spark, data_dir).changes)
