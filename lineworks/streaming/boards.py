"""Streaming metrics for shop floor dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineworks.functions.figures import sum_or_zero, sum_columns
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import MAINTENANCE, in_state
from lineworks.operators.frames import union_all
from lineworks.plans.cleaning import clean_target_speeds, trim_names
from lineworks.plans.measures import machine_sums, performance
from lineworks.schema import END, FACT, GOOD, START, STATE, TOTAL
from lineworks.sources.partitioned import PartitionedTable
from lineworks.sources.tables import ParquetSource
from lineworks.streaming.sinks import (
    StreamJob,
    machine_bucket,
    for_each_batch,
    upsert_latest,
)
from lineworks.workspace import new_scratch_path


def track_hourly_output(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Aggregate output and quality per product in hourly tumbling windows, based on each record's end time."""
    total_output = sum_or_zero(TOTAL)
    good_output = sum_or_zero(GOOD)
    hourly_output = (
        records.filter(all_not_null(END))
        .groupBy(
            F.window(END, "1 hour")["start"].alias("hour_start"), trimmed("product")
        )
        .agg(
            F.count("*").alias("record_count"),
            total_output.alias("total_output"),
            good_output.alias("good_output"),
            F.try_divide(100.0 * good_output, total_output).alias("quality_pct"),
        )
    )
    return upsert_latest(
        hourly_output,
        ["hour_start", "product"],
        F.col("hour_start").cast("date"),
        folder,
        every,
    )


def track_current_state(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Track each machine's latest record and last maintenance end time. Late records never overwrite newer ones."""
    machine_states = (
        records.filter(all_not_null("machine", START))
        .groupBy(trimmed("machine"))
        .agg(
            F.max(F.struct(START, END, STATE, trimmed("product"))).alias("latest"),
            F.max(F.when(in_state(MAINTENANCE), F.col(END))).alias(
                "last_maintenance_end"
            ),
        )
        .select("machine", "latest.*", "last_maintenance_end")
    )
    return upsert_latest(machine_states, ["machine"], machine_bucket(), folder, every)


def track_machine_performance(
    records: DataFrame, targets: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Track each machine's cumulative output, expected output and performance, matching the batch report.

    Each micro-batch is aggregated with the batch report's logic and added to the stored totals. A stream-static
    join would shuffle every record with a hot join key to one task once the targets are too large to broadcast.
    """
    schema = StructType.fromDDL(
        "machine string, total_output bigint, expected_output double, performance double"
    )
    table = PartitionedTable(
        records.sparkSession, f"{folder}/table", schema, machine_bucket()
    )
    aggregate_batch = partial(machine_sums, clean_targets=clean_target_speeds(targets))

    def merge_batch(batch_totals: DataFrame, batch_id: int) -> None:
        def update_totals(existing_df: DataFrame) -> DataFrame:
            totals = (
                union_all([existing_df, batch_totals])
                .groupBy("machine")
                .agg(*sum_columns("total_output", "expected_output"))
            )
            return totals.withColumn("performance", performance())

        table.rewrite(table.partitions_of(batch_totals), update_totals, batch_id)

    return StreamJob(
        [
            for_each_batch(
                trim_names(records), merge_batch, folder, every, aggregate_batch
            )
        ],
        table.read,
    )


def query_stream_hourly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return output and quality per hour and product."""
    return track_hourly_output(
        ParquetSource(spark, data_dir).stream(FACT), new_scratch_path(spark, "stream")
    ).result()


def query_stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return each machine's latest state."""
    return track_current_state(
        ParquetSource(spark, data_dir).stream(FACT), new_scratch_path(spark, "stream")
    ).result()


def query_stream_machine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return each machine's performance."""
    tables = ParquetSource(spark, data_dir)
    return track_machine_performance(
        tables.stream(FACT), tables.targets, new_scratch_path(spark, "stream")
    ).result()
