"""Streaming alerts that late-arriving records can raise, extend or supersede."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.clock import DAY, MINUTE, from_seconds, week_start
from lineworks.functions.names import trimmed
from lineworks.functions.rules import (
    violates_logic_rules,
    has_missing_value,
    all_not_null,
)
from lineworks.functions.states import is_down
from lineworks.operators.intervals import merge_intervals
from lineworks.plans.timeline import build_record_intervals, interval_columns
from lineworks.schema import FACT, START
from lineworks.sources.partitioned import PartitionedTable
from lineworks.sources.tables import ParquetSource
from lineworks.streaming.sinks import StreamJob, for_each_batch, upsert_latest
from lineworks.workspace import new_scratch_path


def monitor_quality(
    records: DataFrame, folder: str, min_invalid: int = 3, every: str | None = None
) -> StreamJob:
    """Alert on machines with at least `min_invalid` invalid records in a 24-hour window that slides by six hours.

    A record is invalid if it has a null or violates a logic rule. Counts only increase, so alerts are never retracted.
    """
    alerts = (
        records.filter(all_not_null(START))
        .select(
            trimmed("machine"),
            START,
            (has_missing_value() | violates_logic_rules()).alias("bad"),
        )
        .groupBy(
            "machine",
            F.window(START, "24 hours", "6 hours")["start"].alias("window_start"),
        )
        .agg(F.count("*").alias("record_count"), F.count_if("bad").alias("bad_count"))
        .filter(F.col("bad_count") >= min_invalid)
    )
    return upsert_latest(
        alerts,
        ["machine", "window_start"],
        F.col("window_start").cast("date"),
        folder,
        every,
    )


def alert_on_long_stops(
    records: DataFrame, folder: str, min_minutes: int = 120, every: str | None = None
) -> StreamJob:
    """Alert on continuous stops of at least `min_minutes`, merging downtime intervals as they arrive.

    Late records can extend or merge any stop, so all stops are stored in `<folder>/stops`, partitioned
    by start week. Using the state store would put a machine's entire history in a single value.
    """
    spark = records.sparkSession
    intervals = build_record_intervals(
        records.filter(is_down()), F.lit(1).cast("bigint").alias("record_count")
    )

    def select_long_stops(stops: DataFrame) -> DataFrame:
        long_stops = stops.filter(
            F.col("finish") - F.col("begin") >= min_minutes * MINUTE
        )
        return long_stops.select("machine", *interval_columns("stop"), "record_count")

    def create_weekly_table(name, df, start_time):
        return PartitionedTable(
            spark, f"{folder}/{name}", df.schema, week_start(start_time.cast("date"))
        )

    stops_table = create_weekly_table("stops", intervals, from_seconds(F.col("begin")))
    alerts_table = create_weekly_table(
        "table", select_long_stops(intervals), F.col("stop_start")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidate_stops = stops_table.read().filter(_build_overlap_filter(batch_df))
        affected_weeks = stops_table.rewrite(
            stops_table.partitions_of(
                candidate_stops.select("begin").union(batch_df.select("begin"))
            ),
            lambda existing_df: merge_intervals(
                existing_df.unionByName(batch_df),
                ["machine"],
                ["record_count"],
                scratch=False,
            ),
            batch_id,
        )
        alerts_table.replace(
            affected_weeks, select_long_stops(stops_table.read(affected_weeks))
        )

    return StreamJob(
        [for_each_batch(intervals, merge_batch, folder, every)], alerts_table.read
    )


def _build_overlap_filter(batch_df: DataFrame) -> Column:
    """Build a predicate for stops that may overlap or adjoin the intervals in `batch_df`.

    The predicate can be pushed down to skip older files. It uses one range per year, so that
    a clock reset to 1970 does not force a scan of the full history.
    """
    ranges = (
        batch_df.groupBy(F.floor(F.col("begin") / (365 * DAY)))
        .agg(F.min("begin"), F.max("finish"))
        .collect()
    )
    predicates = (
        (F.col("finish") >= earliest) & (F.col("begin") <= latest)
        for _, earliest, latest in ranges
    )
    return reduce(operator.or_, predicates, F.lit(False))


def query_stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return alerts for machines that send invalid records."""
    return monitor_quality(
        ParquetSource(spark, data_dir).stream(FACT), new_scratch_path(spark, "stream")
    ).result()


def query_stream_long_stop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return alerts for stops of two hours or more."""
    return alert_on_long_stops(
        ParquetSource(spark, data_dir).stream(FACT), new_scratch_path(spark, "stream")
    ).result()
