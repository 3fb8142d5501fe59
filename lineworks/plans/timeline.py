"""Timeline reports based on each record's start and end timestamps rather than its stored duration.

Intervals are half-open: [start, end). Records without a machine or without a positive interval
length are excluded.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import DAY, HOUR, MINUTE, from_seconds, to_seconds
from lineworks.functions.figures import safe_divide, sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import has_machine_and_valid_interval, all_not_null
from lineworks.functions.states import (
    MAINTENANCE,
    in_state,
    is_down,
    is_planned,
    is_running,
)
from lineworks.operators.intervals import cut, merge_intervals, compute_overlap_profile
from lineworks.plans.cleaning import with_machine_type
from lineworks.schema import END, GOOD, START, STATE, TOTAL
from lineworks.sources.tables import ParquetSource


def build_record_intervals(fact_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return valid records as trimmed `machine`, `begin` and `finish` in seconds, plus `columns`."""
    return fact_df.filter(has_machine_and_valid_interval()).select(
        trimmed("machine"),
        to_seconds(START).alias("begin"),
        to_seconds(END).alias("finish"),
        *columns,
    )


def interval_columns(prefix: str) -> list[Column]:
    """Return the `<prefix>_start`, `<prefix>_end` and `<prefix>_min` columns for an interval."""
    start, end = F.col("begin"), F.col("finish")
    return [
        from_seconds(start).alias(f"{prefix}_start"),
        from_seconds(end).alias(f"{prefix}_end"),
        ((end - start) / MINUTE).alias(f"{prefix}_min"),
    ]


def timeline_coverage(fact_df: DataFrame) -> DataFrame:
    """Compute the covered time, overlaps and gaps in each machine's log."""
    depth, length = F.col("depth"), F.col("length")
    gap = F.when(depth == 0, length)
    slice_stats_df = (
        compute_overlap_profile(build_record_intervals(fact_df), ["machine"])
        .groupBy("machine", "slice_begin")
        .agg(
            F.sum("opened").alias("records"),
            F.sum(depth * length).alias("logged"),
            sum_or_zero(length, depth >= 1).alias("covered"),
            sum_or_zero(length, depth >= 2).alias("overlapped"),
            F.count(gap).alias("inner_gaps"),
            F.max(gap).alias("longest_inner_gap"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .withColumn(
            "gap_before",
            F.col("first")
            - F.lag("last").over(Window.partitionBy("machine").orderBy("first")),
        )
    )
    return slice_stats_df.groupBy("machine").agg(
        F.sum("records").alias("record_count"),
        (F.sum("logged") / MINUTE).alias("logged_min"),
        (F.sum("covered") / MINUTE).alias("covered_min"),
        (F.sum("overlapped") / MINUTE).alias("overlap_min"),
        (F.sum("inner_gaps") + F.count_if(F.col("gap_before") > 0)).alias("gap_count"),
        ((F.max("last") - F.min("first") - F.sum("covered")) / MINUTE).alias("gap_min"),
        (F.max(F.greatest("longest_inner_gap", "gap_before", F.lit(0))) / MINUTE).alias(
            "longest_gap_min"
        ),
    )


def shift_allocation(
    fact_df: DataFrame, shift_hours: int = 8, first_shift_hour: int = 6
) -> DataFrame:
    """Aggregate time and output per machine and shift, prorating a record's output by its time in each shift."""
    seconds = F.col("finish") - F.col("begin")
    intervals_df = build_record_intervals(fact_df, STATE, TOTAL, GOOD).withColumn(
        "record_seconds", seconds
    )
    shift_fraction = seconds / F.col("record_seconds")
    return (
        cut(intervals_df, shift_hours * HOUR, first_shift_hour * HOUR)
        .groupBy("machine", from_seconds(F.col("slice_begin")).alias("shift_start"))
        .agg(
            (F.sum(seconds) / MINUTE).alias("logged_min"),
            (sum_or_zero(seconds, is_planned()) / MINUTE).alias("planned_min"),
            (sum_or_zero(seconds, is_down()) / MINUTE).alias("downtime_min"),
            sum_or_zero(F.col(TOTAL) * shift_fraction).alias("total_output"),
            sum_or_zero(F.col(GOOD) * shift_fraction).alias("good_output"),
        )
    )


def state_episodes(fact_df: DataFrame) -> DataFrame:
    """Merge each machine's fragmented records into contiguous episodes of the same state."""
    sum_cols = ["record_count", "total_output"]
    intervals_df = build_record_intervals(
        fact_df,
        STATE,
        F.lit(1).alias("record_count"),
        F.col(TOTAL).alias("total_output"),
    )
    return merge_intervals(intervals_df, ["machine", STATE], sum_cols).select(
        "machine", STATE, *interval_columns("episode"), *sum_cols
    )


def _merge_state_intervals(fact_df: DataFrame, state_filter: Column) -> DataFrame:
    """Merge the records matching `state_filter` into contiguous intervals per machine."""
    return merge_intervals(
        build_record_intervals(fact_df.filter(state_filter)), ["machine"]
    )


def longest_stops(
    fact_df: DataFrame, machines_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the longest stops per machine type. Adjacent cleaning and maintenance count as one stop."""
    stops_df = with_machine_type(
        _merge_state_intervals(fact_df, is_down()), machines_df
    )
    rank_window = Window.partitionBy("machine_type").orderBy(
        F.col("begin") - F.col("finish"), "begin", "machine"
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives all stops of a machine type.
    ranked_df = stops_df.withColumn(
        "stop_rank", F.row_number().over(rank_window)
    ).filter(F.col("stop_rank") <= top_n)
    return ranked_df.select(
        "machine_type", "stop_rank", "machine", *interval_columns("stop")
    )


def maintenance_reliability(fact_df: DataFrame) -> DataFrame:
    """Compute each machine's mean time to repair and its mean elapsed and run time between maintenance stops."""
    stop_count = F.count("*")
    repair_seconds = F.sum(F.col("finish") - F.col("begin"))
    gap_seconds = F.max("finish") - F.min("begin") - repair_seconds
    repairs_df = (
        _merge_state_intervals(fact_df, in_state(MAINTENANCE))
        .groupBy("machine")
        .agg(
            stop_count.alias("stop_count"),
            (repair_seconds / MINUTE / stop_count).alias("mean_repair_min"),
            safe_divide(gap_seconds / MINUTE, stop_count - 1).alias("mean_gap_min"),
        )
    )
    run_times_df = (
        fact_df.filter(all_not_null("machine"))
        .groupBy(trimmed("machine"))
        .agg(
            sum_or_zero("duration", is_running() & (F.col("duration") > 0)).alias(
                "run_min"
            )
        )
    )
    return (
        run_times_df.join(repairs_df, "machine", "left")
        .fillna({"stop_count": 0})
        .select(
            *repairs_df.columns,
            "run_min",
            safe_divide(F.col("run_min"), F.col("stop_count")).alias(
                "run_min_per_stop"
            ),
        )
    )


def concurrent_stops_peak(fact_df: DataFrame) -> DataFrame:
    """Return the daily peak of machines under concurrent maintenance and its first occurrence, for crew sizing."""
    overlap_df = compute_overlap_profile(
        _merge_state_intervals(fact_df, in_state(MAINTENANCE)), [], DAY
    ).filter(F.col("depth") > 0)
    first_peak = F.min_by("at", F.struct(-F.col("depth"), "at"))
    return (
        overlap_df.groupBy("slice_begin")
        .agg(
            from_seconds(F.col("slice_begin")).cast("date").alias("calendar_date"),
            F.max("depth").alias("peak_machines"),
            from_seconds(first_peak).alias("peak_at"),
            (F.sum(F.col("depth") * F.col("length")) / MINUTE).alias("machine_minutes"),
        )
        .drop("slice_begin")
    )


def query_timeline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps and overlaps in each machine's log."""
    return timeline_coverage(ParquetSource(spark, data_dir).fact)


def query_shift_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time and output per machine and eight-hour shift."""
    return shift_allocation(ParquetSource(spark, data_dir).fact)


def query_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each machine's contiguous state episodes."""
    return state_episodes(ParquetSource(spark, data_dir).fact)


def query_longest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten longest stops per machine type."""
    source = ParquetSource(spark, data_dir)
    return longest_stops(source.fact, source.machines)


def query_maintenance_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each machine's mean time to repair and mean time between repairs."""
    return maintenance_reliability(ParquetSource(spark, data_dir).fact)


def query_concurrent_stops_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak number of machines under concurrent maintenance."""
    return concurrent_stops_peak(ParquetSource(spark, data_dir).fact)
