"""Operators on half-open time intervals, given as `begin` and `finish` in seconds.

A window partitioned by key alone would send a hot key to a single task. These operators split intervals
at calendar boundaries and pre-aggregate equal timestamps before sorting. A window partition then holds at
most one row per distinct timestamp in a time slice, regardless of how many records the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import WEEK
from lineworks.functions.figures import sum_or_zero, sum_columns
from lineworks.operators.frames import explode_rows
from lineworks.workspace import materialize


def cut(intervals: DataFrame, width: int, offset: int = 0) -> DataFrame:
    """Split each interval into one row per `width`-second time slice that it overlaps.

    Slices begin `offset` seconds after multiples of `width`. Adds `slice_begin` and `is_first_piece`,
    and clamps `begin` and `finish` to the slice boundaries.
    """
    begin = F.col("begin")
    finish = F.col("finish")
    slice_begin = F.col("slice_begin")
    first_slice_start = begin - F.pmod(begin - offset, F.lit(width))
    slice_starts = F.explode(F.sequence(first_slice_start, finish - 1, F.lit(width)))
    return intervals.withColumn("slice_begin", slice_starts).withColumns(
        {
            "is_first_piece": begin >= slice_begin,
            "begin": F.greatest(begin, slice_begin),
            "finish": F.least(finish, slice_begin + width),
        }
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str] = (),
    width: int = WEEK,
    scratch: bool = True,
) -> DataFrame:
    """Transitively merge overlapping or adjacent intervals for each key.

    Returns `keys`, `begin`, `finish` and the sum of each column in `sum_cols`, treating nulls as 0. Per-slice
    results are materialized to scratch space so that the intervals are sorted only once. With `scratch=False`,
    they are sorted twice but no scratch files are written.
    """
    segments = (
        cut(intervals, width)
        .groupBy(*keys, "slice_begin", "begin")
        .agg(
            F.max("finish").alias("finish"),
            *(
                sum_or_zero(name, F.col("is_first_piece")).alias(name)
                for name in sum_cols
            ),
        )
    )
    merged_per_slice = _merge_sorted_intervals(
        segments, [*keys, "slice_begin"], sum_cols
    )
    if scratch:
        merged_per_slice = materialize(merged_per_slice)
    # Only the first and last merged intervals of a slice can continue into an adjacent slice.
    touches_boundary = (F.col("begin") == F.col("slice_begin")) | (
        F.col("finish") == F.col("slice_begin") + width
    )
    merged_across_slices = _merge_sorted_intervals(
        merged_per_slice.filter(touches_boundary), keys, sum_cols
    )
    return (
        merged_per_slice.filter(~touches_boundary)
        .drop("slice_begin")
        .unionByName(merged_across_slices)
    )


def _merge_sorted_intervals(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("begin")
    prev_max_finish = F.max("finish").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_gap_count = F.count_if("_after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn("_after_gap", F.col("begin") > prev_max_finish)
        .withColumn("_stretch", running_gap_count)
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("begin").alias("begin"),
            F.max("finish").alias("finish"),
            *sum_columns(*sum_cols),
        )
        .drop("_stretch")
    )


def compute_overlap_profile(
    intervals: DataFrame, keys: Sequence[str], width: int = WEEK
) -> DataFrame:
    """Count concurrent intervals per key, as a step function within each time slice.

    Returns one row per key, `slice_begin` and segment endpoint `at`. `depth` is the number of intervals active for
    the next `length` seconds (`length` is null on a slice's last row). `opened` counts intervals that begin at `at`.
    """
    endpoints = explode_rows(
        [
            {
                "at": F.col("begin"),
                "_change": 1,
                "opened": F.col("is_first_piece").cast("int"),
            },
            {"at": F.col("finish"), "_change": -1, "opened": 0},
        ]
    )
    window = Window.partitionBy(*keys, "slice_begin").orderBy("at")
    return (
        cut(intervals, width)
        .select(*keys, "slice_begin", endpoints)
        .groupBy(*keys, "slice_begin", "at")
        .agg(*sum_columns("_change", "opened"))
        .withColumns(
            {
                "depth": F.sum("_change").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "length": F.lead("at").over(window) - F.col("at"),
            }
        )
        .drop("_change")
    )
