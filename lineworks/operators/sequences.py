"""Order-dependent operators that avoid sorting all rows of a key in a single task.

Each operator splits a key's rows into slices, processes the slices independently, and propagates state
between them using one summary row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import DAY, WEEK
from lineworks.functions.figures import alias_columns, sum_columns
from lineworks.operators.frames import join_null_safe
from lineworks.workspace import materialize


def lookup_marks_asof(
    events: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    inclusive: bool = False,
    width: int = WEEK,
    wanted: Column | bool = True,
) -> DataFrame:
    """Run an as-of lookup over events with a timestamp `at`, in seconds, and a nullable `mark`.

    Returns `aggregations` per key and timestamp, filtered by the `wanted` predicate, with the nearest earlier
    (`previous_mark`) and later (`next_mark`) marks. With `inclusive`, a mark at the same timestamp counts as both.
    If several marks share a timestamp, the minimum is used. `events` is scanned once.
    """
    at = F.col("at")
    mark = F.col("mark")
    slice_keys = [*keys, "_slice"]

    def lag_non_null(
        value: Column, partition_cols: Sequence[str], order_by: Column
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(value, ignorenulls=True).over(window)

    # Keep each slice's first and last marks even if they fail `wanted`, so they can propagate to other slices.
    is_first, is_last = (
        mark.isNotNull() & F.col(name).isNull() for name in ("_behind", "_ahead")
    )
    aggregated = materialize(
        events.groupBy(*keys, F.floor(at / width).alias("_slice"), "at")
        .agg(F.min(mark).alias("mark"), *alias_columns(aggregations))
        .withColumns(
            {
                "_behind": lag_non_null(mark, slice_keys, at.asc()),
                "_ahead": lag_non_null(mark, slice_keys, at.desc()),
            }
        )
        .filter(F.lit(wanted) | is_first | is_last)
    )
    boundary_marks = aggregated.groupBy(*slice_keys).agg(
        lag_non_null(F.min(F.when(is_last, mark)), keys, F.asc("_slice")).alias(
            "_before"
        ),
        lag_non_null(F.min(F.when(is_first, mark)), keys, F.desc("_slice")).alias(
            "_after"
        ),
    )
    current_mark = [mark] if inclusive else []
    return join_null_safe(
        aggregated.filter(F.lit(wanted)), boundary_marks, slice_keys
    ).select(
        *keys,
        "at",
        *aggregations,
        F.coalesce(*current_mark, "_behind", "_before").alias("previous_mark"),
        F.coalesce(*current_mark, "_ahead", "_after").alias("next_mark"),
    )


def find_consecutive_runs(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregations: Mapping[str, str],
    width: int = DAY,
) -> DataFrame:
    """Group each key's events, ordered by `at` and then `value_col`, into maximal runs of equal values.

    Returns `keys`, a 1-based `run_no`, `value_col`, and the columns in `aggregations`, which maps each column
    name to `sum`, `min` or `max`. Keys, timestamps and values must be non-null.
    """
    agg_exprs = [
        F.call_function(function, F.col(name)).alias(name)
        for name, function in aggregations.items()
    ]
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy("at", value_col)
    partial_runs = materialize(
        events.groupBy(
            *keys, F.floor(F.col("at") / width).alias("_slice"), "at", value_col
        )
        .agg(*agg_exprs)
        .withColumn(
            "_begins_run",
            ~F.col(value_col).eqNullSafe(F.lag(value_col).over(slice_window)),
        )
        .withColumn(
            "_piece",
            F.count_if("_begins_run").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*slice_keys, "_piece", value_col)
        .agg(*agg_exprs)
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partial_runs.groupBy(*slice_keys)
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min_by(value_col, "_piece").alias("_first"),
            F.max_by(value_col, "_piece").alias("_last"),
        )
        .withColumn(
            "_continued",
            F.col("_first").eqNullSafe(F.lag("_last").over(key_window)).cast("int"),
        )
        .withColumn(
            "_runs_so_far",
            F.sum(F.col("_pieces") - F.col("_continued")).over(key_window),
        )
        .select(
            *slice_keys, (F.col("_runs_so_far") - F.col("_pieces")).alias("_offset")
        )
    )
    run_no = (F.col("_offset") + F.col("_piece")).alias("run_no")
    return (
        partial_runs.join(offsets, slice_keys)
        .groupBy(*keys, run_no, value_col)
        .agg(*agg_exprs)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the per-key inclusive running total `running_<col>` and overall total `all_<col>` for each of `sum_cols`.

    `keys` may be empty, but key values must be non-null. `order_by` must be unique within a key, so aggregate ties
    first. Slices come from Spark's range partitioning, which is balanced regardless of the value distribution.
    """
    # Range boundaries are sampled and may change on recomputation, so materialize the partition assignment.
    sliced = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]

    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*sum_columns(*sum_cols))
        .select(
            *slice_keys,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in sum_cols
            ),
            *(F.sum(name).over(key_window).alias(f"all_{name}") for name in sum_cols),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    return sliced.join(offsets, slice_keys).withColumns(totals).drop("_slice")
