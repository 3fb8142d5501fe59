"""Overall equipment effectiveness (OEE) by machine and period, with time loss breakdowns.

Reports pre-aggregate the fact table by machine and product before joining target rates, so individual records
are never shuffled or joined. Pairs with multiple target rows use the maximum rate.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import start_date, week_start
from lineworks.functions.figures import (
    additive_measures,
    alias_columns,
    safe_divide,
    sum_or_zero,
    sum_columns,
)
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import (
    CHANGEOVER,
    MAINTENANCE,
    in_state,
    is_down,
    is_planned,
    is_running,
)
from lineworks.operators.sequences import with_running_totals
from lineworks.operators.skew import join_lookup
from lineworks.plans.cleaning import (
    get_max_target_rates,
    get_positive_target_rates,
    with_machine_type,
)
from lineworks.schema import GOOD, MACHINE_PRODUCT_KEY, START, STATE, TOTAL
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize

PERIOD_DAYS = 7


def _group_by_pair_and_date(fact: DataFrame) -> GroupedData:
    return fact.filter(all_not_null("machine", START)).groupBy(
        *map(trimmed, MACHINE_PRODUCT_KEY), start_date()
    )


def oee_machine_day(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the standard OEE factors and their product, `oee`, per machine and start date.

    Availability is run time divided by planned time. Speed and quality each use the running records whose
    required columns are non-null. Ratios are not capped and are null unless the denominator is positive.
    """
    valid_for_speed = is_running() & all_not_null("duration", TOTAL)
    valid_for_quality = is_running() & all_not_null(TOTAL, GOOD)
    daily_pair_totals = _group_by_pair_and_date(fact).agg(
        sum_or_zero("duration", is_planned()).alias("planned"),
        sum_or_zero("duration", is_running()).alias("run"),
        sum_or_zero("duration", valid_for_speed).alias("timed_min"),
        sum_or_zero(TOTAL, valid_for_speed).alias("timed_total"),
        sum_or_zero(TOTAL, valid_for_quality).alias("counted_total"),
        sum_or_zero(GOOD, valid_for_quality).alias("counted_good"),
    )
    expected_output = F.sum(F.col("timed_min") * F.col("rate")) / 60
    return (
        daily_pair_totals.join(
            get_positive_target_rates(targets), MACHINE_PRODUCT_KEY, "left"
        )
        .groupBy("machine", "start_date")
        .agg(
            F.sum("planned").alias("planned_min"),
            F.sum("run").alias("run_min"),
            safe_divide(F.sum("run"), F.sum("planned")).alias("availability"),
            safe_divide(
                sum_or_zero("timed_total", all_not_null("rate")), expected_output
            ).alias("speed_ratio"),
            safe_divide(F.sum("counted_good"), F.sum("counted_total")).alias("quality"),
        )
        .withColumn(
            "oee", F.col("availability") * F.col("speed_ratio") * F.col("quality")
        )
    )


def rolling_performance(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute performance per machine and date over the trailing seven calendar days and the preceding seven."""
    daily_totals = (
        _group_by_pair_and_date(fact)
        .agg(
            sum_or_zero(TOTAL).alias("output"),
            sum_or_zero("duration", is_planned()).alias("planned"),
        )
        .join(get_max_target_rates(targets), MACHINE_PRODUCT_KEY, "left")
        .groupBy("machine", "start_date")
        .agg(
            F.sum("output").alias("output"),
            sum_or_zero(F.col("planned") * F.col("rate")).alias("rated_minutes"),
        )
        .withColumn("day", F.unix_date("start_date"))
    )

    def build_period_metrics(days_ago: int):
        """Return output, expected output and performance for the period ending `days_ago`; all null if it has no records."""
        window = (
            Window.partitionBy("machine")
            .orderBy("day")
            .rangeBetween(1 - PERIOD_DAYS - days_ago, -days_ago)
        )
        output = F.sum("output").over(window)
        expected_output = F.sum("rated_minutes").over(window) / 60
        return (
            output,
            expected_output,
            safe_divide(output, expected_output).when(expected_output.isNotNull(), 0.0),
        )

    output, expected_output, performance = build_period_metrics(0)
    *_, previous_performance = build_period_metrics(PERIOD_DAYS)
    return daily_totals.select(
        "machine",
        "start_date",
        output.alias("output_7d"),
        expected_output.alias("expected_7d"),
        performance.alias("performance_7d"),
        previous_performance.alias("previous_performance"),
    )


def measure_rollup(fact: DataFrame, machines: DataFrame) -> DataFrame:
    """Roll up time and output to four grains for drill-down: plant, machine type, machine and machine-week."""
    measures = additive_measures()
    weekly_totals = fact.groupBy(
        trimmed("machine"), week_start(start_date()).alias("week_start")
    ).agg(*alias_columns(measures))
    rollup_columns = ["machine_type", "machine", "week_start"]
    grain = (
        F.when(F.grouping("machine_type") == 1, "plant")
        .when(F.grouping("machine") == 1, "type")
        .when(F.grouping("week_start") == 1, "machine")
        .otherwise("week")
    )
    # A rollup of empty input returns no rows, so add a row of zeros to guarantee a plant total.
    zero_row = fact.limit(0).agg(*alias_columns(measures))
    return (
        with_machine_type(weekly_totals, machines)
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(grain.alias("grain"), *sum_columns(*measures))
        .filter((F.col("record_count") > 0) | (F.col("grain") == "plant"))
        .select("grain", *rollup_columns, *measures)
    )


def time_loss_waterfall(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Break down each machine's logged time into seven categories, from unplanned to fully productive time.

    Productive time and quality loss are the time needed at target speed for good and rejected units, respectively.
    Run time without a target rate or unit counts is `unrated_min`, and the remaining run time is speed loss.
    """
    is_running_with_counts = is_running() & all_not_null(TOTAL, GOOD)
    state_durations = {
        "logged_min": F.sum("duration"),
        "unplanned_min": sum_or_zero("duration", F.col(STATE).isNull() | ~is_planned()),
        "cc_min": sum_or_zero("duration", in_state(CHANGEOVER)),
        "pm_min": sum_or_zero("duration", in_state(MAINTENANCE)),
    }
    pair_totals = (
        fact.filter(F.col("duration") > 0)
        .groupBy(*map(trimmed, MACHINE_PRODUCT_KEY))
        .agg(
            *alias_columns(state_durations),
            sum_or_zero("duration", is_running()).alias("run_min"),
            sum_or_zero("duration", is_running_with_counts).alias("counted_min"),
            sum_or_zero(TOTAL, is_running_with_counts).alias("total"),
            sum_or_zero(GOOD, is_running_with_counts).alias("good"),
        )
    )

    def sum_minutes_at_target(units):
        return sum_or_zero(60.0 * units / F.col("rate"))

    rated_min = sum_or_zero("counted_min", all_not_null("rate"))
    return (
        pair_totals.join(
            get_positive_target_rates(targets), MACHINE_PRODUCT_KEY, "left"
        )
        .groupBy("machine")
        .agg(
            *sum_columns(*state_durations),
            (F.sum("run_min") - rated_min).alias("unrated_min"),
            (rated_min - sum_minutes_at_target(F.col("total"))).alias("speed_loss_min"),
            sum_minutes_at_target(F.col("total") - F.col("good")).alias(
                "quality_loss_min"
            ),
            sum_minutes_at_target(F.col("good")).alias("productive_min"),
        )
    )


def downtime_pareto(fact: DataFrame) -> DataFrame:
    """Rank machine-product pairs by descending downtime, with each pair's share and the cumulative share including ties."""
    pair_downtime = materialize(
        fact.filter(is_down() & (F.col("duration") > 0))
        .groupBy(*map(trimmed, MACHINE_PRODUCT_KEY))
        .agg(F.sum("duration").alias("downtime_min"))
    )
    # Floating-point sums depend on summation order, so round them to keep equal totals tied.
    pair_downtime = pair_downtime.withColumn("level", F.round("downtime_min", 9))
    tie_groups = pair_downtime.groupBy("level").agg(
        F.count("*").alias("pairs"), F.sum("downtime_min").alias("minutes")
    )
    running_totals = materialize(
        with_running_totals(tie_groups, [], F.desc("level"), ["pairs", "minutes"])
    )
    return join_lookup(pair_downtime, running_totals, ["level"]).select(
        *MACHINE_PRODUCT_KEY,
        "downtime_min",
        (F.col("running_pairs") - F.col("pairs") + 1).alias("downtime_rank"),
        (F.col("downtime_min") / F.col("all_minutes")).alias("downtime_share"),
        (F.col("running_minutes") / F.col("all_minutes")).alias("cumulative_share"),
    )


def query_oee_machine_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability, speed, quality and OEE per machine and day."""
    tables = ParquetSource(spark, data_dir)
    return oee_machine_day(tables.fact, tables.targets)


def query_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's performance over the trailing seven days and the preceding seven."""
    tables = ParquetSource(spark, data_dir)
    return rolling_performance(tables.fact, tables.targets)


def query_measure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time and output totals at each grain from plant to machine-week."""
    tables = ParquetSource(spark, data_dir)
    return measure_rollup(tables.fact, tables.machines)


def query_time_loss_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's productive time and time losses by category."""
    tables = ParquetSource(spark, data_dir)
    return time_loss_waterfall(tables.fact, tables.targets)


def query_downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machine-product pairs ranked by downtime, with cumulative shares."""
    return downtime_pareto(ParquetSource(spark, data_dir).fact)
