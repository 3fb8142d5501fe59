"""Predict each machine's next-day maintenance risk, so that crews can be scheduled a day ahead.

The model is a logistic regression on the machine's own history: maintenance frequency, run time since the
last maintenance, state at midnight, and whether the next day falls on a weekend.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import DAY, MINUTE, start_date, to_seconds
from lineworks.functions.figures import clamp, alias_columns, sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import MAINTENANCE, in_state, is_planned, is_running
from lineworks.models.training import DEFAULT_CUTOFF, classify, fit_and_save_classifier
from lineworks.schema import END, START
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, new_scratch_path

# Cold-start priors: assume maintenance once every four days, or once per three days of run time.
PRIOR_DAYS = 4
PRIOR_RUN_DAYS = 3
MAX_RECENCY_DAYS = 7
TEST_DAYS = 6


def build_machine_histories(fact_df: DataFrame) -> DataFrame:
    """Build point-in-time aggregates and the `maintenance_next_day` label per machine and `as_of_date` with records."""
    day = F.col("day")
    run_days = clamp(F.col("duration") * MINUTE / DAY, 0, 1)
    end_after_midnight = to_seconds(END) / DAY - (F.unix_date(start_date()) + 1)
    machine_window = Window.partitionBy("machine").orderBy("day")
    cumulative_window = machine_window.rowsBetween(Window.unboundedPreceding, 0)
    maintenance_day = F.when(F.col("maintained"), day)
    return (
        fact_df.filter(all_not_null("machine", START))
        .groupBy(trimmed("machine"), start_date().alias("as_of_date"))
        .agg(
            F.count("*").alias("records"),
            (F.count_if(in_state(MAINTENANCE)) > 0).alias("maintained"),
            sum_or_zero(run_days, is_running()).alias("run"),
            F.max(end_after_midnight).alias("last_end"),
            F.max(F.when(in_state(MAINTENANCE), end_after_midnight)).alias(
                "maintenance_end"
            ),
            F.max(F.when(~is_planned(), end_after_midnight)).alias("idle_end"),
        )
        .withColumn("day", F.unix_date("as_of_date"))
        .withColumns(
            {
                "maintenance_next_day": F.lead(maintenance_day)
                .over(machine_window)
                .eqNullSafe(day + 1),
                "days": F.count("*").over(cumulative_window),
                "maintenance_days": F.count(maintenance_day).over(cumulative_window),
                "days_since": day
                - F.coalesce(
                    F.max(maintenance_day).over(cumulative_window),
                    F.min(day).over(cumulative_window) - PRIOR_DAYS,
                ),
                "mean_records": F.avg("records").over(cumulative_window),
                "total_run": F.sum("run").over(cumulative_window),
            }
        )
        .withColumn(
            "run_when_maintained",
            F.max(F.when(F.col("maintained"), F.col("total_run"))).over(
                cumulative_window
            ),
        )
    )


def _feature_columns() -> dict[str, Column]:
    maintenance_rate = (F.col("maintenance_days") + 1) / (F.col("days") + PRIOR_DAYS)
    avg_run_per_cycle = (F.col("total_run") + PRIOR_RUN_DAYS) / (
        F.col("maintenance_days") + 1
    )
    recency_days = F.least("days_since", F.lit(MAX_RECENCY_DAYS))
    next_day_overlap = clamp(F.col("last_end"), 0, 1)
    features = {
        "log_odds_so_far": F.log(maintenance_rate / (1 - maintenance_rate)),
        "wear": clamp(
            (F.col("total_run") - F.zeroifnull("run_when_maintained"))
            / avg_run_per_cycle,
            0,
            3,
        ),
        "activity": F.log("mean_records"),
        "seldom_logged": F.col("mean_records") < 2,
        "tomorrow_taken": next_day_overlap,
        "tomorrow_taken_squared": next_day_overlap * next_day_overlap,
        "maintained_late": clamp(F.col("maintenance_end") + 1, 0, 1),
        "idle_at_midnight": F.zeroifnull("idle_end") > 0,
        "weekend_tomorrow": F.weekday(F.date_add("as_of_date", 1)) >= 5,
        **{
            f"maintained_{days}_days_ago": recency_days == days
            for days in range(MAX_RECENCY_DAYS)
        },
    }
    return {name: expr.cast("double") for name, expr in features.items()}


def train_risk_model(
    history_df: DataFrame, path: str, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train on the days whose label was known before `cutoff`, and save the model."""
    train_df = history_df.filter(F.date_add("as_of_date", 1) < cutoff).select(
        *alias_columns(_feature_columns()),
        F.col("maintenance_next_day").cast("int").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    fit_and_save_classifier(
        train_df, LogisticRegression(regParam=1e-3, tol=1e-4), 2, path
    )


def predict_maintenance_risk(
    history_df: DataFrame, path: str, first_date: date, last_date: date
) -> DataFrame:
    """Return the saved model's `risk` and the actual outcome per machine-day in the inclusive date range."""
    scored_df = classify(
        history_df.filter(F.col("as_of_date").between(first_date, last_date)),
        _feature_columns(),
        path,
    )
    risk = vector_to_array("probability")[1]
    return scored_df.select(
        "machine", "as_of_date", "maintenance_next_day", risk.alias("risk")
    )


def query_maintenance_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, then predict each machine's next-day maintenance risk."""
    history_df = materialize(
        build_machine_histories(ParquetSource(spark, data_dir).fact)
    )
    path = new_scratch_path(spark, "model")
    train_risk_model(history_df, path)
    return predict_maintenance_risk(
        history_df, path, DEFAULT_CUTOFF, DEFAULT_CUTOFF + timedelta(TEST_DAYS - 1)
    )
