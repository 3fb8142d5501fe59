"""Predict a state for records that are excluded from time metrics because their state is missing or '0'.

A decision tree classifies records by duration, output and whether they start on a weekend.
"""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.clock import minutes_between, start_date
from lineworks.functions.figures import alias_columns
from lineworks.functions.states import (
    CHANGEOVER,
    MAINTENANCE,
    NO_ORDER,
    in_state,
    is_running,
)
from lineworks.models.training import (
    DEFAULT_CUTOFF,
    classify,
    fit_and_save_classifier,
    starts_before,
)
from lineworks.schema import END, FACT_COLUMNS, GOOD, START, TOTAL
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import new_scratch_path

STATES = ("running", "changeover", "maintenance", "no_order")
_UNKNOWN_LABEL = -1


def _label_column() -> Column:
    """Return the index of the record's state in `STATES`, or null if the state is unknown."""
    conditions = [
        is_running(),
        in_state(CHANGEOVER),
        in_state(MAINTENANCE),
        in_state(NO_ORDER),
    ]
    return F.coalesce(
        *(F.when(condition, label) for label, condition in enumerate(conditions))
    )


def _feature_columns() -> dict[str, Column]:
    """Return features binned coarsely enough that any input aggregates to a few thousand weighted examples."""
    elapsed_minutes = minutes_between(START, END)
    minutes = F.coalesce(
        F.when(F.col("duration") > 0, F.col("duration")),
        F.when(elapsed_minutes >= 0, elapsed_minutes),
    )
    units = F.abs(F.coalesce(TOTAL, GOOD).cast("double"))
    features = {
        "length_band": F.floor(4 * F.log1p(minutes)),
        "output_band": F.floor(F.log1p(units)),
        "weekend": (F.weekday(start_date()) >= 5).cast("int"),
    }
    return {
        name: F.coalesce(expr, F.lit(_UNKNOWN_LABEL)) for name, expr in features.items()
    }


def train_state_model(
    fact_df: DataFrame, path: str, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train on the labelled records that start before `cutoff`, and save the model."""
    labelled_df = fact_df.filter(starts_before(cutoff) & _label_column().isNotNull())
    train_df = labelled_df.groupBy(
        *alias_columns(_feature_columns()), _label_column().alias("label")
    ).agg(F.count("*").alias("weight"))
    fit_and_save_classifier(
        train_df,
        DecisionTreeClassifier(maxDepth=7, maxBins=64, seed=0),
        len(STATES),
        path,
    )


def predict_states(
    fact_df: DataFrame, path: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return `predicted_state` for unlabelled records and for held-out records starting on or after `cutoff`."""
    state_names = F.array(*map(F.lit, STATES))
    return classify(
        fact_df.filter(_label_column().isNull() | ~starts_before(cutoff)),
        _feature_columns(),
        path,
    ).select(
        *FACT_COLUMNS,
        F.get(state_names, _label_column()).alias("actual_state"),
        F.get(state_names, F.col("prediction").cast("int")).alias("predicted_state"),
    )


def query_missing_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, then predict states for unlabelled and held-out records."""
    fact_df = ParquetSource(spark, data_dir).fact
    path = new_scratch_path(spark, "model")
    train_state_model(fact_df, path)
    return predict_states(fact_df, path)
