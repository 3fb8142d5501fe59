"""Shared helpers for model training and scoring."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.operators.frames import explode_rows
from lineworks.schema import START
from lineworks.workspace import materialize

# Default train/test split: train on earlier dates and test on the week starting on this date.
DEFAULT_CUTOFF = date(2024, 3, 25)
_PRIOR_WEIGHT = 1e-3


def starts_before(cutoff: date) -> Column:
    return F.col(START) < F.lit(cutoff).cast("timestamp_ntz")


def fit_and_save_classifier(
    train_df: DataFrame, classifier: Estimator, num_classes: int, path: str
) -> None:
    """Fit and save `classifier`. `train_df` must have `label` and `weight` columns; all others are features.

    Adds one synthetic row of negligible weight per class, so that fitting succeeds with little or no data.
    """
    feature_cols = train_df.drop("label", "weight").columns
    prior_rows = explode_rows(
        {**dict.fromkeys(feature_cols, 0), "label": label, "weight": _PRIOR_WEIGHT}
        for label in range(num_classes)
    )
    train_df = materialize(
        train_df.unionByName(
            train_df.sparkSession.range(1, numPartitions=1).select(prior_rows)
        )
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        classifier.setWeightCol("weight"),
    ]
    Pipeline(stages=stages).fit(train_df).write().overwrite().save(f"{path}/classifier")


def classify(df: DataFrame, features: Mapping[str, Column], path: str) -> DataFrame:
    """Score `df` with the saved classifier, adding `prediction` and the class `probability` vector."""
    return PipelineModel.load(f"{path}/classifier").transform(
        df.withColumns(dict(features))
    )
