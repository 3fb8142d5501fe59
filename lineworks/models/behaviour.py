"""Cluster machines by their share of time in each state, to form peer groups for comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import (
    CHANGEOVER,
    MAINTENANCE,
    NO_ORDER,
    UNCLASSIFIED,
    in_state,
    is_running,
)
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize_and_measure, run_concurrently

# K-means can converge to a poor local optimum, so keep the best of several initializations.
KMEANS_NUM_INITS = 3


def cluster_machines_by_behaviour(
    fact_df: DataFrame, num_clusters: int = 4, min_records: int = 50
) -> DataFrame:
    """Return each machine's running, changeover, maintenance and idle time shares, and its k-means cluster.

    Clusters are numbered from 0 in descending order of run share. Machine names with fewer than `min_records`
    valid records are excluded; most of them are typos.
    """
    state_conditions = {
        "run_share": is_running(),
        "cc_share": in_state(CHANGEOVER),
        "pm_share": in_state(MAINTENANCE),
        "idle_share": in_state(NO_ORDER),
    }
    shares_df, stats = materialize_and_measure(
        fact_df.filter(
            all_not_null("machine") & (F.col("duration") > 0) & ~in_state(UNCLASSIFIED)
        )
        .groupBy(trimmed("machine"))
        .agg(
            F.count("*").alias("records"),
            *(
                (sum_or_zero("duration", condition) / F.sum("duration")).alias(name)
                for name, condition in state_conditions.items()
            ),
        )
        .filter(F.col("records") >= min_records)
        .drop("records"),
        differ=F.min(F.struct(*state_conditions)) != F.max(F.struct(*state_conditions)),
    )
    # MLlib needs at least two distinct points to fit.
    if not stats["differ"]:
        return shares_df.withColumn("cluster_no", F.lit(0))

    # Initial centroids are sampled by row position, so a deterministic order makes the fit reproducible.
    num_partitions = fact_df.sparkSession.sparkContext.defaultParallelism
    sorted_df = shares_df.repartition(num_partitions, "machine").sortWithinPartitions(
        "machine"
    )
    features_df = VectorAssembler(
        inputCols=list(state_conditions), outputCol="features"
    ).transform(sorted_df)
    estimators = [KMeans(k=num_clusters, seed=seed) for seed in range(KMEANS_NUM_INITS)]
    models = run_concurrently(
        fact_df.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ranks = F.lit(
        [sorted(centroids, reverse=True).index(centroid) for centroid in centroids]
    )
    return best_model.transform(features_df).select(
        *shares_df.columns, F.get(cluster_ranks, "prediction").alias("cluster_no")
    )


def query_machine_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into four clusters by their share of time in each state."""
    return cluster_machines_by_behaviour(ParquetSource(spark, data_dir).fact)
