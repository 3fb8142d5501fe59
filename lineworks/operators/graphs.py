"""Graph algorithms implemented as iterative joins. Each iteration is materialized to shared scratch space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.frames import explode_rows, union_all
from lineworks.operators.skew import join_lookup
from lineworks.workspace import materialize, materialize_and_measure

# Floating-point sums depend on summation order, so relative improvements below this tolerance are ignored.
COST_TOLERANCE = 1e-12


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node, component` for the undirected edges `a, b`, labelling each component by its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never
    grows, and long chains converge in a logarithmic number of iterations. The centre of a large component
    is a hot key, so the joins are skew-aware.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("parent")).distinct())
    node = F.col("node")
    parent = F.col("parent")
    centre = F.col("centre")
    while True:
        adjacency = edges.select(
            explode_rows(
                [
                    {"centre": node, "neighbour": parent},
                    {"centre": parent, "neighbour": node},
                ]
            )
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        min_neighbours, metrics = materialize_and_measure(
            adjacency.groupBy(centre).agg(
                F.least(F.min("neighbour"), centre).alias("parent"),
                F.count("*").alias("links"),
            ),
            unsettled=F.count_if((parent < centre) & (F.col("links") > 1)),
        )
        if not metrics["unsettled"]:
            return min_neighbours.select(
                centre.alias("node"), parent.alias("component")
            )
        edges = _small_star(_large_star(adjacency, min_neighbours))


def _large_star(adjacency: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = adjacency.filter(F.col("neighbour") > F.col("centre"))
    return join_lookup(larger_neighbours, min_neighbours, ["centre"]).select(
        F.col("neighbour").alias("node"), "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_parents = materialize(edges.groupBy("node").agg(F.min("parent").alias("least")))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    new_edges = join_lookup(edges, min_parents, ["node"]).select(
        child.alias("node"), F.col("least").alias("parent")
    )
    return materialize(new_edges.distinct())


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over the directed edges `source, target, cost`. Costs must be positive.

    Returns `source, target, cost, first_hop` for each reachable pair. Each iteration appends known paths to
    only those paths that improved in the previous one, so the maximum hop count doubles every iteration.
    """
    candidates = edges.select(
        "source",
        "target",
        "cost",
        F.col("target").alias("first_hop"),
        F.lit(True).alias("new"),
    )
    while True:
        penalized_cost = F.when(
            F.col("new"), F.col("cost") * (1 + COST_TOLERANCE)
        ).otherwise(F.col("cost"))
        best_paths = (
            candidates.filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg(
                *(
                    F.min_by(name, penalized_cost).alias(name)
                    for name in ("cost", "first_hop", "new")
                )
            )
        )
        paths, metrics = materialize_and_measure(best_paths, improved=F.count_if("new"))
        if not metrics["improved"]:
            return paths.drop("new")
        # The join has a high fan-out, so set the partition count explicitly instead of deriving it from input size.
        frontier = paths.filter("new").repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        extended = frontier.alias("head").join(
            paths.alias("tail"), F.col("head.target") == F.col("tail.source")
        )
        extended = extended.select(
            "head.source",
            "tail.target",
            (F.col("head.cost") + F.col("tail.cost")).alias("cost"),
            "head.first_hop",
            "head.new",
        )
        candidates = union_all([paths.withColumn("new", F.lit(False)), extended])
