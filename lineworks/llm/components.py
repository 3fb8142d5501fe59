"""Connected components of a graph with integer node IDs, using as few distributed iterations as possible."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.corpus import stored
from lineworks.llm.tasks import map_batches
from lineworks.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def components(edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return `node, component` for the materialized edge list `a, b`.

    Each component is identified by its smallest node, whose own row is omitted.

    Each task first contracts a bounded partition of edges into star graphs. This resolves paths within a partition,
    so the distributed algorithm, which needs several shuffles per iteration, only handles paths across partitions.
    """
    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    contracted_df = map_batches(
        edges_df.repartition(num_partitions), _contract_edges, "a long, b long"
    )
    if num_partitions == 1:
        return stored(contracted_df.toDF("node", "component"))
    return connected_components(contracted_df).filter(
        F.col("node") != F.col("component")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node of its component within this partition."""
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
