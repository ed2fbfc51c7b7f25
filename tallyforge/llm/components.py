"""Connected components over a distributed edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import materialize, materialize_iteration


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[roots]
    return nodes[has_parent], nodes[roots[has_parent]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), given edges from `high` to a smaller `low`.

    Root nodes have no output row. In each iteration, every node selects its smallest neighbour as its parent. The
    parent edge is redirected to the grandparent (pointer jumping), and every other edge to the parents of its
    endpoints, so long paths shrink geometrically. Iteration stops when every component is a star graph; star centres
    are salted like any other hot join key.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    edges = materialize(edges)
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = lookup_join(
            lookup_join(edges, parents, "high", "low"),
            parents.toDF("low", "low_parent"),
            "low",
            "high",
        )
        src = when(low == parent, high).otherwise(parent)
        dst = coalesce("low_parent", low)
        updated_edges = joined.select(
            greatest(src, dst).alias("high"),
            least(src, dst).alias("low"),
            ((src != high) | (dst != low)).alias("changed"),
        )
        deduped = materialize_iteration(
            updated_edges.groupBy("high", "low").agg(F.max("changed").alias("changed"))
        )
        if not deduped.agg(F.max("changed")).first()[0]:
            return parents.toDF("node", "root")
        edges = deduped.where(high != low).select("high", "low")
