"""Exact betweenness centrality for a directed, unweighted graph (Brandes, 2001)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_row_number
from tallyforge.operators.shaping import union_by_name
from tallyforge.runtime import materialize, materialize_iteration, create_local_df

MAX_BROADCAST_EDGES = 500_000
ORIGINS_PER_BLOCK = 1_000


def betweenness(
    edges: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Compute the fraction of shortest paths through each `node`, summed over all ordered pairs of other nodes.

    `edges` must be unique on (`source`, `target`) and should be materialized. Nodes on no such path may be
    omitted. A graph with at most `max_broadcast_edges` edges is broadcast and searched in parallel tasks;
    a larger one stays distributed and is traversed with joins.
    """
    non_loop_edges = edges.where(col("source") != col("target")).select(
        "source", "target"
    )
    credits = (
        _betweenness_by_broadcast(non_loop_edges)
        if non_loop_edges.count() <= max_broadcast_edges
        else _betweenness_by_joins(non_loop_edges)
    )
    return credits.groupBy("node").agg(F.sum("credit").alias("betweenness"))


def _betweenness_by_broadcast(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    codes, node_names = pd.factorize(
        edges.toArrow().to_pandas().to_numpy().ravel(), sort=True
    )
    broadcast_graph = spark.sparkContext.broadcast(
        (node_names, codes[0::2], codes[1::2])
    )

    def compute_batch_credits(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        nodes, edge_src, edge_dst = broadcast_graph.value
        for batch in batches:
            credit = sum(
                _compute_source_credits(origin, edge_src, edge_dst, len(nodes))
                for origin in batch["id"]
            )
            yield pd.DataFrame({"node": nodes, "credit": credit})

    return spark.range(len(node_names)).mapInPandas(
        compute_batch_credits, "node string, credit double"
    )


def _compute_source_credits(
    origin: int, edge_src: np.ndarray, edge_dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Count shortest paths from `origin` by breadth-first search (BFS), then accumulate credits in reverse order."""
    depth = np.full(num_nodes, -1)
    path_counts = np.zeros(num_nodes)
    credit = np.zeros(num_nodes)
    depth[origin], path_counts[origin] = 0, 1
    layers = []
    while (
        frontier_mask := (depth[edge_src] == len(layers)) & (depth[edge_dst] < 0)
    ).any():
        src = edge_src[frontier_mask]
        dst = edge_dst[frontier_mask]
        layers.append((src, dst))
        depth[dst] = len(layers)
        path_counts += np.bincount(dst, path_counts[src], num_nodes)
    for src, dst in reversed(layers[1:]):
        credit += np.bincount(
            src, path_counts[src] / path_counts[dst] * (1 + credit[dst]), num_nodes
        )
    return credit


def _betweenness_by_joins(edges: DataFrame) -> DataFrame:
    """Process origins one block at a time, limiting intermediate tables to block size times node count rows."""
    origins = materialize(
        with_row_number(edges.select("source").distinct(), "place", ["source"])
    )
    credits = create_local_df(edges.sparkSession, [], "node string, credit double")
    for block_start in range(1, origins.count() + 1, ORIGINS_PER_BLOCK):
        block = origins.where(
            col("place").between(block_start, block_start + ORIGINS_PER_BLOCK - 1)
        )
        combined_credits = credits.unionByName(
            _compute_block_credits(edges, broadcast(block))
        )
        credits = materialize_iteration(
            combined_credits.groupBy("node").agg(F.sum("credit").alias("credit"))
        )
    return credits


def _compute_block_credits(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run both passes of `_compute_source_credits` for several origins at once, materializing each BFS layer."""
    join_keys = ["origin", "node"]

    def propagate(
        layer: DataFrame, src_col: str, dst_col: str, value_col: str
    ) -> DataFrame:
        # A layer has at most one row per origin and node, whereas a hub node may have any number of edges.
        oriented_edges = edges.withColumnsRenamed({src_col: "node", dst_col: "next"})
        messages = lookup_join(
            oriented_edges, layer.select(*join_keys, value_col), "node", "next", "inner"
        )
        return messages.groupBy("origin", col("next").alias("node")).agg(
            F.sum(value_col).alias(value_col)
        )

    layer = materialize(
        edges.join(origins, "source", "left_semi")
        .toDF(*join_keys)
        .withColumn("paths", lit(1.0))
    )
    layers = []
    while not layer.isEmpty():
        layers.append(layer)
        reached = propagate(layer, "source", "target", "paths").where(
            col("origin") != col("node")
        )
        layer = materialize_iteration(
            reached.join(union_by_name(layers), join_keys, "left_anti")
        )

    layer_credits = [layer.withColumn("credit", lit(0.0))]
    for layer in reversed(layers):
        credit_per_path = layer_credits[-1].withColumn(
            "per_path", (1 + col("credit")) / col("paths")
        )
        propagated = layer.join(
            propagate(credit_per_path, "target", "source", "per_path"),
            join_keys,
            "left",
        )
        credit = coalesce(col("paths") * col("per_path"), lit(0.0))
        layer_credits.append(
            materialize_iteration(
                propagated.select(*join_keys, "paths", credit.alias("credit"))
            )
        )
    return union_by_name(layer_credits).select("node", "credit")
