"""Louvain community detection for an undirected, weighted graph (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain, communities are contracted into nodes, and
the algorithm recurses on the smaller graph. Each level is refined again as the recursion unwinds. Every level runs
as joins regardless of its size, and ends only when no single move improves modularity.

A graph is passed as `edges` with columns `node`, `other` and `weight`, with every edge listed in both directions.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyforge.functions.arithmetic import as_double, ratio
from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import materialize, materialize_iteration

# Smaller gains are indistinguishable from floating-point error.
_MIN_MODULARITY_GAIN = 1e-9


class _MoveEvaluation(NamedTuple):
    """Each node's best move, the current modularity, and the node with the highest gain (None if no move improves it)."""

    moves: DataFrame
    quality: float
    keenest: str | None


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a `community` to every `node` that has an edge. `edges` should be materialized."""
    strengths = edges.groupBy("node").agg(as_double(F.sum("weight")).alias("strength"))
    assignments = _optimize_modularity(
        edges, strengths.withColumn("community", col("node"))
    )
    if not assignments.where(col("node") != col("community")).isEmpty():
        parent_communities = find_communities(
            materialize(_contract_graph(edges, assignments.select("node", "community")))
        )
        with_parents = lookup_join(
            assignments,
            parent_communities.toDF("community", "wider"),
            "community",
            "node",
        )
        assignments = _optimize_modularity(
            edges,
            with_parents.select("node", "strength", col("wider").alias("community")),
        )
    return assignments.select("node", "community")


def modularity(edges: DataFrame, assignments: DataFrame) -> float:
    """Compute the weighted modularity, or 0 if there are no edges. `assignments` should be materialized."""
    internal_weight = F.sum(
        when(col("node") == col("other"), col("weight")).otherwise(0)
    )
    communities = (
        _contract_graph(edges, assignments)
        .groupBy("node")
        .agg(internal_weight.alias("inside"), F.sum("weight").alias("all"))
    )
    total_weight = as_double(F.sum("all"))
    return communities.agg(
        ratio(
            F.sum("inside") * total_weight - F.sum(as_double("all") ** 2),
            total_weight**2,
            0,
        )
    ).first()[0]


def _sum_weights_by_community(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sum the edge `weight` from each node to each community, returning the community in the `other` column."""
    labelled_edges = lookup_join(
        edges, assignments.toDF("other", "community"), "other", "node"
    )
    return labelled_edges.groupBy("node", col("community").alias("other")).agg(
        F.sum("weight").alias("weight")
    )


def _contract_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    reversed_edges = _sum_weights_by_community(edges, assignments).toDF(
        "other", "node", "weight"
    )
    return _sum_weights_by_community(reversed_edges, assignments)


def _evaluate_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: float, max_lookup_bytes: int
) -> _MoveEvaluation:
    """Score every move of a node to a neighbouring community. `assignments` has `node`, `strength` and `community`."""
    lookup = partial(lookup_join, most_bytes=max_lookup_bytes)
    nodes = lookup(
        assignments,
        assignments.groupBy("community").agg(F.sum("strength").alias("volume")),
        "community",
        "node",
    )
    nodes = nodes.select(
        "node", "strength", struct("volume", "community").alias("home")
    )
    labelled_edges = lookup(
        edges, nodes.selectExpr("node AS other", "home AS target"), "other", "node"
    )
    candidate_moves = lookup(
        labelled_edges.groupBy("node", "target").agg(F.sum("weight").alias("pull")),
        nodes,
        "node",
        "target",
    )

    strength = col("strength")
    is_same_community = col("target") == col("home")
    internal_weight = F.sum(when(is_same_community, col("pull")).otherwise(0))
    move_score = when(
        ~is_same_community, col("pull") - strength * col("target.volume") / total_weight
    )
    stay_score = (
        internal_weight - strength * (col("home.volume") - strength) / total_weight
    )
    best_moves = candidate_moves.groupBy("node", "strength", "home").agg(
        max_by("target", struct(move_score, "target")).alias("target"),
        (2 * (F.max(move_score) - stay_score) / total_weight).alias("gain"),
        (
            (internal_weight - strength * col("home.volume") / total_weight)
            / total_weight
        ).alias("quality"),
    )
    moves = materialize_iteration(best_moves)
    max_gain_node = max_by(
        "node", when(col("gain") > _MIN_MODULARITY_GAIN, struct("gain", "node"))
    )
    return _MoveEvaluation(moves, *moves.agg(F.sum("quality"), max_gain_node).first())


def _optimize_modularity(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Move nodes between communities until no single move increases modularity.

    Neighbours that move simultaneously can cancel each other's gain. To prevent swaps, two out of three iterations
    move nodes only into larger communities, and the third only into smaller ones. An iteration that still fails to
    improve modularity is discarded, and the next moves half as many nodes. The node with the highest gain always
    moves, which guarantees eventual progress.
    """
    assignments = materialize(assignments)
    # Upper bound on lookup table size: at most one row per node, each with two names and two numbers.
    max_lookup_bytes = F.count("*") * (2 * F.max(octet_length("node")) + 64)
    total_weight, max_lookup_bytes = (
        value or 1
        for value in assignments.agg(F.sum("strength"), max_lookup_bytes).first()
    )
    current = _evaluate_moves(edges, assignments, total_weight, max_lookup_bytes)
    failures = 0
    for iteration in count():
        if current.keenest is None:
            return current.moves.select("node", "strength", "home.community")
        is_allowed_direction = (col("target") > col("home")) == (iteration % 3 < 2)
        is_sampled = pmod(xxhash64("node", lit(iteration)), lit(2**failures)) == 0
        should_move = (
            col("gain") > _MIN_MODULARITY_GAIN
        ) & is_allowed_direction & is_sampled | (col("node") == current.keenest)
        community = (
            when(should_move, col("target.community"))
            .otherwise(col("home.community"))
            .alias("community")
        )
        candidate = _evaluate_moves(
            edges,
            current.moves.select("node", "strength", community),
            total_weight,
            max_lookup_bytes,
        )
        improved = candidate.quality > current.quality + _MIN_MODULARITY_GAIN / 2
        current, failures = (
            (candidate, max(failures - 1, 0)) if improved else (current, failures + 1)
        )
