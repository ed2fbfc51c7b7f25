"""Brute-force reference implementations of graph metrics."""

from collections.abc import Sequence

import numpy as np


def compute_betweenness(edges: Sequence[tuple[str, str]]) -> dict[str, float]:
    """Compute unnormalized betweenness centrality, counting shortest paths with adjacency matrix powers."""
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(source), nodes.index(target)] = 1
    walks = np.eye(len(nodes))
    path_counts = np.zeros(adjacency.shape)
    distances = np.full(adjacency.shape, np.inf)
    for length in range(len(nodes)):
        reached = (walks > 0) & (path_counts == 0)
        path_counts[reached], distances[reached] = walks[reached], length
        walks = (walks * reached) @ adjacency

    def compute_centrality(node: int) -> float:
        on_shortest_path = distances[:, [node]] + distances[[node]] == distances
        on_shortest_path[node, :] = on_shortest_path[:, node] = False
        return (
            path_counts[:, [node]] * path_counts[[node]] / np.maximum(path_counts, 1)
        )[on_shortest_path].sum()

    return {name: compute_centrality(node) for node, name in enumerate(nodes)}


def compute_modularity(weights: np.ndarray, communities: Sequence) -> float:
    """Compute the modularity of a community assignment, given a symmetric weight matrix."""
    same_community = np.equal.outer(np.asarray(communities), np.asarray(communities))
    strengths = weights.sum(axis=1)
    total_weight = weights.sum()
    return (weights - np.outer(strengths, strengths) / total_weight)[
        same_community
    ].sum() / total_weight
