"""Test the graph operators against brute-force implementations and graphs with planted communities."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyforge.operators.graph.centrality import betweenness
from tallyforge.operators.graph.communities import find_communities, modularity
from tallyforge.operators.graph.cooccurrence import cooccurrence
from tallyforge.runtime import materialize, create_local_df
from tests.brute_force import compute_betweenness, compute_modularity
from tests.support import rows_of, to_pandas


@pytest.mark.parametrize("broadcast_edges", [0, 1000])
def test_betweenness_matches_brute_force(spark, broadcast_edges, monkeypatch):
    monkeypatch.setattr("tallyforge.operators.graph.centrality.ORIGINS_PER_BLOCK", 7)
    endpoints = np.random.default_rng(2).integers(0, 12, (34, 2))
    edges = sorted(
        {(f"n{a}", f"n{b}") for a, b in endpoints} | {("apart", "aside"), ("n1", "n1")}
    )
    actual = dict(
        betweenness(
            create_local_df(spark, edges, "source string, target string"),
            broadcast_edges,
        ).collect()
    )
    expected = compute_betweenness(edges)
    assert dict.fromkeys(expected, 0) | actual == pytest.approx(expected)


def test_recovers_planted_communities(spark):
    true_labels = np.arange(18) // 6
    weights = np.triu(
        np.random.default_rng(0).poisson(
            np.where(np.equal.outer(true_labels, true_labels), 9, 0.3)
        ),
        1,
    )
    weights += weights.T
    edges = [(f"n{a:02d}", f"n{b:02d}", weights[a, b]) for a, b in np.argwhere(weights)]
    edges_df = create_local_df(spark, edges, "node string, other string, weight bigint")
    communities_df = materialize(find_communities(edges_df))
    assert (
        to_pandas(communities_df, "node").community.factorize()[0].tolist()
        == true_labels.tolist()
    )
    assert modularity(edges_df, communities_df) == pytest.approx(
        compute_modularity(weights, true_labels)
    )


def test_cooccurrence_with_too_many_items_for_one_matrix_product(spark):
    rng = np.random.default_rng(0)
    item_lists = [
        [f"i{item}" for item in rng.zipf(1.2, rng.integers(0, 7)) % 900]
        for _ in range(400)
    ]
    item_lists.append([f"i{item}" for item in range(300)])
    pair_counts, pair_weights = Counter(), Counter()
    for item_counts in map(Counter, item_lists):
        for a, b in combinations(sorted(item_counts), 2):
            pair_counts[a, b] += 1
            pair_weights[a, b] += item_counts[a] * item_counts[b]
    df = create_local_df(
        spark, [(items,) for items in [*item_lists, None]], "items array<string>"
    )
    assert rows_of(cooccurrence(df, "items")) == sorted(
        (*pair, pair_counts[pair], pair_weights[pair]) for pair in pair_counts
    )
