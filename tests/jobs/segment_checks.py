"""Shared assertions for segmentation outputs."""

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from tests.support import (
    rows_of,
    nearest_centroid_agreement,
    squared_distances,
    to_pandas,
    z_scores,
)


def euclidean_silhouette(points, clusters):
    """Compute the mean silhouette score from pairwise Euclidean distances."""
    is_member = np.eye(clusters.max() + 1)[clusters]
    means = (
        np.sqrt(squared_distances(points, points))
        @ is_member
        / np.maximum(is_member.sum(axis=0) - is_member, 1)
    )
    intra_dist = means[is_member == 1]
    inter_dist = np.where(is_member == 1, np.inf, means).min(axis=1)
    return np.mean(
        (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist)
        * (is_member.sum(axis=0)[clusters] > 1)
    )


def assert_valid_segments(members, features, categorical_columns, warehouse, name):
    """Assert that the scores match a reference PCA, the clusters have converged, and k is at the elbow."""
    z = z_scores(pd.get_dummies(features, columns=categorical_columns, drop_first=True))
    scores = z @ np.linalg.svd(z, full_matrices=False).Vh[:2].T
    points = members[["pc1", "pc2"]].to_numpy()
    assert_allclose(points, scores * np.sign((scores * points).sum(axis=0)), atol=1e-6)
    assert nearest_centroid_agreement(points, members.cluster) >= 0.98

    curve = to_pandas(warehouse.read(f"{name}_curve"), "k").set_index("k")
    elbow_k = (curve.cost.diff().shift(-1) / curve.cost.diff()).idxmax()
    assert curve.index[curve.selected].tolist() == [elbow_k]
    assert sorted(members.cluster.unique()) == list(range(elbow_k))
    inertia = (
        (
            points
            - members.groupby("cluster")[["pc1", "pc2"]].transform("mean").to_numpy()
        )
        ** 2
    ).sum()
    assert_allclose(curve.cost[[1, elbow_k]], [(points**2).sum(), inertia], rtol=1e-3)
    assert curve.silhouette.loc[2:].between(-1, 1).all()
    assert_allclose(
        curve.silhouette[elbow_k],
        euclidean_silhouette(points, members.cluster.to_numpy()),
        atol=0.05,
    )
    assert rows_of(warehouse.read(f"{name}_runs"), "k") == [(elbow_k,)]
    assert warehouse.read(f"{name}_components").count() == 6
