"""Tests that later batches do not change previously assigned clusters or codes."""

import numpy as np
import pytest

from tallyforge.plans import credit, waste
from tallyforge.plans.credit.requests import NUMERIC_COLUMNS
from tests.support import (
    add_table_file,
    query_duckdb,
    rewrite_table,
    rows_of,
    squared_distances,
    to_pandas,
    make_waste_change,
    write_tables,
    z_scores,
)


def test_codes_stay_sequential_and_stable_across_deletes_and_restarts(
    spark, tmp_path, warehouse, stop_before_write
):
    recent_timestamp = {"changed_at": "2025-01-01 00:00:00"}
    changes = [
        make_waste_change(1, 50, "insert", cantidad=0),
        make_waste_change(2, 70, "update"),
        make_waste_change(3, 60, "insert"),
        make_waste_change(4, 70, "delete"),
        make_waste_change(5, 80, "delete"),
        make_waste_change(6, 50, "update", **recent_timestamp),
    ]
    data_dir = write_tables(tmp_path / "data", waste_changes=changes * 2)
    first_batch = [
        (50, "GR-00000003", 2, "live"),
        (60, "GR-00000002", 1, "live"),
        (70, "GR-00000001", 1, "archived"),
    ]
    assert rows_of(waste.issue_codes(spark, data_dir, warehouse.folder)) == first_batch

    add_table_file(data_dir, "waste_changes", [make_waste_change(0, 90, "insert")])
    with stop_before_write("waste_codes"):
        waste.issue_codes(spark, data_dir, warehouse.folder)
    assert rows_of(waste.issue_codes(spark, data_dir, warehouse.folder)) == [
        *first_batch,
        (90, "GR-00000004", 1, "live"),
    ]


def test_requests_are_assigned_to_nearest_saved_centroid_without_retraining(
    spark, messy_dir, tmp_path, warehouse
):
    rows = to_pandas(
        credit.assign_clusters(spark, messy_dir, warehouse.folder), "solicitud_id"
    )
    requests = query_duckdb(
        messy_dir,
        "SELECT *, (fecha_solicitud < '2025-01-01') IS TRUE AS old FROM solicitudes ORDER BY 1",
    )
    features = requests[list(NUMERIC_COLUMNS)].astype(float)
    points = (
        (features - features[requests.old].mean()) / features[requests.old].std(ddof=0)
    ).fillna(0)
    centroids = np.stack(rows.groupby("cluster").center.first())
    assert rows.is_new.equals(~requests.old) and len(centroids) == 5
    assert (
        squared_distances(points.to_numpy(), centroids).argmin(axis=1) + 1
        == rows.cluster
    ).all()
    assert (
        np.linalg.norm(
            points[requests.old].groupby(rows.cluster).mean() - centroids, axis=1
        ).max()
        < 0.1
    )

    updated_dir = rewrite_table(
        messy_dir,
        tmp_path / "later",
        "solicitudes",
        edad="if(solicitud_id % 2 = 0, edad, 99)",
    )
    rerun_rows = to_pandas(
        credit.assign_clusters(spark, updated_dir, warehouse.folder), "solicitud_id"
    )
    unchanged = rows.solicitud_id % 2 == 0
    assert (
        rerun_rows.cluster[unchanged].equals(rows.cluster[unchanged])
        and warehouse.version("request_cluster_model") == 1
    )
    total_df = credit.request_dashboard(
        spark, updated_dir, warehouse.folder, cluster="2"
    ).where("panel = 'total'")
    assert rows_of(total_df, "requests") == [((rerun_rows.cluster == 2).sum(),)]


def test_cluster_validity_metrics_match_published_centroids(spark, sample_dir):
    rows = to_pandas(credit.cluster_validity(spark, sample_dir), "k", "cluster")
    points = z_scores(
        query_duckdb(sample_dir, "FROM solicitudes")[list(NUMERIC_COLUMNS)],
        fill_first=False,
    )
    for k, group in rows.groupby("k"):
        centroids = np.stack(group.center)
        sq_distances = squared_distances(points, centroids)
        assignments = sq_distances.argmin(axis=1)
        spreads = np.bincount(
            assignments, np.sqrt(sq_distances.min(axis=1))
        ) / np.bincount(assignments)
        centroid_distances = np.sqrt(squared_distances(centroids, centroids)) + np.diag(
            [np.inf] * k
        )
        worst_ratios = ((spreads + spreads[:, None]) / centroid_distances).max(axis=1)
        assert group.requests.tolist() == np.bincount(assignments).tolist()
        assert group.worst_ratio.tolist() == pytest.approx(worst_ratios)
        assert group.iloc[0, -2:].tolist() == pytest.approx(
            [worst_ratios.mean(), sq_distances.min(axis=1).mean()]
        )
    elbow_curve = rows.groupby("k").mean_squared_distance.first()
    assert (
        elbow_curve.index.tolist() == [2, 3, 4, 5, 6]
        and elbow_curve.is_monotonic_decreasing
        and elbow_curve[5] <= 2.7
    )
