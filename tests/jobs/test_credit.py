"""Tests for the credit ML and approximate-statistics jobs and their supporting steps."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit

from tallyforge.errors import DataError, SchemaError
from tallyforge.plans import credit
from tallyforge.plans.credit import refresh
from tallyforge.plans.credit.amendments import AMENDMENT_SCHEMA, amend_requests
from tallyforge.plans.credit.approval import PREDICTIONS_SCHEMA, publish_predictions
from tallyforge.plans.credit.requests import (
    CATEGORIES,
    MEASURES,
    NUMERIC_COLUMNS,
    read_requests,
)
from tallyforge.plans.credit.sql import MONTHLY_RATES_SQL
from tallyforge.runtime import create_local_df
from tallyforge.sources.schemas import to_ddl
from tests.support import (
    area_under_roc,
    assert_correlations,
    query_duckdb,
    rewrite_table,
    rows_of,
    nearest_centroid_agreement,
    squared_distances,
    to_pandas,
    write_tables,
    z_scores,
)


@pytest.fixture(scope="module")
def requests(messy_dir):
    rows = query_duckdb(messy_dir, "FROM solicitudes ORDER BY solicitud_id")
    return rows.astype(dict.fromkeys([*NUMERIC_COLUMNS, "solicitud_credito"], float))


@pytest.fixture(scope="module")
def points(requests):
    return z_scores(requests[list(NUMERIC_COLUMNS)], fill_first=False)


def test_approval_model_meets_holdout_auc_without_label_leakage(
    spark, messy_dir, tmp_path, warehouse
):
    rows = to_pandas(
        credit.train_approval_model(spark, messy_dir, warehouse.folder), "solicitud_id"
    )
    holdout = rows[rows.is_test]
    auc = area_under_roc(holdout.label, holdout.score)
    assert auc >= 0.85
    assert (rows.is_test == (rows.solicitud_id % 5 == 0)).all()
    assert (rows.prediction == (rows.score > 0.5)).all()
    (run,) = warehouse.read("approval_model_runs").collect()
    assert (run.auc, run.recall) == pytest.approx(
        (auc, holdout.prediction[holdout.label == 1].mean())
    )

    flipped_label_expr = (
        "if(solicitud_id % 5 = 0, 1 - solicitud_credito, solicitud_credito)"
    )
    flipped_dir = rewrite_table(
        messy_dir,
        tmp_path / "flipped",
        "solicitudes",
        solicitud_credito=flipped_label_expr,
    )
    assert_allclose(
        to_pandas(
            credit.train_approval_model(spark, flipped_dir), "solicitud_id"
        ).score,
        rows.score,
    )


def test_pending_requests_are_scored_with_saved_model(
    spark, messy_dir, requests, warehouse
):
    rows = to_pandas(
        credit.score_pending(spark, messy_dir, warehouse.folder), "solicitud_id"
    )
    pending = requests[requests.solicitud_credito.isna()].reset_index()
    assert rows.solicitud_id.tolist() == pending.solicitud_id.tolist()
    assert rows.notna().all(axis=None)
    assert (
        (rows.prediccion_aprobado == "Aprobado") == (rows.score_aprobacion > 0.5)
    ).all()
    assert rows.score_aprobacion.rank().corr(pending.puntaje_crediticio.rank()) >= 0.6

    rerun_rows = to_pandas(
        credit.score_pending(spark, messy_dir, warehouse.folder), "solicitud_id"
    )
    outlook_df = credit.pending_outlook(spark, messy_dir, warehouse.folder).where(
        "segmentation = 'civil_job'"
    )
    pd.testing.assert_frame_equal(rerun_rows, rows)
    assert rows_of(outlook_df.groupBy().sum("pending", "predicted_approvals")) == [
        (len(rows), rows.prediction.sum())
    ]
    assert warehouse.read("approval_model_runs").count() == 1
    weeks = to_pandas(warehouse.read("pending_predictions_by_week"), "week_start")
    assert {day.weekday() for day in weeks.week_start.dropna()} == {0}
    assert weeks.approvals.sum() == rows.prediction.sum()


def test_invalid_predictions_are_not_published(spark, warehouse):
    valid_df = create_local_df(
        spark, [(1, "Pendiente", 1.0, "Aprobado", 0.9)], to_ddl(PREDICTIONS_SCHEMA)
    )
    with pytest.raises(SchemaError, match="score_aprobacion"):
        publish_predictions(warehouse, valid_df.drop("score_aprobacion"))
    for score in (1.5, None, float("nan")):
        with pytest.raises(DataError, match="the score is a probability"):
            publish_predictions(
                warehouse, valid_df.withColumn("score_aprobacion", lit(score))
            )
    assert not warehouse.exists("pending_predictions")


def test_master_refresh(spark, messy_dir, requests, points, warehouse):
    rows = to_pandas(
        credit.refresh_master(spark, messy_dir, warehouse.folder), "solicitud_id"
    )
    is_pending = requests.solicitud_credito.isna()
    assert (
        rows.estado == np.where(is_pending, "Pendiente (Predicha)", "Evaluada")
    ).all()
    assert rows.loc[~is_pending, ["predicted", "probability"]].isna().all(axis=None)
    assert rows.probability[is_pending].between(0.5, 1).all()
    assert (
        requests.puntaje_crediticio.groupby(rows.predicted)
        .mean()
        .is_monotonic_increasing
    )
    assert set(rows.cluster) == {1, 2, 3, 4, 5}
    assert nearest_centroid_agreement(points, rows.cluster) >= 0.98
    assert warehouse.read("credit_forecast").count() == 6


def test_master_table_is_not_written_when_a_stage_fails(
    spark, tmp_path, warehouse, monkeypatch
):
    def raise_storage_error(requests, balanced):
        raise OSError("storage is down")

    monkeypatch.setattr(refresh, "fit_approval_model", raise_storage_error)
    with pytest.raises(OSError, match="storage is down"):
        credit.refresh_master(spark, write_tables(tmp_path / "data"), warehouse.folder)
    assert warehouse.exists("credit_clusters") and not warehouse.exists("credit_master")


def test_cluster_elbow(spark, messy_dir, points, warehouse):
    rows = to_pandas(
        credit.cluster_elbow(spark, messy_dir, warehouse.folder), "k"
    ).set_index("k")
    assert rows.index.tolist() == list(range(2, 11))
    for k, row in rows.iterrows():
        centroids = np.stack(row.centers)
        sq_distances = squared_distances(points, centroids)
        means = pd.DataFrame(points).groupby(sq_distances.argmin(axis=1)).mean()
        assert centroids.shape == (k, 6)
        assert row.cost == pytest.approx(sq_distances.min(axis=1).sum(), rel=1e-9)
        assert np.linalg.norm(means - centroids, axis=1).max() <= 0.1
    assert_allclose(rows.mean_squared_distance, rows.cost / len(points))
    assert rows.cost.pct_change().max() <= 0.1
    assert rows.index[rows.selected].tolist() == [rows.cost.pct_change().idxmin()]
    clustered_df = warehouse.load_model("credit_cluster_model").transform(
        read_requests(spark, messy_dir)
    )
    assert [(clustered_df.select("prediction").distinct().count(),)] == rows_of(
        warehouse.read("credit_cluster_runs"), "k"
    )


@pytest.mark.parametrize(("different", "sizes"), [(9, []), (10, list(range(2, 11)))])
def test_cluster_elbow_requires_ten_distinct_feature_vectors(
    spark, tmp_path, different, sizes
):
    records = [
        {"solicitud_id": request_id, "edad": 20 + request_id % different}
        for request_id in range(40)
    ]
    elbow_df = credit.cluster_elbow(spark, write_tables(tmp_path, solicitudes=records))
    assert [
        len(centroids) for _, centroids in rows_of(elbow_df, "k", "centers")
    ] == sizes


def test_cluster_profile_reconciles_with_overall_statistics(spark, messy_dir, requests):
    explained_variance_ratios = []
    for column, rows in to_pandas(
        credit.cluster_profile(spark, messy_dir), "cluster"
    ).groupby("attribute"):
        values = requests[column].dropna()
        assert rows.cluster.tolist() == [1, 2, 3, 4, 5]
        totals = [len(requests), (requests.solicitud_credito == 1).sum(), len(values)]
        assert rows[["requests", "approved", "present"]].sum().tolist() == totals
        ss_between = (rows.present * (rows["mean"] - values.mean()) ** 2).sum()
        ss_within = ((rows.present - 1) * rows.sd**2).sum()
        assert ss_between + ss_within == pytest.approx(values.var(ddof=0) * len(values))
        assert_allclose(
            rows.scaled_mean, 100 * (rows["mean"] - values.min()) / np.ptp(values)
        )
        explained_variance_ratios.append(ss_between / (ss_between + ss_within))
    assert (
        len(explained_variance_ratios) == 6
        and np.mean(explained_variance_ratios) >= 0.55
    )


def test_segment_separation_matches_pairwise_reference(
    spark, messy_dir, requests, points
):
    rows = to_pandas(credit.segment_separation(spark, messy_dir), "segment")
    groups = [
        points[requests.tipo_empleo == category]
        for category in sorted(CATEGORIES["tipo_empleo"])
    ]
    centroids = np.array([group.mean(axis=0) for group in groups])
    spreads = np.array(
        [np.linalg.norm(group - group.mean(axis=0), axis=1).mean() for group in groups]
    )
    centroid_distances = np.sqrt(squared_distances(centroids, centroids)) + np.diag(
        np.full(len(groups), np.inf)
    )
    worst_ratios = ((spreads[:, None] + spreads) / centroid_distances).max(axis=1)
    silhouettes = []
    for group in groups:
        intra_dist = squared_distances(group, group).sum(axis=1) / (len(group) - 1)
        inter_dist = np.min(
            [
                squared_distances(group, other).mean(axis=1)
                for other in groups
                if other is not group
            ],
            0,
        )
        silhouettes.append(
            ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean()
        )
    assert rows.requests.tolist() == [len(group) for group in groups]
    assert_allclose(
        rows[["spread", "worst_ratio", "silhouette"]].T,
        [spreads, worst_ratios, silhouettes],
    )
    assert_allclose(rows.davies_bouldin, worst_ratios.mean())


def test_median_impute(spark, messy_dir, requests):
    rows = to_pandas(credit.median_impute(spark, messy_dir), "solicitud_id")
    for column in MEASURES:
        values = requests[column].dropna()
        (imputed,) = rows[column][requests[column].isna()].unique()
        assert rows[column][values.index].equals(values)
        assert (
            imputed in values.to_numpy()
            and min((values <= imputed).mean(), (values >= imputed).mean()) >= 0.49
        )
    assert (rows.numero_dependientes == requests.numero_dependientes.fillna(0)).all()
    assert (rows.missing == requests[list(NUMERIC_COLUMNS)].isna().sum(axis=1)).all()


def test_table_profile(spark, messy_dir, requests):
    rows = credit.table_profile(spark, messy_dir).collect()
    assert len(rows) == 11
    for row in rows:
        values = requests[row.column_name].dropna()
        assert row.present == len(values)
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05)
        if row.column_name in NUMERIC_COLUMNS:
            assert_allclose(
                [row.mean, row.sd, row.minimum, row.maximum],
                values.agg(["mean", "std", "min", "max"]),
            )
            for prob, quantile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
                assert (values <= quantile).mean() >= prob - 0.01 and (
                    values >= quantile
                ).mean() >= 0.99 - prob
            assert row.top_values is None
        else:
            most_frequent = sorted(
                values.value_counts().items(), key=lambda item: (-item[1], item[0])
            )[:5]
            assert (
                list(zip(row.top_values, row.top_counts)) == most_frequent
                and row.mean is None
            )


def test_request_correlations(spark, messy_dir, requests):
    assert_correlations(
        credit.request_correlations(spark, messy_dir),
        requests[[*NUMERIC_COLUMNS, "solicitud_credito"]],
    )


def test_volume_forecast_stays_near_historical_range(spark, messy_dir):
    rows = to_pandas(credit.volume_forecast(spark, messy_dir), "metric", "month")
    months = query_duckdb(
        messy_dir, f"FROM ({MONTHLY_RATES_SQL}) WHERE month IS NOT NULL ORDER BY month"
    )
    assert rows.metric.nunique() == 3
    for metric, group in rows.groupby("metric"):
        history = group.value[group.kind == "history"]
        forecast = group[group.kind == "forecast"]
        assert_allclose(history, months[metric])
        assert forecast.month.tolist() == list(
            pd.date_range(months.month.max(), periods=7, freq="MS").date[1:]
        )
        assert forecast.value.between(forecast.lower, forecast.upper).all()
        assert forecast.value.between(
            2 * history.min() - history.max(), 2 * history.max() - history.min()
        ).all()


def test_volume_forecast_is_flat_for_constant_series_and_skips_null_rate(
    spark, tmp_path
):
    pending = [
        {"solicitud_id": month, "fecha_solicitud": date(2024, month, 5)}
        for month in (1, 2, 5)
    ]
    forecast_df = credit.volume_forecast(
        spark, write_tables(tmp_path, solicitudes=pending)
    ).where("kind = 'forecast'")
    assert (
        rows_of(forecast_df, "metric", "value")
        == [("approved", 0)] * 6 + [("requests", 1)] * 6
    )


def test_valid_amendments_are_applied_and_invalid_ones_rejected(
    spark, tmp_path, warehouse
):
    records = [
        {"solicitud_id": request_id, "deuda_actual": 5.0, "solicitud_credito": 0}
        for request_id in (1, 2, 3)
    ]
    requests_df = read_requests(
        spark, write_tables(tmp_path / "data", solicitudes=records)
    )
    amendments = [
        (2, 1, "update", "deuda_actual", "7.5"),
        (1, 1, "update", "deuda_actual", "6"),
        (3, 1, "update", "deuda_actual", "much"),
        (4, 2, "update", "solicitud_credito", None),
        (5, 2, "update", "edad", "30"),
        (6, 3, "delete", None, None),
        (7, 3, "update", "deuda_actual", "1"),
        (8, 9, "update", "deuda_actual", "1"),
        (9, 2, "drop", None, None),
    ]
    amended_df = amend_requests(
        warehouse,
        requests_df,
        create_local_df(spark, amendments * 2, to_ddl(AMENDMENT_SCHEMA)),
    )
    assert rows_of(amended_df, "solicitud_id", "deuda_actual", "solicitud_credito") == [
        (1, 7.5, 0),
        (2, 5.0, None),
    ]
    assert dict(
        rows_of(warehouse.read("refused_amendments"), "amendment_id", "reason")
    ) == {
        3: "value does not fit the column",
        5: "column may not be changed",
        9: "unknown action",
    }
