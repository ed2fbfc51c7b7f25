"""Tests for the machine learning operators."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql.functions import (
    col,
    expr,
    getbit,
    lit,
    monotonically_increasing_id,
    randn,
)

from tallyforge.operators.learning import features, training
from tallyforge.operators.learning.clustering import (
    centres_of,
    cluster_validity_metrics,
    clustering_costs,
    elbow_by_cost_ratio,
    elbow_by_drop_ratio,
    kmeans,
    kmeans_sweep,
    materialize_points,
)
from tallyforge.operators.learning.components import principal_components
from tallyforge.operators.learning.importance import eliminate_features, select_features
from tallyforge.operators.learning.neighbors import nearest_neighbors
from tallyforge.operators.learning.outliers import (
    fit_empirical_ellipsoid,
    fit_robust_ellipsoid,
)
from tallyforge.runtime import create_local_df
from tests.support import (
    get_physical_plan,
    rows_of,
    nearest_centroid_agreement,
    squared_distances,
    to_pandas,
    z_scores,
)


def make_points_df(spark, points):
    feature_cols = [f"x{axis}" for axis in range(points.shape[1])]
    return (
        spark.createDataFrame(
            pd.DataFrame(points, columns=feature_cols).reset_index(names="id")
        ),
        feature_cols,
    )


@pytest.mark.parametrize("tile_points", [4, 1000])
def test_nearest_neighbors_are_exact_with_duplicate_points(spark, tile_points):
    points = np.r_[np.random.default_rng(0).normal(size=(200, 2)), np.zeros((100, 2))]
    points_df, feature_cols = make_points_df(spark, points)
    neighbors_pdf = to_pandas(
        nearest_neighbors(points_df, "id", feature_cols, 5, tile_points), "id", "rank"
    )
    distances = np.sqrt(squared_distances(points, points))
    assert_allclose(neighbors_pdf.distance, np.sort(distances)[:, 1:6].ravel())
    assert_allclose(
        neighbors_pdf.distance, distances[neighbors_pdf.id, neighbors_pdf.neighbor]
    )
    assert (
        neighbors_pdf.id != neighbors_pdf.neighbor
    ).all() and not neighbors_pdf.duplicated(["id", "neighbor"]).any()


def test_kmeans_converges(spark):
    points = np.random.default_rng(0).gamma(4, 0.5, size=(20_000, 3))
    points_df, feature_cols = make_points_df(spark, points)
    centroids = np.array(
        centres_of(kmeans(materialize_points(points_df, "id", feature_cols), 5))
    )
    assert (
        nearest_centroid_agreement(
            points, pd.Series(squared_distances(points, centroids).argmin(axis=1))
        )
        >= 0.98
    )


def test_kmeans_sweep_reuses_cached_input(spark, monkeypatch):
    points_df, feature_cols = make_points_df(
        spark, np.random.default_rng(0).normal(size=(100, 2))
    )
    materialized_df = materialize_points(points_df, "id", feature_cols)
    plans = []
    original_fit = KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda self, df: plans.append(get_physical_plan(df)) or original_fit(self, df),
    )
    kmeans_sweep(materialized_df, [2, 3], starts=1)
    assert ["InMemoryTableScan" in plan for plan in plans] == [
        True,
        True,
    ] and not materialized_df.storageLevel.useMemory


def test_kmeans_sweep_with_restarts_reaches_optimal_cost(spark):
    rng = np.random.default_rng(0)
    x = np.sort(rng.normal(rng.choice([0, 2, 7, 8, 15], 600), 0.2))
    points_df, feature_cols = make_points_df(spark, x[:, None])
    models = kmeans_sweep(
        materialize_points(points_df, "id", feature_cols), range(2, 6), starts=8
    )
    centroids = {1: [[x.mean()]]} | {
        k: centres_of(model) for k, model in models.items()
    }

    # In one dimension, clusters are contiguous intervals, so dynamic programming finds the global optimum.
    interval_costs = np.array(
        [
            [x[a:b].var() * (b - a) if a < b else np.inf for b in range(601)]
            for a in range(601)
        ]
    )
    min_costs = interval_costs[0]
    for k, cost in clustering_costs(points_df, feature_cols, centroids).items():
        assert cost == pytest.approx(
            squared_distances(x[:, None], np.array(centroids[k])).min(axis=1).sum()
        )
        assert len(centroids[k]) == k and cost == pytest.approx(min_costs[-1], rel=0.01)
        min_costs = (min_costs[:, None] + interval_costs).min(axis=0)


@pytest.mark.parametrize("cities", [1, 700])
def test_pca_handles_constant_and_high_cardinality_categoricals(spark, cities):
    rng = np.random.default_rng(0)
    city_ids = rng.integers(0, cities, 3000)
    pdf = pd.DataFrame(
        {
            "size": city_ids + rng.normal(size=3000),
            "age": rng.normal(size=3000),
            "city": city_ids,
        }
    )
    df = spark.createDataFrame(pdf.reset_index())
    levels = features.category_levels(df, ["city"], drop_first=True)
    components = principal_components(
        df,
        features.passthrough_features(["size", "age"]),
        levels,
        1,
        rising_with="size",
    )
    z = z_scores(pd.get_dummies(pdf, columns=["city"], drop_first=True))
    principal_axis = np.linalg.eigh(z.T @ z).eigenvectors[:, -1]
    assert_allclose(
        to_pandas(components.scored, "index").pc1,
        z @ principal_axis * np.sign(principal_axis[0]),
        atol=1e-7,
    )


def test_robust_ellipsoid_ignores_outliers(spark):
    rng = np.random.default_rng(0)
    points = np.r_[
        rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], 4000),
        rng.normal([6, -6], 1, (1000, 2)),
    ]
    points_df, feature_cols = make_points_df(spark, points)
    empirical = fit_empirical_ellipsoid(points_df, feature_cols)
    robust = fit_robust_ellipsoid(points_df, feature_cols)
    assert_allclose(empirical.covariance, np.cov(points.T, bias=True))
    assert_allclose(robust.centre, 0, atol=0.15)
    assert robust.covariance[0, 1] / np.sqrt(
        robust.covariance.diagonal().prod()
    ) == pytest.approx(0.8, abs=0.08)


def test_elbow_rules():
    costs = {1: 100, 2: 60, 3: 20, 4: 18, 5: 15}
    assert (elbow_by_cost_ratio(costs), elbow_by_drop_ratio(costs)) == (3, 4)
    assert elbow_by_drop_ratio(dict.fromkeys(range(1, 5), 0.0)) == 2


def test_validity_metrics_handle_singleton_clusters_and_single_cluster_runs(spark):
    assignments = [(1, "a", 0.0), (1, "a", 2.0), (1, "b", 5.0), (2, "a", 1.0)]
    metrics_df = cluster_validity_metrics(
        create_local_df(spark, assignments, "run int, c string, x double"),
        "c",
        ["x"],
        by=["run"],
    )
    assert rows_of(metrics_df) == [
        (1, "a", 2, 1, 0.25, 0.25, pytest.approx((21 / 25 + 5 / 9) / 2)),
        (1, "b", 1, 0, 0.25, 0.25, 0),
        (2, "a", 1, 0, None, None, None),
    ]


def test_feature_pipeline_handles_edge_cases_before_and_after_reload(spark, warehouse):
    train_rows = [
        (1.0, 5, "it's ${x} \\"),
        (3.0, 5, "__THIS__"),
        (float("inf"), None, None),
    ]
    train_df = create_local_df(spark, train_rows, "x double, constant int, kind string")
    feature_exprs = features.standardised_features(
        features.column_moments(train_df, ["x", "constant"])
    )
    feature_exprs |= features.indicator_features(
        features.category_levels(train_df, ["kind"])
    )
    warehouse.save_model("inputs", PipelineModel(features.vector_stages(feature_exprs)))
    test_df = create_local_df(
        spark, [*train_rows, (float("nan"), 7, "unseen")], train_df.schema
    )
    for vectors_df in (
        features.vectorize(test_df, feature_exprs),
        warehouse.load_model("inputs").transform(test_df),
    ):
        assert [list(row.features) for row in vectors_df.collect()] == [
            [-1, 0, 0, 1],
            [1, 0, 1, 0],
            [0] * 4,
            [0] * 4,
        ]


def test_deterministic_repartition_ignores_input_order_and_partitioning(spark):
    def get_row_positions(df):
        return rows_of(
            training.repartition_deterministically(df, "id", least_rows=100).select(
                "id", monotonically_increasing_id()
            )
        )

    assert get_row_positions(spark.range(0, 500, 1, 3)) == get_row_positions(
        spark.range(499, -1, -1, 7)
    )


def test_stratified_split_holds_out_20_percent_of_each_class(spark):
    split_df = training.stratified_split(
        spark.range(110).withColumn("label", col("id") < 10), "id", "label"
    )
    assert rows_of(split_df.where("is_test").groupBy("label").count()) == [
        (False, 20),
        (True, 2),
    ]


def test_oversample_handles_extreme_class_imbalance(scattered):
    balanced_df = training.oversample(
        scattered.range(1003).withColumn("label", col("id") < 2), "id", "label"
    )
    assert rows_of(balanced_df.distinct().groupBy("label").count()) == [
        (False, 1001),
        (True, 1001),
    ]
    assert rows_of(balanced_df.where("label").groupBy("id").count(), "count") == [
        (500,),
        (501,),
    ]


def test_cross_validation_prefers_the_model_that_generalises(spark):
    noisy_step_df = spark.range(0, 300, 1, 1).withColumn(
        "label", (col("id") > 150).cast("int") + randn(1) / 2
    )
    extra_cols = training.assign_fold("id", 3), "label", lit(1).alias("weight")
    train_df = features.vectorize(
        noisy_step_df, features.passthrough_features(["id"]), *extra_cols
    )
    trees = {
        depth: DecisionTreeRegressor(maxDepth=depth, maxBins=200) for depth in (0, 1, 8)
    }
    assert (
        training.best_candidate(
            training.cross_validate(train_df, trees, training.r2_score)
        )
        == 1
    )


def reference_rfe_ranking(df, feature_names, estimator, num_to_select):
    remaining = list(feature_names)
    ranking = dict.fromkeys(feature_names, 1)
    while len(remaining) > num_to_select:
        importances = (
            estimator.fit(select_features(df, feature_names, remaining))
            .featureImportances.toArray()
            .round(9)
        )
        least_important = remaining.pop(
            np.flatnonzero(importances == importances.min())[-1]
        )
        ranking[least_important] = len(remaining) - num_to_select + 2
    return ranking


def make_binary_features_df(spark, feature_names, label_expr):
    """Build a labelled DataFrame with two rows for every combination of the binary features."""
    binary_cols = {
        name: getbit("id", lit(bit)).cast("int")
        for bit, name in enumerate(feature_names)
    }
    df = spark.range(0, 2 << len(feature_names), 1, 1).withColumns(binary_cols)
    return features.vectorize(
        df,
        features.passthrough_features(feature_names),
        expr(label_expr).cast("double").alias("label"),
    )


def test_rfe_drops_unused_features_without_refitting(spark, monkeypatch):
    feature_names = list("axbyczd")
    gbt = GBTRegressor(maxIter=2, maxDepth=4, minInfoGain=1e-6)
    train_df = make_binary_features_df(
        spark, feature_names, "8 * a + 4 * b + 2 * c + d"
    )
    fit_inputs = []
    original_fit = GBTRegressor.fit
    expected = reference_rfe_ranking(train_df, feature_names, gbt, 1)
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: fit_inputs.append(df) or original_fit(self, df),
    )
    assert (
        eliminate_features(train_df, feature_names, gbt, 1)
        == expected
        == dict(zip("abcdxyz", range(1, 8)))
    )
    assert sorted(len(df.first().features) for df in fit_inputs) == [2, 3, 7]


@pytest.mark.parametrize("subsets", ["all", "2"])
def test_rfe_recomputes_importances_on_remaining_features(spark, subsets):
    # b is the most informative feature, but only through its interaction with a, so dropping a changes its rank.
    feature_names = list("abcdex")
    label_expr = "a + 12 * (a - 0.5) * (b - 0.5) + 2 * c + 3 * d + e / 2"
    forest = RandomForestRegressor(
        numTrees=2,
        bootstrap=False,
        minInfoGain=1e-6,
        featureSubsetStrategy=subsets,
        seed=1,
    )
    train_df = make_binary_features_df(spark, feature_names, label_expr)
    assert eliminate_features(
        train_df, feature_names, forest, 1
    ) == reference_rfe_ranking(train_df, feature_names, forest, 1)
