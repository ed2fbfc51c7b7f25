"""Segmentation of customers, employees or other entities using two-component PCA followed by k-means."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyforge.functions.arithmetic import ratio, weighted_mean
from tallyforge.functions.grading import clustering_grade
from tallyforge.operators.learning.clustering import (
    Centres,
    centres_of,
    cluster_validity_metrics,
    clustering_costs,
    elbow_by_drop_ratio,
    kmeans_sweep,
    assign_nearest_centres,
    materialize_points,
)
from tallyforge.operators.learning.components import principal_components
from tallyforge.operators.learning.features import (
    category_levels,
    column_moments,
    standardised_features,
)
from tallyforge.operators.shaping import melt_numeric_columns
from tallyforge.runtime import run_concurrently, materialize, create_local_df

CANDIDATE_KS = range(1, 11)
# The choice of k is sensitive to small cost differences, so use several restarts to avoid poor local minima.
STARTS = 8
TOP_FEATURE_COUNT = 3

_PCA_COLUMNS = ("pc1", "pc2")


class Segmentation(NamedTuple):
    """Cluster assignments and summary reports.

    `members` has the key, `pc1`, `pc2` and `cluster`. `curve` has the cost, validity metrics and grade per k,
    with the chosen k flagged as `selected`. `components` has each component's explained variance and top features.
    `profile` has each cluster's size and `mean` per `attribute`, plus `standing`, which is that mean min-max
    scaled to [0, 1] across clusters.
    """

    members: DataFrame
    curve: DataFrame
    components: DataFrame
    profile: DataFrame


def segment(
    df: DataFrame,
    key: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> Segmentation:
    """Cluster rows on their numeric and categorical columns, choosing k from 2 to 9 by the elbow method.

    Missing numeric values are imputed with the column mean. `df` is read several times and should be materialized.
    """
    spark = df.sparkSession
    moments, levels = run_concurrently(
        spark,
        [
            lambda: column_moments(df, numeric_cols),
            lambda: category_levels(df, categorical_cols, drop_first=True),
        ],
    )
    components = principal_components(
        df, standardised_features(moments), levels, len(_PCA_COLUMNS)
    )
    points = materialize(components.scored.select(key, *_PCA_COLUMNS, *numeric_cols))

    # The centre is the components' mean (the origin) for k = 1, and for every k if all features are constant.
    centres = {k: [[0.0, 0.0]] for k in CANDIDATE_KS}
    if components.variables:
        models = kmeans_sweep(
            materialize_points(points, key, _PCA_COLUMNS), CANDIDATE_KS[1:], STARTS
        )
        centres |= {k: sorted(centres_of(model)) for k, model in models.items()}
    costs = clustering_costs(points, _PCA_COLUMNS, centres)
    best_k = elbow_by_drop_ratio(costs)
    members = assign_nearest_centres(points, _PCA_COLUMNS, {best_k: centres[best_k]})
    curve = create_local_df(spark, costs.items(), "k int, cost double").join(
        _score_clusterings(points, centres), "k", "left"
    )
    return Segmentation(
        members=members.select(key, *_PCA_COLUMNS, "cluster"),
        curve=curve.withColumn("selected", col("k") == best_k),
        components=components.table(spark).where(
            col("strength_rank") <= TOP_FEATURE_COUNT
        ),
        profile=_profile_clusters(members, numeric_cols),
    )


def _score_clusterings(points: DataFrame, centres: dict[int, Centres]) -> DataFrame:
    assignments = assign_nearest_centres(
        points.select(*_PCA_COLUMNS), _PCA_COLUMNS, centres
    )
    silhouette = weighted_mean("silhouette", "rows")
    davies_bouldin = F.max("davies_bouldin")
    return (
        cluster_validity_metrics(
            assignments, "cluster", _PCA_COLUMNS, by=["k"], squared=False
        )
        .groupBy("k")
        .agg(
            silhouette.alias("silhouette"),
            davies_bouldin.alias("davies_bouldin"),
            clustering_grade(silhouette, davies_bouldin).alias("quality"),
        )
    )


def _profile_clusters(members: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    mean = avg("value")
    attribute_window = Window.partitionBy("attribute")
    min_mean = F.min(mean).over(attribute_window)
    max_mean = F.max(mean).over(attribute_window)
    scaled_mean = ratio(mean - min_mean, max_mean - min_mean)
    return (
        melt_numeric_columns(members, numeric_cols, "attribute", keep=["cluster"])
        .groupBy("cluster", "attribute")
        .agg(
            count("*").alias("members"),
            mean.alias("mean"),
            scaled_mean.alias("standing"),
        )
    )
