"""K-means over a range of k, elbow methods for selecting k, and cluster validity metrics."""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from tallyforge.functions.arithmetic import ratio
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.learning.features import (
    sql_double,
    passthrough_features,
    vectorize,
)
from tallyforge.operators.learning.training import SEED, repartition_deterministically
from tallyforge.runtime import cached, run_concurrently, materialize

STARTS = 3
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 0.01

_DISTANCE_EPSILON = 1e-12

Centres = list[list[float]]


def materialize_points(
    df: DataFrame, key: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Materialize the key, feature columns and feature vector, partitioned so that seeded fits are reproducible."""
    return repartition_deterministically(
        vectorize(df, passthrough_features(feature_cols), key, *feature_cols),
        key,
        least_rows=50_000,
    )


def kmeans_sweep(
    points: DataFrame, k_values: Sequence[int], starts: int = STARTS
) -> dict[int, KMeansModel]:
    """Return the lowest-cost of `starts` models per k, fitted to the full, non-empty output of `materialize_points`.

    All fits run concurrently. With fewer than k distinct points, a model has fewer than k centres.
    """

    def fit(k: int, seed: int) -> tuple[int, float, KMeansModel]:
        # Passing the cached DataFrame directly would make Spark ML deserialize its vectors on every iteration.
        model = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
        ).fit(points.select("features"))
        return k, model.summary.trainingCost, model

    with cached(points):
        fits = run_concurrently(
            points.sparkSession,
            [
                partial(fit, k, SEED + start)
                for k in k_values
                for start in range(starts)
            ],
        )
    min_costs = {
        k: min(cost for fit_k, cost, _ in fits if fit_k == k) for k in k_values
    }
    # Take the first fit when costs differ only because of floating-point summation order.
    return {
        k: next(
            model
            for fit_k, cost, model in fits
            if fit_k == k and math.isclose(cost, min_costs[k])
        )
        for k in k_values
    }


def kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Run `kmeans_sweep` for a single k."""
    return kmeans_sweep(points, [k], 2 * STARTS)[k]


def centres_of(model: KMeansModel) -> Centres:
    """Return the coordinates of each cluster centre."""
    return [centre.tolist() for centre in model.clusterCenters()]


def assign_nearest_centres(
    points: DataFrame, feature_cols: Sequence[str], centres_by_k: Mapping[int, Centres]
) -> DataFrame:
    """Return the nearest `cluster` (zero-based, lowest on ties) and its squared distance `cost` per point and `k`."""
    clusterings_sql = ", ".join(
        f"STRUCT({k} AS k, ARRAY({', '.join(map(sql_double, chain(*centres)))}) AS places)"
        for k, centres in centres_by_k.items()
    )

    def build_cost_sql(cluster: int) -> str:
        """Build SQL for the squared distance to a centre, which is null if the clustering has no such centre."""
        indexed_cols = enumerate(feature_cols, cluster * len(feature_cols))
        return " + ".join(
            f"POWER(`{name}` - GET(places, {index}), 2)" for index, name in indexed_cols
        )

    costs_sql = f"ARRAY({', '.join(map(build_cost_sql, range(max(map(len, centres_by_k.values())))))})"
    with_costs = points.selectExpr("*", f"INLINE(ARRAY({clusterings_sql}))").withColumn(
        "costs", expr(costs_sql)
    )
    min_cost = array_min("costs")
    return with_costs.select(
        *points.columns,
        "k",
        (array_position("costs", min_cost) - 1).cast("int").alias("cluster"),
        min_cost.alias("cost"),
    )


def clustering_costs(
    points: DataFrame, feature_cols: Sequence[str], centres_by_k: Mapping[int, Centres]
) -> dict[int, float]:
    """Compute the sum of squared distances to the nearest centre for each k, in a single pass."""
    costs = (
        assign_nearest_centres(points.select(*feature_cols), feature_cols, centres_by_k)
        .groupBy("k")
        .sum("cost")
        .collect()
    )
    return dict.fromkeys(centres_by_k, 0.0) | dict(costs)


def elbow_by_cost_ratio(costs: Mapping[int, float]) -> int:
    """Return the k that minimizes `costs[k] / costs[k - 1]`; ties go to the smaller k."""
    ratios = {
        k: costs[k] / costs[k - 1] if costs[k - 1] else math.inf
        for k in sorted(costs)
        if k - 1 in costs
    }
    return min(ratios, key=ratios.get)


def elbow_by_drop_ratio(costs: Mapping[int, float]) -> int:
    """Return the k that maximizes the ratio of the next cost drop to the previous one; ties go to the smaller k."""
    drops = {k: costs[k - 1] - costs[k] for k in sorted(costs) if k - 1 in costs}
    ratios = {
        k: drops[k + 1] / drops[k] if drops[k] else -math.inf
        for k in drops
        if k + 1 in drops
    }
    return max(ratios, key=ratios.get)


def cluster_validity_metrics(
    assignments: DataFrame,
    cluster_col: str,
    feature_cols: Sequence[str],
    by: Sequence[str] = (),
    squared: bool = True,
) -> DataFrame:
    """Compute `rows`, `spread`, `worst_ratio` and `silhouette` per cluster, along with the `davies_bouldin` index.

    The `by` columns identify separate clusterings. The silhouette uses squared distances: a point's mean squared
    distance to a cluster is its squared distance to the centroid plus the cluster's variance, so no pairwise distances
    are needed. If `squared` is false, the square roots of those means are used, approximating the Euclidean silhouette.
    """
    clustering_window = Window.partitionBy(*by)

    def collect_other_clusters(*fields: str) -> Column:
        all_clusters = collect_list(struct(cluster_col, *fields)).over(
            clustering_window
        )
        return F.filter(
            all_clusters, lambda other: other[cluster_col] != col(cluster_col)
        )

    def squared_distance(point: Column, centroid: Column) -> Column:
        return sum((point[name] - centroid[name]) ** 2 for name in feature_cols)

    clusters = assignments.groupBy(*by, cluster_col).agg(
        count("*").alias("rows"),
        struct(*(avg(name).alias(name) for name in feature_cols)).alias("centroid"),
        sum(var_pop(name) for name in feature_cols).alias("scatter"),
    )
    cluster_key = struct(*by, cluster_col).alias("identity")
    clusters = materialize(
        clusters.select(
            "*",
            cluster_key,
            collect_other_clusters("centroid", "scatter").alias("rivals"),
        )
    )

    point = col("point")
    cluster_size = col("rows")
    with_cluster_stats = lookup_join(
        assignments.select(cluster_key, struct(*feature_cols).alias("point")),
        clusters,
        "identity",
        "point",
    )
    sq_dist_to_centroid = squared_distance(point, col("centroid"))
    sq_dists_to_others = transform(
        "rivals",
        lambda other: squared_distance(point, other["centroid"]) + other["scatter"],
    )
    distances = with_cluster_stats.select(
        *by,
        cluster_col,
        sqrt(sq_dist_to_centroid).alias("radius"),
        ratio(
            (sq_dist_to_centroid + col("scatter")) * cluster_size, cluster_size - 1
        ).alias("inside"),
        array_min(sq_dists_to_others).alias("outside"),
    )
    intra_dist, inter_dist = (
        col(name) if squared else sqrt(name) for name in ("inside", "outside")
    )
    silhouette = when(
        inter_dist.isNotNull(),
        ratio(inter_dist - intra_dist, greatest(intra_dist, inter_dist), 0),
    )
    metrics = distances.groupBy(*by, cluster_col).agg(
        avg("radius").alias("spread"), avg(silhouette).alias("silhouette")
    )

    def davies_bouldin_ratio(other: Column) -> Column:
        separation = sqrt(squared_distance(col("centroid"), other["centroid"]))
        return when(
            separation > _DISTANCE_EPSILON,
            (col("spread") + other["spread"]) / separation,
        )

    return (
        metrics.join(
            clusters.select(*by, cluster_col, "rows", "centroid"), [*by, cluster_col]
        )
        .withColumn(
            "worst_ratio",
            array_max(
                transform(
                    collect_other_clusters("centroid", "spread"), davies_bouldin_ratio
                )
            ),
        )
        .withColumn("davies_bouldin", avg("worst_ratio").over(clustering_window))
        .select(
            *by,
            cluster_col,
            "rows",
            "spread",
            "worst_ratio",
            "davies_bouldin",
            "silhouette",
        )
    )
