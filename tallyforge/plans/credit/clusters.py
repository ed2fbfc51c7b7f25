"""K-means clustering of credit requests."""

import logging
import math
from datetime import date
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, stddev_samp

from tallyforge.functions.arithmetic import null_as_false, percent, weighted_mean
from tallyforge.operators.learning.clustering import (
    centres_of,
    cluster_validity_metrics,
    clustering_costs,
    elbow_by_cost_ratio,
    kmeans,
    kmeans_sweep,
    assign_nearest_centres,
    materialize_points,
)
from tallyforge.operators.learning.features import (
    Features,
    column_moments,
    feature_columns,
    standardised_features,
    vector_stages,
    vectorize,
)
from tallyforge.operators.quality import (
    count_missing_values,
    has_min_distinct_rows,
    require_row_count,
)
from tallyforge.operators.shaping import melt_numeric_columns
from tallyforge.plans.credit.requests import (
    CATEGORIES,
    DECISION,
    NUMERIC_COLUMNS,
    REQUEST_ID,
    REQUESTED_ON,
    approval_aggregates,
    read_requests,
    status_label,
)
from tallyforge.runtime import run_concurrently, create_local_df
from tallyforge.sources.warehouse import Warehouse

NUM_CLUSTERS = 5
CANDIDATE_KS = range(2, 11)
COMPARED_KS = range(2, 7)
TRAINING_END = date(2025, 1, 1)
ASSIGNMENT_MODEL = "request_cluster_model"
CLUSTERED_REQUESTS = "clustered_requests"

_COST_CURVE_SCHEMA = "k int, centers array<array<double>>, cost double, mean_squared_distance double, selected boolean"
_VALIDITY_SCHEMA = (
    "k int, cluster int, center array<double>, requests bigint, spread double, worst_ratio double, "
    "davies_bouldin double, mean_squared_distance double"
)
_ASSIGNMENTS_SCHEMA = f"{REQUEST_ID} bigint, is_new boolean, estado_solicitud string, cluster int, center array<double>"

log = logging.getLogger(__name__)


def _fit_scaling(requests: DataFrame) -> Features:
    """Fit z-score scaling for the six numeric columns, so that income and debt do not dominate the distances."""
    return standardised_features(column_moments(requests, NUMERIC_COLUMNS))


def _apply_scaling(requests: DataFrame, scaling: Features) -> DataFrame:
    return requests.withColumns(feature_columns(scaling))


def _store_scaled_points(requests: DataFrame, scaling: Features) -> DataFrame:
    return materialize_points(
        _apply_scaling(requests, scaling), REQUEST_ID, NUMERIC_COLUMNS
    )


def with_clusters(requests: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Fit k-means to the requests and add a 1-based `cluster` column."""
    moments = column_moments(requests, NUMERIC_COLUMNS)
    if all(stats.minimum == stats.maximum for stats in moments.values()):
        return requests.withColumn("cluster", lit(1))
    scaling = standardised_features(moments)
    model = kmeans(_store_scaled_points(requests, scaling), k)
    clustered = model.transform(vectorize(requests, scaling, *requests.columns))
    return clustered.select(*requests.columns, (col("prediction") + 1).alias("cluster"))


def cluster_elbow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit k-means for each k from 2 to 10, and select the k with the largest relative drop in cost.

    The cost curve is appended to `credit_cluster_curves`, the selected model is saved as `credit_cluster_model`, and
    its metrics are appended to `credit_cluster_runs`. The result is empty if there are too few distinct points.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    requests = read_requests(spark, data_dir)
    scaling = _fit_scaling(requests)
    points = _store_scaled_points(requests, scaling)
    if not has_min_distinct_rows(points.select(*NUMERIC_COLUMNS), max(CANDIDATE_KS)):
        return create_local_df(spark, [], _COST_CURVE_SCHEMA)

    models = kmeans_sweep(points, CANDIDATE_KS)
    row_count = points.count()
    centres_by_k = {k: centres_of(model) for k, model in models.items()}
    costs = clustering_costs(points, NUMERIC_COLUMNS, centres_by_k)
    best_k = elbow_by_cost_ratio(costs)
    curve = create_local_df(
        spark,
        [
            (k, centres_by_k[k], cost, cost / row_count, k == best_k)
            for k, cost in costs.items()
        ],
        _COST_CURVE_SCHEMA,
    )

    def publish_metrics() -> None:
        metrics = cluster_validity_metrics(
            models[best_k].transform(points), "prediction", NUMERIC_COLUMNS
        ).agg(
            lit(best_k).alias("k"),
            weighted_mean("silhouette", "rows").alias("silhouette"),
            F.max("davies_bouldin").alias("davies_bouldin"),
            lit(costs[best_k]).alias("cost"),
        )
        warehouse.append_run("credit_cluster_runs", metrics)

    best_model = PipelineModel([*vector_stages(scaling), models[best_k]])
    run_concurrently(
        spark,
        [
            lambda: warehouse.append_run("credit_cluster_curves", curve),
            lambda: warehouse.save_model("credit_cluster_model", best_model),
            publish_metrics,
        ],
    )
    return curve


def cluster_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means models for k from 2 to 6 by Davies-Bouldin index and mean squared distance.

    The result is empty if there are too few distinct points.
    """
    requests = read_requests(spark, data_dir)
    points = _store_scaled_points(requests, _fit_scaling(requests))
    if not has_min_distinct_rows(points.select(*NUMERIC_COLUMNS), max(COMPARED_KS)):
        return create_local_df(spark, [], _VALIDITY_SCHEMA)
    centres_by_k = {
        k: sorted(centres_of(model))
        for k, model in kmeans_sweep(points, COMPARED_KS).items()
    }
    grouped = assign_nearest_centres(
        points.select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS, centres_by_k
    ).groupBy("k", "cluster")
    aggregates = (
        count("*").alias("size"),
        avg(sqrt("cost")).alias("spread"),
        F.sum("cost").alias("cost"),
    )
    cluster_stats = sorted(grouped.agg(*aggregates).collect())
    rows = []
    for k, centres in centres_by_k.items():
        clusters = [
            (centres[stats.cluster], stats) for stats in cluster_stats if stats.k == k
        ]
        worst_ratios = [
            max(
                (stats.spread + other.spread) / math.dist(centre, other_centre)
                for other_centre, other in clusters
                if other is not stats
            )
            for centre, stats in clusters
        ]
        model_metrics = fmean(worst_ratios), sum(
            stats.cost for _, stats in clusters
        ) / sum(stats.size for _, stats in clusters)
        for (centre, stats), ratio in zip(clusters, worst_ratios):
            rows.append(
                (
                    k,
                    stats.cluster + 1,
                    centre,
                    stats.size,
                    stats.spread,
                    ratio,
                    *model_metrics,
                )
            )
    return create_local_df(spark, rows, _VALIDITY_SCHEMA)


def _load_or_train_model(
    warehouse: Warehouse, train_df: DataFrame
) -> PipelineModel | None:
    """Load the saved model, or train and save one. Return None if there are too few distinct points to train on."""
    if warehouse.exists(ASSIGNMENT_MODEL):
        log.info("loading the stored cluster model")
        return warehouse.load_model(ASSIGNMENT_MODEL)
    scaling = _fit_scaling(train_df)
    points = _store_scaled_points(train_df, scaling)
    if not has_min_distinct_rows(points.select(*NUMERIC_COLUMNS), NUM_CLUSTERS):
        log.warning(
            "no cluster model is stored, and too few requests differ to train one"
        )
        return None
    model = PipelineModel([*vector_stages(scaling), kmeans(points, NUM_CLUSTERS)])
    warehouse.save_model(ASSIGNMENT_MODEL, model)
    log.info("no cluster model was stored; trained one on %d requests", points.count())
    return model


def assign_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Assign each request to a cluster using the saved model, without retraining, and overwrite `clustered_requests`.

    If `request_cluster_model` does not exist, it is trained on the requests before `training_end`. All others are
    flagged as new and never change an earlier request's assignment. Missing-value counts per feature are written to
    `cluster_input_gaps`, and request counts per cluster to `cluster_sizes`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    requests = read_requests(spark, data_dir).withColumn(
        "is_new", ~null_as_false(col(REQUESTED_ON) < training_end)
    )
    model = _load_or_train_model(warehouse, requests.where(~col("is_new")))
    if model is None:
        return create_local_df(spark, [], _ASSIGNMENTS_SCHEMA)
    missing_counts = warehouse.replace(
        "cluster_input_gaps", count_missing_values(requests.select(*NUMERIC_COLUMNS))
    ).collect()
    log.info(
        "%d input values are missing and count as the training mean",
        sum(row.missing for row in missing_counts),
    )

    cluster_index = col("prediction")
    assignments = model.transform(requests).select(
        REQUEST_ID,
        "is_new",
        status_label().alias("estado_solicitud"),
        (cluster_index + 1).alias("cluster"),
        lit(centres_of(model.stages[-1]))[cluster_index].alias("center"),
    )
    published = warehouse.replace(CLUSTERED_REQUESTS, assignments)
    require_row_count(published, missing_counts[0].total_rows, CLUSTERED_REQUESTS)
    sizes = warehouse.replace(
        "cluster_sizes", published.groupBy("cluster").agg(count("*").alias("requests"))
    )
    log.info(
        "published and read back these requests per cluster: %s",
        dict(sorted(sizes.collect())),
    )
    return published


def cluster_profile(
    spark: SparkSession, data_dir: str, *, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Profile each cluster by size, approval count, and the mean and standard deviation of each numeric column.

    `scaled_mean` is the mean min-max scaled to 0-100 over the whole table's range, for use in radar charts.
    """
    clustered = with_clusters(read_requests(spark, data_dir), clusters)
    aggregates = approval_aggregates()
    attribute_window = Window.partitionBy("attribute")
    global_min = F.min(F.min("value")).over(attribute_window)
    global_max = F.max(F.max("value")).over(attribute_window)
    return (
        melt_numeric_columns(
            clustered, NUMERIC_COLUMNS, "attribute", keep=["cluster", DECISION]
        )
        .groupBy("cluster", "attribute")
        .agg(
            aggregates["requests"],
            aggregates["approved"],
            count("value").alias("present"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("sd"),
            percent(avg("value") - global_min, global_max - global_min).alias(
                "scaled_mean"
            ),
        )
    )


def segment_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the four employment types separate, by Davies-Bouldin index and silhouette score."""
    requests = read_requests(spark, data_dir)
    points = _apply_scaling(requests, _fit_scaling(requests)).withColumnRenamed(
        "tipo_empleo", "segment"
    )
    labelled_points = points.where(col("segment").isin(*CATEGORIES["tipo_empleo"]))
    return cluster_validity_metrics(
        labelled_points, "segment", NUMERIC_COLUMNS
    ).withColumnRenamed("rows", "requests")
