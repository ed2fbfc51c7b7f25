"""End-to-end credit refresh, from the raw requests to the master table."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from tallyforge.plans.credit.approval import (
    evaluate_model,
    fit_approval_model,
    score_requests,
)
from tallyforge.plans.credit.clusters import with_clusters
from tallyforge.plans.credit.reports import publish_forecast, rates_by_month
from tallyforge.plans.credit.requests import DECISION, REQUEST_ID, read_requests
from tallyforge.runtime import run_concurrently
from tallyforge.sources.tables import validate_table_schemas
from tallyforge.sources.warehouse import Warehouse


def refresh_master(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the requests, retrain the forecast, clustering and approval models, and overwrite `credit_master`.

    The three training steps depend only on the reload and run concurrently. The master table is overwritten only
    if all of them succeed. Every step fully overwrites its tables, so an interrupted job can safely be rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validate_table_schemas(spark, data_dir, "solicitudes")
    requests = warehouse.replace("solicitudes", read_requests(spark, data_dir))
    _, clustered, model = run_concurrently(
        spark,
        [
            lambda: publish_forecast(
                warehouse, warehouse.replace("credit_months", rates_by_month(requests))
            ),
            lambda: _retrain_clusters(warehouse, requests),
            lambda: _retrain_approval(warehouse, requests),
        ],
    )
    # Reapplying both models takes a single scan, whereas joining their stored results would shuffle every request.
    status = when(col(DECISION).isNull(), "Pendiente (Predicha)").otherwise("Evaluada")
    stored = warehouse.replace(
        "credit_master",
        _with_predictions(model, clustered).withColumn("estado", status),
    )
    return stored.select(REQUEST_ID, "estado", "predicted", "probability", "cluster")


def _with_predictions(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add the `predicted` label and that label's `probability` to pending requests."""
    is_pending = col(DECISION).isNull()
    return score_requests(model, requests).select(
        *requests.columns,
        when(is_pending, col("prediction")).alias("predicted"),
        when(is_pending, greatest("score", 1 - col("score"))).alias("probability"),
    )


def _retrain_clusters(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    clustered = with_clusters(requests)
    warehouse.replace("credit_clusters", clustered.select(REQUEST_ID, "cluster"))
    return clustered


def _retrain_approval(warehouse: Warehouse, requests: DataFrame) -> PipelineModel:
    """Fit a class-balanced model and save it with its evaluation metrics and predictions for pending requests."""
    model = fit_approval_model(requests, balanced=True)
    predictions = _with_predictions(model, requests.where(col(DECISION).isNull()))
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(
                "credit_predictions",
                predictions.select(REQUEST_ID, "predicted", "probability"),
            ),
            lambda: warehouse.save_model("balanced_approval_model", model),
            lambda: warehouse.append_run(
                "balanced_approval_model_runs", evaluate_model(model, requests)
            ),
        ],
    )
    return model
