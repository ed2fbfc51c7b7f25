"""Train the approval model and use it to score pending requests."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tallyforge.functions.arithmetic import as_indicator
from tallyforge.functions.dates import week_start_monday
from tallyforge.operators.learning.features import (
    approximate_medians,
    imputed_features,
    indicator_features,
    vector_stages,
    vectorize,
)
from tallyforge.operators.learning.training import (
    fit_classifier,
    is_test_row,
    positive_probability,
    with_balanced_weights,
)
from tallyforge.operators.metrics import classifier_metrics, confusion_at_thresholds
from tallyforge.operators.quality import (
    count_failures,
    enforce_rules,
    require_row_count,
)
from tallyforge.operators.shaping import group_shares
from tallyforge.plans.credit.policy import THRESHOLDS, with_best_thresholds
from tallyforge.plans.credit.preparation import missing_input_checks
from tallyforge.plans.credit.reports import rates_by_segment
from tallyforge.plans.credit.requests import (
    APPROVED,
    CATEGORIES,
    DECISION,
    DEPENDANTS,
    MEASURES,
    PENDING,
    REJECTED,
    REQUEST_ID,
    REQUESTED_ON,
    filter_decided_requests,
    is_approved,
    read_requests,
    status_label,
)
from tallyforge.runtime import run_concurrently, materialize, run_with_retries
from tallyforge.sources.schemas import conform_to_schema
from tallyforge.sources.warehouse import Warehouse

MODEL_NAME = "approval_model"
PREDICTIONS_SCHEMA = {
    REQUEST_ID: "bigint",
    "estado_solicitud": "string",
    "prediction": "double",
    "prediccion_aprobado": "string",
    "score_aprobacion": "double",
}

log = logging.getLogger(__name__)


def fit_approval_model(requests: DataFrame, balanced: bool = False) -> PipelineModel:
    """Fit a preprocessing and elastic-net logistic regression pipeline on the training split of decided requests.

    Missing measures are imputed with the median, and unknown categories are one-hot encoded as all zeros.
    """
    train_df = filter_decided_requests(requests).where(~is_test_row(REQUEST_ID))
    features = imputed_features(
        approximate_medians(train_df, MEASURES) | {DEPENDANTS: 0}
    ) | indicator_features(CATEGORIES)
    features_df = vectorize(train_df, features, "label")
    features_df = (
        with_balanced_weights(features_df)
        if balanced
        else features_df.withColumn("weight", lit(1.0))
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.1, elasticNetParam=0.2, weightCol="weight"
    )
    return PipelineModel(
        [
            *vector_stages(features),
            fit_classifier(estimator, features_df, len(features)),
        ]
    )


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add the probability of approval as `score`, and the 0/1 `prediction`."""
    scored = model.transform(requests).select(
        *requests.columns, positive_probability().alias("score")
    )
    return scored.withColumn("prediction", as_indicator(col("score") > 0.5))


def evaluate_model(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Return one row of test-set metrics, including the threshold with the highest F1."""
    test_df = score_requests(
        model, filter_decided_requests(requests).where(is_test_row(REQUEST_ID))
    )
    test_df = materialize(test_df.select(DECISION, "score", "prediction"))
    threshold_metrics = confusion_at_thresholds(
        test_df, is_approved(), col("score"), [float(t) for t in THRESHOLDS]
    )
    best_threshold = (
        with_best_thresholds(threshold_metrics)
        .where("best")
        .select("threshold")
        .scalar()
    )
    metrics = classifier_metrics(
        test_df, is_approved(), "score", col("prediction") == 1
    )
    return metrics.withColumn("best_threshold", best_threshold)


def _train_and_publish(warehouse: Warehouse, requests: DataFrame) -> PipelineModel:
    model = fit_approval_model(requests)
    labelled = filter_decided_requests(requests)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.save_model(MODEL_NAME, model),
            lambda: warehouse.append_run(
                "approval_model_runs", evaluate_model(model, requests)
            ),
            lambda: warehouse.replace(
                "approval_class_counts", group_shares(requests, DECISION)
            ),
            lambda: warehouse.replace(
                "approval_missing_inputs",
                count_failures(labelled, missing_input_checks(labelled)),
            ),
        ],
    )
    return model


def train_approval_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train the approval model, save it as `approval_model`, and return scores for all decided requests.

    Test-set metrics are appended to `approval_model_runs`. The class distribution is written to
    `approval_class_counts`, and missing-value counts to `approval_missing_inputs`.
    """
    requests = read_requests(spark, data_dir)
    scored = score_requests(
        _train_and_publish(Warehouse(spark, warehouse_dir), requests),
        filter_decided_requests(requests),
    )
    return scored.select(
        REQUEST_ID,
        "label",
        is_test_row(REQUEST_ID).alias("is_test"),
        "score",
        "prediction",
    )


def publish_predictions(warehouse: Warehouse, predictions: DataFrame) -> DataFrame:
    """Overwrite `pending_predictions`; fail before writing if a column is missing or a value is null or invalid."""
    predictions = conform_to_schema(predictions, PREDICTIONS_SCHEMA, "the predictions")
    rules = {
        "every row has an id": col(REQUEST_ID).isNotNull(),
        "only pending requests are scored": col("estado_solicitud") == PENDING,
        "the prediction is 0 or 1": col("prediction").isin(0, 1),
        "the verdict is known": col("prediccion_aprobado").isin(APPROVED, REJECTED),
        "the score is a probability": col("score_aprobacion").between(0, 1),
    }
    row_count = enforce_rules(predictions, rules, "the predictions")
    log.info("%d predictions passed validation", row_count)
    published = run_with_retries(
        lambda: warehouse.replace("pending_predictions", predictions), attempts=3
    )
    require_row_count(published, row_count, "pending_predictions")
    log.info("%d predictions published and read back", row_count)
    return published


def _score_pending_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    if warehouse.exists(MODEL_NAME):
        model = warehouse.load_model(MODEL_NAME)
        log.info("loaded the stored approval model")
    else:
        model = _train_and_publish(warehouse, requests)
        log.info("no approval model was stored; trained and stored one")
    return score_requests(model, requests.where(col(DECISION).isNull()))


def score_pending(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score pending requests with the saved model, training one if none exists, and publish the predictions.

    `pending_predictions_by_week` counts the predicted approvals and rejections per week, starting on Monday.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    requests = read_requests(spark, data_dir)
    predicts_approval = col("prediction") == 1
    scored = _score_pending_requests(warehouse, requests).select(
        REQUEST_ID,
        week_start_monday(REQUESTED_ON).alias("week_start"),
        status_label().alias("estado_solicitud"),
        "prediction",
        when(predicts_approval, APPROVED)
        .otherwise(REJECTED)
        .alias("prediccion_aprobado"),
        col("score").alias("score_aprobacion"),
    )
    scored = materialize(scored)
    published = publish_predictions(warehouse, scored)
    aggregates = count_if(predicts_approval).alias("approvals"), count_if(
        ~predicts_approval
    ).alias("rejections")
    warehouse.replace(
        "pending_predictions_by_week", scored.groupBy("week_start").agg(*aggregates)
    )
    return published


def pending_outlook(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the saved model's predicted approval rate for pending requests, by segment.

    The segments match `approval_by_segment`, so predicted and historical rates can be compared.
    """
    scored = _score_pending_requests(
        Warehouse(spark, warehouse_dir), read_requests(spark, data_dir)
    )
    rates = rates_by_segment(scored.withColumn(DECISION, col("prediction")))
    return rates.withColumnsRenamed(
        {"reviewed": "pending", "approved": "predicted_approvals"}
    )
