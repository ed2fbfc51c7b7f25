"""Evaluate the rule-based lending policy and individual predictors against actual decisions."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, min_by, struct, when

from tallyforge.functions.arithmetic import null_as_false, present, ratio
from tallyforge.operators.metrics import (
    confusion_at_thresholds,
    confusion_curve,
    confusion_metrics,
)
from tallyforge.operators.shaping import melt_numeric_columns
from tallyforge.plans.credit.requests import (
    DEBT,
    DECISION,
    HIGHEST_SCORE,
    INCOME,
    LOWEST_SCORE,
    SCORE,
    filter_decided_requests,
    is_approved,
    read_requests,
)
from tallyforge.runtime import materialize

# Ten evenly spaced decision thresholds from 0.1 to 0.9.
THRESHOLDS = tuple(Fraction(9 + 8 * step, 90) for step in range(10))
MIN_RECALL = 0.85


def meets_lending_policy() -> Column:
    """Return whether a request meets the lending policy; false if a required value is missing."""
    income = present(INCOME)
    return null_as_false(
        (col(SCORE) > 650)
        & (income > 30_000)
        & col("historial_pagos").isin("Bueno", "Regular")
        & (present(DEBT) < 0.4 * income)
    )


def rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion-matrix metrics for the lending policy against actual decisions."""
    return confusion_metrics(
        filter_decided_requests(read_requests(spark, data_dir)),
        is_approved(),
        meets_lending_policy(),
    )


def score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve and AUC for credit score and for income as predictors of approval."""
    long_df = melt_numeric_columns(
        filter_decided_requests(read_requests(spark, data_dir)),
        [SCORE, INCOME],
        "predictor",
        keep=[DECISION],
    )
    non_null_df = long_df.where(col("value").isNotNull())
    curve = materialize(
        confusion_curve(non_null_df, is_approved(), "value", by=["predictor"])
    )
    auc_by_predictor = curve.groupBy("predictor").agg(F.sum("area").alias("auc"))
    return curve.join(broadcast(auc_by_predictor), "predictor").select(
        "predictor",
        "threshold",
        ratio("tp", col("tp") + col("fn")).alias("tpr"),
        ratio("fp", col("fp") + col("tn")).alias("fpr"),
        "auc",
    )


def with_best_thresholds(metrics: DataFrame) -> DataFrame:
    """Add `threshold` to the ten rows of a threshold search, and flag the row with the highest F1 as `best`.

    `best_with_recall` flags the highest F1 among rows with recall of at least 85%. Ties go to the lowest threshold.
    """

    def is_best(is_eligible: Column) -> Column:
        best_step = min_by("step", when(is_eligible, struct(-col("f1"), "step"))).over(
            Window.partitionBy()
        )
        return null_as_false(col("step") == best_step)

    return metrics.withColumns(
        {
            "threshold": lit([float(threshold) for threshold in THRESHOLDS])[
                col("step")
            ],
            "best": is_best(lit(True)),
            "best_with_recall": is_best(col("recall") >= MIN_RECALL),
        }
    )


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate approval by credit score alone at ten thresholds across the score range, and flag the best by F1."""
    scored = filter_decided_requests(read_requests(spark, data_dir)).where(
        col(SCORE).isNotNull()
    )
    score_cutoffs = [
        math.ceil(LOWEST_SCORE + threshold * (HIGHEST_SCORE - LOWEST_SCORE))
        for threshold in THRESHOLDS
    ]
    metrics = with_best_thresholds(
        confusion_at_thresholds(scored, is_approved(), col(SCORE), score_cutoffs)
    )
    return metrics.select(
        "step",
        "threshold",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
        "best",
        "best_with_recall",
    )
