"""Reproducible training: key-based splits, deterministic partitioning, class balancing and cross-validation."""

import logging
import math
import statistics
from collections.abc import Callable, Hashable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyforge.functions.arithmetic import recode
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.metrics import confusion_metrics
from tallyforge.operators.ordering import with_row_number
from tallyforge.runtime import (
    MAX_CONCURRENT_ACTIONS,
    run_concurrently,
    materialize,
    create_local_df,
)

SEED = 42
TEST_SPLIT_MODULUS = 5
FOLDS = 5

_FIRST_PARTITIONS, _MOST_PARTITIONS = 8, 50_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Candidate = TypeVar("Candidate", bound=Hashable)

log = logging.getLogger(__name__)


def is_test_row(key: str) -> Column:
    """Flag every fifth key as test data, so that a row's train/test assignment is stable as the table grows."""
    return col(key) % TEST_SPLIT_MODULUS == 0


def assign_fold(key: str, num_folds: int = FOLDS) -> Column:
    """Assign each row a 0-based `fold` by hashing its key."""
    return pmod(xxhash64(key), lit(num_folds)).alias("fold")


def stratified_split(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Add `is_test`, which holds out exactly a fifth of each class, selected by a hash of the key."""
    numbered_df = with_row_number(df, "_place", [xxhash64(key), key], by=[label_col])
    return numbered_df.withColumn("is_test", is_test_row("_place")).drop("_place")


def repartition_deterministically(
    df: DataFrame, key: str, least_rows: int = 20_000, max_rows: int = 250_000
) -> DataFrame:
    """Materialize `df` with a partitioning and sort order that depend only on the data.

    Spark ML's random numbers depend on partition and row position. With this layout, a seed gives the same model
    regardless of input file splits, cluster or task retries. `least_rows` is the minimum row count that justifies
    a separate partition, and `max_rows` is the approximate maximum per partition.
    """
    num_rows = df.count()
    num_partitions = max(
        1,
        min(num_rows // least_rows, _FIRST_PARTITIONS),
        math.ceil(num_rows / max_rows),
    )
    return materialize(
        df.repartition(min(num_partitions, _MOST_PARTITIONS), key).sortWithinPartitions(
            key
        )
    )


def deduplicate_with_weights(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding the occurrence count as `weight` and a struct of the input columns as `cell`."""
    deduplicated_df = df.groupBy(*df.columns).agg(count("*").alias("weight"))
    return materialize(deduplicated_df.withColumn("cell", struct(*df.columns)))


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add or rescale `weight` so that classes 0 and 1 of `label` have equal total weight, without resampling."""
    weight = col("weight") if "weight" in df.columns else lit(1)
    totals = dict(df.groupBy("label").agg(F.sum(weight)).collect())
    class_weights = {
        label: sum(totals.values()) / (len(totals) * total)
        for label, total in totals.items()
    }
    # Declaring the classes in the label metadata saves each fit a pass over the data to infer them.
    return df.withColumn(
        "weight", weight * recode("label", class_weights, 1.0)
    ).withMetadata("label", _BINARY_LABEL_METADATA)


def oversample(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Duplicate minority-class rows until classes 0 and 1 are the same size; original rows have `copy` 0.

    Rows are duplicated round-robin in key hash order, so their copy counts differ by at most one.
    """
    original_df = df.withColumn("copy", lit(0).cast("bigint"))
    counts = dict(df.groupBy(label_col).count().collect())
    if len(counts) < 2:
        return original_df
    minority_label = min(counts, key=counts.get)
    minority_df = with_row_number(
        df.where(col(label_col) == minority_label), "_turn", [xxhash64(key), key]
    )
    samples = df.sparkSession.range(
        counts[minority_label], max(counts.values())
    ).select(
        (col("id") % counts[minority_label] + 1).alias("_turn"),
        floor(col("id") / counts[minority_label]).alias("copy"),
    )
    return original_df.unionByName(
        lookup_join(samples, minority_df, "_turn", spread_by="copy", how="inner").drop(
            "_turn"
        )
    )


def fit_classifier(
    estimator: Estimator, train_df: DataFrame, num_features: int
) -> Model:
    """Fit a binary classifier. If `train_df` is empty, the model gives both classes the same probability."""
    if not train_df.isEmpty():
        return estimator.fit(train_df)
    log.warning(
        "no labelled rows for %s; it will not tell the classes apart",
        type(estimator).__name__,
    )
    placeholder_df = create_local_df(
        train_df.sparkSession, [(0, 1.0), (1, 1.0)], "label int, weight double"
    )
    return estimator.fit(
        placeholder_df.withColumn(
            "features", array_to_vector(array_repeat(lit(0.0), num_features))
        )
    )


def positive_probability() -> Column:
    """Return the predicted probability of class 1, or 0 if that class was absent from the training data."""
    return coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))


def auc_score(predictions: DataFrame) -> float:
    """Compute the area under the ROC curve of a classifier's predictions, weighted by `weight`."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight", numBins=0
    )
    return evaluator.evaluate(predictions)


def f1_score(predictions: DataFrame) -> float:
    """Compute the F1 score for class 1 from a classifier's predictions."""
    return confusion_metrics(
        predictions, col("label") == 1, col("prediction") == 1
    ).first()["f1"]


def r2_score(predictions: DataFrame) -> float:
    """Compute the R-squared of a regressor's predictions, weighted by `weight`."""
    return RegressionEvaluator(metricName="r2", weightCol="weight").evaluate(
        predictions
    )


def cross_validate(
    df: DataFrame,
    candidates: Mapping[Candidate, Estimator],
    scorer: Callable[[DataFrame], float],
    parallelism: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Candidate, float]:
    """Return each candidate's mean validation score over the `fold` column; NaN if there are too few rows.

    Spark's `CrossValidator` processes folds sequentially and fails on an empty one. This runs up to `parallelism`
    fits concurrently. `df` should be materialized with its feature vectors, or every task will recompute them.
    """
    fold = col("fold")
    fold_ids = sorted(fold_id for (fold_id,) in df.select(fold).distinct().collect())
    trials = [
        (name, fold_id)
        for name in candidates
        for fold_id in fold_ids
        if len(fold_ids) > 1
    ]

    def run_trial(name: Candidate, fold_id: int) -> float:
        model = candidates[name].copy().fit(df.where(fold != fold_id))
        return scorer(model.transform(df.where(fold == fold_id)))

    results = run_concurrently(
        df.sparkSession, [partial(run_trial, *args) for args in trials], parallelism
    )
    scores = {name: [] for name in candidates}
    for (name, _), result in zip(trials, results):
        if math.isfinite(result):
            scores[name].append(result)
    return {
        name: statistics.fmean(values) if values else math.nan
        for name, values in scores.items()
    }


def best_candidate(scores: Mapping[Candidate, float]) -> Candidate:
    """Return the highest-scoring candidate. Ties within rounding error go to the first one listed."""
    return max(
        scores,
        key=lambda name: (
            -math.inf if math.isnan(scores[name]) else round(scores[name], 9)
        ),
    )
