"""Feature importance and feature selection."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from tallyforge.operators.learning.training import SEED
from tallyforge.runtime import create_local_df

_ROWS_PER_SHUFFLE_TASK = 50_000


def importance_table(
    spark: SparkSession, model: Model, feature_names: Sequence[str]
) -> DataFrame:
    """Return a tree model's `importance` per `feature`, plus `relative_importance` scaled to a maximum of 100."""
    importances = model.featureImportances.toArray()
    rows = [
        (name, value, 100 * value / (importances.max() or 1))
        for name, value in zip(feature_names, importances)
    ]
    return create_local_df(
        spark, rows, "feature string, importance double, relative_importance double"
    )


def select_features(
    df: DataFrame, feature_names: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    """Slice the vector column `features`, ordered as in `feature_names`, down to the `selected` features."""
    slicer = VectorSlicer(
        inputCol="_all",
        outputCol="features",
        indices=[feature_names.index(name) for name in selected],
    )
    return slicer.transform(df.withColumnRenamed("features", "_all")).drop("_all")


def eliminate_features(
    df: DataFrame, feature_names: Sequence[str], estimator: Estimator, num_to_keep: int
) -> dict[str, int]:
    """Run recursive feature elimination with a tree model until `num_to_keep` features remain.

    Returns each feature's ranking: 1 for selected features, then 2, 3 and so on up to the first one eliminated.
    Trees that consider every feature at every split are unaffected by dropping a feature they never used, so
    the refit is skipped in that case.
    """
    subset_param = "featureSubsetStrategy"
    subsamples_features = (
        estimator.hasParam(subset_param)
        and estimator.getOrDefault(subset_param) != "all"
    )
    remaining = list(feature_names)
    ranking = dict.fromkeys(feature_names, 1)
    importances = np.zeros(len(feature_names))
    needs_fit = has_rows = not df.isEmpty()
    while len(remaining) > num_to_keep:
        if needs_fit:
            importances = estimator.fit(
                select_features(df, feature_names, remaining)
            ).featureImportances.toArray()
        drop_index = min(
            reversed(range(len(remaining))), key=importances.round(9).__getitem__
        )
        ranking[remaining[drop_index]] = len(remaining) - num_to_keep + 1
        needs_fit = has_rows and (subsamples_features or importances[drop_index] != 0)
        importances = np.delete(importances, drop_index)
        del remaining[drop_index]
    return ranking


def permutation_importance(
    df: DataFrame,
    residual_col: str,
    coefficients: Mapping[str, float],
    repeats: int = 10,
) -> dict[str, float]:
    """Compute the average increase in a linear model's mean squared error when each feature is permuted.

    Rows are randomly partitioned and sorted, so each Arrow batch is a random sample and permuting within
    batches is as good as permuting the whole table. A single pass covers all features and repeats.
    """
    feature_names = list(coefficients)
    weights = np.array(list(coefficients.values()))

    def compute_error_increases(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([SEED, TaskContext.get().partitionId()])
        for batch in batches:
            effects, errors = batch[feature_names].to_numpy(float) * weights, batch[
                [residual_col]
            ].to_numpy(float)
            permuted_sse = (
                ((errors + effects - rng.permutation(effects)) ** 2).sum(axis=0)
                for _ in range(repeats)
            )
            increase = sum(permuted_sse) / repeats - (errors**2).sum()
            yield pd.DataFrame(
                {"feature": feature_names, "increase": increase, "rows": len(batch)}
            )

    num_partitions = max(1, math.ceil(df.count() / _ROWS_PER_SHUFFLE_TASK))
    keyed_df = df.select(residual_col, *feature_names, rand(SEED).alias("_draw"))
    shuffled_df = keyed_df.repartition(num_partitions, "_draw").sortWithinPartitions(
        "_draw"
    )
    partial_sums = shuffled_df.mapInPandas(
        compute_error_increases, "feature string, increase double, rows bigint"
    )
    return dict(
        partial_sums.groupBy("feature").agg(F.sum("increase") / F.sum("rows")).collect()
    )
