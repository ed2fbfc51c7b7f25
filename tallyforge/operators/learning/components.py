"""Principal component analysis (PCA) of standardized numeric features and category indicators.

The indicators stay sparse and the correlation matrix is never built explicitly. Spark multiplies it by a few vectors
per pass, so the work per row is independent of the number of category levels, and memory grows only linearly with it.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, unwrap_udt

from tallyforge.operators.learning.features import (
    Features,
    Levels,
    indicator_names,
    sql_double,
    vectorize,
    with_sparse_indicators,
)
from tallyforge.operators.learning.training import SEED
from tallyforge.runtime import materialize, create_local_df

_TIE_DECIMALS = 9
_BLOCK_SIZE = 32
_MAX_PASSES = 50
_RESIDUAL_TOLERANCE = 1e-11


class PCAResult(NamedTuple):
    """PCA output. `loadings[i, c]` is the correlation between `variables[i]` and component c.

    `explained[c]` is the component's explained variance ratio. `scored` is the input with the component scores added
    as `pc1`, `pc2` and so on; components that the data lacks are 0.
    """

    variables: list[str]
    loadings: np.ndarray
    explained: np.ndarray
    scored: DataFrame

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `component` and `variable`; `strength_rank` 1 is the component's largest absolute loading."""
        rows = []
        for index, variance_ratio in enumerate(self.explained):
            loadings = dict(zip(self.variables, self.loadings[:, index]))
            ranked_names = sorted(
                loadings,
                key=lambda name: (-round(abs(loadings[name]), _TIE_DECIMALS), name),
            )
            rows += [
                (index + 1, name, loadings[name], variance_ratio, rank)
                for rank, name in enumerate(ranked_names, 1)
            ]
        schema = "component int, variable string, loading double, explained double, strength_rank int"
        return create_local_df(spark, rows, schema)


def principal_components(
    df: DataFrame,
    numeric_features: Features,
    levels: Levels,
    num_components: int,
    rising_with: str | None = None,
) -> PCAResult:
    """Compute the top `num_components` principal components of the correlation matrix, dropping constant variables.

    Each component's sign is chosen so that it correlates positively with the variable `rising_with`, falling back
    to the variable with the largest absolute loading.
    """
    encoded = with_sparse_indicators(df, levels)
    assembler = VectorAssembler(
        inputCols=["features", "indicators"], outputCol="variables"
    )
    vectors = materialize(vectorize(encoded, numeric_features, "indicators"))
    scores = {f"pc{component}": lit(0.0) for component in range(1, num_components + 1)}
    means, stddevs = _means_and_stddevs(assembler.transform(vectors))
    if not stddevs.any():
        return PCAResult([], np.empty((0, 0)), np.empty(0), df.withColumns(scores))

    nonconstant_indices = np.flatnonzero(stddevs)
    names = [*numeric_features, *indicator_names(levels)]
    nonconstant_names = [names[index] for index in nonconstant_indices]
    num_rows = vectors.count()

    def multiply_correlation_matrix(directions: np.ndarray) -> np.ndarray:
        weights = np.zeros((len(stddevs), directions.shape[1]))
        weights[nonconstant_indices] = directions / stddevs[nonconstant_indices, None]
        return _multiply_scatter_matrix(vectors, weights, means)[
            nonconstant_indices
        ] / (num_rows * stddevs[nonconstant_indices, None])

    eigenvalues, axes = _leading_eigenvectors(
        multiply_correlation_matrix, len(nonconstant_indices), num_components
    )
    for name, axis in zip(scores, axes.T):
        sign_index = (
            nonconstant_names.index(rising_with)
            if rising_with in nonconstant_names
            else np.abs(axis).round(_TIE_DECIMALS).argmax()
        )
        axis *= -1 if axis[sign_index] < 0 else 1
        weights = np.zeros_like(means)
        weights[nonconstant_indices] = axis / stddevs[nonconstant_indices]
        scores[name] = _weighted_sum(numeric_features, weights) - float(weights @ means)
    scored = encoded.withColumns(scores).drop("indicators")
    return PCAResult(
        nonconstant_names,
        axes * np.sqrt(eigenvalues),
        eigenvalues / len(nonconstant_names),
        scored,
    )


def _multiply_scatter_matrix(
    vectors: DataFrame, weights: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Multiply the scatter matrix (centred sums of cross-products) by `weights` in a single pass."""
    projected_means = means @ weights

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(weights)
        for batch in batches:
            numeric_values = (
                batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
            )
            num_numeric = numeric_values.shape[1]
            row_indices = batch["levels"].value_parent_indices().to_numpy()
            level_indices = batch["levels"].flatten().to_numpy() + num_numeric
            scores = numeric_values @ weights[:num_numeric] - projected_means
            np.add.at(scores, row_indices, weights[level_indices])
            sums[:num_numeric] += numeric_values.T @ scores
            np.add.at(sums, level_indices, scores[row_indices])
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums.ravel()[nonzero_indices]], ["cell", "amount"]
        )

    inputs = vectors.select(
        unwrap_udt("features")["values"].alias("numbers"),
        unwrap_udt("indicators")["indices"].alias("levels"),
    )
    totals = (
        inputs.mapInArrow(compute_partial_sums, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), weights.size
    ).reshape(weights.shape)


def _leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], matrix_size: int, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest eigenvalues and their eigenvectors, expanding a subspace with its residuals on each pass."""
    basis = products = np.empty((matrix_size, 0))
    residuals = np.random.default_rng(SEED).normal(
        size=(matrix_size, max(num_components, _BLOCK_SIZE))
    )
    for _ in range(_MAX_PASSES):
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][: residuals.shape[1]]
        eigenvectors = eigenvectors[:, ::-1][:, : residuals.shape[1]]
        residuals = products @ eigenvectors - basis @ eigenvectors * eigenvalues
        if (
            basis.shape[1] == matrix_size
            or np.abs(residuals[:, :num_components]).max() < _RESIDUAL_TOLERANCE
        ):
            break
    return (
        eigenvalues[:num_components].clip(min=0),
        basis @ eigenvectors[:, :num_components],
    )


def _means_and_stddevs(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and population standard deviations (exactly 0 for constants), or empty arrays for empty input."""
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        col("variables")
    )
    # Summarizer fails on empty input, so group by a constant, which returns no rows instead.
    summary_row = vectors.groupBy(lit(True)).agg(summary).first()
    if summary_row is None:
        return np.empty(0), np.empty(0)
    num_rows, *stats = summary_row[1]
    means, variances, min_values, max_values = (vector.toArray() for vector in stats)
    return means, np.sqrt(variances * (num_rows - 1) / num_rows) * (
        min_values < max_values
    )


def _weighted_sum(numeric_features: Features, weights: np.ndarray) -> Column:
    numeric_sum = sum(
        (
            F.expr(expr) * float(weight)
            for expr, weight in zip(numeric_features.values(), weights)
        ),
        lit(0.0),
    )
    level_weights = F.expr(
        f"ARRAY({', '.join(map(sql_double, weights[len(numeric_features) :]))})"
    )
    return aggregate(
        unwrap_udt("indicators")["indices"],
        numeric_sum,
        lambda acc, level: acc + level_weights[level],
    )
