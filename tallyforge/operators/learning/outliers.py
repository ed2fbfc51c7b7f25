"""Mahalanobis distances based on empirical or robust estimates of location and covariance."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, lit, log2

_MAX_STEPS = 30
_MIN_IMPROVEMENT = 0.002
_BINS_PER_DOUBLING = 64


class Ellipsoid(NamedTuple):
    """The centre and covariance of a set of points."""

    coordinates: Sequence[str]
    centre: np.ndarray
    covariance: np.ndarray

    def squared_distance(self) -> Column:
        """Return each point's squared Mahalanobis distance, ignoring zero-variance directions."""
        variances, axes = np.linalg.eigh(self.covariance)
        offsets = [
            col(name) - float(mean) for name, mean in zip(self.coordinates, self.centre)
        ]
        distance = lit(0.0)
        for variance, axis in zip(variances, axes.T):
            if variance > variances[-1] * 1e-12:
                distance += sum(
                    offset * float(w) for offset, w in zip(offsets, axis)
                ) ** 2 / float(variance)
        return distance


def _moments(coordinates: Sequence[str]) -> Column:
    """Build an aggregate for the Gram matrix (sums of pairwise products) of a constant 1 and the coordinates."""
    terms = [lit(1.0), *map(col, coordinates)]
    return array(
        *(array(*(coalesce(F.sum(a * b), lit(0.0)) for b in terms)) for a in terms)
    )


def _ellipsoid_from_moments(
    coordinates: Sequence[str], moments: np.ndarray
) -> Ellipsoid:
    means = moments / (moments[0, 0] or 1)
    return Ellipsoid(
        coordinates, means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    )


def fit_empirical_ellipsoid(points: DataFrame, coordinates: Sequence[str]) -> Ellipsoid:
    """Compute the mean and population covariance of standardised points."""
    moments = points.agg(_moments(coordinates)).first()[0]
    return _ellipsoid_from_moments(coordinates, np.array(moments))


def _concentration_step(
    points: DataFrame, estimate: Ellipsoid
) -> tuple[Ellipsoid, float]:
    """Refit to the half of the points nearest to `estimate`; return the fit and its squared distance cutoff.

    Moments are aggregated in narrow distance bins, so a single pass finds both the subset and its covariance.
    The bins are log-spaced, which bounds their number.
    """
    distance_bin = ceil(log2(1 + estimate.squared_distance()) * _BINS_PER_DOUBLING)
    bins = sorted(
        points.groupBy(distance_bin).agg(_moments(estimate.coordinates)).collect()
    )
    bin_ids, moments = map(np.array, zip(*bins))
    counts = moments[:, 0, 0]
    # The bin containing the median gets a fractional weight, as subsets of unequal size would not be comparable.
    bin_weights = np.clip((counts.sum() / 2 - counts.cumsum() + counts) / counts, 0, 1)
    cutoff = 2 ** (bin_ids[bin_weights > 0][-1] / _BINS_PER_DOUBLING) - 1
    return (
        _ellipsoid_from_moments(
            estimate.coordinates, np.tensordot(bin_weights, moments, 1)
        ),
        cutoff,
    )


def fit_robust_ellipsoid(points: DataFrame, coordinates: Sequence[str]) -> Ellipsoid:
    """Fit a minimum covariance determinant estimate by concentration steps (Rousseeuw and Van Driessen, 1999).

    Each step refits to the nearest half of the standardised points, which never increases the determinant.
    The result is scaled so that its median squared distance matches the chi-squared median, as it would for
    normally distributed data. Every step scans all of `points`, so it should be materialized.
    """
    estimate = fit_empirical_ellipsoid(points, coordinates)
    determinant = np.inf
    dimensions = len(coordinates)
    if not estimate.covariance.any():
        return estimate
    candidate, median = _concentration_step(points, estimate)
    for _ in range(_MAX_STEPS):
        is_singular = (
            np.linalg.matrix_rank(candidate.covariance, tol=1e-12) < dimensions
        )
        if is_singular or np.linalg.det(candidate.covariance) > determinant * (
            1 - _MIN_IMPROVEMENT
        ):
            break
        estimate = candidate
        determinant = np.linalg.det(candidate.covariance)
        candidate, median = _concentration_step(points, estimate)
    chi_squared_median = dimensions * (1 - 2 / (9 * dimensions)) ** 3
    return estimate._replace(
        covariance=estimate.covariance * (median / chi_squared_median or 1)
    )
