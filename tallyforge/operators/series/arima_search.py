"""Seasonal ARIMA model selection per series, using unit-root tests for differencing and AIC for ARMA orders.

Each series is bounded in length by its date range and is fitted in a single Spark task with NumPy least squares.
"""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyforge.functions.arithmetic import null_as_false
from tallyforge.operators.series.diagnostics import DICKEY_FULLER_5_PERCENT
from tallyforge.operators.series.forecasting import fit_each_series
from tallyforge.operators.series.models import extend_autoregression

# Maximum order of each component. Key order matches the layout of a model's coefficients.
MAX_ORDERS = {"ar": 3, "ma": 3, "seasonal_ar": 2, "seasonal_ma": 2}
MAX_DIFFERENCES = 2
SEASONALITY_THRESHOLD = 0.5

_MOST_STEPS, _LEAST_GAIN = 25, 1e-4
_ROUNDING_TOLERANCE = 1e-10


def _lag_matrix(values: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """Build a matrix with one column per lag, zero-padded before the start of the series."""
    indices = np.arange(len(values))[:, None] - np.asarray(lags, int)
    return np.where(indices >= 0, values[indices.clip(min=0)], 0.0)


def _unit_root_test(values: np.ndarray) -> tuple[int | None, float | None]:
    """Return the ADF lag order with the lowest AIC and its t-statistic.

    Both are None if any candidate regression is a perfect fit or is rank-deficient.
    """
    max_lag = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    if np.ptp(values) <= _ROUNDING_TOLERANCE * np.abs(values).max():
        return None, None
    levels = (values - values.mean()) / values.std()
    diffs = np.diff(levels)
    design = np.column_stack(
        [np.ones(len(diffs)), levels[:-1], _lag_matrix(diffs, range(1, max_lag + 1))]
    )

    def fit_ols(lags: int, start: int) -> tuple[float, float] | None:
        x, y = design[start:, : 2 + lags], diffs[start:]
        coefficients, _, rank, _ = np.linalg.lstsq(x, y, rcond=_ROUNDING_TOLERANCE)
        rss = np.sum((y - x @ coefficients) ** 2)
        if rank < x.shape[1] or rss < len(y) * _ROUNDING_TOLERANCE**2:
            return None
        return rss, coefficients[1] / np.sqrt(
            rss / (len(y) - rank) * np.sum(np.linalg.pinv(x)[1] ** 2)
        )

    fits = [fit_ols(lags, max_lag) for lags in range(max_lag + 1)]
    if None in fits:
        return None, None
    best_lag = min(
        range(max_lag + 1),
        key=lambda lags: (len(diffs) - max_lag) * math.log(fits[lags][0]) + 2 * lags,
    )
    return best_lag, fit_ols(best_lag, best_lag)[1]


def augmented_dickey_fuller(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test on each series, which must have at least ten values.

    Returns the series `length`, the selected `lags`, the test `statistic` and a `stationary` flag.
    """

    def run_test(pdf: pd.DataFrame) -> pd.DataFrame:
        lags, statistic = _unit_root_test(pdf["value"].to_numpy(float))
        return (
            pdf[list(keys)]
            .head(1)
            .assign(length=len(pdf), lags=lags, statistic=statistic)
        )

    results_df = fit_each_series(
        series_df, keys, run_test, keys, "length int, lags int, statistic double"
    )
    return results_df.withColumn(
        "stationary", null_as_false(col("statistic") < DICKEY_FULLER_5_PERCENT)
    )


class _Arma(NamedTuple):
    """A seasonal ARMA model: its AR, MA, seasonal AR and seasonal MA orders, period and flat coefficient array."""

    orders: tuple[int, ...]
    season: int
    coefficients: np.ndarray

    def groups(self) -> list[np.ndarray]:
        return np.split(self.coefficients, np.cumsum(self.orders)[:-1])

    def lags(self) -> list[np.ndarray]:
        return [
            step * np.arange(1, order + 1)
            for order, step in zip(self.orders, (1, 1, self.season, self.season))
        ]

    def polynomials(self) -> list[np.ndarray]:
        terms = zip(self.lags(), self.groups(), (-1, 1, -1, 1))
        return [
            np.bincount(np.r_[0, lags], np.r_[1, sign * group])
            for lags, group, sign in terms
        ]

    def is_invertible(self) -> bool:
        return all(
            (np.abs(np.roots(np.r_[1, group])) < 1).all()
            for group in self.groups()[1::2]
        )

    def residuals(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the one-step-ahead errors and their negative Jacobian with respect to the coefficients."""
        ar, ma, seasonal_ar, seasonal_ma = self.polynomials()
        n_obs = len(values)
        ma_matrix = _lag_matrix(
            np.r_[np.convolve(ma, seasonal_ma), np.zeros(n_obs)][:n_obs], range(n_obs)
        )
        errors = np.linalg.solve(
            ma_matrix, np.convolve(values, np.convolve(ar, seasonal_ar))[:n_obs]
        )
        terms = zip(
            (values, errors, values, errors),
            (seasonal_ar, seasonal_ma, ar, ma),
            self.lags(),
        )
        lag_blocks = [
            _lag_matrix(np.convolve(signal, factor)[:n_obs], lags)
            for signal, factor, lags in terms
        ]
        return errors, np.linalg.solve(ma_matrix, np.hstack(lag_blocks))


def _fit_arma(
    values: np.ndarray, orders: tuple[int, ...], season: int
) -> tuple[_Arma, np.ndarray]:
    """Fit an ARMA model by conditional least squares, using Gauss-Newton with a backtracking line search.

    A step is accepted only if it reduces the residual sum of squares and keeps the model invertible.
    """
    model = _Arma(orders, season, np.zeros(sum(orders)))
    errors, neg_jacobian = model.residuals(values)
    for _ in range(_MOST_STEPS):
        direction = np.linalg.lstsq(neg_jacobian, errors)[0]
        rss = errors @ errors
        for step_size in (1, 1 / 2, 1 / 8, 1 / 32):
            candidate = model._replace(
                coefficients=model.coefficients + step_size * direction
            )
            if (
                candidate.is_invertible()
                and np.sum((result := candidate.residuals(values))[0] ** 2) < rss
            ):
                model, (errors, neg_jacobian) = candidate, result
                break
        if errors @ errors >= rss * (1 - _LEAST_GAIN):
            break
    return model, errors


def _choose_differences(values: np.ndarray, season: int) -> tuple[int, int]:
    """Return the non-seasonal and seasonal differencing orders.

    Differences until a unit root is rejected, then adds a seasonal difference if strong seasonality remains.
    """
    for d in range(MAX_DIFFERENCES + 1):
        diffs = np.diff(values, d)
        statistic = _unit_root_test(diffs)[1]
        if statistic is None or statistic < DICKEY_FULLER_5_PERCENT:
            break
    diffs = diffs - diffs.mean()
    is_seasonal = (
        diffs[season:] @ diffs[:-season] > SEASONALITY_THRESHOLD * diffs @ diffs
    )
    return d, int(is_seasonal and 2 < season <= len(diffs) / 3)


def _select_best_model(values: np.ndarray, season: int, horizon: int) -> dict:
    d, seasonal_d = _choose_differences(values, season)
    diff_polynomial = np.ones(1)
    for lag in [1] * d + [season] * seasonal_d:
        diff_polynomial = np.convolve(diff_polynomial, np.bincount([0, lag], [1, -1]))
    differenced = np.convolve(values, diff_polynomial, "valid")
    # Omit the constant after two or more differences, where it would imply a quadratic or higher-order trend.
    level = differenced.mean() if d + seasonal_d < 2 else 0.0

    fits = []
    for orders in product(*(range(max_order + 1) for max_order in MAX_ORDERS.values())):
        if season > 2 or not any(orders[2:]):
            try:
                fits.append(_fit_arma(differenced - level, orders, season))
            except (ArithmeticError, np.linalg.LinAlgError):
                continue
    n_obs = len(differenced)
    min_mse = (_ROUNDING_TOLERANCE * np.ptp(values)) ** 2
    aics = [
        n_obs * math.log(max(np.mean(errors**2), min_mse)) + 2 * (sum(fit.orders) + 2)
        for fit, errors in fits
    ]
    model, errors = fits[np.argmin(aics)]

    ar, ma, seasonal_ar, seasonal_ma = model.polynomials()
    future_ma_terms = np.convolve(errors, np.convolve(ma, seasonal_ma))[n_obs:]
    arma_forecast = extend_autoregression(
        differenced - level, np.convolve(ar, seasonal_ar), future_ma_terms, horizon
    )
    return {
        "d": d,
        "seasonal_d": seasonal_d,
        "level": level,
        **dict(zip(MAX_ORDERS, model.groups())),
        "aic": min(aics) if np.mean(errors**2) > min_mse else None,
        "forecast": extend_autoregression(
            values, diff_polynomial, arma_forecast + level, horizon
        ),
        "residuals": errors,
    }


def search_arima(series_df: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Return the model with the lowest AIC and its forecast for each series.

    Each series must be non-constant and have a `season` column.

    `d` and `seasonal_d` are the differencing orders, and `level` is subtracted from the differenced series. `ar`,
    `ma`, `seasonal_ar` and `seasonal_ma` list coefficients by ascending lag. `aic` is null for a perfect fit.
    """

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        best_model = _select_best_model(
            pdf["value"].to_numpy(float), int(pdf["season"][0]), horizon
        )
        return pdf[[*keys, "season"]].head(1).join(pd.DataFrame([best_model]))

    arrays_ddl = ", ".join(
        f"{name} array<double>" for name in ("residuals", *MAX_ORDERS)
    )
    fields_ddl = f"d int, seasonal_d int, level double, {arrays_ddl}, aic double, forecast array<double>"
    return fit_each_series(series_df, keys, search, [*keys, "season"], fields_ddl)
