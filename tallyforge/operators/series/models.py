"""Holt-Winters and seasonal ARIMA forecasting models, each fitted to a single short time series.

Recursive models cannot be expressed as Spark aggregates, so these run in NumPy inside tasks. Both use a
vectorised grid search over their parameters and need no optimiser.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

_LEVEL_RATES = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)
_TREND_RATES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4)
_SEASON_RATES = (0.0, 0.05, 0.1, 0.2, 0.4, 0.6)
_DAMPING_FACTORS = (0.8, 0.85, 0.9, 0.95, 0.98)

_MAX_COEFFICIENT = 0.98
_SEARCH_WIDTHS = (0.8, 0.4, 0.16, 0.06, 0.02, 0.008)

# The AR, MA, seasonal AR and seasonal MA orders (p, q, P, Q), each 0 or 1.
ArmaOrders = tuple[int, int, int, int]
MA_ONLY_ORDERS: ArmaOrders = (0, 1, 0, 1)


class Fit(NamedTuple):
    """One-step-ahead `fitted` values (NaN where unavailable), `forecast` values and their `standard_errors`."""

    fitted: np.ndarray
    forecast: np.ndarray
    standard_errors: np.ndarray


def holt_winters(
    values: np.ndarray, horizon: int, season: int = 1, damped: bool = False
) -> Fit:
    """Fit additive exponential smoothing, choosing the parameters that minimise one-step-ahead squared error.

    With `season=1`, only level and trend are modelled. NaN values are treated as missing: the state advances
    without an error correction.
    """
    grid = product(
        _LEVEL_RATES,
        _TREND_RATES,
        _SEASON_RATES if season > 1 else [0],
        _DAMPING_FACTORS if damped else [1],
    )
    alpha, beta, gamma, phi = np.array(list(grid)).T
    beta, gamma = alpha * beta, (1 - alpha) * gamma
    baseline = np.nanmedian(values)
    initial_level, initial_trend, initial_seasonal = _initial_state(
        values - baseline, season
    )
    level = np.full_like(alpha, initial_level)
    trend = np.full_like(alpha, initial_trend)
    seasonal = np.repeat(initial_seasonal[:, None], len(alpha), axis=1)

    fitted = np.empty((len(values), len(alpha)))
    for t, value in enumerate(values - baseline):
        fitted[t] = level + phi * trend + seasonal[t % season]
        error = 0.0 if np.isnan(value) else value - fitted[t]
        level = level + phi * trend + alpha * error
        trend = phi * trend + beta * error
        seasonal[t % season] += gamma * error
    mse = np.nanmean((fitted + baseline - values[:, None]) ** 2, axis=0)
    best = mse.argmin()

    steps = np.arange(1, horizon + 1)
    damped_steps = np.cumsum(phi[best] ** steps)
    forecast = (
        baseline
        + level[best]
        + damped_steps * trend[best]
        + seasonal[(len(values) + steps - 1) % season, best]
    )
    psi_weights = (
        alpha[best] + beta[best] * damped_steps + gamma[best] * (steps % season == 0)
    )
    return Fit(
        baseline + fitted[:, best],
        forecast,
        _standard_errors(mse[best], np.r_[1, psi_weights[:-1]]),
    )


def _initial_state(values: np.ndarray, season: int) -> tuple[float, float, np.ndarray]:
    """Estimate the slope and seasonal component by least squares, and the level from the first observations."""
    times = np.flatnonzero(~np.isnan(values))
    contrasts = np.eye(season)[times % season] - 1 / season
    design = np.column_stack([np.ones(len(times)), times, contrasts])
    _, slope, *effects = np.linalg.lstsq(design, values[times], rcond=1e-10)[0]
    seasonal = np.array(effects) - np.mean(effects)
    levels = values[times] - seasonal[times % season] - slope * (times + 1)
    return levels[: max(season, 5)].mean(), slope, seasonal


def seasonal_arima(
    values: np.ndarray,
    horizon: int,
    season: int,
    differenced: bool,
    terms: ArmaOrders | None = None,
) -> Fit:
    """Fit a seasonal ARIMA model with orders up to 1 by conditional least squares.

    If `differenced`, apply one first difference and one seasonal difference; otherwise mean-centre the series.
    If `terms` is omitted, select the orders with the lowest AIC.
    """
    diff_poly = (
        np.convolve([1, -1], _lag_polynomial(-1, season)) if differenced else np.ones(1)
    )
    baseline = values[0] if differenced or np.ptp(values) == 0 else values.mean()
    stationary = np.convolve(values - baseline, diff_poly, "valid")
    seasonal_orders = (0, 1) if season > 1 else (0,)
    candidates = (
        [terms]
        if terms
        else list(product((0, 1), (0, 1), seasonal_orders, seasonal_orders))
    )
    fits = [_least_squares(stationary, season, orders) for orders in candidates]
    # Compare exp(AIC / n) to avoid taking the logarithm of a zero error.
    scores = [
        np.mean(e**2) * np.exp(2 * sum(orders) / len(e))
        for orders, (_, e) in zip(candidates, fits)
    ]
    (ar, ma, seasonal_ar, seasonal_ma), errors = fits[np.argmin(scores)]

    ar_poly = np.convolve(
        np.convolve([1, -ar], _lag_polynomial(-seasonal_ar, season)), diff_poly
    )
    ma_poly = np.convolve([1, ma], _lag_polynomial(seasonal_ma, season))
    ma_carryover = np.convolve(errors, ma_poly)[len(errors) :]
    forecast = baseline + extend_autoregression(
        values - baseline, ar_poly, ma_carryover, horizon
    )
    psi_weights = extend_autoregression(np.empty(0), ar_poly, ma_poly, horizon)
    fitted = values - np.r_[np.full(len(values) - len(errors), np.nan), errors]
    return Fit(fitted, forecast, _standard_errors(np.mean(errors**2), psi_weights))


def _lag_polynomial(coefficient: float, lag: int) -> np.ndarray:
    return np.r_[1, np.zeros(lag - 1), coefficient]


def _least_squares(
    series: np.ndarray, season: int, terms: ArmaOrders
) -> tuple[np.ndarray, np.ndarray]:
    """Return the four ARMA coefficients and their one-step-ahead errors from a coarse-to-fine grid search."""
    offsets = np.array(
        list(product(*((0, -0.5, 0.5, -1, 1) if order else (0,) for order in terms)))
    )
    padded = np.r_[np.zeros(season + 1), series]
    best_params = np.zeros(4)
    for width in _SEARCH_WIDTHS:
        grid = np.clip(
            best_params + width * offsets, -_MAX_COEFFICIENT, _MAX_COEFFICIENT
        )
        ar, ma, seasonal_ar, seasonal_ma = grid.T
        errors = np.zeros((len(padded), len(grid)))
        for t in range(season + 1, len(padded)):
            ar_term = ar * padded[t - 1] + seasonal_ar * (
                padded[t - season] - ar * padded[t - season - 1]
            )
            ma_term = ma * errors[t - 1] + seasonal_ma * (
                errors[t - season] + ma * errors[t - season - 1]
            )
            errors[t] = padded[t] - ar_term - ma_term
        best_index = (errors**2).sum(axis=0).argmin()
        best_params = grid[best_index]
    return best_params, errors[season + 1 :, best_index]


def extend_autoregression(
    history: np.ndarray, ar_poly: np.ndarray, shocks: np.ndarray, steps: int
) -> np.ndarray:
    """Return the next `steps` values of an AR process driven by `shocks`, treating later shocks as zero."""
    order = len(ar_poly) - 1
    series = np.r_[np.zeros(order), history]
    for shock in np.r_[shocks, np.zeros(steps)][:steps]:
        series = np.append(
            series, shock - ar_poly[:0:-1] @ series[len(series) - order :]
        )
    return series[-steps:]


def _standard_errors(variance: float, psi_weights: np.ndarray) -> np.ndarray:
    return np.sqrt(variance * np.cumsum(psi_weights**2))
