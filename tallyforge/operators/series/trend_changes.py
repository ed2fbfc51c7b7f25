"""Decomposition of monthly series into a piecewise linear trend, yearly seasonality and regressor effects."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallyforge.operators.series.forecasting import (
    MONTHS_PER_YEAR,
    RIDGE_PENALTY,
    YEARLY_HARMONICS,
    fit_each_series,
)

MAX_CHANGEPOINTS = 3
# Exclude the latest months as changepoints: too few observations follow to distinguish a new slope from noise.
CHANGEPOINT_RANGE = 0.8


def _fit_ridge(
    trend: np.ndarray, exog: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge regression and return its loss and weights. Only the `exog` weights are penalised."""
    penalties = np.hstack(
        [
            np.zeros((exog.shape[1], trend.shape[1])),
            np.eye(exog.shape[1]) * RIDGE_PENALTY**0.5,
        ]
    )
    design = np.vstack([np.hstack([trend, exog]), penalties])
    targets = np.r_[values, np.zeros(exog.shape[1])]
    weights = np.linalg.lstsq(design, targets)[0]
    return np.sum((targets - design @ weights) ** 2), weights


def _trend_terms(months: np.ndarray, changepoints: Sequence[int]) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(months)),
            months,
            *(np.maximum(months - t, 0) for t in changepoints),
        ]
    )


def _select_changepoints(
    months: np.ndarray, exog: np.ndarray, values: np.ndarray
) -> list[int]:
    """Greedily add changepoints while BIC improves, counting two parameters (location and slope) for each."""
    changepoints, loss = [], _fit_ridge(_trend_terms(months, []), exog, values)[0]
    candidates = months[2 : int(CHANGEPOINT_RANGE * len(months)) - 1]
    while (
        len(changepoints) < MAX_CHANGEPOINTS
        and len(candidates)
        and loss > 1e-12 * values @ values
    ):
        best_loss, best = min(
            (_fit_ridge(_trend_terms(months, [*changepoints, t]), exog, values)[0], t)
            for t in candidates
        )
        if best_loss >= loss * len(months) ** (-2 / len(months)):
            break
        changepoints, loss = [*changepoints, best], best_loss
    return changepoints


def _scale_regressor(regressor: pd.Series, train_mask: np.ndarray) -> pd.Series:
    """Standardise a regressor, with a floor on the scale so small changes in a near-constant one are not amplified."""
    train = regressor[train_mask].astype(float).dropna()
    if train.empty:
        return pd.Series(0.0, regressor.index)
    return (
        (regressor.astype(float) - train.mean())
        / max(train.std(ddof=0), abs(train.mean()) / 10, 1)
    ).fillna(0)


def decompose_monthly(
    df: DataFrame, keys: Sequence[str], regressors: Sequence[str]
) -> DataFrame:
    """Add the `trend`, `seasonal` and `<regressor>_effect` components, their sum `fitted`, and the trend's `slope`.

    Each series is fitted on rows with a non-null `value`, then all its rows are scored. The trend is continuous and
    piecewise linear, the twelve seasonal effects sum to 0, and a missing regressor value has no effect.
    """

    def decompose_series(group: pd.DataFrame) -> pd.DataFrame:
        periods = pd.DatetimeIndex(group["period"])
        train_mask = group["value"].notna().to_numpy()
        months = np.asarray(
            (periods.year - periods.year[0]) * MONTHS_PER_YEAR + periods.month
        )
        angles = 2 * np.pi * periods.month / MONTHS_PER_YEAR
        harmonics = range(1, YEARLY_HARMONICS + 1)
        fourier_terms = [
            func(k * angles) / k for k in harmonics for func in (np.sin, np.cos)
        ]
        exog = np.column_stack(
            [
                *fourier_terms,
                *(_scale_regressor(group[name], train_mask) for name in regressors),
            ]
        )
        values = group["value"].to_numpy(float)[train_mask]
        changepoints = _select_changepoints(
            months[train_mask], exog[train_mask], values
        )
        _, weights = _fit_ridge(
            _trend_terms(months[train_mask], changepoints), exog[train_mask], values
        )
        trend, next_trend = (
            _trend_terms(months + lead, changepoints) @ weights[: 2 + len(changepoints)]
            for lead in (0, 1)
        )
        effects = exog * weights[2 + len(changepoints) :]
        return group.assign(
            fitted=trend + effects.sum(axis=1),
            trend=trend,
            slope=next_trend - trend,
            seasonal=effects[:, : len(fourier_terms)].sum(axis=1),
            **{
                f"{name}_effect": effect
                for name, effect in zip(regressors, effects.T[len(fourier_terms) :])
            },
        )

    output_cols = [
        "fitted",
        "trend",
        "slope",
        "seasonal",
        *(f"{name}_effect" for name in regressors),
    ]
    return fit_each_series(
        df,
        keys,
        decompose_series,
        df.columns,
        ", ".join(f"{name} double" for name in output_cols),
    )
