"""Tests for time series model selection, validated against the model equations."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyforge.operators.series.arima_search import (
    augmented_dickey_fuller,
    search_arima,
)
from tallyforge.operators.series.trend_changes import decompose_monthly
from tallyforge.plans import contact, people, sales
from tallyforge.plans.people import overtime
from tallyforge.runtime import create_local_df
from tests.support import rows_of, to_pandas


def make_series_df(spark, **series):
    rows = [
        (name, period, float(value), 4)
        for name, values in series.items()
        for period, value in enumerate(values)
    ]
    return create_local_df(
        spark, rows, "name string, period int, value double, season int"
    )


def reference_unit_root_test(x):
    max_lags = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)

    def fit(lags, start):
        times = range(start, len(x))
        regressors = np.array(
            [
                [1, x[t - 1], *(x[t - i] - x[t - i - 1] for i in range(1, lags + 1))]
                for t in times
            ]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(
            regressors, [x[t] - x[t - 1] for t in times]
        )
        variance = (
            rss
            / (len(times) - lags - 2)
            * np.linalg.inv(regressors.T @ regressors)[1, 1]
        )
        return len(times) * math.log(rss) + 2 * lags, coefficients[1] / math.sqrt(
            variance
        )

    best_lags = min(range(max_lags + 1), key=lambda lags: fit(lags, max_lags + 1)[0])
    return best_lags, fit(best_lags, best_lags + 1)[1]


def assert_model_equation_holds(model, values, season):
    def build_lag_polynomial(nonseasonal, seasonal, sign):
        seasonal_polynomial = np.zeros(season * len(seasonal) + 1)
        seasonal_polynomial[::season] = np.r_[1, sign * np.array(seasonal)]
        return np.convolve(np.r_[1, sign * np.array(nonseasonal)], seasonal_polynomial)

    w = np.r_[values, model.forecast]
    for lag in [1] * model.d + [season] * model.seasonal_d:
        w = w[lag:] - w[:-lag]
    ar_filtered = np.convolve(
        w - model.level, build_lag_polynomial(model.ar, model.seasonal_ar, -1)
    )
    errors = []
    ma_coefficients = build_lag_polynomial(model.ma, model.seasonal_ma, 1)[1:]
    for t in range(len(w)):
        errors.append(
            ar_filtered[t]
            - sum(
                coef * error for coef, error in zip(ma_coefficients, reversed(errors))
            )
        )
    residuals, future_errors = np.split(np.array(errors), [-len(model.forecast)])
    num_coefficients = sum(
        map(len, (model.ar, model.ma, model.seasonal_ar, model.seasonal_ma))
    )
    assert model.aic == pytest.approx(
        len(residuals) * math.log(np.mean(residuals**2)) + 2 * (num_coefficients + 2)
    )
    assert min(model.forecast) == 0 or np.allclose(future_errors, 0, atol=1e-6)


def test_arima_search_selects_higher_orders_and_differencing(spark):
    noise = np.random.default_rng(0).normal(size=150)
    cycle = [0.0, 0.0]
    for shock in noise:
        cycle.append(1.2 * cycle[-1] - 0.7 * cycle[-2] + shock)
    series = {
        "cycle": cycle,
        "line": range(40),
        "seasons": noise + np.arange(150) % 4 * 9,
        "walk": (noise + 1).cumsum(),
    }
    models = {
        row.name: row
        for row in search_arima(make_series_df(spark, **series), ["name"], 8).collect()
    }
    assert len(models["cycle"].ar) >= 2 and (models["cycle"].d, models["walk"].d) == (
        0,
        1,
    )
    assert models["seasons"].seasonal_d == 1
    assert models["line"].aic is None and models["line"].forecast == pytest.approx(
        range(40, 48)
    )
    for name in ("cycle", "seasons", "walk"):
        assert_model_equation_holds(models[name], series[name], 4)


def test_overtime_models_and_unit_root_tests(spark, sample_dir, warehouse):
    history = (
        to_pandas(people.overtime_history(spark, sample_dir), "week_start")
        .groupby("department")
        .cleaned
    )
    models = people.overtime_arima_search(spark, sample_dir, warehouse.folder).collect()
    assert (
        len(models)
        == (history.size() >= 30).sum()
        == warehouse.read("overtime_arima_residuals").count()
    )
    for model in models:
        assert_model_equation_holds(
            model, history.get_group(model.department), model.period
        )

    adf_results = contact.weekly_stationarity(spark, sample_dir).collect()
    assert {(row.source, row.differences) for row in adf_results} == set(
        product(("csat", "overtime"), (0, 1))
    )
    for row in (row for row in adf_results if row.source == "overtime"):
        values = np.diff(history.get_group(row.series).to_numpy(), row.differences)
        assert (row.weeks, row.lags, row.statistic) == pytest.approx(
            (len(values), *reference_unit_root_test(values))
        )


def test_perfect_fits_have_no_unit_root_statistic(spark):
    adf_df = augmented_dickey_fuller(
        make_series_df(spark, flat=[0.1] * 20, line=np.arange(20) / 10), ["name"]
    )
    assert rows_of(adf_df) == [
        ("flat", 20, None, None, False),
        ("line", 20, None, None, False),
    ]


@pytest.mark.parametrize("months", [30, 35])
def test_trend_fits_v_shaped_series(spark, months):
    values = 5 + np.abs(np.arange(months) - (months - 1) / 2)
    periods = pd.date_range("2022-07-01", periods=months, freq="MS").date
    df = create_local_df(
        spark,
        zip("a" * months, periods, values),
        "name string, period date, value double",
    )
    components = to_pandas(
        decompose_monthly(df.selectExpr("*", "10D AS price"), ["name"], ["price"]),
        "period",
    )
    assert (
        np.abs(components.trend - values).max() < 0.1 * np.ptp(values)
        and (components.price_effect == 0).all()
    )


def test_volume_decomposition_is_additive_and_beats_linear_baseline(spark, messy_dir):
    rows = to_pandas(
        sales.trend_changes(spark, messy_dir), "region_id", "nombre_producto", "month"
    )
    rows["count"] = [12 * month.year + month.month for month in rows.month]
    assert_allclose(
        rows.fitted,
        rows.trend + rows.seasonal + rows.price_effect + rows.discount_effect,
        atol=1e-9,
    )
    for _, group in rows.groupby(["region_id", "nombre_producto"]):
        history = group.dropna(subset="m3")
        forecast = group[group.m3.isna()]
        assert len(forecast) == 12 and forecast.seasonal.sum() == pytest.approx(
            0, abs=1e-9
        )
        assert_allclose(
            group.slope.iloc[int(0.8 * len(history)) - 1 :],
            forecast.trend.diff().mean(),
            atol=1e-9,
        )
        linear_fit = np.polynomial.Polynomial.fit(history["count"], history.m3, 1)
        assert ((history.fitted - history.m3) ** 2).sum() <= (
            (linear_fit(history["count"]) - history.m3) ** 2
        ).sum()
    assert (
        0.5
        < rows.fitted[rows.m3.isna()].mean()
        / rows.m3[rows["count"] >= 12 * 2024 + 6].mean()
        < 2
    )


def test_backtest_reports_fit_failures(spark, sample_dir, warehouse, monkeypatch):
    monkeypatch.setattr(overtime, "_damped_trend", lambda values, horizon: 1 / 0)
    assert people.overtime_backtest(spark, sample_dir, warehouse.folder).isEmpty()
    failures = to_pandas(
        warehouse.read("overtime_backtest_failures"), "department", "fold"
    )
    assert (
        failures.fold.tolist() == [1, 2, 3, 4, 5] * failures.department.nunique() != []
    )
