"""Tests for the forecasting models, using synthetic time series with known future values."""

from datetime import date, timedelta

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallyforge.functions.dates import add_weeks
from tallyforge.operators.series.diagnostics import decompose, with_cross_correlation
from tallyforge.operators.series.forecasting import forecast_series, forecast_monthly
from tallyforge.operators.series.models import (
    MA_ONLY_ORDERS,
    holt_winters,
    seasonal_arima,
)
from tallyforge.runtime import create_local_df
from tests.support import rows_of, to_pandas

SEASONAL_PATTERN = np.tile([3.0, -1, 0, -2], 12)
TREND = 20 + 0.5 * np.arange(48)
SERIES_SCHEMA = "name string, period date, value double"


def make_weekly_rows(name, values):
    return [
        (name, date(2024, 1, 7) + timedelta(weeks=week), value)
        for week, value in enumerate(values)
    ]


def test_holt_winters_and_arima_forecast_trend_and_seasonality():
    history, expected = np.split(TREND + SEASONAL_PATTERN, [40])
    assert_allclose(holt_winters(history, 8, season=4).forecast, expected)
    assert_allclose(
        seasonal_arima(
            history, 8, season=4, differenced=True, terms=MA_ONLY_ORDERS
        ).forecast,
        expected,
    )


def test_arima_recovers_ar1_process():
    values = np.zeros(800)
    for t, shock in enumerate(np.random.default_rng(0).normal(0, 2, 800)):
        values[t] = 0.7 * values[t - 1] + shock
    fit = seasonal_arima(50 + values, 30, season=1, differenced=False)
    assert fit.forecast[0] == pytest.approx(50 + 0.7 * values[-1], abs=0.3)
    assert_allclose(
        fit.standard_errors[[0, -1]], [2, 2 / np.sqrt(1 - 0.7**2)], rtol=0.1
    )


@pytest.mark.parametrize("model", [holt_winters, seasonal_arima])
def test_prediction_intervals_have_near_nominal_coverage(model):
    rng, covered = np.random.default_rng(0), []
    model_kwargs = (
        {"differenced": True, "terms": MA_ONLY_ORDERS}
        if model is seasonal_arima
        else {}
    )
    for _ in range(60):
        values = (
            np.tile(SEASONAL_PATTERN, 3)
            + rng.normal(0, 0.3, 144).cumsum()
            + rng.normal(0, 1, 144)
        )
        fit = model(values[:140], 4, season=4, **model_kwargs)
        covered.extend(abs(values[140:] - fit.forecast) <= 1.96 * fit.standard_errors)
    assert 0.88 <= np.mean(covered) <= 0.99


def test_forecast_failures_are_isolated_per_series(spark):
    series_df = create_local_df(
        spark,
        make_weekly_rows("sound", [1.0, 2, 3])
        + make_weekly_rows("broken", [1, float("inf"), 3]),
        SERIES_SCHEMA,
    )
    forecast_df = forecast_series(
        series_df, ["name"], holt_winters, add_weeks, horizon=1
    ).where("step > 0")
    assert rows_of(forecast_df, "name", "period", "estimate") == [
        ("sound", date(2024, 1, 28), pytest.approx(4))
    ]


def test_missing_month_does_not_shift_seasonality(spark):
    months = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)
    ][:-2]
    history = [
        ("sales", month, 30.0 if month.month == 12 else 10.0)
        for month in months
        if month != date(2024, 3, 1)
    ]
    forecast_pdf = to_pandas(
        forecast_monthly(create_local_df(spark, history, SERIES_SCHEMA), ["name"], 3),
        "period",
    )
    assert_allclose(forecast_pdf.estimate, [10, 30, 10])


def test_decompose_with_even_seasonal_period(spark):
    components_pdf = to_pandas(
        decompose(
            create_local_df(
                spark, make_weekly_rows("x", TREND + SEASONAL_PATTERN), SERIES_SCHEMA
            ),
            ["name"],
            4,
        ),
        "period",
    )
    assert_allclose(
        components_pdf.trend, np.r_[np.nan, np.nan, TREND[2:-2], np.nan, np.nan]
    )
    assert_allclose(components_pdf.seasonal, SEASONAL_PATTERN, atol=1e-12)


def test_cross_correlation_finds_lag_of_first_series(spark):
    impulses = np.eye(8)
    pairs = [
        (impulses[5].tolist(), impulses[3].tolist()),
        ([2.0] * 8, impulses[3].tolist()),
    ]
    correlation_df = with_cross_correlation(
        create_local_df(spark, pairs, "late array<double>, early array<double>"),
        "late",
        "early",
        4,
    )
    assert rows_of(correlation_df, "peak_lag") == [(None,), (2,)]
