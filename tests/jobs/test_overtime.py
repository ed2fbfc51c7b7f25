"""Tests for overtime diagnostics against reference formulas, plus sanity checks on the forecasts."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyforge.plans import people
from tallyforge.plans.people.overtime import aggregate_weekly_overtime
from tallyforge.plans.people.sql import WEEKLY_OVERTIME_SQL
from tests.support import query_duckdb, to_records, rows_of, to_pandas, write_tables

# 95th percentiles of the chi-squared distribution, keyed by degrees of freedom.
CHI_SQUARED_CRITICAL_VALUES = {
    5: 11.0705,
    6: 12.5916,
    7: 14.0671,
    8: 15.5073,
    9: 16.9190,
    10: 18.3070,
}


@pytest.fixture(scope="module")
def weeks(messy_dir):
    totals = query_duckdb(messy_dir, f"{WEEKLY_OVERTIME_SQL} ORDER BY ALL")
    return {
        dept: rows.set_index("week_start").total
        for dept, rows in totals.groupby("department")
    }


def filter_series_by_length(weekly_totals, min_length):
    return {
        dept: totals.to_numpy()
        for dept, totals in weekly_totals.items()
        if len(totals) >= min_length
    }


def autocorrelations(x):
    deviations = x - x.mean()
    lagged_products = np.correlate(deviations, deviations, "full")[len(x) - 1 :]
    return lagged_products[: min(52, len(x) // 2) + 1] / lagged_products[0]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_weekly_totals_deduplicate_entries_and_drop_incomplete_rows(
    request, tmp_path, session
):
    entries = [
        ("entry_id", "employee_id", "work_date", "overtime_hours"),
        *[(1, 1, "2024-01-08", 1)] * 3,
        (2, 1, "2024-01-08", 1),
        # Rows that share an entry_id but differ in hours, date or employee are not duplicates.
        (1, 1, "2024-01-08", 0.25),
        (1, 1, "2024-01-13", 1),
        (1, 2, "2024-01-08", 1),
        (3, 1, "2024-01-14", 0),
        (None, 1, "2024-01-08", 9),
        (4, None, "2024-01-08", 9),
        (5, 1, None, 9),
        (6, 1, "2024-01-21", None),
        (7, 3, "2024-01-08", 9),
        (8, 99, "2024-01-08", 9),
    ]
    employees = [
        ("employee_id", "department"),
        (1, "Once"),
        (2, "Twice"),
        (2, "Twice"),
        (3, None),
        (None, "Nobody"),
    ]
    data_dir = write_tables(
        tmp_path, time_entries=to_records(entries), employees=to_records(employees)
    )
    assert rows_of(
        aggregate_weekly_overtime(request.getfixturevalue(session), data_dir)
    ) == [
        ("Once", date(2024, 1, 7), 3.25),
        ("Once", date(2024, 1, 14), 0.0),
        ("Twice", date(2024, 1, 7), 2.0),
    ]


def test_weekly_totals_are_empty_for_empty_input(spark, empty_dir):
    assert rows_of(aggregate_weekly_overtime(spark, empty_dir)) == []


def test_autocorrelation(spark, messy_dir, weeks):
    rows = to_pandas(
        people.overtime_autocorrelation(spark, messy_dir), "department", "lag"
    )
    assert set(rows.department) == set(filter_series_by_length(weeks, 10))
    for dept, x in filter_series_by_length(weeks, 10).items():
        dept_rows, acf = rows[rows.department == dept], autocorrelations(x)
        lag_matrix = abs(np.subtract.outer(range(len(acf)), range(len(acf))))
        pacf = [
            np.linalg.solve(acf[lag_matrix[:k, :k]], acf[1 : k + 1])[-1]
            for k in range(1, len(acf))
        ]
        assert_allclose(dept_rows[["acf", "pacf"]].T, [acf[1:], pacf], atol=1e-9)
        assert dept_rows.significant.tolist() == list(
            abs(acf[1:]) > 1.96 / np.sqrt(len(x))
        )


def test_dickey_fuller_ljung_box_and_seasonal_period(spark, messy_dir, weeks):
    rows = {
        row.department: row for row in people.overtime_tests(spark, messy_dir).collect()
    }
    assert set(rows) == set(filter_series_by_length(weeks, 10))
    for dept, x in filter_series_by_length(weeks, 10).items():
        (slope, _), covariance = np.polyfit(x[:-1], np.diff(x), 1, cov=True)
        t, n, acf = slope / np.sqrt(covariance[0, 0]), len(x), autocorrelations(x)
        h = min(10, n // 2)
        q = n * (n + 2) * sum(acf[k] ** 2 / (n - k) for k in range(1, h + 1))
        significant_lags = [
            k for k in range(1, len(acf)) if abs(acf[k]) > 1.96 / np.sqrt(n)
        ]
        peak_lag = max(significant_lags, key=lambda k: abs(acf[k]), default=1)
        period = next((k for k in (13, 26, 52) if k in significant_lags), peak_lag)
        assert rows[dept] == (
            dept,
            n,
            pytest.approx(t),
            t < -2.86,
            pytest.approx(q),
            q <= CHI_SQUARED_CRITICAL_VALUES[h],
            period,
        )


def test_department_correlation(spark, messy_dir, weeks):
    totals = pd.DataFrame(weeks).sort_index()
    totals = totals.reindex(
        pd.date_range(totals.index[0], totals.index[-1], freq="7D").date
    ).ffill()
    expected = []
    for pair in combinations(sorted(weeks), 2):
        overlap = totals[list(pair)].dropna()
        (a, b), n = (overlap - overlap.mean()).to_numpy().T, len(overlap)
        max_lag = min(26, n // 2)
        peak_lag = (
            abs(np.correlate(a, b, "full")[n - 1 - max_lag : n + max_lag]).argmax()
            - max_lag
        )
        expected.append((*pair, n, pytest.approx(np.corrcoef(a, b)[0, 1]), peak_lag))
    assert rows_of(people.overtime_correlation(spark, messy_dir)) == expected


def test_forecast_is_plausible_and_records_accuracy_metrics(
    spark, messy_dir, weeks, warehouse
):
    rows = to_pandas(
        people.overtime_forecast(spark, messy_dir, warehouse.folder),
        "department",
        "week_start",
    )
    assert set(rows.department) == set(filter_series_by_length(weeks, 10))
    assert (rows.lower >= 0).all() and rows.forecast.between(
        rows.lower, rows.upper
    ).all()
    for dept, group in rows.groupby("department"):
        totals = weeks[dept]
        assert group.week_start.tolist() == [
            totals.index[-1] + timedelta(weeks=step) for step in range(1, 9)
        ]
        assert (
            set(group.model) == {"holt"}
            or set(group.model) == {"sarima"}
            and len(totals) >= 30
        )
        assert (
            group.forecast.max() <= 2 * totals.max()
            and group.forecast.mean() >= totals.tail(26).min() / 2
        )

    metrics = to_pandas(people.overtime_accuracy(spark, messy_dir), "department")
    assert metrics.model.tolist() == rows.groupby("department").model.first().tolist()
    assert (metrics.mae <= metrics.rmse).all() and (metrics.mase < 1.5).all()
    pd.testing.assert_frame_equal(
        metrics,
        to_pandas(warehouse.read("overtime_model_runs").drop("run_at"), "department"),
    )


def test_forecast_selects_model_per_department(spark, tmp_path):
    noise = np.random.default_rng(3).normal(50, 3, 80).round(2)
    series = {
        "Noisy": noise,
        "Rising": 10 + 2 * np.arange(80),
        "Steady": [4.1] * 40,
        "Young": noise[:9],
    }
    employees = [
        {"employee_id": employee_id, "department": dept}
        for employee_id, dept in enumerate(series)
    ]
    entries = [
        {
            "entry_id": 100 * employee_id + week,
            "employee_id": employee_id,
            "work_date": date(2023, 1, 2) + timedelta(weeks=week),
            "overtime_hours": hours,
        }
        for employee_id, totals in enumerate(series.values())
        for week, hours in enumerate(totals)
    ]
    forecast_df = people.overtime_forecast(
        spark, write_tables(tmp_path, employees=employees, time_entries=entries)
    )
    by_dept = to_pandas(forecast_df, "week_start").groupby("department")
    assert by_dept.model.first().to_dict() == {
        "Noisy": "sarima",
        "Rising": "holt",
        "Steady": "holt",
    }
    assert_allclose(by_dept.get_group("Noisy").forecast, 50, atol=3)
    assert_allclose(
        by_dept.get_group("Rising").forecast, 10 + 2 * np.arange(80, 88), rtol=0.03
    )
    assert set(by_dept.get_group("Steady").forecast) == {4.1}


def test_backtest(spark, messy_dir, weeks, warehouse):
    rows = people.overtime_backtest(spark, messy_dir, warehouse.folder).collect()
    series = filter_series_by_length(weeks, 30)
    naive_errors = []
    assert sorted(row[:2] for row in rows) == [
        (dept, fold) for dept in series for fold in range(1, 6)
    ]
    for row in rows:
        x = series[row.department]
        actual = np.array(row.actual)
        forecast = np.array(row.forecast)
        test_size = len(x) // 6
        abs_error = abs(actual - forecast)
        assert (
            row.train_weeks == len(x) - (6 - row.fold) * test_size
            and (forecast >= 0).all()
        )
        assert_allclose(actual, x[row.train_weeks :][:test_size])
        smape = 200 * np.mean(abs_error / np.maximum(abs(actual) + forecast, 1e-300))
        expected = [
            np.sqrt(np.mean(abs_error**2)),
            abs_error.mean(),
            smape,
            abs_error.mean() / abs(np.diff(actual)).mean(),
        ]
        assert_allclose([row.rmse, row.mae, row.smape, row.mase], expected)
        naive_errors.append(abs(actual - x[row.train_weeks - 1]).mean())
    assert sum(row.mae for row in rows) <= 2 * sum(naive_errors)
    assert warehouse.read("overtime_backtest_summary").count() == len(series)
