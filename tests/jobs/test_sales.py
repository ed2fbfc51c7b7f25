"""Tests for sales jobs: warehouse refresh, incomplete months, volume forecasts and customer segmentation."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyforge.errors import SchemaError
from tallyforge.plans import sales
from tallyforge.plans.sales.sql import (
    CUSTOMER_LIFECYCLE_SQL,
    MONTHLY_VOLUME_SQL,
    PURCHASE_PROFILE_SQL,
)
from tests.jobs.segment_checks import assert_valid_segments
from tests.support import query_duckdb, rows_of, to_pandas, write_tables

SERIES_KEYS = ["region_id", "nombre_producto"]
PRICE = {
    "historico_precio_id": 1,
    "marca": "Quelvia",
    "nombre_producto": "Cola",
    "precio_base": 10,
    "volumen_ml_base": 500,
    "unidades_caja_base": 2,
}


def make_sale(sale_id, day, **overrides):
    return {
        "venta_id": sale_id,
        "fecha": day,
        "cantidad": 1,
        "region_id": 1,
        "historico_precio_id": 1,
        **overrides,
    }


def test_refresh_overwrites_tables_and_preserves_them_on_schema_error(
    spark, tmp_path, warehouse
):
    first_dir = write_tables(
        tmp_path / "first",
        ventas=[make_sale(1, None), make_sale(1, None)],
        historico_precios=[PRICE],
    )
    second_dir = write_tables(tmp_path / "second", ventas=[make_sale(2, None)])
    assert ("ventas", 2, 1, 0) in rows_of(
        sales.refresh_warehouse(spark, first_dir, warehouse.folder)
    )
    assert ("ventas", 1, 1, 1) in rows_of(
        sales.refresh_warehouse(spark, second_dir, warehouse.folder)
    )

    spark.range(1).toDF("venta_id").write.parquet(
        str(tmp_path / "wrong" / "ventas.parquet")
    )
    with pytest.raises(SchemaError, match="ventas lacks columns: fecha"):
        sales.refresh_warehouse(spark, str(tmp_path / "wrong"), warehouse.folder)
    assert rows_of(warehouse.read("ventas"), "venta_id") == [(2,)]


@pytest.mark.parametrize(
    ("run_date", "months"),
    [(date(2024, 3, 9), [1, 2]), (date(2024, 2, 9), [1]), (date(2024, 1, 9), [1, 2])],
)
def test_latest_month_is_excluded_only_when_it_contains_run_date(
    spark, tmp_path, run_date, months
):
    data_dir = write_tables(
        tmp_path,
        ventas=[make_sale(1, "2024-01-31"), make_sale(2, "2024-02-29")],
        historico_precios=[PRICE],
    )
    margins_df = sales.monthly_margin(spark, data_dir, run_date=run_date)
    assert [month.month for (month,) in rows_of(margins_df, "month")] == months


def test_volume_forecast_unions_both_scenarios_with_history(
    spark, messy_dir, warehouse
):
    result = to_pandas(
        sales.volume_forecast(spark, messy_dir, warehouse.folder),
        *SERIES_KEYS,
        "origin",
        "month",
    )
    history = query_duckdb(messy_dir, f"{MONTHLY_VOLUME_SQL} ORDER BY ALL")
    actual = result[result.origin == "actual"]
    forecast = result[result.origin != "actual"]
    assert_allclose(actual.m3, history.m3, atol=1e-12)
    assert actual[["lower", "upper"]].isna().all(axis=None)
    assert len(forecast) == 24 * history.groupby(SERIES_KEYS).ngroups
    assert (forecast.month.min(), forecast.month.max()) == (
        date(2025, 6, 1),
        date(2026, 5, 1),
    )
    assert forecast.m3.between(forecast.lower, forecast.upper).all()
    last_year_mean = actual.m3[actual.month >= date(2024, 6, 1)].mean()
    assert (forecast.groupby("origin").m3.mean() / last_year_mean).between(0.5, 2).all()

    prev_m3 = result.groupby([*SERIES_KEYS, "origin"]).m3.shift()
    last_actual = result.join(
        actual.groupby(SERIES_KEYS).m3.last().rename("last"), SERIES_KEYS
    )["last"]
    first_change = (
        200 * (result.m3 - last_actual) / (result.m3.abs() + last_actual.abs())
    )
    change = (100 * (result.m3 - prev_m3) / prev_m3).mask(
        prev_m3.isna() & (result.origin != "actual"), first_change
    )
    assert_allclose(result.change_pct, change.replace([np.inf, -np.inf], np.nan))
    assert warehouse.read("short_volume_series").where("months >= 12").isEmpty()


def test_volume_forecast_extrapolates_trend_and_skips_short_series(
    spark, tmp_path, warehouse
):
    months = pd.date_range("2023-06-01", "2025-05-01", freq="MS").date
    rising_sales = [
        make_sale(i, month, cantidad=1000 + 100 * i) for i, month in enumerate(months)
    ]
    data_dir = write_tables(
        tmp_path,
        ventas=[*rising_sales, make_sale(99, months[0], region_id=2)],
        historico_precios=[PRICE],
    )
    forecast_df = sales.volume_forecast(spark, data_dir, warehouse.folder).where(
        "origin = 'scenario_1'"
    )
    assert_allclose(
        to_pandas(forecast_df, "month").m3, 1 + np.arange(24, 36) / 10, rtol=0.08
    )
    assert rows_of(warehouse.read("short_volume_series")) == [(2, "Cola", 1)]


def test_forecast_accuracy_metrics_match_actual_and_fitted_values(spark, messy_dir):
    metrics = to_pandas(sales.forecast_accuracy(spark, messy_dir), *SERIES_KEYS)
    history = (
        query_duckdb(messy_dir, f"{MONTHLY_VOLUME_SQL} ORDER BY ALL")
        .groupby(SERIES_KEYS)
        .m3
    )
    actual = np.stack(metrics.actual)
    fitted = np.stack(metrics.fitted)
    assert metrics.months.tolist() == history.size().tolist()
    assert_allclose(actual.ravel(), history.tail(7), atol=1e-12)
    abs_error = abs(actual - fitted)
    assert_allclose(metrics.rmse, np.sqrt((abs_error**2).mean(axis=1)))
    assert_allclose(metrics.mae, abs_error.mean(axis=1))
    assert_allclose(
        metrics.smape, (200 * abs_error / (abs(actual) + abs(fitted))).mean(axis=1)
    )
    is_varying = np.ptp(actual, axis=1) > 0
    assert_allclose(
        metrics.r2[is_varying],
        1 - (abs_error[is_varying] ** 2).mean(axis=1) / actual[is_varying].var(axis=1),
    )
    is_good = (metrics.r2 >= 0.8) & (metrics.smape < 20)
    is_acceptable = (metrics.r2 >= 0.5) | (metrics.smape < 30)
    assert (
        metrics.quality
        == np.select([is_good, is_acceptable], ["BUENO", "ACEPTABLE"], "POBRE")
    ).all()
    assert (abs_error**2).sum() < (
        (actual - history.mean().to_numpy()[:, None]) ** 2
    ).sum()


def test_customer_segments(spark, messy_dir, warehouse):
    assignments = to_pandas(
        sales.customer_segments(spark, messy_dir, warehouse.folder), "cliente_id"
    )
    features = query_duckdb(
        messy_dir,
        f"""SELECT * EXCLUDE (top_category, nombre, first_purchase, last_purchase)
        FROM ({PURCHASE_PROFILE_SQL}) LEFT JOIN ({CUSTOMER_LIFECYCLE_SQL}) USING (cliente_id) ORDER BY cliente_id""",
    )
    assert assignments.cliente_id.tolist() == features.pop("cliente_id").tolist()
    assert_valid_segments(
        assignments,
        features,
        ["ciudad", "top_channel", "top_product"],
        warehouse,
        "customer_segments",
    )
