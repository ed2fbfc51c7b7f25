"""Sales tests with hand-computed results for synthetic data: nulls, ties, division by zero and boundary values."""

from datetime import date

import pytest

from tallyforge import streaming
from tallyforge.plans import sales
from tests.support import assert_rows, to_records, write_tables

COLA = {
    "marca": "Quelvia",
    "nombre_producto": "Cola",
    "categoria": "Soda",
    "volumen_ml_base": 500,
}
PRICES = [
    COLA
    | {
        "historico_precio_id": 1,
        "precio_base": 1000,
        "costo_variable": 600,
        "unidades_caja_base": 20,
    },
    COLA | {"historico_precio_id": 2, "precio_base": 2000},
    COLA | {"historico_precio_id": 3, "precio_base": 9999, "marca": "quelvia"},
]
SALE_COLUMNS = (
    "venta_id",
    "fecha",
    "cliente_id",
    "cantidad",
    "canal_id",
    "promocion_id",
    "historico_precio_id",
)
SALES = [
    (1, "2024-06-01", 7, 3, 2, None, 1),
    (1, "2024-06-01", 7, 3, 2, None, 1),
    (2, "2024-06-21", 7, 1, 1, 10, 1),
    (3, "2024-06-30", 7, 50, 1, None, 3),
    (4, "2024-09-10", 8, 2, None, 99, 2),
    (5, "2025-04-10", None, 2, 1, None, 2),
    (6, "2025-04-11", None, -2, 1, None, 2),
    (7, "2025-06-01", 9, 0, 1, None, 1),
    (8, None, 9, None, 1, None, 1),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    sale_records = [
        dict(zip(SALE_COLUMNS, sale), region_id=1, producto_id=5) for sale in SALES
    ]
    promotions = [
        {"promocion_id": 10, "descuento_porcentaje": 10, "fecha_fin": "2020-01-01"}
    ]
    data_dir = tmp_path_factory.mktemp("shop")
    customers = [{"cliente_id": customer_id} for customer_id in (6, 7, 9)]
    return write_tables(
        data_dir,
        ventas=sale_records,
        historico_precios=PRICES,
        promociones=promotions,
        clientes=customers,
    )


def test_monthly_margin(spark, shop):
    assert_rows(
        sales.monthly_margin(spark, shop).drop(
            "region_id", "categoria", "nombre_producto"
        ),
        (
            date(2024, 6, 1),
            2,
            4,
            1000,
            0.04,
            4000,
            100,
            2400,
            3900,
            1500,
            2.5,
            1500 / 39,
        ),
        (date(2024, 9, 1), 1, 2, 2000, None, 4000, 0, None, 4000, None, 0, None),
        (date(2025, 4, 1), 2, 0, 2000, None, 0, 0, None, 0, None, 0, 0),
    )


def test_purchase_profile(spark, shop):
    assert_rows(
        sales.customer_purchase_profile(spark, shop),
        (
            7,
            2,
            2,
            4,
            4,
            3900,
            3900,
            5,
            (40 + 100 / 3) / 2,
            2,
            1,
            1,
            20,
            50,
            1,
            "Cola",
            "Soda",
        ),
        (8, 1, 1, 2, 2, 4000, 4000, 0, None, 0, 1, 1, None, 0, None, "Cola", "Soda"),
        (9, 2, 2, 0, 0, 0, 0, 0, None, 1, 1, 1, 0, 0, 1, "Cola", "Soda"),
    )


def test_price_elasticity(spark, shop):
    assert_rows(
        sales.price_elasticity(spark, shop),
        (5, date(2024, 9, 1), 1000, 2000, 4, 2, -200 / 3, -1),
        (5, date(2025, 4, 1), 2000, 2000, 2, 0, -200, None),
        (5, date(2025, 6, 1), 2000, 1000, 0, 0, None, None),
    )


def test_scenario_inputs(spark, shop):
    inputs_df = sales.scenario_inputs(spark, shop).drop("region_id", "nombre_producto")
    assert inputs_df.count() == 24
    assert_rows(
        inputs_df.where(
            "month IN ('2025-06-01', '2025-07-01', '2026-05-01') AND scenario = 1 OR month = '2025-08-01'"
        ),
        (1, date(2025, 6, 1), 1700, 1),
        (1, date(2025, 7, 1), 2000, 0),
        (1, date(2025, 8, 1), 2000, 0),
        (1, date(2026, 5, 1), 1700, 1),
        (2, date(2025, 8, 1), 2100, 1),
    )


def test_average_ticket(spark, shop):
    tickets_df = sales.average_ticket(spark, shop)
    assert_rows(
        tickets_df,
        (1, None, 1, 4000, 4000),
        (1, 1, 5, 1000, 200),
        (1, 2, 1, 3000, 3000),
    )


def test_market_share(spark, shop):
    assert_rows(
        sales.market_share(spark, shop),
        ("Soda", "Quelvia", 8000, 507_950, 8000 / 507_950),
        ("Soda", "quelvia", 499_950, 507_950, 499_950 / 507_950),
    )


def test_customer_lifecycle(spark, shop):
    assert_rows(
        sales.customer_lifecycle(spark, shop).select(
            "cliente_id", "tenure_months", "recency_days"
        ),
        (6, None, None),
        (7, 12, 353),
        (9, 0, 17),
    )


def test_purchase_frequency_assigns_same_rank_to_ties(spark, shop):
    assert_rows(sales.purchase_frequency(spark, shop), (7, None, 2, 1), (9, None, 2, 1))


def test_conversion_counts_unmatched_customer_ids_but_not_nulls(spark, shop):
    assert_rows(
        sales.channel_conversion(spark, shop),
        (None, None, 1, 1 / 3),
        (1, None, 2, 2 / 3),
        (2, None, 1, 1 / 3),
    )


def test_monthly_quantity_computes_change_across_missing_months(spark, shop):
    assert_rows(
        sales.monthly_quantity(spark, shop).drop("categoria"),
        ("Quelvia", date(2024, 6, 1), 4, None),
        ("Quelvia", date(2024, 9, 1), 2, -2),
        ("Quelvia", date(2025, 4, 1), 0, -2),
        ("Quelvia", date(2025, 6, 1), 0, 0),
        ("quelvia", date(2024, 6, 1), 50, None),
    )


def test_refresh_counts_sale_with_two_foreign_key_violations_once(spark, shop):
    assert_rows(
        sales.refresh_warehouse(spark, shop),
        ("clientes", 3, 3, 0),
        ("historico_precios", 3, 3, 0),
        ("promociones", 1, 1, 0),
        ("ventas", 9, 8, 1),
    )


def test_stream_deduplicates_sales_and_keeps_null_dates(spark, shop):
    assert_rows(
        streaming.follow_sales(spark, shop).select("venta_id"),
        *((sale_id,) for sale_id in range(1, 9)),
    )


@pytest.fixture(scope="module")
def calendar(tmp_path_factory):
    """Return a data directory with sales on the start and end dates of price versions and promotions."""
    prices = [
        ("historico_precio_id", "producto_id", "fecha_actualizacion", "precio_base"),
        (1, 5, "2024-01-10", 100),
        (3, 5, "2024-02-01", None),
        (2, 5, "2024-02-01", 200),
        (4, 5, None, 400),
    ]
    promotions = [
        ("promocion_id", "fecha_inicio", "fecha_fin", "descuento_porcentaje"),
        (1, "2024-01-10", "2024-01-31", 10),
        (2, "2024-01-31", "2024-02-01", None),
        (3, "2024-02-01", "2024-01-01", 50),
        (4, "2024-01-31", "2024-01-31", 15),
    ]
    sale_rows = [
        ("venta_id", "producto_id", "fecha", "historico_precio_id", "promocion_id"),
        (1, 5, "2024-01-09", 1, None),
        (2, 5, "2024-01-10", 1, 1),
        (3, 5, "2024-01-31", None, 3),
        (4, 5, "2024-02-01", 2, 1),
        (5, 5, None, 1, 99),
    ]
    tables = {
        "ventas": to_records(sale_rows),
        "historico_precios": to_records(prices),
        "promociones": to_records(promotions),
    }
    return write_tables(tmp_path_factory.mktemp("calendar"), **tables)


def test_price_in_force(spark, calendar):
    assert_rows(
        sales.price_in_force(spark, calendar),
        (1, None, None, None),
        (2, 1, 100, False),
        (3, 1, 100, True),
        (4, 3, None, True),
        (5, None, None, None),
    )


def test_running_promotions(spark, calendar):
    assert_rows(
        sales.running_promotions(spark, calendar),
        (1, 0, None, None),
        (2, 1, 10, True),
        (3, 3, 12.5, False),
        (4, 1, None, False),
        (5, 0, None, False),
    )
