"""File ingestion tests with hand-computed results. All people and addresses are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyforge import streaming
from tallyforge.plans import intake, people, sales
from tests.support import assert_rows, make_landing_row, rows_of, write_tables

CUSTOMER_HEADER = "serial,first_name,last_name,email"
TRAINING_HEADER = (
    "training_id,employee_id,course_name,status,training_date,plan_year,duration_hours"
)
FILES = [
    make_landing_row(
        "a/customer 2024-02-30.csv", 0, CUSTOMER_HEADER, "10,Di,Early,di@example.org"
    ),
    make_landing_row(
        "a/customer 2024-01-02.csv",
        1,
        "email,serial,last_name,first_name",
        'ann@example.org,007,"Lee, ""Jr""", Ann ',
        "",
        "NULL,8,Roe,nan",
        "x,9,Short",
        "x,-3,Negative,Al",
        "other@example.org,7,Twice,Ann",
    ),
    make_landing_row(
        "a/customer 2024-01-01.csv",
        2,
        CUSTOMER_HEADER,
        "8,Bo,Late,bo@example.org",
        "10,Cy,Old,",
    ),
    make_landing_row(
        "b/customer 2024-03-01.csv", 3, "Serial,first_name,last_name", "11,Ed,Case"
    ),
    make_landing_row("b/customer 2024-02-01.csv", 4, CUSTOMER_HEADER, "12,Flo,Prior,"),
    make_landing_row("b/notes.txt", 5, "hello"),
    make_landing_row(
        "a/HR_Training_0.CSV",
        6,
        TRAINING_HEADER,
        "01,5,Safety,Completed,2024-03-01,2024,8",
        "2,5,Sales,completed,2024-03-02,2024,2",
    ),
    make_landing_row(
        "a/training_1.csv",
        7,
        TRAINING_HEADER,
        "1,5,Safety,Scheduled,2024-03-01,2024,8",
        "2,5,Sales,Scheduled,2024-03-02,2024,1.5",
        "3,5,Law,Completed,2024-02-29,2024,999.9",
        "4,5,Law,Completed,2025-02-29,2025,1",
        "5,5,Law,Completed,2024-01-01,2026,1",
        "6,5,Law,Completed,2024-01-01,2024,1.25",
    ),
    make_landing_row(
        "a/Inventarios_1.csv",
        8,
        "STOCK,inventario_id,producto_id,region_id,fecha_actualizacion",
        "4,1,5,1,2024-06-01",
        "4,1,5,1,2024-06-01",
        "0,2,5,1,2024-06-02",
        "-2,3,5,2,2024-06-02",
        "nan,4,5,1,2024-07-09",
        "1.5,5,5,1,2024-06-01",
        "1,,5,1,2024-06-01",
        "9,6,6,1,2024-05-31",
    ),
]
ANN = (7, "Ann", 'Lee, "Jr"', "ann@example.org")
ROE = (8, None, "Roe", None)
DI = (10, "Di", "Early", "di@example.org")
FLO = (12, "Flo", "Prior", None)
SPECIAL_CHARS_NAME = ' JOHN "J", Doé\n'
JUNE = date(2024, 6, 1)


@pytest.fixture(scope="module")
def drop(tmp_path_factory):
    sale = {
        "venta_id": 1,
        "fecha": "2024-06-03",
        "producto_id": 5,
        "region_id": 1,
        "cantidad": 6,
    }
    names_by_id = {1: SPECIAL_CHARS_NAME, 2: "Johnel", 3: None, 8: "john"}
    return write_tables(
        tmp_path_factory.mktemp("drop"),
        landing_files=FILES,
        clientes=[
            {"cliente_id": customer_id, "nombre": name, "ciudad": ""}
            for customer_id, name in names_by_id.items()
        ],
        ventas=[sale, sale, sale | {"venta_id": 2, "fecha": None}],
        historico_precios=[
            {"historico_precio_id": 1, "producto_id": 5, "marca": "Quelvia"}
        ],
    )


def test_loads_only_latest_file_with_valid_date_without_fallback_on_bad_header(
    spark, drop
):
    assert rows_of(intake.load_newest_lists(spark, drop)) == [
        (*ANN, "a/customer 2024-01-02.csv")
    ]


def test_ingestion_keeps_first_record_per_serial_including_nulls(spark, drop):
    assert rows_of(intake.ingest_waiting_files(spark, drop)) == [
        (*ANN, "customer 2024-01-02.csv"),
        (*ROE, "customer 2024-01-02.csv"),
        (*DI, "customer 2024-02-30.csv"),
        (*FLO, "customer 2024-02-01.csv"),
    ]


def test_stream_counts_all_occurrences_per_serial(spark, drop):
    customers_df = streaming.follow_customer_files(spark, drop).drop("path")
    assert rows_of(customers_df) == [(*ANN, 2), (*ROE, 2), (*DI, 2), (*FLO, 1)]


def test_export_preserves_special_characters_and_distinguishes_null_from_empty(
    spark, drop
):
    exported_rows = rows_of(
        intake.export_customers(spark, drop), "cliente_id", "nombre", "genero", "ciudad"
    )
    assert exported_rows == [(1, SPECIAL_CHARS_NAME, None, ""), (8, "john", None, "")]


def test_audit_files(spark, drop):
    assert rows_of(intake.audit_files(spark, drop)) == [
        ("a/HR_Training_0.CSV", "training", [], 2, 0),
        ("a/Inventarios_1.csv", "inventory", [], 8, 0),
        ("a/customer 2024-01-01.csv", "customer", [], 2, 0),
        ("a/customer 2024-01-02.csv", "customer", [], 5, 1),
        ("a/customer 2024-02-30.csv", "customer", [], 1, 0),
        ("a/training_1.csv", "training", [], 6, 0),
        ("b/customer 2024-02-01.csv", "customer", [], 1, 0),
        ("b/customer 2024-03-01.csv", "customer", ["serial", "email"], 1, 0),
        ("b/notes.txt", None, None, None, None),
    ]


def test_ingestion_keeps_first_valid_record_per_training_id(spark, drop):
    assert rows_of(people.ingest_training(spark, drop)) == [
        (1, 5, "Safety", "Completed", date(2024, 3, 1), 2024, 8),
        (2, 5, "Sales", "Scheduled", date(2024, 3, 2), 2024, Decimal("1.5")),
        (3, 5, "Law", "Completed", date(2024, 2, 29), 2024, Decimal("999.9")),
    ]


def test_training_completion(spark, drop):
    assert rows_of(people.training_completion(spark, drop)) == [
        (5, 2024, 3, 2, Decimal("66.67"))
    ]


def test_load_inventory_keeps_duplicates_and_nulls_but_drops_invalid_records(
    spark, drop
):
    assert rows_of(sales.load_inventory(spark, drop).drop("path")) == [
        (1, 5, 1, 4, JUNE),
        (1, 5, 1, 4, JUNE),
        (2, 5, 1, 0, date(2024, 6, 2)),
        (3, 5, 2, -2, date(2024, 6, 2)),
        (4, 5, 1, None, date(2024, 7, 9)),
        (6, 6, 1, 9, date(2024, 5, 31)),
    ]


def test_duplicate_inventory_records_do_not_inflate_turnover(spark, drop):
    assert_rows(
        sales.inventory_turnover(spark, drop),
        (5, 1, JUNE, 0, 6, None),
        (5, 1, JUNE, 4, 6, 1.5),
        (5, 2, JUNE, -2, None, 0),
    )


def test_date_spine_spans_first_complete_inventory_record_to_last_sale(spark, drop):
    assert rows_of(sales.date_spine(spark, drop)) == [
        (date(2024, 5, 31), date(2024, 5, 1), date(2024, 5, 26), date(2024, 5, 27)),
        (JUNE, JUNE, date(2024, 5, 26), date(2024, 5, 27)),
        (date(2024, 6, 2), JUNE, date(2024, 6, 2), date(2024, 5, 27)),
        (date(2024, 6, 3), JUNE, date(2024, 6, 2), date(2024, 6, 3)),
    ]
