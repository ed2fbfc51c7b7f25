"""Report tests with hand-computed results for synthetic data: nulls, ties, division by zero and boundary values."""

from datetime import date

import pytest

from tallyforge.plans import contact, credit, people, waste
from tests.support import assert_rows, to_records, make_waste_change, write_tables

REQUESTS = [
    (
        "solicitud_id",
        "fecha_solicitud",
        "puntaje_crediticio",
        "ingresos_anuales",
        "deuda_actual",
        "solicitud_credito",
    ),
    (2, "2024-01-31", 651, 50_000.0, 19_999.0, 1),
    (1, "2024-01-31", 650, 50_000.0, 0.0, 1),
    (3, "2024-01-01", 651, 50_000.0, 20_000.0, 0),
    (4, None, 400, float("nan"), 0.0, 0),
    (5, "2024-02-01", 800, 90_000.0, 0.0, None),
]
CASES = [
    (
        "case_id",
        "agent_id",
        "group_name_history",
        "csat_rating_received",
        "resolved_in_sla",
        "resolution_time_min",
    ),
    (1, 1, "A, B,", 3, None, 60),
    (2, 1, "A,B", 4, None, 59),
    (3, 2, "a", 5, 0, 1),
    (4, 3, " , ", 1, 0, 1),
    (5, 4, "B,B,B", None, None, None),
]
ENTRIES = [
    ("entry_id", "employee_id", "work_date", "hours_worked", "overtime_hours"),
    (1, 1, "2024-01-05", 0, 0),
    (1, 1, "2024-01-05", 0, 0),
    (2, 1, "2024-01-05", 0, None),
    (3, 1, "2024-01-06", 0, 0),
    (4, 9, "2024-01-08", 8, 0),
    (5, 1, None, 0, 0),
]


@pytest.fixture(scope="module")
def office(tmp_path_factory):
    weights = [("Oil", 250), ("oil", 250), ("Glass", 500), (None, 70), ("Glass", 900)]
    changes = [
        make_waste_change(i, i, "insert", residuo=name, cantidad=kg)
        for i, (name, kg) in enumerate(weights)
    ]
    return write_tables(
        tmp_path_factory.mktemp("office"),
        solicitudes=[
            request | {"historial_pagos": "Bueno"} for request in to_records(REQUESTS)
        ],
        support_cases=to_records(CASES),
        employees=[{"employee_id": 1, "department": "Yard"}],
        time_entries=to_records(ENTRIES),
        waste_changes=[
            make_waste_change(9, 4, "delete"),
            make_waste_change(8, 0, "update", cantidad=0),
            *changes,
            *changes,
        ],
    )


def test_monthly_rates(spark, office):
    assert_rows(
        credit.monthly_rates(spark, office),
        (None, 1, 1, 0, 0),
        (date(2024, 1, 1), 3, 3, 2, 200 / 3),
        (date(2024, 2, 1), 1, 0, 0, None),
    )


def test_rule_confusion(spark, office):
    assert_rows(
        credit.rule_confusion(spark, office),
        (1, 0, 1, 2, 3 / 4, 1, 1 / 2, 1, 2 / 3, 2 / 3),
    )


def test_score_roc(spark, office):
    assert_rows(
        credit.score_roc(spark, office),
        ("ingresos_anuales", 50_000, 1, 1, 0.5),
        ("puntaje_crediticio", 400, 1, 1, 0.625),
        ("puntaje_crediticio", 650, 1, 0.5, 0.625),
        ("puntaje_crediticio", 651, 0.5, 0.5, 0.625),
    )


def test_daily_codes(spark, office):
    assert_rows(
        credit.daily_codes(spark, office),
        (1, 1, "RA-2024013101"),
        (2, 2, "RA-2024013102"),
        (3, 1, "RA-2024010101"),
        (4, None, None),
        (5, 1, "RA-2024020101"),
    )


def test_waste_pareto(spark, office):
    assert_rows(
        waste.pareto(spark, office),
        ("Glass", 1, 0.5, 50),
        ("Oil", 2, 0.25, 75),
        ("oil", 3, 0.25, 100),
    )


def test_absenteeism(spark, office):
    assert_rows(people.absenteeism(spark, office), (None, 1, 0, 0), ("Yard", 2, 1, 50))


def test_handover_edges_and_critical_paths(spark, office):
    assert_rows(
        contact.handover_edges(spark, office),
        ("A", "B", 2, 1, 1, 0.5, 2, 1),
        ("B", "B", 2, 0, 2, 0, 2, 2),
        ("a", "a", 1, 0, 1, 0, 1, None),
    )
    assert_rows(contact.critical_paths(spark, office), ("A,B", 1, 2, 1, 50))


def test_agent_histogram(spark, office):
    assert_rows(
        contact.agent_histogram(spark, office),
        (0, 1, 100 / 3),
        (50, 1, 100 / 3),
        (90, 1, 100 / 3),
    )
