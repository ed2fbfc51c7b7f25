"""Waste register tests with hand-computed results for late, duplicate, invalid and post-delete change events."""

import pytest

from tallyforge import streaming
from tallyforge.plans import waste
from tests.support import assert_rows, make_waste_change, write_tables

NAMES = {
    "ciudad": "Buga",
    "establecimiento": "Plant",
    "residuo": "Oil",
    "gestor": "Carrier",
}
HAZARDOUS = {
    "ciudad": " Cali ",
    "tipo_residuo": "residuo peligroso",
    "certificado": "Recibido",
}
NON_HAZARDOUS = {"tipo_residuo": "Residuo No Peligroso", "certificado": "Pendiente"}
CHANGES = [
    make_waste_change(
        5, 1, "update", cantidad=750, fecha_registro="2024-03-31", **NAMES | HAZARDOUS
    ),
    make_waste_change(1, 1, "insert", cantidad=100, **NAMES),
    make_waste_change(2, 2, "insert"),
    make_waste_change(3, 2, "delete"),
    make_waste_change(4, 2, "delete"),
    make_waste_change(6, 2, "update", cantidad=0),
    make_waste_change(7, 3, "delete"),
    make_waste_change(8, 3, "update", cantidad=200, **NAMES | NON_HAZARDOUS),
    make_waste_change(9, 4, "insert", cantidad=50, **NAMES | {"gestor": " "}),
    make_waste_change(10, 5, "delete"),
]


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("register"), waste_changes=CHANGES * 2)


def test_merge_archives_record_at_first_delete_after_latest_version(spark, register):
    merged_df = waste.merge_register(spark, register)
    assert_rows(
        merged_df.selectExpr(
            "registro_id",
            "state",
            "cantidad",
            "versions",
            "minute(updated_at)",
            "minute(deleted_at)",
        ),
        (1, "live", 750, 2, 5, None),
        (2, "archived", 1, 1, 2, 3),
        (3, "live", 200, 1, 8, None),
        (4, "live", 50, 1, 9, None),
    )


def test_stream_keeps_latest_valid_change(spark, register):
    latest_df = streaming.follow_waste_register(spark, register)
    assert_rows(
        latest_df.select("registro_id", "change_id", "cantidad"),
        (1, 5, 750),
        (3, 8, 200),
        (4, 9, 50),
    )


def test_normalize_assigns_codes_to_valid_records_and_ids_to_trimmed_names(
    spark, register
):
    assert_rows(
        waste.normalize_register(spark, register),
        (1, True, "GR-00000001", 2, 1, 1, 1),
        (3, True, "GR-00000002", 1, 1, 1, 1),
        (4, False, None, None, None, None, None),
    )


def test_null_grouping_key_excludes_record_from_that_breakdown_only(spark, register):
    hazardous_metrics = (1, 1, 0, 0.75, 100, 0, 0)
    non_hazardous_metrics = (1, 0, 1, 0.2, 0, 100, 0)
    assert_rows(
        waste.dashboard(spark, register),
        ("city", " Cali ", None, *hazardous_metrics),
        ("city", "Buga", None, 2, 0, 1, 0.25, 0, 80, 0),
        ("month", "2024-03", None, *hazardous_metrics),
        ("site_type", "Plant", "Residuo No Peligroso", *non_hazardous_metrics),
        ("site_type", "Plant", "residuo peligroso", *hazardous_metrics),
        ("total", None, None, 3, 1, 1, 1, 75, 20, 0),
        ("type", "Residuo No Peligroso", None, *non_hazardous_metrics),
        ("type", "residuo peligroso", None, *hazardous_metrics),
    )
