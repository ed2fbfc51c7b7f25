"""Tests for the waste register with batched changes, out-of-order changes and replays after a failure."""

from datetime import date

import pytest

from tallyforge.plans import waste
from tallyforge.plans.waste.register import merge_changes
from tallyforge.plans.waste.sql import MERGED_REGISTER_SQL
from tallyforge.sources.tables import read_table
from tests.support import (
    add_table_file,
    assert_matches_sql,
    rows_of,
    make_waste_change,
    write_tables,
)


def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, messy_dir, warehouse
):
    changes_df = read_table(spark, messy_dir, "waste_changes")
    for batch_filter in (
        "change_id % 3 = 2",
        "change_id % 3 <> 1",
        "change_id % 3 = 1",
    ):
        register_df = merge_changes(warehouse, changes_df.where(batch_filter))
    assert_matches_sql(register_df, messy_dir, MERGED_REGISTER_SQL)


@pytest.mark.parametrize("table", ["waste_archive", "waste_register"])
def test_merge_retry_preserves_deleted_and_restored_records(
    spark, tmp_path, warehouse, stop_before_write, table
):
    first_batch = [
        make_waste_change(1, 1, "insert"),
        make_waste_change(2, 2, "insert"),
        make_waste_change(3, 2, "delete"),
    ]
    second_batch = [
        make_waste_change(4, 1, "delete"),
        make_waste_change(5, 2, "update"),
        make_waste_change(6, 2, "update", cantidad=0),
    ]
    data_dir = write_tables(tmp_path / "data", waste_changes=first_batch)
    waste.merge_register(spark, data_dir, warehouse.folder)
    add_table_file(data_dir, "waste_changes", second_batch)
    with stop_before_write(table):
        waste.merge_register(spark, data_dir, warehouse.folder)
    register_df = waste.merge_register(spark, data_dir, warehouse.folder)
    assert rows_of(register_df, "registro_id", "state", "versions") == [
        (1, "archived", 1),
        (2, "live", 2),
    ]
    assert rows_of(warehouse.read("invalid_waste_changes"), "change_id") == [(6,)]


def test_normalize_register_writes_lookup_tables_and_rejected_records(
    spark, tmp_path, warehouse
):
    lookup_values = {
        "establecimiento": "Plant",
        "residuo": "Glass",
        "gestor": "Carrier",
    }
    changes = [
        make_waste_change(1, 30, "insert", ciudad=" Zeta ", **lookup_values),
        make_waste_change(
            2, 20, "insert", ciudad="Alfa", **lookup_values | {"gestor": " "}
        ),
        make_waste_change(3, 10, "insert", ciudad="beta", **lookup_values),
    ]
    waste.normalize_register(
        spark, write_tables(tmp_path / "data", waste_changes=changes), warehouse.folder
    )
    assert rows_of(warehouse.read("waste_ciudad")) == [(1, "Zeta"), (2, "beta")]
    assert rows_of(warehouse.read("waste_records"), "codigo", "ciudad_id") == [
        ("GR-00000001", 2),
        ("GR-00000002", 1),
    ]
    assert rows_of(
        warehouse.read("rejected_waste_records"), "registro_id", "failing_field"
    ) == [(20, "gestor")]


def test_dashboard_filters_apply_only_to_latest_record_version(spark, tmp_path):
    changes = [
        make_waste_change(1, 1, "insert", ciudad="Alfa", fecha_registro="2024-03-01"),
        make_waste_change(2, 1, "update", ciudad="Beta", fecha_registro="2024-03-01"),
        make_waste_change(
            3, 2, "insert", ciudad="Alfa", fecha_registro="2024-03-01", cantidad=500
        ),
        make_waste_change(4, 3, "insert", ciudad="Alfa", fecha_registro="2024-02-29"),
    ]
    data_dir = write_tables(tmp_path, waste_changes=changes)
    dashboard_df = waste.dashboard(
        spark, data_dir, city="Alfa", first_day=date(2024, 3, 1)
    )
    assert rows_of(dashboard_df.where("breakdown = 'total'"), "records", "tonnes") == [
        (1, 0.5)
    ]
