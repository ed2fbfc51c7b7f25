"""Tests for dashboard filters: metrics must match those computed from only the selected rows."""

from datetime import date

import pytest

from tallyforge.plans import contact, credit
from tallyforge.sources.csv_files import read_export
from tests.support import connect_duckdb, query_duckdb, rows_of, to_pandas, write_tables


def test_case_dashboard_is_empty_when_no_cases_match(spark, messy_dir):
    assert contact.case_dashboard(spark, messy_dir, channel="pigeon").isEmpty()


def test_request_filters_handle_bucket_boundaries_and_nulls(spark, tmp_path):
    base_request = {
        "tipo_empleo": "Temporal",
        "fecha_solicitud": "2024-12-31",
        "edad": 29,
    }
    overrides = [
        {"solicitud_credito": 1},
        {"edad": 18},
        {"edad": 30, "solicitud_credito": 0},
        {"fecha_solicitud": None},
    ]
    requests = [
        base_request | {"solicitud_id": request_id} | override
        for request_id, override in enumerate(overrides)
    ]
    data_dir = write_tables(tmp_path, solicitudes=requests)
    assert rows_of(
        credit.request_dashboard(spark, data_dir)
        .where("panel IN ('total', 'month')")
        .drop("key2")
    ) == [
        ("all", "month", None, 1, 0, 0, 1, 0),
        ("all", "month", "2024-12", 3, 1, 1, 1, 50),
        ("all", "total", None, 4, 1, 1, 2, 50),
        ("young_temporary", "month", "2024-12", 2, 1, 0, 1, 100),
        ("young_temporary", "total", None, 2, 1, 0, 1, 100),
    ]
    custom_df = credit.request_dashboard(
        spark, data_dir, age="30", last_day=date(2024, 12, 31)
    ).where("key2 IS NOT NULL")
    assert rows_of(custom_df, "selection", "panel", "key1", "rejected") == [
        ("custom", "age_job", "30", 1),
        ("custom", "civil_job", None, 1),
    ]


def test_followup_export_selects_non_positive_routed_cases_using_saved_model(
    spark, messy_dir, warehouse
):
    labels = to_pandas(
        contact.sentiment_model(spark, messy_dir, warehouse.folder), "case_id"
    )
    followups_df = contact.followup_export(
        spark, messy_dir, warehouse.folder, channel="email"
    )
    routed = query_duckdb(
        messy_dir,
        """FROM support_cases
        WHERE channel = 'email' AND case_date IS NOT NULL AND regexp_matches(group_name_history, '[^, ]')""",
    )
    expected = labels[labels.predicted != "Positive"].merge(routed)[
        ["case_id", "predicted", "translated_comments"]
    ]
    assert (
        rows_of(followups_df, *expected.columns)
        == list(expected.itertuples(index=False))
        != []
    )
    assert warehouse.version("sentiment_model") == 1
    (export_dir,) = warehouse.current_folders("followup_cases")
    assert rows_of(read_export(spark, export_dir, followups_df.schema)) == rows_of(
        followups_df
    )
