"""Tests for file ingestion: load reporting, and no lost or duplicate rows after reruns and restarts.

All people and files in these tests are synthetic.
"""

from datetime import date

import pytest

from tallyforge.errors import DataError, SchemaError
from tallyforge.plans import credit, intake, people, sales
from tallyforge.sources.schemas import TABLES
from tests.messy_tables import CUSTOMER_HEADER, STOCK_HEADER, TRAINING_HEADER
from tests.support import (
    add_table_file,
    make_landing_row,
    rows_of,
    write_files,
    write_tables,
)

ROSTER_HEADER = ",".join(TABLES["employees"])
TIME_HEADER = ",".join(TABLES["time_entries"])


def make_roster_csv(*employee_ids):
    return "\n".join(
        [
            ROSTER_HEADER,
            *(f"{employee_id}" + ",NULL" * 14 for employee_id in employee_ids),
        ]
    )


def test_latest_customer_list_load_is_idempotent_and_reports_missing_columns(
    spark, tmp_path, warehouse
):
    files = [
        make_landing_row(
            "a/customer 2024-02-01.csv", 1, CUSTOMER_HEADER, "1,Known,x,x", "2,New,x,x"
        ),
        make_landing_row(
            "a/customer 2024-01-01.csv", 2, CUSTOMER_HEADER, "3,Older,x,x"
        ),
        make_landing_row("b/customer 2024-02-01.csv", 3, "serial,email", "4,x"),
    ]
    data_dir = write_tables(
        tmp_path / "data", landing_files=files, clientes=[{"cliente_id": 1}]
    )
    for _ in range(2):
        assert rows_of(
            intake.load_newest_lists(spark, data_dir, warehouse.folder), "first_name"
        ) == [("New",)]
    rejected_files = rows_of(
        warehouse.read("unfit_customer_lists"), "path", "missing_columns"
    )
    assert rejected_files == [
        ("b/customer 2024-02-01.csv", ["first_name", "last_name"])
    ]


@pytest.mark.parametrize("table", ["customers", "done_customer_files"])
def test_pending_files_are_ingested_after_interrupted_run(
    spark, tmp_path, warehouse, stop_before_write, table
):
    files = [
        make_landing_row("customer 1.csv", 1, CUSTOMER_HEADER, "1,First,,"),
        make_landing_row("customer 2.csv", 2, "serial", "9"),
    ]
    data_dir = write_tables(tmp_path / "data", landing_files=files)
    with stop_before_write(table):
        intake.ingest_waiting_files(spark, data_dir, warehouse.folder)
    assert not warehouse.exists("done_customer_files")

    add_table_file(
        data_dir,
        "landing_files",
        [
            make_landing_row(
                "customer 3.csv", 3, CUSTOMER_HEADER, "1,Later,x,x", "2,Other,,"
            )
        ],
    )
    for _ in range(2):
        customers_df = intake.ingest_waiting_files(spark, data_dir, warehouse.folder)
        assert rows_of(customers_df, "serial", "first_name", "email") == [
            (1, "First", None),
            (2, "Other", None),
        ]
    assert rows_of(warehouse.read("skipped_customer_files"), "path") == [
        ("customer 2.csv",)
    ]
    assert warehouse.read("done_customer_files").count() == 3


def test_customer_export_overwrites_previous_export(spark, tmp_path, warehouse):
    customers = [
        {"cliente_id": 1, "nombre": "John Roe"},
        {"cliente_id": 2, "nombre": "Ana Roe"},
    ]
    data_dir = write_tables(tmp_path / "data", clientes=customers)
    intake.export_customers(spark, data_dir, warehouse.folder)
    intake.export_customers(spark, data_dir, warehouse.folder, first_name="ana")
    exported_df = spark.read.csv(
        warehouse.current_folders("customer_export"), header=True
    )
    assert rows_of(exported_df, "nombre") == [("Ana Roe",)]


def test_invalid_records_are_quarantined_with_reason(spark, tmp_path, warehouse):
    training_lines = (
        "1,1,Safety,Done,2024-01-01,2024,1",
        "1,1,Safety,Completed,2024-01-01,2024,1",
        "2,1",
    )
    files = [
        make_landing_row("training.csv", 1, TRAINING_HEADER, *training_lines),
        make_landing_row(
            "inventarios.csv",
            1,
            STOCK_HEADER,
            "1,1,1,many,2024-01-01",
            "2,1,1,5,2024-01-01",
        ),
    ]
    data_dir = write_tables(tmp_path / "data", landing_files=files)
    for _ in range(2):
        assert rows_of(
            people.ingest_training(spark, data_dir, warehouse.folder), "status"
        ) == [("Completed",)]
        assert rows_of(
            sales.load_inventory(spark, data_dir, warehouse.folder), "stock"
        ) == [(5,)]
    assert rows_of(warehouse.read("invalid_training_records"), "line", "reason") == [
        (2, "status"),
        (4, "field count"),
    ]
    assert rows_of(warehouse.read("bad_stock_records")) == [
        ("inventarios.csv", 2, "1,1,1,many,2024-01-01", "stock")
    ]


def test_orphan_time_entry_is_skipped_until_employee_exists(
    spark, tmp_path, warehouse, stop_before_write
):
    entries = f"{TIME_HEADER}\n10,1,2024-01-01,8,Day,0\n10,1,2024-01-01,9,Day,0\n20,2,2024-01-01,8,nan,x\n30,,,,,"
    first_dir = write_files(
        tmp_path / "1", {"Roster.csv": make_roster_csv(1), "time_clock.csv": entries}
    )
    second_dir = write_files(
        tmp_path / "2", {"roster.csv": make_roster_csv(1, 2), "time_clock.csv": entries}
    )

    def ingest(input_dir, delivery):
        return rows_of(
            people.ingest_roster_and_time(
                spark, input_dir, warehouse.folder, delivery=delivery
            )
        )

    with stop_before_write("time_entries"):
        ingest(first_dir, 1)
    assert ingest(first_dir, 1) == [("employees", 0, 0), ("time_entries", 1, 2)]
    assert ingest(second_dir, 2) == [("employees", 1, 0), ("time_entries", 1, 1)]
    stored_rows = rows_of(
        warehouse.read("time_entries"),
        "entry_id",
        "hours_worked",
        "shift_type",
        "delivery",
    )
    assert stored_rows == [(10, 8, "Day", 1), (20, 8, None, 2)]


def test_schema_error_in_one_file_aborts_entire_delivery(spark, tmp_path, warehouse):
    input_dir = write_files(
        tmp_path / "1",
        {"roster.csv": make_roster_csv(1), "time.csv": "entry_id,employee_id\n1,1"},
    )
    with pytest.raises(
        SchemaError, match="time.csv lacks columns: work_date, hours_worked"
    ):
        people.ingest_roster_and_time(spark, input_dir, warehouse.folder)
    assert not warehouse.exists("employees")


def test_survey_ingest_handles_mixed_layouts_and_preserves_text(
    spark, tmp_path, warehouse
):
    files = {
        "a_survey.csv": f'{",".join(TABLES["employee_surveys"])}\n1,1,2024-01-01," Say ""no"",\nplease ",2',
        "b_SURVEY.csv": "response,more,survey_id,satisfaction_score,survey_date,employee_id\r\nNULL,,2,,,\r\nNo,,1,,,",
        "notes.csv": "survey_id\n3",
    }
    summary_df = people.ingest_surveys(
        spark, write_files(tmp_path / "1", files), warehouse.folder
    )
    assert rows_of(summary_df, "new_rows") == [(2,)]
    assert rows_of(warehouse.read("employee_surveys")) == [
        (1, 1, date(2024, 1, 1), ' Say "no",\nplease ', 2, 1),
        (2, None, None, "NULL", None, 1),
    ]


def test_reload_infers_types_and_rejects_missing_or_empty_export(
    spark, tmp_path, warehouse
):
    csv_text = (
        "id,card,amount,day,note,unused\n-1,007,1,2024-02-29,2024-02-30,\n2,8,NaN,,5,"
    )
    columns_df = credit.reload_from_csv(
        spark, write_files(tmp_path / "full", {"a.csv": csv_text}), warehouse.folder
    )
    assert rows_of(columns_df, "position", "detected_type", "filled") == [
        (1, "integer", 2),
        (2, "integer", 2),
        (3, "float", 2),
        (4, "date", 1),
        (5, "string", 2),
        (6, "string", 0),
    ]
    with pytest.raises(FileNotFoundError):
        credit.reload_from_csv(spark, str(tmp_path / "absent"), warehouse.folder)
    with pytest.raises(DataError, match="is empty"):
        credit.reload_from_csv(
            spark,
            write_files(tmp_path / "bare", {"a.csv": "id,card\n"}),
            warehouse.folder,
        )
    assert rows_of(warehouse.read("solicitudes"), "id", "card") == [
        (-1, "007"),
        (2, "8"),
    ]
