"""Tests that streaming output matches a batch query regardless of micro-batching, restarts and replays.

All people and files in these tests are synthetic.
"""

import pytest

from tallyforge import streaming
from tallyforge.sources.warehouse import Warehouse
from tallyforge.streaming import sql
from tests.messy_tables import CUSTOMER_HEADER
from tests.support import (
    add_table_file,
    assert_matches_sql,
    make_landing_row,
    make_waste_change,
    write_tables,
)


def make_request(request_id, day, decision):
    return {
        "solicitud_id": request_id,
        "fecha_solicitud": day,
        "solicitud_credito": decision,
    }


# Maps each job to its source table, sink table, reference SQL and three input files in arrival order.
STREAMS = {
    streaming.follow_sales: (
        "ventas",
        "unique_sales",
        sql.UNIQUE_SALES_SQL,
        [
            [{"venta_id": 5, "fecha": "2025-01-01"}] * 2,
            [{"venta_id": 9}, {"venta_id": 1, "fecha": "2020-01-01"}],
            [{"venta_id": 5, "fecha": "2025-01-01"}, {"venta_id": 7}, {"venta_id": 9}],
        ],
    ),
    streaming.follow_credit_rates: (
        "solicitudes",
        "credit_days",
        sql.DAILY_RATES_SQL,
        [
            [make_request(1, "2022-01-01", 1), make_request(2, None, 1)],
            [make_request(3, "2025-01-01", None), make_request(4, "2022-01-01", None)],
            [make_request(5, "2022-01-01", 0)],
        ],
    ),
    streaming.follow_customer_files: (
        "landing_files",
        "streamed_customers",
        sql.DELIVERED_CUSTOMERS_SQL,
        [
            [
                make_landing_row(
                    "customer b.csv", 20, CUSTOMER_HEADER, "1,Second,x,x", "2,Only,x,x"
                )
            ],
            [
                make_landing_row(
                    "customer a.csv", 10, CUSTOMER_HEADER, "1,First,,", "01,Again,x,x"
                )
            ],
            [
                make_landing_row("customer c.csv", 30, CUSTOMER_HEADER, "1,Third,x,x"),
                make_landing_row("customer d.csv", 1, "serial", "1"),
            ],
        ],
    ),
    streaming.follow_waste_register: (
        "waste_changes",
        "latest_waste_changes",
        sql.ACTIVE_REGISTER_SQL,
        [
            [
                make_waste_change(5, 1, "delete"),
                make_waste_change(6, 2, "update"),
                make_waste_change(7, 3, "delete"),
            ],
            [make_waste_change(1, 1, "insert"), make_waste_change(2, 2, "delete")],
            [
                make_waste_change(8, 3, "update"),
                make_waste_change(1, 1, "insert"),
                make_waste_change(9, 2, "update", cantidad=-1),
            ],
        ],
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_failures_before_and_after_batch_write(
    spark, tmp_path, warehouse, monkeypatch, stop_before_write, job
):
    source_table, sink_table, expected_sql, (first_batch, second_batch, third_batch) = (
        STREAMS[job]
    )
    data_dir = write_tables(tmp_path / "data", **{source_table: first_batch})
    original_append = Warehouse.append

    def run_stream():
        return job(spark, data_dir, warehouse.folder, files_per_batch=1)

    def append_then_fail(self, table_name, *args):
        result = original_append(self, table_name, *args)
        if table_name == sink_table:
            raise OSError("stopped after the write")
        return result

    with stop_before_write(sink_table):
        run_stream()
    run_stream()
    add_table_file(data_dir, source_table, second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after the write"
    ):
        patch.setattr(Warehouse, "append", append_then_fail)
        run_stream()
    add_table_file(data_dir, source_table, third_batch)
    assert_matches_sql(run_stream(), data_dir, expected_sql)
