"""Ingest daily deliveries from the roster, time clock and employee survey systems.

All tables are insert-only: each key is loaded once, tagged with its delivery number, and never updated.
Ingestion is therefore idempotent, so a partially loaded or duplicate delivery can safely be reprocessed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.keys import first_by_key
from tallyforge.plans.people.roster import EMPLOYEE_ID
from tallyforge.runtime import run_concurrently, materialize, create_local_df
from tallyforge.sources.csv_files import SOURCE_ORDER, read_delivery
from tallyforge.sources.keyed_table import insert_if_absent
from tallyforge.sources.schemas import TABLES
from tallyforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _deduplicate_delivery(records: DataFrame, key: str, delivery: int) -> DataFrame:
    deduplicated = first_by_key(
        records.where(col(key).isNotNull()), [key], SOURCE_ORDER
    )
    return deduplicated.drop(*SOURCE_ORDER).withColumn("delivery", lit(delivery))


def _build_ingest_summary(
    spark: SparkSession, delivery: int, *counts: tuple[str, int, int]
) -> DataFrame:
    for table, inserted_count, rejected_count in counts:
        log.info(
            "delivery %d: %d new rows in %s, %d turned away",
            delivery,
            inserted_count,
            table,
            rejected_count,
        )
    return create_local_df(
        spark, counts, "table_name string, new_rows bigint, turned_away bigint"
    )


def ingest_roster_and_time(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str | None = None,
    *,
    delivery: int = 1
) -> DataFrame:
    """Load files with 'roster' in their name into `employees`, then those with 'time' into `time_entries`.

    Entries for unknown employees are rejected and can be redelivered later. Time files have one entry
    per line, so they can be of any size. Returns the inserted and rejected row counts per table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    roster, raw_entries = run_concurrently(
        spark,
        [
            lambda: read_delivery(spark, delivery_dir, "roster", TABLES["employees"]),
            lambda: read_delivery(
                spark, delivery_dir, "time", TABLES["time_entries"], multi_line=False
            ),
        ],
    )
    new_employees = insert_if_absent(
        warehouse,
        "employees",
        _deduplicate_delivery(roster, EMPLOYEE_ID, delivery),
        EMPLOYEE_ID,
    )

    employees = warehouse.read("employees", new_employees.schema).select(
        EMPLOYEE_ID, lit(True).alias("known")
    )
    entries = _deduplicate_delivery(raw_entries, "entry_id", delivery)
    joined = materialize(
        lookup_join(entries, employees, EMPLOYEE_ID, spread_by="entry_id")
    )
    new_entries = insert_if_absent(
        warehouse,
        "time_entries",
        joined.where("known").select(*entries.columns),
        "entry_id",
    )
    rejected = joined.where(col("known").isNull())
    employee_count, entry_count, rejected_count = run_concurrently(
        spark, [new_employees.count, new_entries.count, rejected.count]
    )
    return _build_ingest_summary(
        spark,
        delivery,
        ("employees", employee_count, 0),
        ("time_entries", entry_count, rejected_count),
    )


def ingest_surveys(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str | None = None,
    *,
    delivery: int = 1
) -> DataFrame:
    """Load files with 'survey' in their name into `employee_surveys` and return the inserted row count.

    Responses are free text and the literal string NULL is a valid response, so only empty fields are read as null.
    """
    records = read_delivery(
        spark, delivery_dir, "survey", TABLES["employee_surveys"], null_tokens=[""]
    )
    responses = _deduplicate_delivery(records, "survey_id", delivery)
    inserted = insert_if_absent(
        Warehouse(spark, warehouse_dir), "employee_surveys", responses, "survey_id"
    )
    return _build_ingest_summary(
        spark, delivery, ("employee_surveys", inserted.count(), 0)
    )
