"""Ingestion and export of customer lists."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    regexp_extract,
    substring_index,
    trim,
)

from tallyforge.functions.parsing import parse_date, parse_id
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.keys import first_by_key
from tallyforge.plans.intake.feeds import CUSTOMERS
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.csv_files import read_export
from tallyforge.sources.keyed_table import insert_if_absent
from tallyforge.sources.landing import (
    ARRIVAL_ORDER,
    parse_feed_records,
    file_name,
    find_invalid_files,
)
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def parse_customer_records(files: DataFrame) -> DataFrame:
    """Parse customer files, returning well-formed records with a numeric `serial` and their source metadata."""
    records = (
        parse_feed_records(files, CUSTOMERS)
        .where("well_formed")
        .withColumn("serial", parse_id("serial"))
    )
    return records.where(col("serial").isNotNull()).select(
        *CUSTOMERS.columns, *ARRIVAL_ORDER
    )


def get_latest_customer_files(files: DataFrame) -> DataFrame:
    """Return the latest `customer YYYY-MM-DD.csv` per directory by file name date, regardless of arrival time."""
    file_date = parse_date(regexp_extract(file_name(), r"\Acustomer (.{10})\.csv\z", 1))
    dated_files = files.where(file_date.isNotNull())
    directory = left("path", length("path") - length(file_name()))
    # Within a directory these paths differ only in their ISO date, so the lexicographic maximum is the latest.
    latest_paths = dated_files.groupBy(directory).agg(F.max("path").alias("path"))
    return dated_files.join(latest_paths, "path", "left_semi")


def load_newest_lists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load customers that are not in the master table from each directory's latest dated file.

    Appends to and returns `new_customers`; reruns never insert a duplicate serial. Selected files with
    missing columns are skipped and reported in `unfit_customer_lists`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    latest_files = get_latest_customer_files(
        read_table(spark, data_dir, "landing_files")
    )
    existing_keys = read_table(spark, data_dir, "clientes").select(
        col("cliente_id").alias("serial")
    )
    deduplicated = first_by_key(
        parse_customer_records(latest_files), ["serial"], ["path", "line"]
    )
    new_customers = deduplicated.join(existing_keys, "serial", "left_anti").select(
        *CUSTOMERS.columns, "path"
    )
    run_concurrently(
        spark,
        [
            lambda: insert_if_absent(
                warehouse, "new_customers", new_customers, "serial"
            ),
            lambda: warehouse.replace(
                "unfit_customer_lists", find_invalid_files(latest_files, CUSTOMERS)
            ),
        ],
    )
    return warehouse.read("new_customers", new_customers.schema)


def ingest_waiting_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest all unprocessed customer files, keeping the first record for each serial.

    Returns the `customers` table. Files are recorded in `done_customer_files` only after their rows are written,
    so if a run fails in between, the next one rereads them and skips the existing serials. Files with missing
    columns are listed in `skipped_customer_files`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pending_files = read_table(spark, data_dir, "landing_files").where(
        CUSTOMERS.claims(file_name())
    )
    file_keys = pending_files.select("path", "arrived_at")
    if warehouse.exists("done_customer_files"):
        # Anti-join on the file keys first to avoid shuffling the content of already processed files.
        unprocessed = file_keys.join(
            warehouse.read("done_customer_files"), file_keys.columns, "left_anti"
        )
        pending_files = lookup_join(
            pending_files,
            materialize(unprocessed.select("path")),
            "path",
            spread_by="path",
            how="left_semi",
        )

    deduplicated = first_by_key(
        parse_customer_records(pending_files), ["serial"], ARRIVAL_ORDER
    )
    customers = deduplicated.select(*CUSTOMERS.columns, file_name().alias("file_name"))
    inserted, _ = run_concurrently(
        spark,
        [
            lambda: insert_if_absent(warehouse, "customers", customers, "serial"),
            lambda: insert_if_absent(
                warehouse,
                "skipped_customer_files",
                find_invalid_files(pending_files, CUSTOMERS),
                "path",
            ),
        ],
    )
    warehouse.append("done_customer_files", pending_files.select(*file_keys.columns))
    log.info("%d new customers", inserted.count())
    return warehouse.read("customers", customers.schema)


def export_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_name: str = "john",
) -> DataFrame:
    """Export customers with the given first name to `customer_export`, then read back and return the export."""
    customer_first_name = substring_index(trim("nombre"), " ", 1)
    selected = read_table(spark, data_dir, "clientes").where(
        customer_first_name.rlike(rf"(?i)\A{re.escape(first_name)}\z")
    )
    export_dir = Warehouse(spark, warehouse_dir).export_csv("customer_export", selected)
    return read_export(spark, export_dir, selected.schema)
