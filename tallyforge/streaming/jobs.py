"""Streaming jobs that incrementally load new raw files into warehouse tables.

None of these jobs uses a watermark, because late data must never be dropped. State that grows with the data
is stored in the warehouse table rather than on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from tallyforge.plans.credit.requests import REQUESTED_ON, approval_aggregates
from tallyforge.plans.intake.customers import parse_customer_records
from tallyforge.plans.intake.feeds import CUSTOMERS
from tallyforge.plans.waste.changes import (
    RECORD_COLUMNS,
    RECORD_ID,
    is_delete,
    get_latest_changes,
)
from tallyforge.runtime import materialize
from tallyforge.sources.keyed_table import KeyedTable, insert_if_absent
from tallyforge.sources.landing import ARRIVAL_ORDER, find_invalid_files
from tallyforge.sources.tables import stream_table
from tallyforge.sources.warehouse import Warehouse
from tallyforge.streaming.batches import drain

FILES_PER_BATCH = 1000


def follow_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append sales to `unique_sales`, deduplicating on `venta_id` no matter how late a duplicate arrives."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = "unique_sales"
    sales = stream_table(spark, data_dir, "ventas", files_per_batch)

    def insert_new_sales(batch_df: DataFrame, label: str) -> None:
        insert_if_absent(
            warehouse, table, batch_df.dropDuplicates(["venta_id"]), "venta_id", label
        )

    drain(sales, warehouse, table, insert_new_sales)
    return warehouse.read(table, sales.schema)


def follow_credit_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert daily request counts and approval rates into `credit_days`; late requests update their original day.

    The streaming state holds one row per calendar day, and each batch writes only the days that changed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    requests = stream_table(spark, data_dir, "solicitudes", files_per_batch).where(
        col(REQUESTED_ON).isNotNull()
    )
    rates = requests.groupBy(col(REQUESTED_ON).alias("day")).agg(
        *approval_aggregates().values()
    )
    target = KeyedTable(warehouse, "credit_days", "day", rates.schema)
    drain(
        rates,
        warehouse,
        target.name,
        lambda df, label: target.merge(df, label=label),
        output_mode="update",
    )
    return target.read()


def _deduplicate_customers(df: DataFrame) -> DataFrame:
    """Keep the earliest record per serial and sum its `deliveries`. Safe to reapply to unioned results."""
    value_columns = [
        name for name in df.columns if name not in ("serial", "deliveries")
    ]
    earliest = min_by(struct(*value_columns), struct(*ARRIVAL_ORDER)).alias("earliest")
    deduplicated = df.groupBy("serial").agg(
        earliest, F.sum("deliveries").alias("deliveries")
    )
    return deduplicated.select("serial", "earliest.*", "deliveries")


def follow_customer_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert landing files into `streamed_customers`, keeping each serial's earliest record even if processed late.

    Files with missing columns are recorded in `skipped_customer_files`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files = stream_table(spark, data_dir, "landing_files", files_per_batch)

    def extract_customers(files_df: DataFrame) -> DataFrame:
        return _deduplicate_customers(
            parse_customer_records(files_df).withColumn("deliveries", lit(1))
        )

    target = KeyedTable(
        warehouse, "streamed_customers", "serial", extract_customers(files).schema
    )

    def merge_files(batch_df: DataFrame, label: str) -> None:
        insert_if_absent(
            warehouse,
            "skipped_customer_files",
            find_invalid_files(batch_df, CUSTOMERS),
            "path",
        )
        updates = materialize(extract_customers(batch_df))
        target.merge(
            _deduplicate_customers(updates.unionByName(target.rows_for(updates))),
            label=label,
        )

    drain(files, warehouse, target.name, merge_files)
    return target.read().select(*CUSTOMERS.columns, "path", "deliveries")


def follow_waste_register(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Apply the CDC stream to the waste register, handling late and duplicate events, and return active records.

    `latest_waste_changes` stores the latest change per record. Deletes are retained as tombstones so that an
    older, late-arriving change cannot restore a deleted record.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    changes = stream_table(spark, data_dir, "waste_changes", files_per_batch)
    columns = [name for name in RECORD_COLUMNS if name != "descripcion"]
    target = KeyedTable(
        warehouse,
        "latest_waste_changes",
        RECORD_ID,
        get_latest_changes(changes, columns).schema,
    )

    def merge_changes(batch_df: DataFrame, label: str) -> None:
        updates = materialize(get_latest_changes(batch_df, columns))
        target.merge(
            get_latest_changes(updates.unionByName(target.rows_for(updates)), columns),
            label=label,
        )

    drain(changes, warehouse, target.name, merge_changes)
    return target.read().where(~is_delete()).select(RECORD_ID, "change_id", *columns)
