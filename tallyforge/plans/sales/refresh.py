"""Full refresh of the warehouse's sales tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.operators.joins import lookup_join
from tallyforge.plans.sales.star import PRICE_ID, PROMOTION_ID, SALE_ID
from tallyforge.runtime import run_concurrently, create_local_df
from tallyforge.sources.tables import read_table, validate_table_schemas
from tallyforge.sources.warehouse import Warehouse

LOOKUP_KEYS = {
    "historico_precios": PRICE_ID,
    "promociones": PROMOTION_ID,
    "clientes": "cliente_id",
}


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the four sales tables with deduplicated source data, and reconcile source and stored row counts.

    All four schemas are validated before any write. Lookup tables are written first, so stored sales are never
    newer than the tables they reference. The reconciliation is also appended to `sales_refresh_runs`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validate_table_schemas(spark, data_dir, "ventas", *LOOKUP_KEYS)
    source_tables = {
        name: read_table(spark, data_dir, name) for name in ("ventas", *LOOKUP_KEYS)
    }

    def refresh_table(name: str) -> DataFrame:
        return warehouse.replace(name, source_tables[name].distinct())

    stored_tables = dict(
        zip(
            LOOKUP_KEYS,
            run_concurrently(
                spark, [partial(refresh_table, name) for name in LOOKUP_KEYS]
            ),
        )
    )
    stored_tables["ventas"] = refresh_table("ventas")

    def reconcile_table(name: str) -> tuple[str, int, int, int]:
        orphan_count = _count_orphaned_sales(stored_tables) if name == "ventas" else 0
        return (
            name,
            source_tables[name].count(),
            stored_tables[name].count(),
            orphan_count,
        )

    counts = run_concurrently(
        spark, [partial(reconcile_table, name) for name in source_tables]
    )
    summary = create_local_df(
        spark,
        counts,
        "table_name string, rows_read bigint, rows_stored bigint, broken_links bigint",
    )
    warehouse.append_run("sales_refresh_runs", summary)
    return summary


def _count_orphaned_sales(stored_tables: dict[str, DataFrame]) -> int:
    """Count stored sales with a non-null foreign key that has no match in its lookup table."""
    sales = stored_tables["ventas"].withColumn("broken", lit(False))
    for table, key in LOOKUP_KEYS.items():
        joined = lookup_join(
            sales,
            stored_tables[table].select(key, lit(True).alias("found")),
            key,
            SALE_ID,
        )
        is_orphan = col(key).isNotNull() & col("found").isNull()
        sales = joined.withColumn("broken", col("broken") | is_orphan).drop("found")
    return sales.where("broken").count()
