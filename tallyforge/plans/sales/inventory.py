"""Inventory ingestion from landing files, stock turnover, and the date spine for the fact tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    month,
    when,
)

from tallyforge.functions.arithmetic import ratio
from tallyforge.functions.dates import (
    day_sequence,
    week_start_monday,
    month_start,
    week_start_sunday,
)
from tallyforge.functions.parsing import parse_date, parse_integer
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.quality import require_row_count
from tallyforge.plans.defaults import OWN_BRAND
from tallyforge.plans.intake.feeds import INVENTORY
from tallyforge.plans.sales.star import SALE_ID, SalesStar, sale_month
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.landing import parse_feed_records, rejection_reason
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

STOCK_DATE_COLUMN = "fecha_actualizacion"

log = logging.getLogger(__name__)


def parse_stock_records(files: DataFrame) -> DataFrame:
    """Parse all stock records into typed columns in feed order, with a rejection `reason` for invalid records."""
    typed_columns = {
        name: (parse_date if name == STOCK_DATE_COLUMN else parse_integer)(name)
        for name in INVENTORY.columns
    }
    rules = {
        name: col(name).isNull() | value.isNotNull()
        for name, value in typed_columns.items()
    }
    rules["inventario_id"] = typed_columns["inventario_id"].isNotNull()
    return parse_feed_records(files, INVENTORY).withColumns(
        {**typed_columns, "reason": rejection_reason(rules)}
    )


def read_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed stock records, dropping rows with any null value."""
    records = parse_stock_records(read_table(spark, data_dir, "landing_files"))
    return records.where("well_formed").select(*INVENTORY.columns).dropna()


def load_inventory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `inventarios` from the stock files, and quarantine invalid records in `bad_stock_records`."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = parse_stock_records(read_table(spark, data_dir, "landing_files"))
    is_invalid = col("reason").isNotNull()
    records = materialize(records.withColumn("record", when(is_invalid, col("record"))))
    invalid_records = records.where(is_invalid).select(
        "path", "line", "record", "reason"
    )
    stored, _, (valid_count, invalid_count) = run_concurrently(
        spark,
        [
            lambda: warehouse.replace(
                "inventarios",
                records.where(~is_invalid).select(*INVENTORY.columns, "path"),
            ),
            lambda: warehouse.replace("bad_stock_records", invalid_records),
            lambda: records.agg(count_if(~is_invalid), count_if(is_invalid)).first(),
        ],
    )
    require_row_count(stored, valid_count, "inventarios")
    log.info("%d stock records stored, %d set apart", valid_count, invalid_count)
    return stored


def inventory_turnover(
    spark: SparkSession, data_dir: str, *, brand: str = OWN_BRAND
) -> DataFrame:
    """Compute units sold per unit of counted stock, for each of the brand's products by region and month.

    Sales are aggregated and stock counts deduplicated before the join, so duplicate counts cannot inflate sales.
    """
    star = SalesStar.read(spark, data_dir)
    join_keys = ["producto_id", "region_id", "month"]
    products = materialize(
        star.prices.where(col("marca") == brand).select("producto_id").distinct()
    )
    stock_counts = (
        lookup_join(
            read_stock_counts(spark, data_dir),
            products,
            "producto_id",
            "inventario_id",
            "left_semi",
        )
        .select(
            "producto_id",
            "region_id",
            month_start(STOCK_DATE_COLUMN).alias("month"),
            "stock",
        )
        .distinct()
    )
    monthly_sales = (
        lookup_join(star.sales, products, "producto_id", SALE_ID, "left_semi")
        .select(SALE_ID, "cantidad", "producto_id", "region_id", sale_month())
        .distinct()
        .groupBy(*join_keys)
        .agg(F.sum("cantidad").alias("units_sold"))
    )
    return stock_counts.join(monthly_sales, join_keys, "left").withColumn(
        "turnover", ratio(coalesce("units_sold", lit(0)), "stock")
    )


def seasonal_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover for each stock level by product, region and month of year, aggregating sales across years.

    A stock level without dated sales has one row with a null month.
    """
    join_keys = ["producto_id", "region_id"]
    month_of_year = month("fecha").alias("month_of_year")
    dated_star = SalesStar.read(spark, data_dir).where(col("fecha").isNotNull())
    seasonal_sales = (
        dated_star.distinct_sales("cantidad", *join_keys, month_of_year)
        .groupBy(*join_keys, "month_of_year")
        .agg(
            F.sum("cantidad").alias("units_sold"),
            avg("cantidad").alias("units_per_sale"),
        )
    )
    stock_levels = (
        read_stock_counts(spark, data_dir).select(*join_keys, "stock").distinct()
    )
    return stock_levels.join(seasonal_sales, join_keys, "left").withColumn(
        "turnover", ratio("units_sold", "stock")
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily date spine from the earliest to the latest sale or stock count."""
    sale_dates = read_table(spark, data_dir, "ventas").select("fecha")
    fact_dates = sale_dates.union(
        read_stock_counts(spark, data_dir).select(STOCK_DATE_COLUMN)
    )
    date_range = fact_dates.agg(
        F.min("fecha").alias("first"), F.max("fecha").alias("last")
    )
    return date_range.select(
        explode(day_sequence("first", "last")).alias("full_date")
    ).select(
        "full_date",
        month_start("full_date").alias("month_start"),
        week_start_sunday("full_date").alias("sunday_week"),
        week_start_monday("full_date").alias("monday_week"),
    )
