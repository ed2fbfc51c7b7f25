"""Revenue, margin, market share and volume reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, grouping, lag, lit, when

from tallyforge.functions.arithmetic import (
    as_double,
    percent_of_positive,
    ratio,
    weighted_mean,
)
from tallyforge.functions.dates import month_start
from tallyforge.operators.shaping import scalar_aggregate
from tallyforge.plans.defaults import OWN_BRAND, RUN_DATE
from tallyforge.plans.sales.star import (
    DISCOUNT,
    MILLILITRES_PER_M3,
    PROMOTION_ID,
    SalesStar,
    sale_month,
)
from tallyforge.sources.warehouse import Warehouse


def compute_monthly_margin(star: SalesStar, brand: str, run_date: date) -> DataFrame:
    """Compute a brand's volume, revenue, discount, cost and margin per region, product and month.

    The run month is excluded when it is the latest month with sales, because it is still incomplete.
    """
    run_month = run_date.replace(day=1)
    latest_month = scalar_aggregate(star.sales, month_start(F.max("fecha")))
    brand_star = star.of_brand(brand).where(col("fecha").isNotNull())
    totals = brand_star.with_discounts(
        brand_star.totals("region_id", sale_month(), PROMOTION_ID)
    )
    # Keep monetary amounts as decimals until the final cast. Sum discounts in hundredths so they stay exact.
    monthly_totals = totals.groupBy(
        "region_id", "categoria", "nombre_producto", "month"
    ).agg(
        F.sum("tickets").alias("tickets"),
        F.sum("units").alias("units"),
        weighted_mean("precio_base", "tickets").alias("avg_price"),
        (F.sum("millilitres") / MILLILITRES_PER_M3).alias("m3"),
        F.sum("gross").alias("gross"),
        F.sum(col("gross") * col(DISCOUNT)).alias("discount"),
        F.sum(col("units") * col("costo_variable")).alias("cost"),
    )
    gross = col("gross") * 100
    discount = col("discount")
    cost = col("cost") * 100
    amounts = {
        "gross": gross,
        "discount": discount,
        "cost": cost,
        "net": gross - discount,
    }
    amounts["profit"] = amounts["net"] - cost
    return monthly_totals.where(
        (col("month") != run_month) | (latest_month != run_month)
    ).withColumns(
        {
            **{
                name: as_double(hundredths) / 100
                for name, hundredths in amounts.items()
            },
            "discount_pct": percent_of_positive(discount, gross),
            "margin_pct": percent_of_positive(amounts["profit"], amounts["net"]),
        }
    )


def monthly_margin(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    brand: str = OWN_BRAND,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the brand's monthly revenue and margin by region and product as `monthly_sales`."""
    margins = compute_monthly_margin(SalesStar.read(spark, data_dir), brand, run_date)
    return Warehouse(spark, warehouse_dir).replace("monthly_sales", margins)


def average_ticket(
    spark: SparkSession, data_dir: str, *, brand: str = OWN_BRAND
) -> DataFrame:
    """Compute the brand's average sale value at list price, by region and channel."""
    totals = (
        SalesStar.read(spark, data_dir).of_brand(brand).totals("region_id", "canal_id")
    )
    return totals.groupBy("region_id", "canal_id").agg(
        F.sum("tickets").alias("tickets"),
        as_double(F.sum("gross")).alias("revenue"),
        ratio(F.sum("gross"), F.sum("tickets")).alias("avg_ticket"),
    )


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of its category's revenue at list price."""
    revenue = F.sum("gross")
    category_revenue = F.sum(revenue).over(Window.partitionBy("categoria"))
    return (
        SalesStar.read(spark, data_dir)
        .totals()
        .groupBy("categoria", "marca")
        .agg(
            as_double(revenue).alias("revenue"),
            as_double(category_revenue).alias("category_revenue"),
        )
        .withColumn("market_share", ratio("revenue", "category_revenue"))
    )


def monthly_quantity(
    spark: SparkSession, data_dir: str, *, months: int = 18
) -> DataFrame:
    """Return units by category and brand for the latest months, with the change from the previous month with sales."""
    star = SalesStar.read(spark, data_dir).where(col("fecha").isNotNull())
    units = coalesce(F.sum("units"), lit(0))
    monthly_units = (
        star.totals(sale_month())
        .groupBy("categoria", "marca", "month")
        .agg(units.alias("units"))
    )
    prev_units = lag("units").over(
        Window.partitionBy("categoria", "marca").orderBy("month")
    )
    first_month = scalar_aggregate(
        star.sales, add_months(month_start(F.max("fecha")), 1 - months)
    )
    return monthly_units.withColumn("change", col("units") - prev_units).where(
        col("month") >= first_month
    )


def unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts and units for all brands by channel, by category, and by brand within category."""
    keys = ("canal_id", "categoria", "marca")
    breakdown = when(grouping("canal_id") == 0, "channel").when(
        grouping("marca") == 0, "brand"
    )
    return (
        SalesStar.read(spark, data_dir)
        .totals("canal_id")
        .groupingSets([["canal_id"], ["categoria"], ["categoria", "marca"]], *keys)
        .agg(
            breakdown.otherwise("category").alias("breakdown"),
            *(F.sum(c).alias(c) for c in ("tickets", "units")),
        )
        .select("breakdown", *keys, "tickets", "units")
    )
