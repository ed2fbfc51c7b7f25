"""Effective prices and active promotions per sale, and price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lag, lit, month, when

from tallyforge.functions.arithmetic import (
    as_indicator,
    null_as_false,
    midpoint_change,
    weighted_mean,
)
from tallyforge.operators.joins import asof_join, explode_periods_to_days, lookup_join
from tallyforge.plans.defaults import OWN_BRAND
from tallyforge.plans.sales.star import (
    DISCOUNT,
    PRICE_ID,
    PROMOTION_ID,
    SALE_ID,
    SalesStar,
    sale_month,
)
from tallyforge.runtime import materialize

MIN_PRICE_CHANGE = 0.0001


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the price version effective on each sale's date, and flag sales that recorded a different one."""
    star = SalesStar.read(spark, data_dir)
    sales = star.distinct_sales("producto_id", "fecha", PRICE_ID)
    price_id = col(PRICE_ID).alias("price_id")
    versions = star.prices.select(
        "producto_id", "fecha_actualizacion", "precio_base", price_id
    )
    priced_sales = asof_join(
        sales,
        versions,
        "producto_id",
        "fecha",
        "fecha_actualizacion",
        "price_id",
        spread_by=SALE_ID,
    )
    is_mismatch = when(
        col("price_id").isNotNull(), ~col("price_id").eqNullSafe(col(PRICE_ID))
    )
    return priced_sales.select(
        SALE_ID, "price_id", "precio_base", is_mismatch.alias("differs")
    )


def running_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean discount of promotions active at each sale, and whether the applied one was active."""
    star = SalesStar.read(spark, data_dir)
    daily_promotions = (
        explode_periods_to_days(
            star.promotions, "fecha_inicio", "fecha_fin", star.sales, "fecha"
        )
        .groupBy("fecha")
        .agg(count("*").alias("running"), avg(DISCOUNT).alias("avg_discount"))
    )
    enriched_sales = lookup_join(
        star.distinct_sales("fecha", PROMOTION_ID),
        materialize(daily_promotions),
        "fecha",
        SALE_ID,
    )
    periods = star.promotions.select(PROMOTION_ID, "fecha_inicio", "fecha_fin")
    is_active = null_as_false(
        col("fecha").between(col("fecha_inicio"), col("fecha_fin"))
    )
    return lookup_join(enriched_sales, periods, PROMOTION_ID, SALE_ID).select(
        SALE_ID,
        coalesce("running", lit(0)).alias("running"),
        "avg_discount",
        when(col(PROMOTION_ID).isNotNull(), is_active).alias("used_is_running"),
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pricing features for each priced sale: product, list price, month of year and a purchase indicator."""
    sales = SalesStar.read(spark, data_dir).priced_sales(
        "producto_id", "fecha", "cantidad"
    )
    return sales.where(col("precio_base").isNotNull()).select(
        SALE_ID,
        "producto_id",
        "categoria",
        "marca",
        "precio_base",
        DISCOUNT,
        month("fecha").alias("month_of_year"),
        as_indicator(col("cantidad") > 0).alias("purchase"),
    )


def aggregate_monthly_product_sales(star: SalesStar) -> DataFrame:
    """Aggregate the mean list `price` and `units` sold per product and month with sales."""
    filtered_star = star.where(
        col("fecha").isNotNull() & col("producto_id").isNotNull()
    )
    return (
        filtered_star.totals("producto_id", sale_month())
        .groupBy("producto_id", "month")
        .agg(
            weighted_mean("precio_base", "tickets").alias("price"),
            F.sum("units").alias("units"),
        )
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, *, brand: str = OWN_BRAND
) -> DataFrame:
    """Compute the arc elasticity of demand between a product's consecutive months with sales.

    Elasticity is null when the price changes by less than `MIN_PRICE_CHANGE`, since the ratio would be noise.
    """
    product_window = Window.partitionBy("producto_id").orderBy("month")
    lagged_sales = aggregate_monthly_product_sales(
        SalesStar.read(spark, data_dir).of_brand(brand)
    ).select(
        "producto_id",
        "month",
        lag("price").over(product_window).alias("prev_price"),
        "price",
        lag("units").over(product_window).alias("prev_units"),
        "units",
    )
    units_change = midpoint_change("units", "prev_units")
    price_change = midpoint_change("price", "prev_price")
    elasticity = when(
        F.abs(price_change) >= MIN_PRICE_CHANGE, units_change / price_change
    )
    return lagged_sales.dropna().withColumns(
        {"units_change_pct": 100 * units_change, "elasticity": elasticity}
    )
