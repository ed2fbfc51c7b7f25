"""Customer analytics: lifecycle, frequency, conversion, purchase profiles and segments."""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tallyforge.functions.arithmetic import as_double, percent, ratio
from tallyforge.functions.dates import calendar_month_diff
from tallyforge.operators.joins import add_salt_column
from tallyforge.operators.learning.segmentation import segment
from tallyforge.operators.shaping import scalar_aggregate
from tallyforge.plans.defaults import OWN_BRAND, RUN_DATE
from tallyforge.plans.sales.star import DISCOUNT, SALE_ID, SalesStar, sale_month
from tallyforge.plans.segments import publish_segmentation
from tallyforge.runtime import materialize
from tallyforge.sources.warehouse import Warehouse

SEGMENT_CATEGORICAL_FEATURES = ("ciudad", "top_channel", "top_product")
SALES_PER_TASK, SALES_PER_PIECE = 200_000, 50_000

_PURCHASE_DIMENSIONS = (
    "month",
    "canal_id",
    "producto_id",
    "nombre_producto",
    "categoria",
)


def compute_customer_lifecycles(star: SalesStar, run_date: date) -> DataFrame:
    """Return each customer's first and last purchase of any brand, with tenure and recency as of the run date."""
    purchase_dates = star.sales.groupBy("cliente_id").agg(
        F.min("fecha").alias("first_purchase"), F.max("fecha").alias("last_purchase")
    )
    return (
        star.customers.select("cliente_id", "nombre", "ciudad")
        .join(purchase_dates, "cliente_id", "left")
        .withColumn(
            "tenure_months", calendar_month_diff("first_purchase", lit(run_date))
        )
        .withColumn("recency_days", datediff(lit(run_date), "last_purchase"))
    )


def customer_lifecycle(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's first and last purchase dates, tenure in months and recency in days."""
    return compute_customer_lifecycles(SalesStar.read(spark, data_dir), run_date)


def purchase_frequency(
    spark: SparkSession, data_dir: str, *, brand: str = OWN_BRAND
) -> DataFrame:
    """Rank known customers by their number of purchases of the brand; ties share a rank."""
    star = SalesStar.read(spark, data_dir).of_brand(brand)
    counts = (
        star.distinct_sales("cliente_id")
        .groupBy("cliente_id")
        .agg(count("*").alias("purchases"))
    )
    buyers = star.customers.select("cliente_id", "nombre").join(counts, "cliente_id")
    # Compute ranks per distinct purchase count instead of per customer. N sales yield at most sqrt(2N) distinct
    # counts, which bounds the size of both the unpartitioned window and the broadcast.
    cumulative_buyers = F.sum(count("*")).over(Window.orderBy(desc("purchases")))
    ranks = buyers.groupBy("purchases").agg(
        (cumulative_buyers - count("*") + 1).alias("position")
    )
    return buyers.join(broadcast(ranks), "purchases").select(
        *buyers.columns, "position"
    )


def channel_conversion(
    spark: SparkSession, data_dir: str, *, brand: str = OWN_BRAND
) -> DataFrame:
    """Return the share of all customers who bought the brand, by channel and city."""
    star = SalesStar.read(spark, data_dir).of_brand(brand)
    return (
        star.sales.select("canal_id", "cliente_id")
        .distinct()
        .join(star.customers, "cliente_id", "left")
        .groupBy("canal_id", "ciudad")
        .agg(count("cliente_id").alias("buyers"))
        .withColumn(
            "conversion_rate",
            ratio("buyers", scalar_aggregate(star.customers, count("*"))),
        )
    )


def build_purchase_profiles(star: SalesStar) -> DataFrame:
    """Compute each buyer's frequency, spend, margin, discount use, variety and top channel, product and category.

    Sales are repartitioned by customer, with the partition count scaled to the row count, and pre-aggregated by
    month, channel, product and category. Totals, distinct counts and modes are derived from those aggregates.
    Skewed keys such as the walk-in customer are salted, so only their aggregates end up in a single partition.
    """
    customer_sales = star.sales.where(col("cliente_id").isNotNull())
    num_partitions = max(
        customer_sales.sparkSession.sparkContext.defaultParallelism,
        math.ceil(customer_sales.count() / SALES_PER_TASK),
    )
    salted_sales = add_salt_column(
        customer_sales, "piece", "cliente_id", SALE_ID, SALES_PER_PIECE
    )
    partitioned_star = replace(
        star, sales=salted_sales.repartition(num_partitions, "cliente_id", "piece")
    )
    sales = partitioned_star.priced_sales(
        "cliente_id", "piece", "fecha", "cantidad", "canal_id", "producto_id"
    )
    discount = col(DISCOUNT)
    price = col("precio_base")
    net_price = as_double(price) * (100 - discount) / 100
    line_items = sales.select(
        "*",
        sale_month(),
        (col("cantidad") * price * (100 - discount)).alias("hundredths"),
        when(
            col("cantidad") != 0, percent(net_price - col("costo_variable"), net_price)
        ).alias("margin"),
    )

    def build_grouping_key(dimension: str) -> Column:
        fields = (
            when(lit(name == dimension), col(name)).alias(name)
            for name in _PURCHASE_DIMENSIONS
        )
        return struct(lit(dimension == "month").alias("by_month"), *fields)

    def mask_non_month_rows(name: str) -> Column:
        return when(col("by_month"), col(name))

    # Unlike grouping sets, exploding to one row per dimension preserves the partitioning and avoids a shuffle.
    exploded = line_items.select(
        *line_items.drop(*_PURCHASE_DIMENSIONS).columns,
        inline(array(*map(build_grouping_key, _PURCHASE_DIMENSIONS))),
    )
    additive_aggs = {
        "tickets": count("*"),
        "units": F.sum(mask_non_month_rows("cantidad")),
        "hundredths": F.sum(mask_non_month_rows("hundredths")),
        "discounts": F.sum(mask_non_month_rows(DISCOUNT)),
        "discounted": count_if(mask_non_month_rows(DISCOUNT) > 0),
        "margins": F.sum(mask_non_month_rows("margin")),
        "with_margin": count(mask_non_month_rows("margin")),
    }
    partial_totals = exploded.groupBy(
        "cliente_id", "piece", "by_month", *_PURCHASE_DIMENSIONS
    ).agg(
        *(agg_expr.alias(name) for name, agg_expr in additive_aggs.items()),
        F.min(mask_non_month_rows("fecha")).alias("first_day"),
        F.max(mask_non_month_rows("fecha")).alias("last_day"),
    )
    dimension_totals = (
        partial_totals.repartition(num_partitions, "cliente_id")
        .groupBy("cliente_id", "by_month", *_PURCHASE_DIMENSIONS)
        .agg(
            *(F.sum(name).alias(name) for name in additive_aggs),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )

    def sum_metric(name: str) -> Column:
        return F.sum(mask_non_month_rows(name))

    def get_most_frequent(dimension: str) -> Column:
        return min_by(
            dimension,
            when(col(dimension).isNotNull(), struct(-col("tickets"), dimension)),
        )

    tickets = sum_metric("tickets")
    active_months = count("month")
    billed = as_double(sum_metric("hundredths")) / 100
    return dimension_totals.groupBy("cliente_id").agg(
        tickets.alias("tickets"),
        ratio(tickets, active_months).alias("tickets_per_month"),
        sum_metric("units").alias("units"),
        ratio(sum_metric("units"), active_months).alias("units_per_month"),
        billed.alias("billed"),
        ratio(billed, active_months).alias("billed_per_month"),
        ratio(sum_metric("discounts"), tickets).alias("avg_discount"),
        ratio(sum_metric("margins"), sum_metric("with_margin")).alias("avg_margin"),
        count("canal_id").alias("channels"),
        count("producto_id").alias("products"),
        count("categoria").alias("categories"),
        ratio(datediff(F.max("last_day"), F.min("first_day")), tickets - 1).alias(
            "gap_days"
        ),
        percent(sum_metric("discounted"), tickets).alias("discounted_pct"),
        get_most_frequent("canal_id").alias("top_channel"),
        get_most_frequent("nombre_producto").alias("top_product"),
        get_most_frequent("categoria").alias("top_category"),
    )


def customer_purchase_profile(
    spark: SparkSession, data_dir: str, *, brand: str = OWN_BRAND
) -> DataFrame:
    """Profile each buyer of the brand: frequency, spend, margin, discount use and top channel, product and category."""
    return build_purchase_profiles(SalesStar.read(spark, data_dir).of_brand(brand))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    brand: str = OWN_BRAND,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Segment the brand's buyers by profile and lifecycle, and publish `customer_segments` with its reports."""
    star = SalesStar.read(spark, data_dir)
    lifecycle = compute_customer_lifecycles(star, run_date).select(
        "cliente_id", "tenure_months", "recency_days", "ciudad"
    )
    profile = build_purchase_profiles(star.of_brand(brand)).drop("top_category")
    buyers = materialize(profile.join(lifecycle, "cliente_id", "left"))
    numeric_features = buyers.drop("cliente_id", *SEGMENT_CATEGORICAL_FEATURES).columns
    segmentation = segment(
        buyers, "cliente_id", numeric_features, SEGMENT_CATEGORICAL_FEATURES
    )
    return publish_segmentation(
        Warehouse(spark, warehouse_dir), "customer_segments", segmentation, buyers
    )
