"""The sales star schema and the base aggregates for sales reports."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tallyforge.functions import ColumnLike
from tallyforge.functions.arithmetic import as_double
from tallyforge.functions.dates import month_start
from tallyforge.operators.joins import lookup_join
from tallyforge.sources.tables import read_table

SALE_ID = "venta_id"
PRICE_ID = "historico_precio_id"
PROMOTION_ID = "promocion_id"
DISCOUNT = "descuento_porcentaje"
MILLILITRES_PER_M3 = 1_000_000


@dataclass(frozen=True)
class SalesStar:
    """The raw sales fact table, including duplicates, with its price history, promotion and customer dimensions."""

    sales: DataFrame
    prices: DataFrame
    promotions: DataFrame
    customers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SalesStar":
        """Read the four raw tables."""
        table_names = ("ventas", "historico_precios", "promociones", "clientes")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def of_brand(self, brand: str) -> "SalesStar":
        """Filter to one brand before deduplication, so only that brand's sales are shuffled."""
        prices = self.prices.where(col("marca") == brand)
        sales = lookup_join(
            self.sales, prices.select(PRICE_ID), PRICE_ID, SALE_ID, "left_semi"
        )
        return replace(self, sales=sales, prices=prices)

    def where(self, condition: Column) -> "SalesStar":
        """Return a copy with sales filtered by `condition`."""
        return replace(self, sales=self.sales.where(condition))

    def distinct_sales(self, *columns: ColumnLike) -> DataFrame:
        """Select `venta_id` and the given columns, deduplicated. Rows with the same ID are exact duplicates."""
        return self.sales.select(SALE_ID, *columns).distinct()

    def priced_sales(self, *columns: ColumnLike) -> DataFrame:
        """Join `distinct_sales` to the price version used at checkout and the discount (see `with_discounts`)."""
        sales_df = self.distinct_sales(PRICE_ID, PROMOTION_ID, *columns)
        priced_df = lookup_join(
            sales_df, self.prices.drop("producto_id"), PRICE_ID, SALE_ID
        )
        discounts_df = self.promotions.select(PROMOTION_ID, DISCOUNT)
        return lookup_join(priced_df, discounts_df, PROMOTION_ID, SALE_ID).fillna(
            0, [DISCOUNT]
        )

    def with_discounts(self, totals_df: DataFrame) -> DataFrame:
        """Add each promotion's `descuento_porcentaje` to `totals_df`, ignoring promotion dates and defaulting to 0."""
        discounts_df = self.promotions.select(PROMOTION_ID, DISCOUNT)
        return lookup_join(totals_df, discounts_df, PROMOTION_ID, PRICE_ID).fillna(
            0, [DISCOUNT]
        )

    def totals(self, *group_cols: ColumnLike) -> DataFrame:
        """Aggregate `tickets`, `units`, `gross` and `millilitres` by `group_cols` and price version.

        The result includes the price version's columns. Sales are pre-aggregated to integer sums, so the row count
        for the joins and decimal arithmetic is bounded by the number of dates and the size of the product catalogue.
        """
        sales_df = self.distinct_sales("cantidad", PRICE_ID, *group_cols)
        group_keys = sales_df.drop(SALE_ID, "cantidad").columns
        totals_df = sales_df.groupBy(*group_keys).agg(
            count("*").alias("tickets"),
            F.sum("cantidad").alias("units"),
            xxhash64(*group_keys).alias("_cell"),
        )
        return (
            lookup_join(totals_df, self.prices.drop("producto_id"), PRICE_ID, "_cell")
            .drop("_cell")
            .withColumns(
                {
                    "gross": col("units") * col("precio_base"),
                    "millilitres": as_double("units")
                    * col("volumen_ml_base")
                    * col("unidades_caja_base"),
                }
            )
        )


def sale_month() -> Column:
    """Truncate the sale date to the first day of its month, aliased as `month`."""
    return month_start("fecha").alias("month")
