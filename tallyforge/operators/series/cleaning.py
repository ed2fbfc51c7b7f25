"""Gap filling and outlier handling for time series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    percentile,
    when,
)

from tallyforge.operators.quantiles import iqr_outlier_sign


def filter_by_min_length(
    series_df: DataFrame, keys: Sequence[str], min_length: int
) -> DataFrame:
    """Keep the series with at least `min_length` non-null values, and add that count as `length`."""
    with_length_df = series_df.withColumn(
        "length", count("value").over(Window.partitionBy(*keys)).cast("int")
    )
    return with_length_df.where(col("length") >= min_length)


def fill_missing_periods(
    series_df: DataFrame,
    keys: Sequence[str],
    periods_between: Callable[[Column, Column], Column],
    until: Column | None = None,
) -> DataFrame:
    """Return one row per period from each series' first period to its last, or to `until`.

    For inserted periods, `value` is null and `carried` is forward-filled from the previous row.
    """
    period = col("period")
    day_before_next = date_sub(
        lead(period).over(Window.partitionBy(*keys).orderBy(period)), 1
    )
    bounded_df = series_df.withColumn("_until", period if until is None else until)
    ranges_df = bounded_df.withColumn("_until", coalesce(day_before_next, "_until"))
    return ranges_df.withColumn(
        "_step", explode(periods_between(period, col("_until")))
    ).select(
        *keys,
        col("_step").alias("period"),
        when(col("_step") == period, col("value")).alias("value"),
        col("value").alias("carried"),
    )


def replace_outliers(
    series_df: DataFrame, keys: Sequence[str], decimals: int
) -> DataFrame:
    """Add `is_outlier`, based on each series' IQR fences, and `cleaned`, which replaces outliers with the median.

    Values are scaled by `10**decimals` and rounded before comparison, so a value exactly on a fence is not flagged.
    """
    scale = 10**decimals
    scaled_value = F.round(col("value") * scale)
    quartiles = percentile(scaled_value, [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*keys)
    )
    q1, median, q3 = (col("_quartiles")[i] for i in range(3))
    return (
        series_df.withColumn("_quartiles", quartiles)
        .withColumn("is_outlier", iqr_outlier_sign(scaled_value, q1, q3) != 0)
        .withColumn(
            "cleaned", when(col("is_outlier"), median / scale).otherwise(col("value"))
        )
        .drop("_quartiles")
    )
