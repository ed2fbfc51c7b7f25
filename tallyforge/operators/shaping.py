"""Filtering, reshaping and percent-of-total helpers shared by reports."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, inline, lit, struct

from tallyforge.functions import ColumnLike, as_column
from tallyforge.functions.arithmetic import case_when, percent, present

ALL = "All"


def passes_filters(
    filters: Iterable[tuple[ColumnLike, str | None]],
    date_col: str,
    first_day: date | None,
    last_day: date | None,
) -> Column:
    """Build a predicate from equality filters and an inclusive date range. 'All' or None disables a filter."""
    conditions = [
        as_column(column) == value
        for column, value in filters
        if value not in (ALL, None)
    ]
    conditions += [col(date_col) >= first_day] if first_day else []
    conditions += [col(date_col) <= last_day] if last_day else []
    return reduce(and_, conditions, lit(True))


def apply_filters(
    df: DataFrame,
    filters: Mapping[str, str | None],
    date_col: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Filter rows by a mapping of column names to values and an optional inclusive date range."""
    return df.where(passes_filters(filters.items(), date_col, first_day, last_day))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns` (default: all). Unlike `dropna`, this is pushed down to Parquet."""
    return df.where(
        reduce(and_, (col(name).isNotNull() for name in columns or df.columns))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator expression that emits one row per named variant, so several breakdowns share one scan."""
    structs = [
        struct(
            lit(variant).alias(label_col),
            *(value.alias(name) for name, value in columns.items())
        )
        for variant, columns in variants.items()
    ]
    return inline(array(*structs))


def melt_numeric_columns(
    df: DataFrame, columns: Sequence[str], label_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `label_col` (the column name) and `value`, converting NaN to null."""
    return df.select(
        *keep,
        explode_variants(
            label_col, {name: {"value": present(name)} for name in columns}
        )
    )


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery that can be used with any other DataFrame."""
    return df.agg(agg_expr).scalar()


def group_shares(df: DataFrame, *group_cols: ColumnLike) -> DataFrame:
    """Return the row count (`rows`) and percent of total (`share_pct`) for each group, including null keys."""
    counts = df.groupBy(*group_cols).agg(count("*").alias("rows"))
    return counts.withColumn(
        "share_pct", percent("rows", scalar_aggregate(counts, F.sum("rows")))
    )


def equal_width_bands(
    df: DataFrame, columns: Sequence[str], num_bands: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `attribute` and bin the finite values, adding a 1-based `band` and its inclusive `upper_edge`."""
    values = melt_numeric_columns(df, columns, "attribute", keep).where(
        F.abs("value") < math.inf
    )
    ranges = values.groupBy("attribute").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    offset = col("value") - col("low")
    value_range = col("high") - col("low")
    # Cross-multiply instead of dividing, so an integer exactly on a boundary stays in the lower band.
    band = case_when(
        ((num_bands * offset <= i * value_range, i) for i in range(1, num_bands)),
        num_bands,
    )
    banded = values.join(broadcast(ranges), "attribute").withColumn("band", band)
    return banded.withColumn(
        "upper_edge", col("low") + col("band") * value_range / num_bands
    ).drop("low", "high")
