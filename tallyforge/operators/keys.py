"""Deduplication to one row per key.

These operators use aggregations rather than window functions. Each task partially aggregates its own rows, so
even a heavily skewed key sends only one row per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`. Nulls are not filled from later rows."""
    return _select_row_by_key(df, keys, order_by, min_by)


def last_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_by_key(df, keys, order_by, max_by)


def _select_row_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*df.columns)
