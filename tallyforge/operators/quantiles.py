"""Exact quantiles for groups of any size, and IQR-based outlier detection."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tallyforge.functions import ColumnLike, as_column
from tallyforge.functions.arithmetic import (
    as_double,
    case_when,
    as_indicator,
    present,
    ratio,
    has_multiple_values,
    weighted_mean,
)
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_running_totals
from tallyforge.operators.shaping import melt_numeric_columns
from tallyforge.runtime import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}
MEDIAN = {"median": 0.5}
SKETCH_ERROR = 0.0005
# Floating-point error can push a ratio that lies exactly on an IQR fence outside it.
FENCE_TOLERANCE = 1e-9


def cumulative_value_counts(
    df: DataFrame, value: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per group and distinct `value`.

    Returns the count as `rows`, the cumulative count as `rows_running` and the group total as `rows_total`.
    """
    values_df = df.select(*by, present(value).alias("value")).where(
        col("value").isNotNull()
    )
    counts_df = values_df.groupBy(*by, "value").agg(count("*").alias("rows"))
    return with_running_totals(counts_df, ["rows"], ["value"], by)


def _quantile(probability: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile over `cumulative_value_counts` output."""
    cum_count = col("rows_running")
    index = (col("rows_total") - 1) * probability

    def value_at(rank: Column) -> Column:
        return F.max(
            when((cum_count - col("rows") <= rank) & (rank < cum_count), col("value"))
        )

    lower = value_at(floor(index))
    upper = value_at(ceil(index))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(index % 1)
    )


def exact_quantiles(
    df: DataFrame,
    value: ColumnLike,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's `observations` count and one linearly interpolated quantile per named probability.

    The results match Spark's `percentile`, without holding all of a group's distinct values in the memory
    of a single task. Null and NaN values are ignored.
    """
    quantiles = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        cumulative_value_counts(df, value, by)
        .groupBy(*by)
        .agg(F.sum("rows").alias("observations"), *quantiles)
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> dict[str, dict[str, float | None]]:
    """Compute exact quantiles of high-cardinality columns, which must have no missing values.

    `approxQuantile` first finds an interval around each quantile. Values outside the intervals are clipped to
    their bounds, which preserves the ranks inside them, so the exact pass shuffles only a small fraction of the rows.
    """
    quantiles = {name: dict.fromkeys(probabilities) for name in columns}
    row_count = df.count()
    if not row_count:
        return quantiles
    margin = 2 * SKETCH_ERROR + 2 / row_count
    bound_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(probabilities.values())
        for offset in (-margin, margin)
    ]

    def clip_to_intervals(name: str, bounds: list[float]) -> Column:
        value = col(name)
        intervals = list(batched(bounds, 2))
        return case_when(
            (
                (value >= low, least(value, lit(high)))
                for low, high in reversed(intervals)
            ),
            bounds[0],
        )

    column_bounds = zip(
        columns, df.approxQuantile(list(columns), bound_probs, SKETCH_ERROR)
    )
    clipped_df = df.select(
        *(clip_to_intervals(name, bounds).alias(name) for name, bounds in column_bounds)
    )
    for row in exact_quantiles(
        melt_numeric_columns(clipped_df, columns, "column"),
        "value",
        probabilities,
        by=["column"],
    ).collect():
        quantiles[row["column"]] = {name: row[name] for name in probabilities}
    return quantiles


def iqr_outlier_sign(
    value: ColumnLike,
    q1: Column,
    q3: Column,
    multiplier: float = 1.5,
    slack: float = 0.0,
) -> Column:
    """Return -1 or 1 if the value is more than `multiplier * IQR + slack` below Q1 or above Q3, otherwise 0."""
    value = as_column(value)
    margin = multiplier * (q3 - q1) + slack
    return (value > q3 + margin).cast("int") - (value < q1 - margin).cast("int")


def box_summary(df: DataFrame, value: ColumnLike, by: Sequence[str]) -> DataFrame:
    """Return exact box plot statistics, outlier counts and moments per group, including groups with null keys.

    `sd`, `skewness` and excess `kurtosis` are the standard sample estimates, and are null where undefined.
    """
    counts_df = cumulative_value_counts(df, value, by).withColumn("_box", struct(*by))
    stats_df = counts_df.groupBy("_box").agg(
        F.sum("rows").alias("observations"),
        F.min("value").alias("minimum"),
        *(
            _quantile(probability).alias(name)
            for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
        ),
        F.max("value").alias("maximum"),
        weighted_mean("value", "rows").alias("mean"),
    )
    row_count = col("rows")
    outlier_sign = iqr_outlier_sign(
        "value", col("q1"), col("q3"), slack=FENCE_TOLERANCE
    )
    n = as_double(F.sum(row_count))
    m2, m3, m4 = (
        weighted_mean((col("value") - col("mean")) ** power, row_count)
        for power in (2, 3, 4)
    )
    skewness = ratio(ratio(m3, m2**1.5) * sqrt(n * (n - 1)), n - 2)
    kurtosis = ratio(
        ((n + 1) * ratio(m4, m2**2) - 3 * (n - 1)) * (n - 1), (n - 2) * (n - 3)
    )
    return (
        lookup_join(counts_df, materialize(stats_df), "_box", spread_by="value")
        .groupBy(*by, *stats_df.columns[1:])
        .agg(
            sqrt(ratio(m2 * n, n - 1)).alias("sd"),
            when(has_multiple_values("value"), skewness).alias("skewness"),
            when(has_multiple_values("value"), kurtosis).alias("kurtosis"),
            F.sum(row_count * as_indicator(outlier_sign < 0)).alias("low_outliers"),
            F.sum(row_count * as_indicator(outlier_sign > 0)).alias("high_outliers"),
        )
    )
