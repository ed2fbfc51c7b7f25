"""Correlations and normality tests over whole tables."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stack,
    stddev_pop,
    when,
)

from tallyforge.functions.arithmetic import (
    as_double,
    null_as_false,
    normal_cdf,
    present,
    ratio,
    has_multiple_values,
    weighted_mean,
)
from tallyforge.operators.quantiles import cumulative_value_counts
from tallyforge.operators.shaping import melt_numeric_columns
from tallyforge.runtime import create_local_df

# Anderson-Darling critical value at the 5% level, for a normal distribution with estimated mean and variance.
ANDERSON_DARLING_5_PERCENT = 0.787
MIN_VALUES_FOR_NORMALITY = 8
_MIN_TAIL_PROBABILITY = 1e-6


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, in both orders, using pairwise complete rows.

    Columns with fewer than two distinct values are excluded. Partial aggregation means only one row
    per task and column pair is shuffled.
    """
    numeric_df = df.select(*(present(name).alias(name) for name in columns))
    stack_args = [
        arg
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
        for arg in (lit(i), lit(j), a, b)
    ]
    stacked = numeric_df.select(
        stack(lit(len(stack_args) // 4), *stack_args).alias("i", "j", "a", "b")
    )
    a = when(col("b").isNotNull(), col("a"))
    b = when(col("a").isNotNull(), col("b"))
    pearson = ratio(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    upper_triangle = stacked.groupBy("i", "j").agg(
        (has_multiple_values("a") & has_multiple_values("b")).alias("informative"),
        count(a).alias("pairs"),
        when(has_multiple_values(a) & has_multiple_values(b), pearson).alias(
            "correlation"
        ),
    )
    name_a, name_b = (lit(list(columns))[col(index)] for index in "ij")
    symmetric_pairs = stack(lit(2), name_a, name_b, name_b, name_a).alias(
        "variable_a", "variable_b"
    )
    return upper_triangle.where("informative").select(
        symmetric_pairs, "pairs", "correlation"
    )


def anderson_darling(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run the Anderson-Darling test, returning `observations`, `statistic` and `is_normal` for each `variable`.

    Tied values share one term, weighted by the sum of their rank weights, so only distinct values are sorted.
    """
    value_counts = cumulative_value_counts(
        melt_numeric_columns(df, columns, "variable"), "value", ["variable"]
    )
    mean, mean_square = (
        weighted_mean(col("value") ** power, "rows") for power in (1, 2)
    )
    sd = sqrt((mean_square - mean * mean) * ratio(F.sum("rows"), F.sum("rows") - 1))
    moments = value_counts.groupBy("variable").agg(
        mean.alias("mean"), when(has_multiple_values("value"), sd).alias("sd")
    )
    tie_count = as_double("rows")
    n = as_double("rows_total")
    rank_weight = (2 * col("rows_running") - tie_count) / n
    clipped_cdf = least(
        greatest("cdf", lit(_MIN_TAIL_PROBABILITY)), lit(1 - _MIN_TAIL_PROBABILITY)
    )
    term = -tie_count * (
        1 + rank_weight * log(clipped_cdf) + (2 - rank_weight) * log1p(-clipped_cdf)
    )
    is_testable = col("z").isNotNull() & (n >= MIN_VALUES_FOR_NORMALITY)
    statistics = (
        value_counts.join(broadcast(moments), "variable")
        .withColumn("z", ratio(col("value") - col("mean"), "sd"))
        .withColumn("cdf", normal_cdf(col("z")))
        .groupBy("variable")
        .agg(
            F.sum("rows").alias("observations"),
            F.sum(when(is_testable, term)).alias("statistic"),
        )
    )
    n_obs = as_double("observations")
    critical_value = ratio(
        ANDERSON_DARLING_5_PERCENT * n_obs * n_obs, n_obs * n_obs + 4 * n_obs - 25
    )
    variables = create_local_df(
        df.sparkSession, [(name,) for name in columns], "variable string"
    )
    results = variables.join(statistics, "variable", "left").fillna(0, ["observations"])
    return results.withColumn(
        "is_normal", null_as_false(col("statistic") < critical_value)
    )


def with_process_capability(
    summaries: DataFrame, lower_limit: Column, upper_limit: Column
) -> DataFrame:
    """Add process capability indices to a `box_summary` result; null for a process with no variation.

    `cp` is the specification width divided by six standard deviations, and `cpk` is the one-sided index for the
    nearer limit. `sigma_level` is the number of standard deviations from the mean to that limit, clipped to [0, 6].
    """
    mean = col("mean")
    sd = when(
        (col("minimum") < col("maximum")) & (lower_limit < upper_limit), col("sd")
    )
    sigmas = ratio(least(mean - lower_limit, upper_limit - mean), sd)
    level = when(sigmas < 0, 0.0).when(sigmas > 6, 6.0).otherwise(sigmas)
    return summaries.withColumns(
        {
            "cp": ratio(upper_limit - lower_limit, 6 * sd),
            "cpk": sigmas / 3,
            "sigma_level": level,
        }
    )
