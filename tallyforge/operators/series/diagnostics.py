"""Time series diagnostics: autocorrelation, stationarity, seasonality and cross-correlation.

All windows and aggregations are partitioned by the series keys, so each operator shuffles a series once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    regr_sxx,
    regr_sxy,
    regr_syy,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyforge.functions.arithmetic import (
    Z_95,
    null_as_false,
    ratio,
    has_multiple_values,
)
from tallyforge.operators.ordering import with_row_number
from tallyforge.operators.shaping import scalar_aggregate

MAX_LAG = 52
CANDIDATE_SEASONS = (13, 26, 52)

# Critical values at the 5% level: Dickey-Fuller with a constant, and chi-squared for 1 to 10 degrees of freedom.
DICKEY_FULLER_5_PERCENT = -2.86
CHI_SQUARED_5_PERCENT = (
    3.841458821,
    5.991464547,
    7.814727903,
    9.487729037,
    11.070497694,
    12.591587244,
    14.067140449,
    15.507313056,
    16.918977605,
    18.307038053,
)

_ROUNDING_TOLERANCE = 1e-13


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, truncated to the shorter one."""
    products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def first_difference(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace `value` with its difference from the previous row, dropping null differences."""
    diff = col("value") - F.lag("value").over(
        Window.partitionBy(*keys).orderBy("period")
    )
    return series_df.withColumn("value", diff).where(col("value").isNotNull())


def autocorrelation(
    series_df: DataFrame, keys: Sequence[str], max_lag: int = MAX_LAG
) -> DataFrame:
    """Return `acf` and a `significant` flag per series and `lag`, for lags up to half the series' `length`.

    Autocorrelation is undefined for constant series, so they produce no rows.
    """
    series_window = Window.partitionBy(*keys)
    centred_df = series_df.select(
        *keys,
        "period",
        count("*").over(series_window).alias("length"),
        (col("value") - avg("value").over(series_window)).alias("deviation"),
        (F.min("value").over(series_window) < F.max("value").over(series_window)).alias(
            "varies"
        ),
    )
    deviation = col("deviation")
    windowed_df = centred_df.where("varies").withColumns(
        {
            "energy": F.sum(deviation * deviation).over(series_window),
            "following": collect_list(deviation).over(
                series_window.orderBy("period").rowsBetween(1, max_lag)
            ),
        }
    )
    return (
        windowed_df.select(
            *keys,
            "length",
            "energy",
            deviation,
            posexplode("following").alias("offset", "later"),
        )
        .withColumn("lag", col("offset") + 1)
        .where(2 * col("lag") <= col("length"))
        .groupBy(*keys, "length", "lag")
        .agg(ratio(F.sum(deviation * col("later")), F.max("energy")).alias("acf"))
        .withColumn("significant", F.abs("acf") > Z_95 / sqrt("length"))
    )


def with_partial_autocorrelation(acf_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `pacf` to the output of `autocorrelation`, using the Durbin-Levinson recursion."""
    acf = col("by_lag.acf")

    def durbin_levinson_step(state: Column, correlation: Column) -> Column:
        coeffs = state["coefficients"]
        next_coeff = try_divide(
            correlation - _dot(reverse(coeffs), acf), 1 - _dot(coeffs, acf)
        )

        def update_state(new_coeff: Column) -> Column:
            updated_coeffs = zip_with(
                coeffs, reverse(coeffs), lambda a, b: a - new_coeff * b
            )
            return struct(
                array_append(updated_coeffs, new_coeff).alias("coefficients"),
                array_append(state["partial"], new_coeff).alias("partial"),
            )

        # Wrap the new coefficient in a single-element array so that it is evaluated only once.
        return transform(array(next_coeff), update_state)[0]

    empty = array().cast("array<double>")
    pacf = aggregate(
        acf,
        struct(empty.alias("coefficients"), empty.alias("partial")),
        durbin_levinson_step,
    )["partial"]
    arrays_df = acf_df.groupBy(*keys, "length").agg(
        sort_array(collect_list(struct("lag", "acf", "significant"))).alias("by_lag")
    )
    lags_with_pacf = zip_with(
        "by_lag", pacf, lambda row, value: row.withField("pacf", value)
    )
    return arrays_df.select(*keys, "length", inline(lags_with_pacf))


def dickey_fuller(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' `length`, Dickey-Fuller `df_statistic` (null if undefined) and `stationary` flag."""
    lagged_df = series_df.withColumn(
        "before", F.lag("value").over(Window.partitionBy(*keys).orderBy("period"))
    )
    diff = col("value") - col("before")
    prev_value = col("before")
    sxx = regr_sxx(diff, prev_value)
    sxy = regr_sxy(diff, prev_value)
    syy = regr_syy(diff, prev_value)
    rss = syy - ratio(sxy * sxy, sxx)
    is_defined = has_multiple_values(prev_value) & (
        rss > _ROUNDING_TOLERANCE * (sxx + syy)
    )
    statistic = sxy * sqrt(ratio(count(prev_value) - 2, sxx * rss))
    return (
        lagged_df.groupBy(*keys)
        .agg(
            count("*").cast("int").alias("length"),
            when(is_defined, statistic).alias("df_statistic"),
        )
        .withColumn(
            "stationary", null_as_false(col("df_statistic") < DICKEY_FULLER_5_PERCENT)
        )
    )


def diagnose_series(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend `dickey_fuller` with the `ljung_box` statistic, a `white_noise` flag and the seasonal period.

    `season` is the shortest of `CANDIDATE_SEASONS` with significant autocorrelation. It falls back to the
    strongest significant lag, then to 1.
    """
    n, lag, acf, is_significant = (
        col(name) for name in ("length", "lag", "acf", "significant")
    )
    is_tested_lag = lag <= len(CHI_SQUARED_5_PERCENT)
    ljung_box = F.sum(when(is_tested_lag, n * (n + 2) * acf * acf / (n - lag)))
    critical_value = element_at(
        lit(list(CHI_SQUARED_5_PERCENT)), F.max(when(is_tested_lag, lag))
    )
    candidate_season = F.min(when(is_significant & lag.isin(*CANDIDATE_SEASONS), lag))
    strongest_lag = min_by(lag, when(is_significant, struct(-F.abs(acf), lag)))
    acf_stats_df = (
        autocorrelation(series_df, keys)
        .groupBy(*keys)
        .agg(
            ljung_box.alias("ljung_box"),
            (ljung_box <= critical_value).alias("white_noise"),
            coalesce(candidate_season, strongest_lag).alias("season"),
        )
    )
    results_df = dickey_fuller(series_df, keys).join(acf_stats_df, list(keys), "left")
    return results_df.fillna({"white_noise": False, "season": 1})


def decompose(series_df: DataFrame, keys: Sequence[str], season: int) -> DataFrame:
    """Decompose gap-free series into a centred moving average `trend`, a `seasonal` component and a `residual`."""
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("period")
    half_width = season // 2
    endpoint_sum = F.lag("value", half_width).over(ordered_window) + lead(
        "value", half_width
    ).over(ordered_window)
    # For an even period the window has one extra value, so both endpoints get half weight.
    # A missing endpoint makes the trend null.
    correction = endpoint_sum * (0.5 if season % 2 == 0 else 0.0)
    trend_df = series_df.withColumns(
        {
            "_place": row_number().over(ordered_window),
            "trend": (
                F.sum("value").over(ordered_window.rowsBetween(-half_width, half_width))
                - correction
            )
            / season,
        }
    )
    detrended = col("value") - col("trend")
    effect = col("_effect")
    mean_effect = avg(when(col("_place") <= season, effect)).over(series_window)
    return (
        trend_df.withColumn(
            "_effect",
            avg(detrended).over(Window.partitionBy(*keys, col("_place") % season)),
        )
        .withColumn("seasonal", effect - mean_effect)
        .withColumn("residual", detrended - col("seasonal"))
        .drop("_place", "_effect")
    )


def _centred(values: Column) -> Column:
    """Mean-centre an array, scaling by its length so that integer values remain integers."""

    def scale_deviations(total: Column) -> Column:
        return transform(values, lambda value: value * size(values) - total)

    return aggregate(values, lit(0.0), lambda acc, x: acc + x, scale_deviations)


def with_cross_correlation(
    pairs_df: DataFrame, left_col: str, right_col: str, max_lag: int
) -> DataFrame:
    """Add the `correlation` of two equal-length array columns and the `peak_lag` of their cross-correlation.

    A positive lag means that `left_col` lags `right_col`. Both results are null if either array is constant.
    """
    a = col("_a")
    b = col("_b")
    length = size("_a")

    def lag_sort_key(lag: Column) -> Column:
        shifted_a, shifted_b = (
            F.slice(x, greatest(shift, lit(0)) + 1, length)
            for x, shift in ((a, lag), (b, -lag))
        )
        return struct(
            (-F.abs(_dot(shifted_a, shifted_b))).alias("weakness"), lag.alias("lag")
        )

    lag_limit = least(lit(max_lag), floor(length / 2).cast("int"))
    peak_lag = array_min(transform(sequence(-lag_limit, lag_limit), lag_sort_key))[
        "lag"
    ]
    return (
        pairs_df.withColumns(
            {"_a": _centred(col(left_col)), "_b": _centred(col(right_col))}
        )
        .withColumn("correlation", ratio(_dot(a, b), sqrt(_dot(a, a) * _dot(b, b))))
        .withColumn("peak_lag", when(col("correlation").isNotNull(), peak_lag))
        .drop("_a", "_b")
    )


def compare_series(
    series_df: DataFrame, key: str, max_lag: int, decimals: int
) -> DataFrame:
    """Correlate each pair of series over their overlap. Series must be gap-free and end in the same period.

    Returns `<key>_a`, `<key>_b`, the overlap `length`, `correlation`, and the `peak_lag` of their
    cross-correlation. Each series is first collected into an array, so the join produces exactly one row per
    pair. Values are scaled by `10**decimals` and rounded, which keeps ties between lags exact.
    """
    scaled = F.round(col("value") * 10**decimals).alias("units")
    arrays_df = series_df.groupBy(key).agg(
        sort_array(collect_list(struct("period", scaled)))["units"].alias("units")
    )
    indexed_df = with_row_number(arrays_df, "number", [key])

    def with_suffix(suffix: str) -> DataFrame:
        return indexed_df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in indexed_df.columns}
        )

    right_index = explode(sequence(col("number_a") + 1, "last")).alias("number_b")
    left_df = (
        with_suffix("a")
        .withColumn("last", scalar_aggregate(indexed_df, count("*")))
        .where(col("number_a") < col("last"))
    )
    pairs_df = (
        left_df.select("*", right_index)
        .repartition("number_b")
        .join(with_suffix("b"), "number_b")
    )

    length = least(size("units_a"), size("units_b"))
    overlap_df = pairs_df.withColumns(
        {name: F.slice(name, -length, length) for name in ("units_a", "units_b")}
    )
    return with_cross_correlation(overlap_df, "units_a", "units_b", max_lag).select(
        f"{key}_a", f"{key}_b", length.alias("length"), "correlation", "peak_lag"
    )
