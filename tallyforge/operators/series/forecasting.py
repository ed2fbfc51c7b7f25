"""Fit one forecasting model per series, in parallel across the cluster.

A series that fails to fit produces no rows and does not affect the others; jobs publish the missing keys.
"""

import logging
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    collect_list,
    cos,
    greatest,
    lag,
    lit,
    make_date,
    month,
    sin,
    sort_array,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyforge.functions.arithmetic import Z_95, as_double, ratio
from tallyforge.functions.dates import calendar_month_diff, month_sequence
from tallyforge.operators.metrics import regression_metrics
from tallyforge.operators.series.cleaning import (
    filter_by_min_length,
    fill_missing_periods,
)
from tallyforge.operators.series.models import Fit, holt_winters

MONTHS_PER_YEAR = 12
YEARLY_HARMONICS = 3
RIDGE_PENALTY = 1.0

log = logging.getLogger(__name__)


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema.fields, *StructType.fromDDL(fields_ddl).fields])


def _skip_on_error(
    fit: Callable[[pd.DataFrame], pd.DataFrame],
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def fit_or_skip(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        try:
            with np.errstate(over="raise", invalid="raise", divide="raise"):
                return fit(pdf.sort_values("period", ignore_index=True))
        except (ArithmeticError, ValueError) as error:
            log.warning("no model for series %s: %s", key, error)
            return pd.DataFrame()

    return fit_or_skip


def fit_each_series(
    series_df: DataFrame,
    keys: Sequence[str],
    fit: Callable[[pd.DataFrame], pd.DataFrame],
    keep_cols: Sequence[str],
    fields_ddl: str,
) -> DataFrame:
    """Apply `fit` to each series, sorted by `period`. `fit` must return `keep_cols` plus the fields in `fields_ddl`."""
    # Series are small but expensive to fit, so repartition explicitly to stop AQE from coalescing them into one task.
    partitioned_df = series_df.repartition(
        series_df.sparkSession.sparkContext.defaultParallelism, *keys
    )
    return partitioned_df.groupBy(*keys).applyInPandas(
        _skip_on_error(fit), _extend_schema(series_df.select(*keep_cols), fields_ddl)
    )


def forecast_series(
    series_df: DataFrame,
    keys: Sequence[str],
    model: Callable[..., Fit],
    add_periods: Callable[[Column, Column], Column],
    **model_params: Column | int | bool,
) -> DataFrame:
    """Fit `model(values, **model_params)` to each series. A parameter may be a column that varies by series.

    Returns the keys, `period`, `step`, `actual`, `estimate`, `lower` and `upper`. Steps up to 0 are the
    history with its one-step-ahead fitted values. Steps from 1 are forecasts with 95% prediction intervals,
    for the period `add_periods(last period, step)`.
    """
    keys, param_names = list(keys), list(model_params)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy(float)
        fitted, forecast, standard_errors = model(
            values, **{name: pdf[name][0].item() for name in param_names}
        )
        if not np.isfinite(forecast + standard_errors).all():
            raise ValueError("the forecast is not finite")
        n_obs, horizon = len(values), len(forecast)
        return (
            pdf[[*keys, "period"]]
            .iloc[np.r_[:n_obs, [n_obs - 1] * horizon]]
            .assign(
                step=np.arange(1 - n_obs, horizon + 1),
                actual=np.r_[values, np.full(horizon, np.nan)],
                estimate=np.r_[fitted, forecast],
                margin=np.r_[np.full(n_obs, np.nan), Z_95 * standard_errors],
            )
        )

    param_cols = [lit(value).alias(name) for name, value in model_params.items()]
    schema = _extend_schema(
        series_df.select(*keys, "period"),
        "step int, actual double, estimate double, margin double",
    )
    input_df = series_df.select(*keys, "period", as_double("value"), *param_cols)
    forecast_df = input_df.groupBy(*keys).applyInPandas(_skip_on_error(fit), schema)
    return _with_bounds(
        forecast_df.withColumn(
            "period", add_periods(col("period"), greatest("step", lit(0)))
        )
    )


def _with_bounds(forecast_df: DataFrame) -> DataFrame:
    estimate = col("estimate")
    margin = col("margin")
    return forecast_df.withColumns(
        {"lower": estimate - margin, "upper": estimate + margin}
    ).drop("margin")


def clip_forecasts(
    forecast_df: DataFrame, lowest: float = -math.inf, highest: float = math.inf
) -> DataFrame:
    """Clip estimates and their prediction intervals to the metric's valid range."""

    def clip(value: Column) -> Column:
        return (
            when(value < lowest, lowest).when(value > highest, highest).otherwise(value)
        )

    return forecast_df.withColumns(
        {name: clip(col(name)) for name in ("estimate", "lower", "upper")}
    )


def forecast_monthly(
    series_df: DataFrame, keys: Sequence[str], horizon: int, fewest_values: int = 2
) -> DataFrame:
    """Forecast monthly series with Holt-Winters smoothing.

    `seasonal` flags the series fitted with a seasonal component, which requires two years of observations.
    Missing months are kept as nulls so that the seasonal component stays aligned with the calendar.
    """
    monthly_df = filter_by_min_length(
        fill_missing_periods(series_df, keys, month_sequence), keys, fewest_values
    )
    flagged_df = monthly_df.withColumn("seasonal", col("length") >= 2 * MONTHS_PER_YEAR)
    season = when(col("seasonal"), MONTHS_PER_YEAR).otherwise(1)
    forecast_df = forecast_series(
        flagged_df,
        [*keys, "seasonal"],
        holt_winters,
        add_months,
        horizon=horizon,
        season=season,
    )
    return forecast_df.where(col("step") > 0)


def holdout_forecast(
    series_df: DataFrame,
    keys: Sequence[str],
    train_size: Column,
    model: Callable[..., Fit],
    **model_params: Column | int,
) -> DataFrame:
    """Train on the first `train_size` rows of each series and forecast the remaining rows.

    Returns the columns of `forecast_series`; forecast steps have the period and value of the held-out rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("period"))
    indexed_df = series_df.withColumn("step", row_number - train_size)
    indexed_df = indexed_df.withColumn(
        "held_out", F.max("step").over(Window.partitionBy(*keys))
    )
    train_df = indexed_df.where((col("step") <= 0) & (col("held_out") > 0))
    forecast_df = forecast_series(
        train_df,
        keys,
        model,
        lambda period, _: period,
        horizon=col("held_out"),
        **model_params,
    )
    actuals_df = indexed_df.select(
        *keys, "step", "period", as_double("value").alias("actual")
    )
    return actuals_df.join(forecast_df.drop("period", "actual"), [*keys, "step"])


def forecast_errors(forecast_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' `actual` and `estimate` arrays, the `mean` of its actuals, and its error metrics.

    `mase` scales the MAE by that of a naive forecast, which repeats the previous actual value.
    """
    scored_df = forecast_df.where(
        col("actual").isNotNull() & col("estimate").isNotNull()
    )
    naive_error = F.abs(
        col("actual") - lag("actual").over(Window.partitionBy(*keys).orderBy("period"))
    )
    sorted_rows = sort_array(collect_list(struct("period", "actual", "estimate")))
    metrics = regression_metrics("actual", "estimate")
    return (
        scored_df.withColumn("naive_miss", naive_error)
        .groupBy(*keys)
        .agg(
            sorted_rows["actual"].alias("actual"),
            sorted_rows["estimate"].alias("estimate"),
            avg("actual").alias("mean"),
            *metrics.values(),
            ratio(metrics["mae"], avg("naive_miss")).alias("mase"),
        )
    )


def fit_monthly_regression(
    series_df: DataFrame, keys: Sequence[str], regressors: Sequence[str]
) -> DataFrame:
    """Regress monthly series on trend, yearly seasonality and `regressors`; add `estimate`, `lower` and `upper`.

    Each series' ridge regression is trained on rows with a non-null `value` and scores all rows, so the input
    can include any number of future scenarios. Missing regressor values are imputed with the mean.
    """
    series_window = Window.partitionBy(*keys)

    def standardise(feature: Column, min_scale: Callable[[Column], Column]) -> Column:
        train_value = when(col("value").isNotNull(), as_double(feature))
        mean = avg(train_value).over(series_window)
        return ratio(
            feature - mean,
            greatest(stddev_pop(train_value).over(series_window), min_scale(mean)),
            0,
        )

    month_index = calendar_month_diff(make_date(lit(2000), lit(1), lit(1)), "period")
    angle = month("period") * (2 * math.pi / MONTHS_PER_YEAR)
    features = [
        standardise(month_index, lambda _: lit(1.0)),
        *(
            trig_fn(k * angle) / k
            for k in range(1, YEARLY_HARMONICS + 1)
            for trig_fn in (sin, cos)
        ),
        # Without a minimum scale, a small change in a near-constant regressor would produce a huge z-score.
        *(
            standardise(col(name), lambda mean: greatest(F.abs(mean) / 10, lit(1.0)))
            for name in regressors
        ),
    ]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy(float)
        train_mask = ~np.isnan(values)
        design = np.stack(pdf["_terms"])
        design = design - design[train_mask].mean(axis=0)
        x = design[train_mask]
        y = values[train_mask]
        intercept = values[train_mask].mean()
        inverse = np.linalg.inv(x.T @ x + RIDGE_PENALTY * np.eye(x.shape[1]))
        estimate = intercept + design @ inverse @ x.T @ (y - intercept)
        leverage = 1 / len(y) + np.einsum("ij,jk,ik->i", design, inverse, design)
        variance = np.sum((y - estimate[train_mask]) ** 2) / max(
            len(y) - leverage[train_mask].sum(), 1
        )
        return pdf.drop(columns="_terms").assign(
            estimate=estimate, margin=Z_95 * np.sqrt(variance * (1 + leverage))
        )

    features_df = series_df.withColumn("_terms", array(*features))
    return _with_bounds(
        fit_each_series(
            features_df, keys, fit, series_df.columns, "estimate double, margin double"
        )
    )
