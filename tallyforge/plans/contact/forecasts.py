"""CSAT and SLA forecasts, and stationarity tests for weekly time series."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, stddev_pop, when

from tallyforge.functions.arithmetic import Z_95
from tallyforge.functions.dates import add_weeks
from tallyforge.operators.series.arima_search import augmented_dickey_fuller
from tallyforge.operators.series.cleaning import filter_by_min_length
from tallyforge.operators.series.diagnostics import dickey_fuller, first_difference
from tallyforge.operators.series.forecasting import (
    clip_forecasts,
    forecast_errors,
    forecast_series,
    holdout_forecast,
    forecast_monthly,
)
from tallyforge.operators.series.models import (
    MA_ONLY_ORDERS,
    holt_winters,
    seasonal_arima,
)
from tallyforge.operators.shaping import (
    melt_numeric_columns,
    union_by_name,
    drop_null_rows,
)
from tallyforge.plans.contact.cases import RATING, csat_pct, read_cases, sla_pct
from tallyforge.plans.contact.reports import read_routed_cases
from tallyforge.plans.failures import publish_failures
from tallyforge.plans.people.overtime import (
    replace_overtime_outliers,
    aggregate_weekly_overtime,
)
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.warehouse import Warehouse

KEYS = ["market"]
FORECAST_MONTHS = 5
FORECAST_WEEKS = 10
WEEKS_PER_MONTH, WEEKS_PER_QUARTER = 4, 13
MIN_WEEKS_FOR_ARIMA = 20
MIN_WEEKS_TO_TEST = 10


def kpi_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast monthly CSAT and SLA five months ahead, in wide format.

    Measures with insufficient history or a failed fit are written to `kpi_forecast_failures`.
    """
    monthly_kpis = (
        read_routed_cases(spark, data_dir)
        .groupBy(col("month").alias("period"))
        .agg(coalesce(csat_pct(), lit(0.0)).alias("csat"), sla_pct().alias("sla"))
    )
    series = materialize(
        melt_numeric_columns(monthly_kpis, ["csat", "sla"], "measure", keep=["period"])
    )
    forecasts = materialize(
        clip_forecasts(
            forecast_monthly(series, ["measure"], FORECAST_MONTHS), 0.0, 100.0
        )
    )
    publish_failures(
        Warehouse(spark, warehouse_dir), "kpi_forecast", series, forecasts, ["measure"]
    )

    def pivot_measure(measure: str, column: str) -> Column:
        return F.max(when(col("measure") == measure, col(column)))

    suffixes = {"estimate": "", "lower": "_lower", "upper": "_upper"}
    columns = [
        pivot_measure(measure, name).alias(measure + suffix)
        for measure in ("csat", "sla")
        for name, suffix in suffixes.items()
    ]
    return forecasts.groupBy(col("period").alias("month"), "seasonal").agg(*columns)


def weekly_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoters as a percentage of rated cases per market and week. Weeks start on Sunday."""
    rated_cases = drop_null_rows(
        read_cases(spark, data_dir), "case_date", *KEYS, RATING
    )
    return rated_cases.groupBy(*KEYS, col("week_start").alias("period")).agg(
        csat_pct().alias("value")
    )


def csat_arima_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast weekly CSAT per market ten weeks ahead using ARIMA (0,1,1)(0,1,1) with monthly seasonality.

    Writes the forecasts to `csat_forecast` and stationarity tests of each series and its first difference to
    `csat_stationarity`. `csat_forecast_errors` holds the holdout errors from training on the first 60% of weeks
    and testing on the last 40%. Markets whose fit failed are written to `csat_forecast_failures`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    series = materialize(
        filter_by_min_length(weekly_csat(spark, data_dir), KEYS, MIN_WEEKS_FOR_ARIMA)
    )
    model = partial(
        seasonal_arima, season=WEEKS_PER_MONTH, differenced=True, terms=MA_ONLY_ORDERS
    )
    predictions = forecast_series(
        series, KEYS, model, add_weeks, horizon=FORECAST_WEEKS
    )
    forecasts = predictions.where(col("step") > 0).select(
        *KEYS,
        col("period").alias("week_start"),
        "step",
        col("estimate").alias("forecast"),
        "lower",
        "upper",
    )
    series_by_form = {
        "level": series,
        "first difference": first_difference(series, KEYS),
    }
    combined_series = union_by_name(
        df.withColumn("form", lit(form)) for form, df in series_by_form.items()
    )
    holdout = holdout_forecast(
        series, KEYS, floor(col("length") * 3 / 5).cast("int"), model
    )
    errors = forecast_errors(holdout.where(col("step") > 0), KEYS).select(
        *KEYS, "mae", "rmse"
    )
    saved_forecasts, *_ = run_concurrently(
        spark,
        [
            lambda: warehouse.replace("csat_forecast", forecasts),
            lambda: warehouse.replace(
                "csat_stationarity", dickey_fuller(combined_series, [*KEYS, "form"])
            ),
            lambda: warehouse.replace("csat_forecast_errors", errors),
        ],
    )
    publish_failures(warehouse, "csat_forecast", series, saved_forecasts, KEYS)
    return saved_forecasts


def weekly_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each weekly CSAT and overtime series, and its first difference, for a unit root.

    Uses the augmented Dickey-Fuller test with the lag order selected by AIC.
    """
    sources = {
        "csat": weekly_csat(spark, data_dir),
        "overtime": replace_overtime_outliers(
            aggregate_weekly_overtime(spark, data_dir)
        ),
    }
    tagged_series = (
        df.toDF("series", "period", "value").withColumn("source", lit(source))
        for source, df in sources.items()
    )
    levels = materialize(union_by_name(tagged_series))
    keys = ["source", "series", "differences"]
    variants = enumerate([levels, first_difference(levels, ["source", "series"])])
    combined_series = union_by_name(
        df.withColumn("differences", lit(diff_order)) for diff_order, df in variants
    )
    adf_results = augmented_dickey_fuller(
        filter_by_min_length(combined_series, keys, MIN_WEEKS_TO_TEST), keys
    )
    return adf_results.withColumnRenamed("length", "weeks")


def csat_smoothing_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast and backtest weekly CSAT per market using Holt-Winters with quarterly seasonality.

    `holdout` rows backtest the last ten weeks. The ten `future` weeks get a constant-width prediction interval
    based on the backtest model's one-step residuals. Failed fits are written to `csat_smoothing_failures`.
    """
    series = materialize(
        filter_by_min_length(
            weekly_csat(spark, data_dir), KEYS, 2 * WEEKS_PER_QUARTER + FORECAST_WEEKS
        )
    )
    model = partial(holt_winters, season=WEEKS_PER_QUARTER)
    runs = {
        "holdout": holdout_forecast(
            series, KEYS, col("length") - FORECAST_WEEKS, model
        ),
        "future": forecast_series(
            series, KEYS, model, add_weeks, horizon=FORECAST_WEEKS
        ),
    }
    predictions = materialize(
        union_by_name(df.withColumn("kind", lit(kind)) for kind, df in runs.items())
    )
    attempted_series = series.withColumn("kind", explode(lit(list(runs))))
    publish_failures(
        Warehouse(spark, warehouse_dir),
        "csat_smoothing",
        attempted_series,
        predictions,
        [*KEYS, "kind"],
    )
    is_forecast = col("step") > 0
    is_future = col("kind") == "future"
    estimate = col("estimate")
    residual_stddev = stddev_pop(
        when(~is_forecast & ~is_future, col("actual") - estimate)
    )
    with_margin = predictions.withColumn(
        "margin",
        when(is_future, Z_95 * residual_stddev.over(Window.partitionBy(*KEYS))),
    )
    return with_margin.where(is_forecast).select(
        *KEYS,
        col("period").alias("week_start"),
        "kind",
        "actual",
        estimate.alias("forecast"),
        (estimate - col("margin")).alias("lower"),
        (estimate + col("margin")).alias("upper"),
    )
