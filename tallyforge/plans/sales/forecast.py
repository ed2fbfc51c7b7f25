"""Twelve-month volume forecasts per region and product under two price scenarios."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    upper,
    when,
)

from tallyforge.functions.arithmetic import percent, weighted_mean
from tallyforge.functions.dates import calendar_month_diff, month_sequence
from tallyforge.functions.grading import fit_grade
from tallyforge.operators.series.cleaning import filter_by_min_length
from tallyforge.operators.series.forecasting import (
    forecast_errors,
    fit_monthly_regression,
)
from tallyforge.operators.series.trend_changes import decompose_monthly
from tallyforge.operators.shaping import union_by_name
from tallyforge.plans.defaults import OWN_BRAND, RUN_DATE
from tallyforge.plans.failures import publish_failures
from tallyforge.plans.sales.star import (
    DISCOUNT,
    MILLILITRES_PER_M3,
    PROMOTION_ID,
    SalesStar,
    sale_month,
)
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.tables import validate_table_schemas
from tallyforge.sources.warehouse import Warehouse

SERIES_KEYS = ["region_id", "nombre_producto"]
REGRESSORS = ("price", "discount")
HORIZON_MONTHS = 12
MIN_MONTHS = 12
EVALUATION_MONTHS = 7
NUM_SCENARIOS = 2
PRICE_UPLIFT = 1.05
PRICE_STEP = 100

log = logging.getLogger(__name__)


def aggregate_monthly_series(star: SalesStar, brand: str, run_date: date) -> DataFrame:
    """Aggregate volume `m3`, mean list `price` and revenue-weighted `discount` per series and complete month."""
    in_complete_month = col("fecha") < run_date.replace(day=1)
    brand_star = star.of_brand(brand).where(
        in_complete_month & col("region_id").isNotNull() & col("cantidad").isNotNull()
    )
    totals = brand_star.with_discounts(
        brand_star.totals("region_id", sale_month(), PROMOTION_ID)
    )
    discount = when(F.sum("gross") > 0, weighted_mean(DISCOUNT, "gross")).otherwise(0.0)
    return (
        totals.where(col("nombre_producto").isNotNull())
        .groupBy(*SERIES_KEYS, "month")
        .agg(
            (F.sum("millilitres") / MILLILITRES_PER_M3).alias("m3"),
            weighted_mean("precio_base", "tickets").alias("price"),
            discount.alias("discount"),
        )
    )


def _explode_forecast_months(run_date: date) -> Column:
    start = lit(run_date.replace(day=1))
    return explode(month_sequence(start, add_months(start, HORIZON_MONTHS - 1)))


def build_price_scenarios(monthly_series: DataFrame, run_date: date) -> DataFrame:
    """Project `list_price` and `discount_pct` per series for twelve months, starting with the run month.

    Scenario 1 uses the trailing 12-month averages for each forecast month. Scenario 2 raises the historical
    maximum price by 5%.
    """
    in_trailing_year = calendar_month_diff("month", "planned") <= 12
    trailing_aggs = [
        coalesce(avg(when(in_trailing_year, col(name))), avg(name)).alias(name)
        for name in REGRESSORS
    ]
    uplift_aggs = [
        (F.max("price") * PRICE_UPLIFT).alias("price"),
        avg("discount").alias("discount"),
    ]
    scenarios = [
        struct(lit(n).alias("scenario"), *aggs)
        for n, aggs in enumerate((trailing_aggs, uplift_aggs), 1)
    ]
    # Round to six decimals first so that floating-point error cannot push a mean across a rounding boundary.
    return (
        monthly_series.where(col("price").isNotNull())
        .withColumn("planned", _explode_forecast_months(run_date))
        .groupBy(*SERIES_KEYS, "planned")
        .agg(array(*scenarios).alias("scenarios"))
        .select(*SERIES_KEYS, "planned", inline("scenarios"))
        .select(
            *SERIES_KEYS,
            "scenario",
            col("planned").alias("month"),
            (ceil(F.round("price", 6) / PRICE_STEP) * PRICE_STEP).alias("list_price"),
            F.round(F.round("discount", 6)).cast("int").alias("discount_pct"),
        )
    )


def scenario_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = OWN_BRAND,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Project twelve months of price and discount under two scenarios, for each region and product."""
    return build_price_scenarios(
        aggregate_monthly_series(SalesStar.read(spark, data_dir), brand, run_date),
        run_date,
    )


def _get_eligible_history(monthly_series: DataFrame) -> DataFrame:
    observations = monthly_series.where(col("m3").isNotNull()).withColumnsRenamed(
        {"month": "period", "m3": "value"}
    )
    return filter_by_min_length(observations, SERIES_KEYS, MIN_MONTHS)


def _build_forecast_inputs(monthly_series: DataFrame, run_date: date) -> DataFrame:
    """Union the history (`scenario` 0) with each scenario's future inputs, for series with enough history."""
    history = (
        _get_eligible_history(monthly_series)
        .drop("length")
        .withColumn("scenario", lit(0))
    )
    price_scenarios = build_price_scenarios(monthly_series, run_date).toDF(
        *SERIES_KEYS, "scenario", "period", *REGRESSORS
    )
    future = (
        history.select(*SERIES_KEYS)
        .distinct()
        .withColumn("scenario", explode(sequence(lit(1), lit(NUM_SCENARIOS))))
        .withColumn("period", _explode_forecast_months(run_date))
        .join(price_scenarios, [*SERIES_KEYS, "scenario", "period"], "left")
    )
    return union_by_name([history, future])


def _count_series_months(monthly_series: DataFrame) -> DataFrame:
    return monthly_series.groupBy(*SERIES_KEYS).agg(count("m3").alias("months"))


def forecast_volumes(monthly_series: DataFrame, run_date: date) -> DataFrame:
    """Return actuals, both scenario forecasts and the month-over-month change for series with enough history."""
    predictions = fit_monthly_regression(
        _build_forecast_inputs(monthly_series, run_date), SERIES_KEYS, REGRESSORS
    )
    is_forecast = col("scenario") > 0
    m3 = coalesce("value", "estimate")
    series_window = Window.partitionBy(*SERIES_KEYS)
    prev_m3 = lag(m3).over(
        Window.partitionBy(*SERIES_KEYS, "scenario").orderBy("period")
    )
    last_actual = col("last_actual")
    # Use the symmetric percent change from the last actual to the first forecast, so it stays within 200%.
    first_change = percent(m3 - last_actual, (F.abs(m3) + F.abs(last_actual)) / 2)
    change = when(is_forecast & prev_m3.isNull(), first_change).otherwise(
        percent(m3 - prev_m3, prev_m3)
    )
    return predictions.withColumn(
        "last_actual",
        max_by("value", when(~is_forecast, col("period"))).over(series_window),
    ).select(
        *SERIES_KEYS,
        when(is_forecast, concat(lit("scenario_"), "scenario"))
        .otherwise("actual")
        .alias("origin"),
        col("period").alias("month"),
        m3.alias("m3"),
        *(when(is_forecast, col(bound)).alias(bound) for bound in ("lower", "upper")),
        change.alias("change_pct"),
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    brand: str = OWN_BRAND,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Forecast a year of monthly volume under both price scenarios, and publish it as `volume_forecast`.

    Series with under a year of sales are listed in `short_volume_series`, and those whose fit failed in
    `volume_forecast_failures`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validate_table_schemas(
        spark, data_dir, "ventas", "historico_precios", "promociones"
    )
    monthly_series = materialize(
        aggregate_monthly_series(SalesStar.read(spark, data_dir), brand, run_date)
    )
    lengths = _count_series_months(monthly_series)
    has_min_history = col("months") >= MIN_MONTHS
    expected_count_expr = coalesce(
        F.sum(col("months") + NUM_SCENARIOS * HORIZON_MONTHS), lit(0)
    )
    stored, _, (expected_count,) = run_concurrently(
        spark,
        [
            lambda: warehouse.replace(
                "volume_forecast", forecast_volumes(monthly_series, run_date)
            ),
            lambda: warehouse.replace(
                "short_volume_series", lengths.where(~has_min_history)
            ),
            lambda: lengths.where(has_min_history).agg(expected_count_expr).first(),
        ],
    )
    report_failures = partial(
        publish_failures,
        warehouse,
        "volume_forecast",
        lengths.where(has_min_history),
        stored,
        SERIES_KEYS,
    )
    actual_count, _ = run_concurrently(spark, [stored.count, report_failures])
    level = logging.INFO if actual_count == expected_count else logging.WARNING
    log.log(
        level,
        "the volume forecast has %d of %d expected rows",
        actual_count,
        expected_count,
    )
    return stored


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    brand: str = OWN_BRAND,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Score and grade each volume model's in-sample fit on its last seven months; append to `volume_model_runs`.

    Series whose fit failed are listed in `volume_model_failures`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = materialize(
        _get_eligible_history(
            aggregate_monthly_series(SalesStar.read(spark, data_dir), brand, run_date)
        )
    )
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(desc("period"))
    )
    predictions = fit_monthly_regression(history, SERIES_KEYS, REGRESSORS).withColumns(
        {"recency": recency_rank, "actual": col("value")}
    )
    metrics = forecast_errors(
        predictions.where(col("recency") <= EVALUATION_MONTHS), [*SERIES_KEYS, "length"]
    ).select(
        *SERIES_KEYS,
        col("length").alias("months"),
        "actual",
        col("estimate").alias("fitted"),
        "rmse",
        "mae",
        "smape",
        "r2",
        upper(fit_grade(col("r2"), col("smape"))).alias("quality"),
    )
    stored = warehouse.append_run("volume_model_runs", metrics).drop("run_at")
    publish_failures(warehouse, "volume_model", history, stored, SERIES_KEYS)
    return stored


def trend_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    brand: str = OWN_BRAND,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Decompose monthly volume into piecewise trend, seasonality, price and discount, and project each a year ahead.

    Future months use the first scenario's prices. The result is published as `volume_trends`; series with under a
    year of sales are listed in `short_volume_series`, and those whose fit failed in `volume_trends_failures`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    monthly_series = materialize(
        aggregate_monthly_series(SalesStar.read(spark, data_dir), brand, run_date)
    )
    model_inputs = _build_forecast_inputs(monthly_series, run_date).where(
        col("scenario") <= 1
    )
    components = decompose_monthly(model_inputs, SERIES_KEYS, REGRESSORS).drop(
        "scenario", *REGRESSORS
    )
    stored = warehouse.replace(
        "volume_trends",
        components.withColumnsRenamed({"period": "month", "value": "m3"}),
    )
    warehouse.replace(
        "short_volume_series",
        _count_series_months(monthly_series).where(col("months") < MIN_MONTHS),
    )
    publish_failures(
        warehouse,
        "volume_trends",
        _get_eligible_history(monthly_series),
        stored,
        SERIES_KEYS,
    )
    return stored
