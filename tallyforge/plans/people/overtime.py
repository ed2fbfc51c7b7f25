"""History, diagnostics and forecasts of weekly overtime per department."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    stddev_pop,
    transform,
    when,
)

from tallyforge.functions.arithmetic import as_double
from tallyforge.functions.dates import add_weeks, week_start_sunday, week_sequence
from tallyforge.functions.grading import forecast_grade, grade_points
from tallyforge.operators.series.arima_search import search_arima
from tallyforge.operators.series.cleaning import (
    filter_by_min_length,
    fill_missing_periods,
    replace_outliers,
)
from tallyforge.operators.series.diagnostics import (
    autocorrelation,
    compare_series,
    decompose,
    diagnose_series,
    with_cross_correlation,
    with_partial_autocorrelation,
)
from tallyforge.operators.series.forecasting import (
    clip_forecasts,
    forecast_errors,
    forecast_series,
    holdout_forecast,
)
from tallyforge.operators.series.models import holt_winters, seasonal_arima
from tallyforge.operators.shaping import scalar_aggregate, drop_null_rows
from tallyforge.plans.failures import publish_failures
from tallyforge.plans.people.roster import EMPLOYEE_ID
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.tables import read_table
from tallyforge.sources.warehouse import Warehouse

SERIES_KEYS = ["department"]
HOUR_DECIMALS = 2
WEEKS_PER_QUARTER = 13
MAX_LAG_WEEKS = 26
FORECAST_WEEKS = 8
MIN_WEEKS = 10
MIN_WEEKS_FOR_ARIMA = 30
BACKTEST_FOLDS = 5
MIN_WEEKS_PER_FOLD = 5

_damped_trend = partial(holt_winters, damped=True)


def _sum_overtime_by_employee_week(entries: DataFrame) -> DataFrame:
    """Sum overtime `hours` per employee and weekly `period`, ignoring exact duplicates.

    Window functions let the deduplication and the sum share one shuffle and one sort. Aggregations would either
    need a shuffle each or hold all their hash tables in one task.
    """
    week_window = Window.partitionBy(EMPLOYEE_ID, "period")
    ordered_window = week_window.orderBy("entry_id", "work_date", "overtime_hours")
    # Duplicates share a rank, which equals the row number only for the first occurrence.
    deduplicated_hours = when(col("place") == col("rank"), col("overtime_hours"))
    return (
        entries.withColumn("period", week_start_sunday("work_date"))
        .withColumns(
            {
                "place": row_number().over(ordered_window),
                "rank": rank().over(ordered_window),
            }
        )
        .withColumn("hours", F.sum(deduplicated_hours).over(week_window))
        .where(col("place") == 1)
        .select(EMPLOYEE_ID, "period", "hours")
    )


def aggregate_weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total overtime hours per department and week, with weeks starting on Sunday.

    Entries are pre-aggregated to one row per employee and week, which limits skew on the join key.
    """
    entries = read_table(spark, data_dir, "time_entries").select(
        "entry_id", EMPLOYEE_ID, "work_date", "overtime_hours"
    )
    employees = read_table(spark, data_dir, "employees").select(
        EMPLOYEE_ID, "department"
    )
    # Sum integer hundredths for an exact total. A decimal sum would be too wide for Spark's fast aggregation hash map.
    scale_factor = 10**HOUR_DECIMALS
    total = (
        as_double(F.sum((col("hours") * scale_factor).cast("bigint"))) / scale_factor
    )
    return (
        _sum_overtime_by_employee_week(drop_null_rows(entries))
        .join(drop_null_rows(employees), EMPLOYEE_ID)
        .groupBy(*SERIES_KEYS, "period")
        .agg(total.alias("value"))
    )


def overtime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast input: weekly overtime per department, with gaps reported and outliers replaced."""
    days_since_previous = datediff(
        "period", lag("period").over(Window.partitionBy(*SERIES_KEYS).orderBy("period"))
    )
    return replace_outliers(
        aggregate_weekly_overtime(spark, data_dir), SERIES_KEYS, HOUR_DECIMALS
    ).select(
        *SERIES_KEYS,
        col("period").alias("week_start"),
        col("value").alias("total"),
        coalesce((days_since_previous / 7 - 1).cast("int"), lit(0)).alias(
            "weeks_missing"
        ),
        "is_outlier",
        "cleaned",
    )


def replace_overtime_outliers(weeks: DataFrame) -> DataFrame:
    """Replace outliers in each department's weekly series."""
    return replace_outliers(weeks, SERIES_KEYS, HOUR_DECIMALS).select(
        *SERIES_KEYS, "period", col("cleaned").alias("value")
    )


def forecast_overtime(weeks: DataFrame) -> DataFrame:
    """Replace outliers, then select and fit a `model` for each department; see `forecast_series`.

    Seasonal ARIMA requires a long, stationary series and white-noise residuals. All other departments,
    including those whose ARIMA fit fails, fall back to damped trend smoothing.
    """
    series = materialize(
        replace_overtime_outliers(filter_by_min_length(weeks, SERIES_KEYS, MIN_WEEKS))
    )
    eligible = diagnose_series(series, SERIES_KEYS).where(
        col("stationary") & (col("length") >= MIN_WEEKS_FOR_ARIMA)
    )
    settings = {
        "horizon": FORECAST_WEEKS,
        "season": col("season"),
        "differenced": False,
    }
    candidate_fits = materialize(
        forecast_series(
            series.join(eligible, SERIES_KEYS),
            SERIES_KEYS,
            seasonal_arima,
            add_weeks,
            **settings,
        )
    )

    residuals = candidate_fits.where(col("step") <= 0).withColumn(
        "value", col("actual") - col("estimate")
    )
    accepted_keys = materialize(
        diagnose_series(residuals, SERIES_KEYS)
        .where("white_noise")
        .select(*SERIES_KEYS)
    )
    fallback_series = series.join(accepted_keys, SERIES_KEYS, "left_anti")
    arima_fits = candidate_fits.join(
        accepted_keys, SERIES_KEYS, "left_semi"
    ).withColumn("model", lit("sarima"))
    holt_fits = forecast_series(
        fallback_series, SERIES_KEYS, _damped_trend, add_weeks, horizon=FORECAST_WEEKS
    )
    return clip_forecasts(
        arima_fits.unionByName(holt_fits.withColumn("model", lit("holt"))), lowest=0.0
    )


def evaluate_fits(fits: DataFrame) -> DataFrame:
    """Return each department's one-step errors, quality grade and the `peak_lag` of estimates behind actuals."""
    metrics = ("mae", "rmse", "smape", "mase")
    grade = forecast_grade(col("mean"), *map(col, metrics))
    errors = with_cross_correlation(
        forecast_errors(fits, [*SERIES_KEYS, "model"]),
        "estimate",
        "actual",
        MAX_LAG_WEEKS,
    )
    return errors.select(
        *SERIES_KEYS,
        "model",
        *metrics,
        grade.alias("quality"),
        grade_points(grade).alias("quality_points"),
        "peak_lag",
    )


def overtime_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast eight weeks of overtime per department and write the result to `overtime_forecast`.

    Each model's one-step errors and quality grade are appended to `overtime_model_runs`. Departments for which
    no model could be fitted are listed in `overtime_forecast_failures`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    weeks = materialize(aggregate_weekly_overtime(spark, data_dir))
    fits = materialize(forecast_overtime(weeks))
    forecasts = fits.where(col("step") > 0).select(
        *SERIES_KEYS,
        col("period").alias("week_start"),
        "model",
        col("estimate").alias("forecast"),
        "lower",
        "upper",
    )
    stored, *_ = run_concurrently(
        spark,
        [
            lambda: warehouse.replace("overtime_forecast", forecasts),
            lambda: warehouse.append_run("overtime_model_runs", evaluate_fits(fits)),
            lambda: publish_failures(
                warehouse,
                "overtime_forecast",
                filter_by_min_length(weeks, SERIES_KEYS, MIN_WEEKS),
                fits,
                SERIES_KEYS,
            ),
        ],
    )
    return stored


def overtime_arima_search(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Select each department's seasonal ARIMA orders by AIC and write the model and forecast to `overtime_arima`.

    `overtime_arima_residuals` holds the residual white-noise tests, and `overtime_arima_failures` lists
    the departments for which no candidate could be fitted. Short and constant series are excluded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    series_window = Window.partitionBy(*SERIES_KEYS)
    cleaned = replace_overtime_outliers(
        filter_by_min_length(
            aggregate_weekly_overtime(spark, data_dir), SERIES_KEYS, MIN_WEEKS_FOR_ARIMA
        )
    )
    flagged = cleaned.withColumn(
        "varies",
        F.min("value").over(series_window) < F.max("value").over(series_window),
    )
    series = materialize(flagged.where("varies").drop("varies"))
    seasonal_periods = diagnose_series(series, SERIES_KEYS).select(
        *SERIES_KEYS, "season"
    )
    models = materialize(
        search_arima(
            series.join(seasonal_periods, SERIES_KEYS), SERIES_KEYS, FORECAST_WEEKS
        )
    )

    residuals = models.select(
        *SERIES_KEYS, posexplode("residuals").alias("period", "value")
    )
    residual_diagnostics = diagnose_series(residuals, SERIES_KEYS).select(
        *SERIES_KEYS, "ljung_box", "white_noise"
    )
    clipped = models.withColumn(
        "forecast", transform("forecast", lambda hours: greatest(hours, lit(0.0)))
    )
    best_models = clipped.drop("residuals").withColumnRenamed("season", "period")
    stored, *_ = run_concurrently(
        spark,
        [
            lambda: warehouse.replace("overtime_arima", best_models),
            lambda: warehouse.replace("overtime_arima_residuals", residual_diagnostics),
            lambda: publish_failures(
                warehouse, "overtime_arima", series, models, SERIES_KEYS
            ),
        ],
    )
    return stored


def overtime_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the in-sample accuracy of each department's overtime model and report its lag behind the actuals."""
    return evaluate_fits(forecast_overtime(aggregate_weekly_overtime(spark, data_dir)))


def overtime_backtest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest damped trend smoothing on five expanding-window folds per department, without look-ahead.

    Writes the results to `overtime_backtest` and the errors' mean and standard deviation to
    `overtime_backtest_summary`. Folds whose fit failed are listed in `overtime_backtest_failures`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    num_segments = BACKTEST_FOLDS + 1
    weeks = materialize(
        filter_by_min_length(
            aggregate_weekly_overtime(spark, data_dir),
            SERIES_KEYS,
            num_segments * MIN_WEEKS_PER_FOLD,
        )
    )
    test_weeks = floor(col("length") / num_segments).cast("int")
    folds = (
        weeks.withColumn(
            "week",
            row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("period")),
        )
        .withColumn("fold", explode(sequence(lit(1), lit(BACKTEST_FOLDS))))
        .withColumn(
            "train_weeks", col("length") - (num_segments - col("fold")) * test_weeks
        )
        .where(col("week") <= col("train_weeks") + test_weeks)
    )
    fold_keys = [*SERIES_KEYS, "fold", "train_weeks"]
    fits = holdout_forecast(folds, fold_keys, col("train_weeks"), _damped_trend)
    errors = forecast_errors(
        clip_forecasts(fits.where(col("step") > 0), lowest=0.0), fold_keys
    )
    results = errors.select(
        *fold_keys,
        "actual",
        col("estimate").alias("forecast"),
        "rmse",
        "mae",
        "smape",
        "mase",
    )
    stored = warehouse.replace("overtime_backtest", results)
    summary = stored.groupBy(*SERIES_KEYS).agg(
        *(avg(name).alias(f"{name}_mean") for name in ("rmse", "mae")),
        *(stddev_pop(name).alias(f"{name}_sd") for name in ("rmse", "mae")),
    )
    warehouse.replace("overtime_backtest_summary", summary)
    publish_failures(
        warehouse, "overtime_backtest", folds, stored, [*SERIES_KEYS, "fold"]
    )
    return stored


def overtime_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each department's weekly overtime."""
    acf = autocorrelation(
        aggregate_weekly_overtime(spark, data_dir), SERIES_KEYS
    ).where(col("length") >= MIN_WEEKS)
    return with_partial_autocorrelation(acf, SERIES_KEYS).select(
        *SERIES_KEYS, "lag", "acf", "pacf", "significant"
    )


def overtime_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each department's weekly overtime for stationarity, white noise and a seasonal period."""
    diagnostics = diagnose_series(
        materialize(aggregate_weekly_overtime(spark, data_dir)), SERIES_KEYS
    ).where(col("length") >= MIN_WEEKS)
    return diagnostics.withColumnsRenamed({"length": "weeks", "season": "period"})


def overtime_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each department's overtime into trend, quarterly seasonality and residual; gaps are mean-imputed."""
    weeks = filter_by_min_length(
        aggregate_weekly_overtime(spark, data_dir), SERIES_KEYS, 2 * WEEKS_PER_QUARTER
    )
    imputed_value = coalesce(
        "value", avg("value").over(Window.partitionBy(*SERIES_KEYS))
    )
    filled = fill_missing_periods(weeks, SERIES_KEYS, week_sequence).select(
        *SERIES_KEYS, "period", imputed_value.alias("value")
    )
    return decompose(filled, SERIES_KEYS, WEEKS_PER_QUARTER).withColumnRenamed(
        "period", "week_start"
    )


def overtime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overtime correlation and peak cross-correlation lag for each pair of departments."""
    weeks = materialize(aggregate_weekly_overtime(spark, data_dir))
    filled = fill_missing_periods(
        weeks,
        SERIES_KEYS,
        week_sequence,
        until=scalar_aggregate(weeks, F.max("period")),
    )
    series = filled.withColumn("value", col("carried"))
    pairs = compare_series(series, "department", MAX_LAG_WEEKS, decimals=HOUR_DECIMALS)
    return pairs.withColumnRenamed("length", "weeks")
