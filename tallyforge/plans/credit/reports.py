"""Request volume and approval rate reports by month and by segment, with a six-month forecast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, greatest, least, lit

from tallyforge.functions.arithmetic import bin_lower_bound, percent
from tallyforge.functions.dates import month_start
from tallyforge.operators.series.forecasting import forecast_monthly
from tallyforge.operators.shaping import (
    equal_width_bands,
    explode_variants,
    melt_numeric_columns,
    scalar_aggregate,
    union_by_name,
)
from tallyforge.plans.credit.requests import (
    DECISION,
    HIGHEST_SCORE,
    INCOME,
    REQUESTED_ON,
    SCORE,
    approval_aggregates,
    read_requests,
    status_label,
)
from tallyforge.plans.failures import publish_failures
from tallyforge.runtime import materialize
from tallyforge.sources.warehouse import Warehouse

AGE_EDGES = (0, 18, 30, 40, 50, 60)
SCORE_EDGES = (300, 500, 600, 650, 700, 750)
INCOME_EDGES = (0, 20_000, 40_000, 60_000, 80_000, 100_000)

FORECAST_METRICS = ["requests", "approved", "approval_pct"]
FORECAST_MONTHS = 6


def rates_by_month(requests: DataFrame) -> DataFrame:
    """Aggregate approval metrics by month; requests without a date are grouped under a null month."""
    return requests.groupBy(month_start(REQUESTED_ON).alias("month")).agg(
        *approval_aggregates().values()
    )


def monthly_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish monthly request counts and the approval rate as `credit_months`."""
    return Warehouse(spark, warehouse_dir).replace(
        "credit_months", rates_by_month(read_requests(spark, data_dir))
    )


def publish_forecast(warehouse: Warehouse, monthly_metrics: DataFrame) -> DataFrame:
    """Refit one model per metric on the materialized `monthly_metrics` and overwrite `credit_history_and_forecast`.

    `credit_forecast` holds the three forecasts pivoted by metric. Forecasts are clamped to the historical range
    extended by its own width on each side, which limits trend extrapolation from a short history. Metrics that
    have too few observations or fail to fit are listed in `credit_forecast_failures`.
    """
    dated_metrics = monthly_metrics.where(col("month").isNotNull())
    history = melt_numeric_columns(
        dated_metrics, FORECAST_METRICS, "metric", keep=["month"]
    )
    low, high = F.min("value"), F.max("value")
    bounds = history.groupBy("metric").agg(
        (2 * low - high).alias("floor"), (2 * high - low).alias("ceiling")
    )
    raw_forecast = forecast_monthly(
        history.withColumnRenamed("month", "period"),
        ["metric"],
        FORECAST_MONTHS,
        fewest_values=3,
    )
    clamped = least(greatest("estimate", "floor"), "ceiling")
    margin = col("upper") - col("estimate")
    forecast = raw_forecast.join(bounds, "metric").select(
        "metric",
        col("period").alias("month"),
        lit("forecast").alias("kind"),
        clamped.alias("value"),
        (clamped - margin).alias("lower"),
        (clamped + margin).alias("upper"),
    )
    combined = union_by_name([forecast, history.withColumn("kind", lit("history"))])
    stored = warehouse.replace("credit_history_and_forecast", combined)
    stored_forecast = stored.where(col("kind") == "forecast")
    publish_failures(warehouse, "credit_forecast", stored, stored_forecast, ["metric"])
    pivoted = stored_forecast.groupBy("month").pivot("metric", FORECAST_METRICS)
    warehouse.replace(
        "credit_forecast",
        pivoted.agg(*(F.max(c).alias(c) for c in ("value", "lower", "upper"))),
    )
    return stored


def volume_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast six months of requests, approvals and approval rate, unioned with their history."""
    monthly_metrics = materialize(rates_by_month(read_requests(spark, data_dir)))
    return publish_forecast(Warehouse(spark, warehouse_dir), monthly_metrics)


def band_columns() -> tuple[Column, Column, Column]:
    """Return the age, score and income band columns, labelled by lower bound and null when out of range."""
    lower_bounds = (
        bin_lower_bound("edad", AGE_EDGES),
        bin_lower_bound(SCORE, SCORE_EDGES, HIGHEST_SCORE),
        bin_lower_bound(INCOME, INCOME_EDGES),
    )
    return tuple(bound.cast("string") for bound in lower_bounds)


def segmentations() -> dict[str, dict[str, Column]]:
    """Return each segmentation's grouping keys (`value_a`, `value_b`) and its row inclusion flag (`banded`)."""
    (age, score, income), employment_type = band_columns(), col("tipo_empleo")
    return {
        "age_job": {
            "value_a": age,
            "value_b": employment_type,
            "banded": age.isNotNull(),
        },
        "civil_job": {
            "value_a": col("estado_civil"),
            "value_b": employment_type,
            "banded": lit(True),
        },
        "score_income": {
            "value_a": score,
            "value_b": income,
            "banded": score.isNotNull() & income.isNotNull(),
        },
    }


def rates_by_segment(requests: DataFrame) -> DataFrame:
    """Aggregate approval metrics of reviewed requests by age/employment, marital status/employment and score/income.

    Bands are labelled by their lower bound. A request with a null band is excluded from that segmentation only.
    """
    aggregates = approval_aggregates()
    return (
        requests.where(col(DECISION).isNotNull())
        .select(DECISION, explode_variants("segmentation", segmentations()))
        .where("banded")
        .groupBy("segmentation", "value_a", "value_b")
        .agg(aggregates["reviewed"], aggregates["approved"], aggregates["approval_pct"])
    )


def approval_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rates by age/employment, marital status/employment and score/income."""
    return rates_by_segment(read_requests(spark, data_dir))


def approval_by_band(
    spark: SparkSession, data_dir: str, *, bands: int = 6
) -> DataFrame:
    """Count requests and approvals in equal-width bands of score and of income."""
    aggregates = approval_aggregates()
    banded = equal_width_bands(
        read_requests(spark, data_dir), [SCORE, INCOME], bands, keep=[DECISION]
    )
    return banded.groupBy("attribute", "band", "upper_edge").agg(
        aggregates["requests"], aggregates["approved"]
    )


def applicant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of requests and distinct applicants by status and by payment history."""
    requests = read_requests(spark, data_dir)
    aggregates = approval_aggregates()
    applicant_count = countDistinct("cedula_ciudadania")
    dimensions = {
        "estado": {"value": status_label()},
        "historial_pagos": {"value": col("historial_pagos")},
    }
    return (
        requests.select(
            "cedula_ciudadania", DECISION, explode_variants("dimension", dimensions)
        )
        .groupBy("dimension", "value")
        .agg(
            aggregates["requests"],
            applicant_count.alias("persons"),
            aggregates["approval_pct"],
        )
        .select(
            "dimension",
            "value",
            "requests",
            percent("requests", scalar_aggregate(requests, count("*"))).alias(
                "request_pct"
            ),
            "persons",
            percent("persons", scalar_aggregate(requests, applicant_count), 0).alias(
                "person_pct"
            ),
            "approval_pct",
        )
    )
