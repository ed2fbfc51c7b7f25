"""CSAT and SLA reports by month, agent and case segment."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    percentile,
    when,
)

from tallyforge.functions.arithmetic import percent, recode
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.quantiles import (
    FENCE_TOLERANCE,
    MEDIAN,
    QUARTILES,
    box_summary,
    exact_quantiles,
    iqr_outlier_sign,
)
from tallyforge.operators.shaping import (
    ALL,
    apply_filters,
    explode_variants,
    melt_numeric_columns,
    drop_null_rows,
)
from tallyforge.operators.statistics import with_process_capability
from tallyforge.plans.contact.cases import (
    RESOLUTION_MINUTES,
    RATING,
    csat_pct,
    has_route,
    is_promoter,
    read_cases,
    sla_pct,
)
from tallyforge.runtime import materialize
from tallyforge.sources.csv_files import read_export
from tallyforge.sources.warehouse import Warehouse

REPORT_DIMENSIONS = ("channel", "rated_group", "issue_classification")
# Minimum monthly percentages that the contact centre commits to.
TARGETS = {"csat_pct": 75, "sla_pct": 90}
SKEW_THRESHOLD = 0.1


class CaseFilter(NamedTuple):
    """Filter criteria for date range, channel, closing group and issue. 'All' disables a filter."""

    first_day: date | None = None
    last_day: date | None = None
    channel: str = ALL
    group: str = ALL
    issue: str = ALL

    def apply(self, cases: DataFrame) -> DataFrame:
        """Return the cases that match all active filters."""
        filters = dict(zip(REPORT_DIMENSIONS, (self.channel, self.group, self.issue)))
        return apply_filters(cases, filters, "case_date", self.first_day, self.last_day)


def read_routed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cases included in monthly metrics: those with a date and at least one handling group."""
    return read_cases(spark, data_dir).where(col("case_date").isNotNull() & has_route())


def aggregate_monthly_report(cases: DataFrame) -> DataFrame:
    """Aggregate CSAT, SLA and handling metrics by month, channel, closing group and issue."""
    return cases.groupBy("month", *REPORT_DIMENSIONS).agg(
        count("*").alias("cases"),
        count_if(is_promoter()).alias("promoters"),
        count_if(~is_promoter()).alias("detractors"),
        csat_pct().alias("csat_pct"),
        sla_pct().alias("sla_pct"),
        avg("days").alias("avg_days"),
        avg("total_groups").alias("avg_groups"),
        avg(RATING).alias("avg_rating"),
    )


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    channel: str = ALL,
    group: str = ALL,
    issue: str = ALL,
) -> DataFrame:
    """Export monthly CSAT and SLA by channel, closing group and issue to `case_report` as CSV."""
    report = aggregate_monthly_report(
        CaseFilter(first_day, last_day, channel, group, issue).apply(
            read_routed_cases(spark, data_dir)
        )
    )
    return read_export(
        spark,
        Warehouse(spark, warehouse_dir).export_csv("case_report", report),
        report.schema,
    )


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CSAT, SLA, median resolution time and mean group count, with CSAT outliers flagged."""
    return compute_kpi_trend(read_routed_cases(spark, data_dir))


def compute_kpi_trend(cases: DataFrame) -> DataFrame:
    """Compute `kpi_trend` for the given routed cases."""
    monthly_kpis = cases.groupBy("month").agg(
        count("*").alias("cases"),
        csat_pct().alias("csat_pct"),
        sla_pct().alias("sla_pct"),
        avg("total_groups").alias("avg_groups"),
    )
    all_months_window = Window.partitionBy()
    q1, q3 = (
        percentile("csat_pct", fraction).over(all_months_window)
        for fraction in QUARTILES.values()
    )
    return monthly_kpis.join(
        exact_quantiles(cases, "days", MEDIAN, by=["month"]), "month"
    ).select(
        "month",
        "cases",
        "csat_pct",
        "sla_pct",
        col("median").alias("median_days"),
        "avg_groups",
        (iqr_outlier_sign("csat_pct", q1, q3, slack=FENCE_TOLERANCE) != 0).alias(
            "csat_outlier"
        ),
    )


def kpi_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution statistics for the four KPIs, and process capability against the CSAT and SLA targets.

    CSAT and SLA have one observation per month; resolution time and group count have one per case. `leaning` is
    the skew direction, based on the mean relative to the median.
    """
    return compute_kpi_capability(read_routed_cases(spark, data_dir))


def compute_kpi_capability(cases: DataFrame) -> DataFrame:
    """Compute `kpi_capability` for the given routed cases."""
    monthly_kpis = cases.groupBy("month").agg(
        csat_pct().alias("csat_pct"), sla_pct().alias("sla_pct")
    )
    kpi_values = melt_numeric_columns(monthly_kpis, list(TARGETS), "kpi").union(
        melt_numeric_columns(cases, ["days", "total_groups"], "kpi")
    )
    mean_median_diff = col("mean") - col("median")
    skew_direction = (
        when(F.abs(mean_median_diff) < SKEW_THRESHOLD, "centred")
        .when(mean_median_diff > 0, "right")
        .otherwise("left")
    )
    summaries = box_summary(kpi_values, "value", ["kpi"]).withColumn(
        "leaning", skew_direction
    )
    return with_process_capability(summaries, recode("kpi", TARGETS), lit(100))


def report_spread(
    spark: SparkSession, data_dir: str, *, figure: str = "csat_pct"
) -> DataFrame:
    """Return box plot statistics of one monthly report metric for each channel, closing group and issue."""
    dimensions = {name: {"member": col(name)} for name in REPORT_DIMENSIONS}
    report_rows = aggregate_monthly_report(read_routed_cases(spark, data_dir)).select(
        figure, explode_variants("dimension", dimensions)
    )
    return box_summary(report_rows, figure, ["dimension", "member"])


def rating_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by low, middle and high resolution, handle and hold time, and by chatbot vs. other."""
    rated_cases = read_cases(spark, data_dir).where(col(RATING).isNotNull())
    durations = melt_numeric_columns(
        rated_cases, [RESOLUTION_MINUTES, "aht", "hold_time"], "driver", keep=[RATING]
    ).dropna()
    quartiles = exact_quantiles(durations, "value", QUARTILES, by=["driver"])
    bucket = (
        when(col("value") < col("q1"), "low")
        .when(col("value") > col("q3"), "high")
        .otherwise("middle")
    )
    by_duration = durations.join(broadcast(quartiles), "driver").select(
        "driver", bucket.alias("segment"), RATING
    )
    by_channel = rated_cases.select(
        lit("channel"), recode("channel", {"chatbot": "chatbot"}, "other"), RATING
    )
    segments = by_duration.union(by_channel).groupBy("driver", "segment")
    return segments.agg(count("*").alias("cases"), avg(RATING).alias("avg_rating"))


def _agent_scores(cases: DataFrame, *keys: str) -> DataFrame:
    rated_cases = drop_null_rows(cases, *keys, RATING)
    return rated_cases.groupBy(*keys).agg(
        count("*").alias("rated"), csat_pct().alias("csat_pct")
    )


def agent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag agents whose CSAT score lies outside the IQR fences of their market."""
    scores = materialize(
        _agent_scores(read_cases(spark, data_dir), "market", "agent_id")
    )
    quartiles = materialize(
        exact_quantiles(scores, "csat_pct", QUARTILES, by=["market"])
    )
    outlier_sign, extreme_sign = (
        iqr_outlier_sign("csat_pct", col("q1"), col("q3"), multiplier, FENCE_TOLERANCE)
        for multiplier in (1.5, 3.0)
    )
    return lookup_join(scores, quartiles, "market", spread_by="agent_id").select(
        *scores.columns,
        recode(outlier_sign, {-1: "low", 1: "high"}).alias("outlier"),
        (extreme_sign != 0).alias("extreme"),
    )


def agent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of agent CSAT scores; the last bin includes 100."""
    scores = _agent_scores(read_cases(spark, data_dir), "agent_id")
    bin_start = (10 * least(floor(col("csat_pct") / 10), lit(9))).cast("int")
    bins = scores.groupBy(bin_start.alias("bin_start")).agg(count("*").alias("agents"))
    all_bins_window = Window.partitionBy()
    return bins.withColumn(
        "agent_pct", percent("agents", F.sum("agents").over(all_bins_window))
    )
