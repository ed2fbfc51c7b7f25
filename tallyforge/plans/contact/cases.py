"""Support case column definitions and missing value imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    try_element_at,
    when,
)

from tallyforge.functions.arithmetic import as_double, as_indicator, percent, recode
from tallyforge.functions.dates import month_start, week_start_sunday
from tallyforge.functions.parsing import split_list
from tallyforge.sources.tables import read_table

CASE_ID = "case_id"
RATING = "csat_rating_received"
RESOLUTION_MINUTES = "resolution_time_min"
GROUP_HISTORY = "group_name_history"
PROMOTER, DETRACTOR = "PROMOTER", "DETRACTOR"

MINUTES_PER_DAY = 1440
DEFAULT_SLA_MINUTES = 60
CHANNEL_LIMIT_MINUTES = {"chatbot": 10, "phone": 30, "email": 1440}


def is_promoter() -> Column:
    """Return whether the customer rated the case 4 or 5, or null if it is unrated."""
    return col(RATING) >= 4


def has_route() -> Column:
    """Return whether any group handled the case. Checks the raw string so that filters avoid splitting it."""
    return col(GROUP_HISTORY).rlike("[^, ]")


def csat_pct() -> Column:
    """Return an aggregate expression for promoters as a percentage of all cases; null if none is rated."""
    return when(count(RATING) > 0, percent(count_if(is_promoter()), count("*")))


def sla_pct() -> Column:
    """Return an aggregate expression for the percentage of cases that met their SLA."""
    return percent(count_if(col("sla") == 1), count("*"))


def with_analysis_columns(cases: DataFrame) -> DataFrame:
    """Add calendar columns, the promoter class, the route as `stops`, and imputed `sla` and `days`.

    A missing SLA flag is derived from the resolution time. A missing resolution time defaults to half a day if the
    case met its SLA or the customer is a promoter, and to one day otherwise.
    """
    minutes = as_double(RESOLUTION_MINUTES)
    sla = coalesce("resolved_in_sla", as_indicator(minutes < DEFAULT_SLA_MINUTES))
    return cases.withColumn("stops", split_list(GROUP_HISTORY)).withColumns(
        {
            "week_start": week_start_sunday("case_date"),
            "month": month_start("case_date"),
            "classification": when(is_promoter(), PROMOTER).when(
                ~is_promoter(), DETRACTOR
            ),
            "sla": sla,
            "days": coalesce(
                minutes / MINUTES_PER_DAY,
                when((sla == 1) | is_promoter(), 0.5).otherwise(1.0),
            ),
            "within_limit": minutes <= recode("channel", CHANNEL_LIMIT_MINUTES),
            "total_groups": size("stops"),
            "distinct_groups": size(array_distinct("stops")),
            "rated_group": try_element_at("stops", lit(-1)),
        }
    )


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read support cases and add the analysis columns. Catalyst prunes any that a job does not use."""
    return with_analysis_columns(read_table(spark, data_dir, "support_cases"))


def prepare_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare raw cases for analysis: calendar columns, promoter class, imputed SLA and resolution time, and route."""
    return read_cases(spark, data_dir).select(
        CASE_ID,
        "week_start",
        "month",
        "classification",
        "sla",
        "days",
        "within_limit",
        "stops",
        "total_groups",
        "distinct_groups",
        "rated_group",
    )
