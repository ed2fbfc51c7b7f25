"""Employee features and metrics derived from the roster, time entries and surveys."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from tallyforge.functions.arithmetic import exact_mean, as_indicator, percent
from tallyforge.functions.dates import is_weekday
from tallyforge.plans.defaults import RUN_DATE
from tallyforge.sources.tables import read_table

EMPLOYEE_ID = "employee_id"
DAYS_PER_YEAR = 365
STANDARD_HOURS = 8.0


def has_left() -> Column:
    """Return whether an employee has left the company."""
    return col("status").eqNullSafe("Terminated")


def tenure_years(end_date: Column) -> Column:
    """Return the years between an employee's hire date and `end_date`."""
    return datediff(end_date, "hire_date") / DAYS_PER_YEAR


def build_employee_facts(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Enrich the roster with `avg_hours`, `avg_overtime`, `avg_satisfaction`, `turnover` and `tenure_years`.

    Time entries and survey responses are each averaged per employee before the join. Joining them first would
    fan out to one row per entry and response pair.
    """

    def average_by_employee(table: str, id_column: str, **columns: str) -> DataFrame:
        df = (
            read_table(spark, data_dir, table)
            .select(id_column, EMPLOYEE_ID, *columns.values())
            .distinct()
        )
        return df.groupBy(EMPLOYEE_ID).agg(
            *(exact_mean(source).alias(name) for name, source in columns.items())
        )

    hours = average_by_employee(
        "time_entries",
        "entry_id",
        avg_hours="hours_worked",
        avg_overtime="overtime_hours",
    )
    satisfaction = average_by_employee(
        "employee_surveys", "survey_id", avg_satisfaction="satisfaction_score"
    )
    return (
        read_table(spark, data_dir, "employees")
        .join(hours, EMPLOYEE_ID, "left")
        .join(satisfaction, EMPLOYEE_ID, "left")
        .withColumns(
            {
                "turnover": as_indicator(has_left()),
                "tenure_years": tenure_years(lit(run_date)),
            }
        )
    )


def with_imputed_hours(facts: DataFrame, run_date: date) -> DataFrame:
    """Add `hours_filled` (default: standard hours, or 0 for brand-new hires) and `overtime_filled` (default: 0)."""
    days_employed = datediff(lit(run_date), "hire_date")
    default_hours = when(days_employed > 1, STANDARD_HOURS).when(
        days_employed <= 1, 0.0
    )
    return facts.withColumns(
        {
            "hours_filled": coalesce("avg_hours", default_hours),
            "overtime_filled": coalesce("avg_overtime", lit(0.0)),
        }
    )


def headcount_features(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per employee with average hours, overtime and satisfaction, tenure and the turnover label."""
    return with_imputed_hours(
        build_employee_facts(spark, data_dir, run_date), run_date
    ).select(
        EMPLOYEE_ID,
        "department",
        "avg_hours",
        "avg_overtime",
        "avg_satisfaction",
        "turnover",
        "tenure_years",
        "hours_filled",
        "overtime_filled",
    )


def absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absence rate of weekday time entries by department; unknown employees get a null department."""
    is_absent = (col("hours_worked") == 0) & (col("overtime_hours") == 0)
    entries = read_table(spark, data_dir, "time_entries").where(is_weekday("work_date"))
    per_employee = (
        entries.select("entry_id", EMPLOYEE_ID, is_absent.alias("absent"))
        .distinct()
        .groupBy(EMPLOYEE_ID)
        .agg(count("*").alias("weekday_entries"), count_if("absent").alias("absences"))
    )
    return (
        per_employee.join(read_table(spark, data_dir, "employees"), EMPLOYEE_ID, "left")
        .groupBy("department")
        .agg(*(F.sum(name).alias(name) for name in ("weekday_entries", "absences")))
        .withColumn("absence_pct", percent("absences", "weekday_entries"))
    )
