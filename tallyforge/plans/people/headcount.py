"""Employee clustering and the headcount table, which joins cluster assignments to turnover risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, desc, when

from tallyforge.functions.arithmetic import percent
from tallyforge.operators.learning.segmentation import segment
from tallyforge.operators.ordering import with_top_rank
from tallyforge.plans.defaults import RUN_DATE
from tallyforge.plans.people.roster import (
    EMPLOYEE_ID,
    build_employee_facts,
    has_left,
    tenure_years,
)
from tallyforge.plans.people.turnover import HIGH_RISK, publish_turnover
from tallyforge.plans.segments import publish_segmentation
from tallyforge.runtime import run_concurrently, materialize
from tallyforge.sources.warehouse import Warehouse

AVERAGE_COLUMNS = ("avg_hours", "avg_overtime", "avg_satisfaction")
CLUSTER_NUMERIC_FEATURES = (
    "salary",
    "age",
    "performance_score",
    "tenure_years",
    *AVERAGE_COLUMNS,
)
CLUSTER_CATEGORICAL_FEATURES = (
    "department",
    "gender",
    "job_role",
    "location",
    "shift_type",
)
BETTER_IF_LOWER = ("avg_hours", "avg_overtime")
WATCH_LIST_SIZE = 10
ELEVATED_RISK_THRESHOLD = 0.75


def publish_clusters(
    warehouse: Warehouse, facts: DataFrame, run_date: date
) -> DataFrame:
    """Cluster the materialized `facts` and overwrite `employee_clusters` and its report tables.

    Tenure for former employees ends on their termination date.
    """
    tenure_end = when(has_left(), col("termination_date")).otherwise(run_date)
    employees = facts.withColumn("tenure_years", tenure_years(tenure_end))
    segmentation = segment(
        employees, EMPLOYEE_ID, CLUSTER_NUMERIC_FEATURES, CLUSTER_CATEGORICAL_FEATURES
    )
    return publish_segmentation(warehouse, "employee_clusters", segmentation, employees)


def employee_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster employees by pay, tenure, hours, satisfaction and job, selecting the cluster count automatically."""
    facts = materialize(build_employee_facts(spark, data_dir, run_date))
    return publish_clusters(Warehouse(spark, warehouse_dir), facts, run_date)


def cluster_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Return the stored employee cluster profile for a heat map, running the clustering first if it is missing.

    `standing` ranges from 0 for the worst cluster on an attribute to 1 for the best. The scale is inverted
    for hours and overtime, where lower is better.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists("employee_clusters_profile"):
        employee_clusters(spark, data_dir, warehouse.folder, run_date=run_date)
    score = when(
        col("attribute").isin(*BETTER_IF_LOWER), 1 - col("standing")
    ).otherwise(col("standing"))
    return warehouse.read("employee_clusters_profile").withColumn("standing", score)


def summarize_risk(headcount: DataFrame) -> DataFrame:
    """Return one row: percentages of retained employees at elevated and high risk, and mean true-positive probability."""
    is_retained = col("turnover") == 0
    probability = col("probability")
    return headcount.agg(
        percent(
            count_if(is_retained & (probability >= ELEVATED_RISK_THRESHOLD)),
            count_if(is_retained),
        ).alias("elevated_risk_pct"),
        percent(
            count_if(is_retained & (probability >= HIGH_RISK)), count_if(is_retained)
        ).alias("high_risk_pct"),
        avg(when(~is_retained & (col("predicted") == 1), probability)).alias(
            "found_leaver_probability"
        ),
    )


def refresh_headcount(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Retrain the turnover and clustering models concurrently, then overwrite the `headcount` table.

    Employee facts are joined to the stored predictions and clusters. `watch_rank` ranks the ten retained employees
    most likely to leave, and the output of `summarize_risk` is written to `headcount_risk`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    facts = materialize(build_employee_facts(spark, data_dir, run_date))
    predictions, clusters = run_concurrently(
        spark,
        [
            lambda: publish_turnover(warehouse, facts, run_date),
            lambda: publish_clusters(warehouse, facts, run_date),
        ],
    )
    joined = (
        facts.select(EMPLOYEE_ID, "department", "status", *AVERAGE_COLUMNS, "turnover")
        .join(
            predictions.select(EMPLOYEE_ID, "probability", "predicted", "risk_level"),
            EMPLOYEE_ID,
        )
        .join(clusters.select(EMPLOYEE_ID, "cluster"), EMPLOYEE_ID)
    )
    risk_order = [desc("probability")]
    is_retained = col("turnover") == 0
    ranked = with_top_rank(
        joined,
        "watch_rank",
        WATCH_LIST_SIZE,
        risk_order,
        [EMPLOYEE_ID],
        among=is_retained,
    )
    headcount = warehouse.replace("headcount", ranked)
    warehouse.replace("headcount_risk", summarize_risk(headcount))
    return headcount
