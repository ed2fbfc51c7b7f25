"""Physical plan regression tests: column pruning, bounded shuffle counts and no row-at-a-time Python UDFs."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tallyforge.operators.metrics import confusion_curve
from tallyforge.plans import contact, credit, intake, people, sales, waste
from tallyforge.plans.defaults import OWN_BRAND, RUN_DATE
from tallyforge.plans.sales.revenue import compute_monthly_margin
from tallyforge.plans.sales.sql import PURCHASE_PROFILE_SQL
from tallyforge.plans.sales.star import SalesStar
from tests.support import assert_matches_sql, get_physical_plan, write_tables

MAX_SHUFFLES = {
    intake.audit_files: 0,
    contact.prepare_cases: 0,
    credit.request_pages: 0,
    credit.daily_codes: 0,
    credit.score_roc: 1,
    credit.request_dashboard: 1,
    credit.approval_by_segment: 1,
    credit.data_checks: 1,
    credit.threshold_search: 1,
    sales.customer_lifecycle: 1,
    sales.price_in_force: 1,
    waste.dashboard: 2,
    people.training_completion: 3,
    people.overtime_autocorrelation: 3,
    sales.customer_purchase_profile: 3,
    people.headcount_features: 4,
}


@pytest.mark.parametrize("job", MAX_SHUFFLES)
def test_plan_has_no_extra_shuffles_or_slow_operators(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= MAX_SHUFFLES[job]
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_running_totals_shuffle_once_after_range_partitioning(spark):
    scores_df = spark.range(100).selectExpr("id % 2 AS kind", "id AS score")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = get_physical_plan(
            confusion_curve(scores_df, col("score") > 30, "score", by=["kind"])
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "SortMergeJoin" not in plan
    )


def test_stationarity_shuffles_time_entries_once_before_join(
    scattered, sample_dir, monkeypatch
):
    mock_materialize = Mock(side_effect=lambda df: df)
    monkeypatch.setattr(
        "tallyforge.plans.contact.forecasts.materialize", mock_materialize
    )
    contact.weekly_stationarity(scattered, sample_dir)
    plan = get_physical_plan(mock_materialize.call_args.args[0])
    assert (
        len(re.findall(r"hashpartitioning\((?:entry_id#|employee_id#\w+, \w+#)", plan))
        == 1
    )
    assert "BroadcastExchange" not in plan


def test_brand_filter_is_applied_before_sales_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        compute_monthly_margin(SalesStar.read(spark, sample_dir), OWN_BRAND, RUN_DATE)
    )
    operator_details = plan.partition("\n\n")[2]
    assert operator_details.index("LeftSemi") < operator_details.index(") Exchange")
    assert "IsNotNull(fecha)" in plan and "cliente_id" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(tipo_empleo,Fijo)" in get_physical_plan(
        credit.request_pages(spark, sample_dir)
    )
    assert "descripcion" not in get_physical_plan(waste.dashboard(spark, sample_dir))
    histogram_plan = get_physical_plan(contact.agent_histogram(spark, sample_dir))
    assert (
        "ReadSchema: struct<agent_id:bigint,csat_rating_received:int>" in histogram_plan
    )


def test_purchase_profiles_scale_partition_count_and_split_skewed_customer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyforge.plans.sales.customers.SALES_PER_TASK", 10)
    monkeypatch.setattr("tallyforge.plans.sales.customers.SALES_PER_PIECE", 5)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    sale_records = [
        {
            "venta_id": i,
            "cliente_id": i % 2 * i,
            "canal_id": i % 7 or None,
            "fecha": f"2024-0{1 + i % 3}-05",
        }
        for i in range(5 * num_partitions)
    ]
    data_dir = write_tables(
        tmp_path,
        ventas=[
            sale | {"historico_precio_id": 1, "cantidad": 2} for sale in sale_records
        ]
        * 2,
        historico_precios=[
            {
                "historico_precio_id": 1,
                "marca": OWN_BRAND,
                "precio_base": 10,
                "costo_variable": 4,
            }
        ],
    )
    profiles_df = sales.customer_purchase_profile(spark, data_dir)
    assert set(
        re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(profiles_df))
    ) == {str(num_partitions)}
    assert_matches_sql(profiles_df, data_dir, PURCHASE_PROFILE_SQL)
