"""Tests that models recover known effects in synthetic data, including fine-grained and rare ones."""

import numpy as np

from tallyforge.plans import contact, people, sales
from tests.support import area_under_roc, rows_of, to_pandas, write_tables


def test_tree_models_find_arbitrary_resolution_time_threshold(spark, tmp_path):
    base_case = {"group_name_history": "Desk", "resolved_in_sla": 1}
    cases = [
        base_case
        | {
            "case_id": i,
            "resolution_time_min": minutes,
            "csat_rating_received": 1 + 4 * (minutes <= 1250),
        }
        for i, minutes in enumerate(
            np.random.default_rng(0).integers(1001, 1500, 1500).tolist()
        )
    ]
    data_dir = write_tables(tmp_path, support_cases=cases)
    holdout = to_pandas(
        contact.promoter_forest(spark, data_dir).where("is_test"), "case_id"
    )
    assert area_under_roc(holdout.promoter, holdout.probability) > 0.95
    rules = to_pandas(contact.promoter_rules(spark, data_dir), "leaf")
    num_correct = rules.promoters.where(
        rules.predicted == "PROMOTER", rules.cases - rules.promoters
    ).sum()
    assert (
        num_correct > 0.95 * len(cases)
        and rules.condition.str.contains("resolution_time_min").all()
    )


def test_predictive_department_ranks_first_regardless_of_alphabetical_order(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    turnover_rates = {"Accounts": 0.1, "Bottling": 0.1, "Yard": 0.3}
    employees = [
        {
            "employee_id": employee_id,
            "department": department,
            "age": int(rng.integers(20, 60)),
            "status": (
                "Terminated" if rng.random() < turnover_rates[department] else "Active"
            ),
        }
        for employee_id, department in enumerate(list(turnover_rates) * 300)
    ]
    data_dir = write_tables(tmp_path, employees=employees)
    ranking = dict(
        rows_of(people.rank_turnover_features(spark, data_dir), "feature", "ranking")
    )
    assert ranking["department_Yard"] == 1 and sorted(ranking.values()) == [1] * 8 + [
        2,
        3,
    ]


def test_customer_segmentation_handles_high_cardinality_city_column(spark, tmp_path):
    customer_ids = range(10_000)
    sale_records = [
        {"venta_id": i, "cliente_id": i, "cantidad": 1 + i % 7, "canal_id": i % 3}
        for i in customer_ids
    ]
    data_dir = write_tables(
        tmp_path,
        clientes=[
            {"cliente_id": i, "ciudad": f"city {i % 5000}"} for i in customer_ids
        ],
        ventas=[
            sale | {"historico_precio_id": 1, "fecha": "2024-01-01"}
            for sale in sale_records
        ],
        historico_precios=[
            {"historico_precio_id": 1, "marca": "Quelvia", "precio_base": 10}
        ],
    )
    assignments = to_pandas(sales.customer_segments(spark, data_dir), "cliente_id")
    covariance = assignments[["pc1", "pc2"]].cov().to_numpy()
    assert (
        assignments.cliente_id.tolist() == list(customer_ids)
        and assignments.cluster.nunique() >= 2
    )
    assert covariance[0, 0] >= covariance[1, 1] > 1 and abs(covariance[0, 1]) < 1e-8
