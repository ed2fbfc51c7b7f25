"""Tests for the people ML jobs: turnover, satisfaction, clustering and synthetic oversampling of leavers."""

import re

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyforge.plans import people
from tallyforge.plans.people.headcount import (
    AVERAGE_COLUMNS,
    CLUSTER_CATEGORICAL_FEATURES,
)
from tallyforge.plans.people.satisfaction import ISSUE_KEYWORDS
from tallyforge.plans.people.sql import HEADCOUNT_FEATURES_SQL
from tests.jobs.segment_checks import assert_valid_segments
from tests.support import (
    area_under_roc,
    query_duckdb,
    rewrite_table,
    squared_distances,
    to_pandas,
    write_tables,
    z_scores,
)


def test_turnover_model_identifies_leavers_in_holdout_set(spark, large_dir, warehouse):
    rows = to_pandas(
        people.predict_turnover(spark, large_dir, warehouse.folder), "employee_id"
    )
    holdout = rows[rows.is_test]
    auc = area_under_roc(holdout.turnover, holdout.probability)
    is_leaver = holdout.turnover == 1
    assert len(holdout) >= 500 and auc >= 0.75

    def compute_f1_with_min_recall(threshold):
        flagged = holdout.probability >= threshold
        return (
            2 * (flagged & is_leaver).sum() / (flagged.sum() + is_leaver.sum())
            if flagged[is_leaver].mean() >= 0.85
            else -1
        )

    assert set(rows.threshold) == {
        max(sorted(holdout.probability), key=compute_f1_with_min_recall)
    }
    assert (rows.predicted == (rows.probability >= rows.threshold)).all()
    risk_levels = np.select(
        [rows.probability >= 0.9, rows.probability >= 0.7],
        ["High", "Moderate"],
        "No Risk",
    )
    assert (rows.risk_level == risk_levels).all()
    (run,) = warehouse.read("turnover_model_runs").collect()
    assert run.auc == pytest.approx(auc) and run.recall >= 0.85
    assert warehouse.load_model("turnover_model").stages[-1].numFeatures == 8


def test_headcount_matches_standalone_turnover_and_clustering_jobs(
    spark, messy_dir, tmp_path, warehouse, monkeypatch
):
    # Use smaller models: both are fitted twice, and reproducibility does not depend on model size.
    monkeypatch.setattr("tallyforge.plans.people.turnover.TREES", 10)
    monkeypatch.setattr("tallyforge.operators.learning.segmentation.STARTS", 2)
    rows = to_pandas(
        people.refresh_headcount(spark, messy_dir, warehouse.folder), "employee_id"
    )
    reordered_dir = rewrite_table(messy_dir, tmp_path / "reordered", "employees")
    predictions = to_pandas(
        people.predict_turnover(spark, reordered_dir), "employee_id"
    )
    assert_allclose(
        rows[["probability", "predicted"]], predictions[["probability", "predicted"]]
    )
    assert rows.cluster.equals(
        to_pandas(people.employee_clusters(spark, reordered_dir), "employee_id").cluster
    )
    expected_features = query_duckdb(
        messy_dir, f"{HEADCOUNT_FEATURES_SQL} ORDER BY employee_id"
    )
    assert_allclose(
        rows[[*AVERAGE_COLUMNS, "turnover"]],
        expected_features[[*AVERAGE_COLUMNS, "turnover"]],
    )

    retained = rows[rows.turnover == 0].sort_values(
        ["probability", "employee_id"], ascending=[False, True]
    )
    assert (
        retained.watch_rank.head(10).tolist() == list(range(1, 11))
        and rows.watch_rank.count() == 10
    )
    (risk,) = warehouse.read("headcount_risk").collect()
    assert risk.elevated_risk_pct == pytest.approx(
        100 * (retained.probability >= 0.75).mean()
    )


def test_employee_clusters_and_cluster_profile(spark, messy_dir, warehouse):
    assignments = to_pandas(
        people.employee_clusters(spark, messy_dir, warehouse.folder), "employee_id"
    )
    employees = query_duckdb(
        messy_dir,
        f"""SELECT salary, age, performance_score, avg_hours, avg_overtime, avg_satisfaction,
            if(status = 'Terminated', termination_date, DATE '2025-06-18') - hire_date AS tenure,
            e.department, gender, job_role, location, shift_type
        FROM employees e JOIN ({HEADCOUNT_FEATURES_SQL}) USING (employee_id) ORDER BY employee_id""",
    )
    assert_valid_segments(
        assignments,
        employees,
        list(CLUSTER_CATEGORICAL_FEATURES),
        warehouse,
        "employee_clusters",
    )

    profile = to_pandas(
        people.cluster_profile(spark, messy_dir, warehouse.folder), "cluster"
    )
    for attribute, sign in (("salary", 1), ("avg_overtime", -1)):
        rows = profile[profile.attribute == attribute]
        means = employees[attribute].groupby(assignments.cluster).mean()
        assert_allclose(rows["mean"], means)
        assert_allclose(
            rows.standing, (sign * means - min(sign * means)) / np.ptp(means), atol=1e-9
        )


def test_feature_ranking_selects_eight_features_including_most_correlated(
    spark, large_dir
):
    rows = to_pandas(people.rank_turnover_features(spark, large_dir), "ranking")
    employees = query_duckdb(
        large_dir,
        f"""SELECT turnover, e.department, salary, age, performance_score, tenure_years AS tenure,
            avg_hours AS avg_hours_worked, avg_overtime AS avg_overtime_hours,
            avg_satisfaction AS avg_satisfaction_score
        FROM employees e JOIN ({HEADCOUNT_FEATURES_SQL}) USING (employee_id)""",
    )
    abs_correlations = (
        pd.get_dummies(employees, columns=["department"])
        .corr()
        .turnover.drop("turnover")
        .abs()
    )
    assert set(rows.feature) == set(abs_correlations.index)
    assert rows.ranking.tolist() == [1] * 8 + list(range(2, len(rows) - 6))
    assert (rows.selected == (rows.ranking == 1)).all()
    assert abs_correlations.idxmax() in set(rows.feature[rows.selected])


def test_satisfaction_imputation_beats_mean_baseline_on_holdout_set(spark, large_dir):
    rows = to_pandas(people.impute_satisfaction(spark, large_dir), "employee_id")
    assert rows.estimate.notna().all()
    assert rows.satisfaction.equals(rows.observed.fillna(rows.estimate.round()))
    holdout = rows[rows.employee_id % 5 == 0].dropna()
    baseline = rows.observed[rows.employee_id % 5 != 0].mean()
    assert ((holdout.estimate - holdout.observed) ** 2).sum() <= 0.9 * (
        (baseline - holdout.observed) ** 2
    ).sum()


def test_satisfaction_defaults_to_scale_midpoint_without_training_data(spark, tmp_path):
    survey = {"survey_id": 1, "employee_id": 5, "satisfaction_score": 1}
    data_dir = write_tables(
        tmp_path,
        employees=[{"employee_id": 1}, {"employee_id": 5}],
        employee_surveys=[survey],
    )
    assert sorted(people.impute_satisfaction(spark, data_dir).collect()) == [
        (1, None, 3, 3),
        (5, 1, 3, 1),
    ]


def test_survey_sentiment(spark, large_dir, warehouse):
    rows = to_pandas(
        people.survey_sentiment(spark, large_dir, warehouse.folder), "survey_id"
    )
    surveys = query_duckdb(
        large_dir, "SELECT DISTINCT * FROM employee_surveys ORDER BY survey_id"
    )
    holdout = rows[rows.is_test].dropna()
    assert rows.survey_id.equals(surveys.survey_id) and rows.predicted.notna().all()
    assert (holdout.predicted == holdout.label).mean() >= holdout.label.value_counts(
        normalize=True
    ).max() + 0.15

    def classify_issue(text):
        words = set(re.findall(r"[^\W\d_]+", text.lower()))
        match_counts = {"Others": 0} | {
            issue: len(words & set(keywords))
            for issue, keywords in ISSUE_KEYWORDS.items()
        }
        return max(match_counts, key=match_counts.get)

    assert (rows.issue == surveys.response.fillna("").map(classify_issue)).all()
    saved_model = warehouse.load_model("survey_sentiment_model")
    uppercase_df = spark.createDataFrame(
        surveys[["survey_id"]].assign(response=surveys.response.str.upper()).head(200)
    )
    assert to_pandas(
        saved_model.transform(uppercase_df).select("survey_id", "predicted"),
        "survey_id",
    ).predicted.equals(rows.predicted.head(200))


def test_synthetic_leavers_interpolate_between_nearest_neighbors(spark, messy_dir):
    rows = to_pandas(people.synthetic_leavers(spark, messy_dir), "sample_no")
    employees = query_duckdb(
        messy_dir,
        """SELECT employee_id, status IS NOT DISTINCT FROM 'Terminated' AS leaver, salary, age, performance_score,
            DATE '2025-06-18' - hire_date AS tenure_days FROM employees""",
    )
    employees = employees.dropna().set_index("employee_id")
    is_leaver = employees.pop("leaver")
    assert rows.sample_no.tolist() == list(
        range(1, len(employees) - 2 * is_leaver.sum() + 1)
    )
    assert (
        np.ptp(rows.parent_id.value_counts()) <= 1
        and (rows.parent_id != rows.neighbor_id).all()
    )
    assert_allclose(rows.gap.quantile([0, 0.5, 1]), [0, 0.5, 1], atol=0.15)
    start, end = (
        employees.loc[ids].to_numpy(float) for ids in (rows.parent_id, rows.neighbor_id)
    )
    assert_allclose(
        rows[employees.columns], start + rows[["gap"]].to_numpy() * (end - start)
    )

    points = z_scores(employees)[is_leaver]
    ids = employees.index[is_leaver]
    neighbor_ranks = (
        pd.DataFrame(squared_distances(points, points), ids, ids).rank(
            axis=1, method="min"
        )
        - 1
    )
    assert (
        max(neighbor_ranks.loc[pair] for pair in zip(rows.parent_id, rows.neighbor_id))
        <= 5
    )
