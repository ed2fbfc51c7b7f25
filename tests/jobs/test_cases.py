"""Tests for support case statistics, models and forecasts."""

from datetime import date, timedelta
from statistics import NormalDist

import duckdb
import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyforge.plans import contact
from tallyforge.plans.contact.exploration import MEASURES, OUTCOMES
from tallyforge.plans.contact.promoters import HANDLING_FEATURES
from tallyforge.plans.contact.sql import (
    HANDOVER_EDGES_SQL,
    KPI_TREND_SQL,
    PREPARED_CASES_SQL,
)
from tests.brute_force import compute_betweenness, compute_modularity
from tests.support import (
    area_under_roc,
    assert_correlations,
    query_duckdb,
    rows_of,
    to_pandas,
    write_tables,
    z_scores,
)


def read_cases(data_dir):
    pdf = query_duckdb(
        data_dir,
        f"FROM support_cases JOIN ({PREPARED_CASES_SQL}) USING (case_id) ORDER BY case_id",
    )
    return pdf.astype(dict.fromkeys([*MEASURES, *OUTCOMES], float))


def weekly_csat(cases):
    rated = cases.dropna(subset="csat_rating_received")
    return (
        100
        * (rated.csat_rating_received >= 4)
        .groupby([rated.market, rated.week_start])
        .mean()
    )


@pytest.fixture(scope="module")
def cases(messy_dir):
    return read_cases(messy_dir)


@pytest.fixture(scope="module")
def rated(cases):
    pdf = (
        cases[cases.total_groups > 0]
        .dropna(subset=["csat_rating_received", *HANDLING_FEATURES])
        .reset_index()
    )
    return pdf.assign(promoter=(pdf.csat_rating_received >= 4).astype(int))


@pytest.fixture(scope="module")
def variables(cases):
    complete = cases.dropna(subset=list(MEASURES)).set_index("case_id")
    indicators = {
        f"channel_{name}": complete.channel == name
        for name in ("chatbot", "email", "phone")
    }
    indicators |= {
        f"{name}_{value}": complete[name] == value
        for name in OUTCOMES
        for value in (0, 1)
    }
    return complete[list(MEASURES)].assign(**indicators).astype(float)


@pytest.fixture(scope="module")
def scores(variables):
    z = z_scores(variables)
    components = np.linalg.svd(z, full_matrices=False).Vh[:3]
    return z @ components.T * np.sign(components[:, 0])


def test_correlations(spark, messy_dir, cases):
    matrix = contact.case_correlations(spark, messy_dir)
    numeric_data = cases[[*MEASURES, *OUTCOMES]]
    assert_correlations(matrix, numeric_data)
    drivers = (
        numeric_data.corr()
        .csat_rating_received.abs()
        .sort_values(ascending=False)
        .index[1:]
    )
    assert rows_of(
        matrix.dropna(subset="driver_rank"), "driver_rank", "variable_b"
    ) == list(enumerate(drivers, 1))


def test_normality(spark, messy_dir, variables):
    rows = contact.case_normality(spark, messy_dir).collect()
    n = len(variables)
    assert len(rows) == 7
    for row in rows:
        x = variables[row.variable].sort_values()
        cdf = x.map(NormalDist(x.mean(), x.std()).cdf).clip(1e-6, 1 - 1e-6).to_numpy()
        statistic = -n - np.mean(
            np.arange(1, 2 * n, 2) * (np.log(cdf) + np.log(1 - cdf[::-1]))
        )
        assert row[1:] == (n, pytest.approx(statistic, rel=1e-3), False, "robust")


def test_principal_components(spark, messy_dir, variables, scores):
    result = to_pandas(
        contact.case_components(spark, messy_dir), "component", "variable"
    )
    for component, score in enumerate(scores.T, 1):
        actual = result[result.component == component]
        loadings = variables.corrwith(pd.Series(score, variables.index))
        assert_allclose(actual.loading, loadings.sort_index(), atol=1e-9)
        assert_allclose(actual.explained, score.var() / len(loadings))
        assert actual.variable[actual.dominant].tolist() == [
            loadings.sort_index().abs().round(9).idxmax()
        ]


def test_outliers(spark, messy_dir, variables, scores, warehouse):
    result = to_pandas(
        contact.case_outliers(spark, messy_dir, warehouse.folder), "case_id"
    )
    points = scores[:, :2]
    assert result.case_id.tolist() == variables.index.tolist()
    assert_allclose(result[["pc1", "pc2"]], points, atol=1e-8)

    def compute_mcd_objective(distances):
        return np.linalg.det(
            np.cov(points[np.argsort(distances)[: len(points) // 2]].T)
        )

    assert compute_mcd_objective(result.distance) <= compute_mcd_objective(
        (points**2 / points.var(axis=0)).sum(axis=1)
    )
    assert (
        result.is_outlier == (result.distance > result.distance.quantile(0.9))
    ).all()
    q1, q3 = np.quantile(points, [0.25, 0.75], axis=0)
    above = (points > q3 + 1.5 * (q3 - q1)).any(axis=1)
    below = (points < q1 - 1.5 * (q3 - q1)).any(axis=1)
    assert (
        result.fence.fillna("")
        == np.select([above, below], ["Superior", "Inferior"], "")
    ).all()
    exported = spark.read.csv(
        warehouse.current_folders("distance_outliers"), header=True
    )
    assert (
        exported.count()
        == result.is_outlier.sum()
        == warehouse.read("outlier_ratings").first().distance_outliers
    )


def test_promoter_forest(spark, large_dir, warehouse):
    result = to_pandas(
        contact.promoter_forest(spark, large_dir, warehouse.folder), "case_id"
    )
    holdout = result[result.is_test]
    auc = area_under_roc(holdout.promoter, holdout.probability)
    assert auc >= 0.66 and warehouse.read(
        "promoter_forest_metrics"
    ).first().auc == pytest.approx(auc)
    assert (result.predicted == (result.probability > 0.5)).all()
    assert result.groupby("promoter").probability.mean().mean() == pytest.approx(
        0.5, abs=0.03
    )
    assert (
        result.merge(read_cases(large_dir))
        .groupby(list(HANDLING_FEATURES))
        .probability.nunique()
        .max()
        == 1
    )
    assert rows_of(warehouse.read("promoter_forest_importance"), "relative_importance")[
        -1
    ] == (pytest.approx(100),)


def test_promoter_rules_match_each_case_exactly_once(spark, messy_dir, rated):
    rules = to_pandas(contact.promoter_rules(spark, messy_dir), "leaf")
    table = duckdb.from_df(
        rated[[*HANDLING_FEATURES, "channel", "issue_classification"]]
    )
    matches = (
        table.select(", ".join(f"coalesce({rule}, false)" for rule in rules.condition))
        .df()
        .to_numpy()
    )
    assert (matches.sum(axis=1) == 1).all()
    assert rules.leaf.tolist() == list(range(1, len(rules) + 1))
    assert rules.cases.tolist() == matches.sum(axis=0).tolist()
    assert rules.promoters.tolist() == matches[rated.promoter == 1].sum(axis=0).tolist()
    promoters, detractors = (
        counts / counts.sum()
        for counts in (rules.promoters, rules.cases - rules.promoters)
    )
    assert ((rules.predicted == "PROMOTER") == (promoters > detractors)).all()
    assert np.maximum(promoters, detractors).sum() / 2 >= 0.63


def test_balanced_cases_keeps_all_cases_and_oversamples_minority_class_evenly(
    spark, messy_dir, rated
):
    result = to_pandas(contact.balanced_cases(spark, messy_dir), "case_id", "copy")
    assert result.case_id[result["copy"] == 0].tolist() == rated.case_id.tolist()
    assert (
        result.promoter.value_counts().tolist()
        == [rated.promoter.value_counts().max()] * 2
    )
    assert all(
        np.ptp(group.case_id.value_counts()) <= 1
        for _, group in result.groupby("promoter")
    )


def test_kpi_forecast_is_close_to_prior_year(spark, large_dir):
    result = to_pandas(contact.kpi_forecast(spark, large_dir), "month")
    prior_year = query_duckdb(large_dir, f"{KPI_TREND_SQL} ORDER BY month").iloc[-12:-7]
    assert result.month.tolist() == [
        month.replace(year=month.year + 1) for month in prior_year.month
    ]
    assert result.seasonal.all()
    for kpi in ("csat", "sla"):
        assert_allclose(result[kpi], prior_year[f"{kpi}_pct"], atol=10)
        assert result[kpi].between(result[f"{kpi}_lower"], result[f"{kpi}_upper"]).all()


def test_arima_forecast(spark, messy_dir, cases, warehouse):
    result = to_pandas(
        contact.csat_arima_forecast(spark, messy_dir, warehouse.folder),
        "market",
        "step",
    )
    series = {
        market: csat[market]
        for market, csat in weekly_csat(cases).groupby("market")
        if len(csat) >= 20
    }
    assert set(result.market) == set(series)
    assert_allclose(result.upper - result.forecast, result.forecast - result.lower)
    for market, group in result.groupby("market"):
        history = series[market].tail(52)
        assert group.week_start.tolist() == [
            history.index[-1] + timedelta(weeks=step) for step in range(1, 11)
        ]
        assert (group.upper - group.lower).is_monotonic_increasing
        assert history.min() - 10 <= group.forecast.mean() <= history.max() + 10
    assert (
        warehouse.read("csat_stationarity").count()
        == 2 * warehouse.read("csat_forecast_errors").count()
    )


def test_smoothing_forecast(spark, messy_dir, cases):
    result = to_pandas(
        contact.csat_smoothing_forecast(spark, messy_dir), "market", "week_start"
    )
    series = {
        market: csat[market]
        for market, csat in weekly_csat(cases).groupby("market")
        if len(csat) >= 36
    }
    assert set(result.market) == set(series)
    for market, group in result.groupby("market"):
        holdout, future = group.head(10), group.tail(10)
        assert group.kind.tolist() == ["holdout"] * 10 + ["future"] * 10
        assert holdout.week_start.tolist() == series[market].index[-10:].tolist()
        assert_allclose(holdout.actual, series[market].tail(10))
        assert holdout.lower.isna().all() and future.actual.isna().all()
        assert_allclose(
            future.upper - future.forecast, (future.forecast - future.lower).iloc[0]
        )
    baseline_sse = sum(
        ((csat.tail(10) - csat.head(-10).mean()) ** 2).sum() for csat in series.values()
    )
    assert ((result.actual - result.forecast) ** 2).sum() <= 4 * baseline_sse


def test_constant_csat_produces_constant_forecast(spark, tmp_path):
    common_fields = {
        "market": "North",
        "group_name_history": "Desk 1",
        "resolved_in_sla": 1,
    }
    case_dates = [date(2024, 1, 1) + timedelta(weeks=i // 4) for i in range(100)]
    records = [
        {
            "case_id": i,
            "case_date": case_date,
            "csat_rating_received": 5 if i % 4 else 1,
            **common_fields,
        }
        for i, case_date in enumerate(case_dates)
    ]
    data_dir = write_tables(tmp_path, support_cases=records)
    assert (
        rows_of(contact.kpi_forecast(spark, data_dir), "seasonal", "csat", "sla_upper")
        == [(False, 75, 100)] * 5
    )
    assert (
        rows_of(
            contact.csat_arima_forecast(spark, data_dir), "lower", "forecast", "upper"
        )
        == [(75, 75, 75)] * 10
    )


def test_group_centrality(spark, messy_dir, cases):
    nodes = to_pandas(
        contact.group_centrality(spark, messy_dir), "group_name"
    ).set_index("group_name")
    edges = query_duckdb(messy_dir, HANDOVER_EDGES_SQL)
    n = len(nodes)
    visits = cases.explode("stops").groupby("stops").classification
    assert nodes.visits.to_dict() == visits.size().to_dict()
    assert (
        nodes.detractor_visits.to_dict()
        == visits.agg(lambda classes: (classes == "DETRACTOR").sum()).to_dict()
    )
    assert (
        nodes.degree.to_dict()
        == pd.concat([edges.source, edges.target]).value_counts().to_dict()
    )
    expected = compute_betweenness(list(zip(edges.source, edges.target)))
    assert_allclose(
        nodes.betweenness,
        [expected[name] / (n - 1) / (n - 2) for name in nodes.index],
        atol=1e-12,
    )
    ranked = nodes.round(4).sort_values(
        ["betweenness", "detractor_visits"], ascending=False, kind="stable"
    )
    assert (
        ranked.top_rank.head(5).tolist() == [1, 2, 3, 4, 5]
        and nodes.top_rank.count() == 5
    )


def test_group_communities(spark, messy_dir, cases):
    nodes = to_pandas(
        contact.group_communities(spark, messy_dir), "group_name"
    ).set_index("group_name")
    edges = query_duckdb(
        messy_dir, f"FROM ({HANDOVER_EDGES_SQL}) WHERE source <> target"
    )
    directed = edges.pivot(index="source", columns="target", values="weight").reindex(
        nodes.index, columns=nodes.index
    )
    weights = (directed.fillna(0) + directed.fillna(0).T).to_numpy()
    assert set(nodes.index) == set(cases.stops.explode().dropna())
    assert all(
        members.index.min() == name for name, members in nodes.groupby("community")
    )
    assert_allclose(nodes.strength, weights.sum(axis=1))

    modularity = compute_modularity(weights, nodes.community)
    assert_allclose(nodes.modularity, modularity)
    assert (
        modularity
        >= compute_modularity(weights, [name.split()[0] for name in nodes.index]) - 0.05
    )
    moves = (
        nodes.community.mask(nodes.index == name, label)
        for name in nodes.index
        for label in set(nodes.community)
    )
    assert (
        max(compute_modularity(weights, assignment) for assignment in moves)
        <= modularity + 0.01
    )
