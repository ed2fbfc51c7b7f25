"""Contact center tests with hand-computed results for synthetic cases, comments and 30-minute intervals."""

from datetime import date
from math import log2, sqrt

import pytest

from tallyforge.plans import contact
from tests.support import assert_rows, to_records, write_tables

CASES = [
    (
        "case_id",
        "case_date",
        "channel",
        "group_name_history",
        "csat_rating_received",
        "resolved_in_sla",
    ),
    (1, "2024-06-01", "phone", " A, B,A,", 4, None),
    (2, "2024-06-02", "phone", "B,A", 5, 1),
    (3, "2024-06-02", "phone", "A", 3, 0),
    (4, "2024-07-01", "chatbot", "a,B", None, None),
    (5, None, "Email", None, 4, 0),
]
OUTCOMES = [
    ("resolution_time_min", "translated_comments"),
    (30, "Not good: slow, SLOW apps"),
    (90, "great app; errors & crashes"),
    (720, "... 42"),
    (None, "not. slow"),
    (None, None),
]
INTERVALS = [
    ("queue_id", "fecha", "intervalo", "pct_sla", "aht_min", "awt", "inflow"),
    (1, "2024-06-02", "23:30:00", " 90,0% ", "1.234,5", "-2.5", 10),
    (None, "2024-06-01", "24:00:00", " ", "7", "-", 0),
]
SURVEYS = {
    "enc_enviadas": 50,
    "enc_realizadas": 4,
    "enc_positivas": 2,
    "enc_neutras": 1,
}
JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)
SUNDAYS = [date(2024, 5, 26), date(2024, 6, 2), date(2024, 6, 30)]


@pytest.fixture(scope="module")
def desk(tmp_path_factory):
    cases = [
        case | outcome
        for case, outcome in zip(to_records(CASES), to_records(OUTCOMES), strict=True)
    ]
    busy_interval, idle_interval = to_records(INTERVALS)
    intervals = [busy_interval | SURVEYS, busy_interval | SURVEYS, idle_interval]
    return write_tables(
        tmp_path_factory.mktemp("desk"), support_cases=cases, interval_kpis=intervals
    )


def test_prepare_cases_imputes_sla_and_resolution_days_and_parses_route(spark, desk):
    assert_rows(
        contact.prepare_cases(spark, desk),
        (1, SUNDAYS[0], JUNE, "PROMOTER", 1, 1 / 48, True, ["A", "B", "A"], 3, 2, "A"),
        (2, SUNDAYS[1], JUNE, "PROMOTER", 1, 1 / 16, False, ["B", "A"], 2, 2, "A"),
        (3, SUNDAYS[1], JUNE, "DETRACTOR", 0, 0.5, False, ["A"], 1, 1, "A"),
        (4, SUNDAYS[2], JULY, None, 0, 1, None, ["a", "B"], 2, 2, "B"),
        (5, None, None, "PROMOTER", 0, 0.5, None, [], 0, 0, None),
    )


def test_monthly_csat_is_null_without_ratings(spark, desk):
    assert_rows(
        contact.monthly_report(spark, desk),
        (JUNE, "phone", "A", None, 3, 2, 1, 200 / 3, 200 / 3, 280 / 1440, 2, 4),
        (JULY, "chatbot", "B", None, 1, 0, 0, None, 0, 1, 2, None),
    )


def test_kpi_trend(spark, desk):
    trend_df = contact.kpi_trend(spark, desk)
    assert_rows(
        trend_df,
        (JUNE, 3, 200 / 3, 200 / 3, 1 / 16, 2, False),
        (JULY, 1, None, 0, 1, 2, None),
    )


def test_promoter_ranges_exclude_imputed_values(spark, desk):
    assert_rows(
        contact.promoter_ranges(spark, desk), ("phone", 1, 2, 2, 90, 90, 1, 1, 1, True)
    )


def test_rating_by_segment(spark, desk):
    assert_rows(
        contact.rating_by_segment(spark, desk),
        ("channel", "other", 4, 4),
        ("resolution_time_min", "high", 1, 3),
        ("resolution_time_min", "low", 1, 4),
        ("resolution_time_min", "middle", 1, 5),
    )


def test_agent_on_iqr_boundary_is_not_an_outlier(spark, tmp_path):
    cases = [
        {
            "case_id": 20 * agent_id + i,
            "market": "M",
            "agent_id": agent_id,
            "csat_rating_received": 3 + (i < promoters),
        }
        for agent_id, promoters in enumerate([0, 10, 10, 12, 15])
        for i in range(20)
    ]
    assert_rows(
        contact.agent_outliers(spark, write_tables(tmp_path, support_cases=cases)),
        ("M", 0, 20, 0, "low", True),
        *(
            ("M", agent_id, 20, score, None, False)
            for agent_id, score in enumerate([50, 50, 60, 75], 1)
        ),
    )


def test_group_cooccurrence_is_weighted_by_repeat_visits(spark, desk):
    assert_rows(
        contact.group_cooccurrence(spark, desk),
        ("A", "B", 2, 3, 3, 4),
        ("B", "a", 1, 1, 4, 1),
    )


def test_sentiment_negation_applies_across_punctuation(spark, desk):
    assert_rows(
        contact.weekly_sentiment(spark, desk),
        (SUNDAYS[0], 1, 0, 0, 1, 0, 200 / 3),
        (SUNDAYS[1], 1, 1, 0, 0, 100, 200 / 3),
        (SUNDAYS[2], 1, 1, 0, 0, 100, 200 / 3),
    )
