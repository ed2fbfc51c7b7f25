"""People analytics jobs: ingestion, headcount, turnover, satisfaction, training and overtime."""

from tallyforge.plans.people.headcount import (
    cluster_profile,
    employee_clusters,
    refresh_headcount,
)
from tallyforge.plans.people.ingest import ingest_roster_and_time, ingest_surveys
from tallyforge.plans.people.overtime import (
    overtime_accuracy,
    overtime_arima_search,
    overtime_autocorrelation,
    overtime_backtest,
    overtime_correlation,
    overtime_decomposition,
    overtime_forecast,
    overtime_history,
    overtime_tests,
)
from tallyforge.plans.people.roster import absenteeism, headcount_features
from tallyforge.plans.people.satisfaction import impute_satisfaction, survey_sentiment
from tallyforge.plans.people.training import ingest_training, training_completion
from tallyforge.plans.people.turnover import (
    predict_turnover,
    rank_turnover_features,
    synthetic_leavers,
)

__all__ = [
    "absenteeism",
    "cluster_profile",
    "employee_clusters",
    "headcount_features",
    "impute_satisfaction",
    "ingest_roster_and_time",
    "ingest_surveys",
    "ingest_training",
    "overtime_accuracy",
    "overtime_arima_search",
    "overtime_autocorrelation",
    "overtime_backtest",
    "overtime_correlation",
    "overtime_decomposition",
    "overtime_forecast",
    "overtime_history",
    "overtime_tests",
    "predict_turnover",
    "rank_turnover_features",
    "refresh_headcount",
    "survey_sentiment",
    "synthetic_leavers",
    "training_completion",
]
