"""Contact centre jobs: cases, routing, comments and half-hourly queue metrics."""

from tallyforge.plans.contact.cases import prepare_cases
from tallyforge.plans.contact.dashboard import case_dashboard
from tallyforge.plans.contact.exploration import (
    case_components,
    case_correlations,
    case_normality,
    case_outliers,
)
from tallyforge.plans.contact.forecasts import (
    csat_arima_forecast,
    csat_smoothing_forecast,
    kpi_forecast,
    weekly_stationarity,
)
from tallyforge.plans.contact.promoters import (
    balanced_cases,
    promoter_forest,
    promoter_ranges,
    promoter_rules,
)
from tallyforge.plans.contact.reports import (
    agent_histogram,
    agent_outliers,
    kpi_capability,
    kpi_trend,
    monthly_report,
    rating_by_segment,
    report_spread,
)
from tallyforge.plans.contact.routing import (
    busiest_links,
    critical_paths,
    group_centrality,
    group_communities,
    group_cooccurrence,
    handover_edges,
)
from tallyforge.plans.contact.sentiment import (
    comment_polarity,
    followup_export,
    positive_trend,
    sentiment_model,
    weekly_sentiment,
)

__all__ = [
    "agent_histogram",
    "agent_outliers",
    "balanced_cases",
    "busiest_links",
    "case_components",
    "case_correlations",
    "case_dashboard",
    "case_normality",
    "case_outliers",
    "comment_polarity",
    "critical_paths",
    "csat_arima_forecast",
    "csat_smoothing_forecast",
    "followup_export",
    "group_centrality",
    "group_communities",
    "group_cooccurrence",
    "handover_edges",
    "kpi_capability",
    "kpi_forecast",
    "kpi_trend",
    "monthly_report",
    "positive_trend",
    "prepare_cases",
    "promoter_forest",
    "promoter_ranges",
    "promoter_rules",
    "rating_by_segment",
    "report_spread",
    "sentiment_model",
    "weekly_sentiment",
    "weekly_stationarity",
]
