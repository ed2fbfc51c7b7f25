"""Credit request jobs: preprocessing, reporting, the approval model and clustering."""

from tallyforge.plans.credit.amendments import apply_amendments
from tallyforge.plans.credit.approval import (
    pending_outlook,
    score_pending,
    train_approval_model,
)
from tallyforge.plans.credit.clusters import (
    assign_clusters,
    cluster_elbow,
    cluster_profile,
    cluster_validity,
    segment_separation,
)
from tallyforge.plans.credit.dashboard import request_dashboard
from tallyforge.plans.credit.pages import request_pages
from tallyforge.plans.credit.policy import rule_confusion, score_roc, threshold_search
from tallyforge.plans.credit.preparation import (
    daily_codes,
    data_checks,
    feature_matrix,
    median_impute,
    preprocess,
    reload_from_csv,
    request_correlations,
    table_profile,
)
from tallyforge.plans.credit.refresh import refresh_master
from tallyforge.plans.credit.reports import (
    applicant_shares,
    approval_by_band,
    approval_by_segment,
    monthly_rates,
    volume_forecast,
)

__all__ = [
    "applicant_shares",
    "apply_amendments",
    "approval_by_band",
    "approval_by_segment",
    "assign_clusters",
    "cluster_elbow",
    "cluster_profile",
    "cluster_validity",
    "daily_codes",
    "data_checks",
    "feature_matrix",
    "median_impute",
    "monthly_rates",
    "pending_outlook",
    "preprocess",
    "refresh_master",
    "reload_from_csv",
    "request_correlations",
    "request_dashboard",
    "request_pages",
    "rule_confusion",
    "score_pending",
    "score_roc",
    "segment_separation",
    "table_profile",
    "threshold_search",
    "train_approval_model",
    "volume_forecast",
]
