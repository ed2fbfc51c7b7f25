"""Contact centre dashboard: runs the panel analyses concurrently on filtered cases."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyforge.operators.shaping import ALL, melt_numeric_columns, union_by_name
from tallyforge.plans.contact.cases import RATING
from tallyforge.plans.contact.exploration import compute_correlations
from tallyforge.plans.contact.reports import (
    CaseFilter,
    compute_kpi_capability,
    aggregate_monthly_report,
    read_routed_cases,
    compute_kpi_trend,
)
from tallyforge.plans.contact.routing import (
    compute_centrality,
    compute_critical_paths,
    compute_edges,
)
from tallyforge.runtime import run_concurrently
from tallyforge.sources.warehouse import Warehouse

SAVED_SELECTIONS = {
    "all": CaseFilter(),
    "phone_2024": CaseFilter(date(2024, 1, 1), date(2024, 12, 31), channel="phone"),
    "group_issue": CaseFilter(group="Falixe 1", issue="Callback"),
}


class Panel(NamedTuple):
    """A dashboard panel: its analysis function, the SQL expression that labels each row, and the metrics to show."""

    analysis: Callable[[DataFrame], DataFrame]
    item: str
    figures: Sequence[str]


def _rating_correlations(cases: DataFrame) -> DataFrame:
    return compute_correlations(cases).where(col("variable_a") == RATING)


PANELS = {
    "case_kpi_trend": Panel(
        compute_kpi_trend,
        "date_format(month, 'yyyy-MM')",
        ("cases", "csat_pct", "sla_pct", "median_days", "avg_groups"),
    ),
    "case_kpi_capability": Panel(
        compute_kpi_capability, "kpi", ("mean", "median", "cpk")
    ),
    "case_correlations": Panel(_rating_correlations, "variable_b", ("correlation",)),
    "routing_edges": Panel(
        compute_edges, "concat(source, ',', target)", ("weight", "problem_score")
    ),
    "routing_group_centrality": Panel(
        compute_centrality, "group_name", ("visits", "betweenness")
    ),
    "routing_critical_paths": Panel(
        compute_critical_paths, "path", ("cases", "detractor_pct")
    ),
}


def _panel_metrics(selection: str, cases: DataFrame, name: str) -> DataFrame:
    panel = PANELS[name]
    labels = {"selection": lit(selection), "panel": lit(name), "item": expr(panel.item)}
    return melt_numeric_columns(
        panel.analysis(cases).withColumns(labels),
        panel.figures,
        "figure",
        keep=list(labels),
    )


def case_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    channel: str = ALL,
    group: str = ALL,
    issue: str = ALL,
) -> DataFrame:
    """Publish trend, capability, correlation and routing metrics for the selected cases to `case_dashboard`.

    If any filter is set, a single selection named 'custom' is computed; otherwise the saved selections are refreshed.
    Each selection's monthly report is exported as CSV to `case_report_<selection>`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    custom_filter = CaseFilter(first_day, last_day, channel, group, issue)
    filters = (
        SAVED_SELECTIONS if custom_filter == CaseFilter() else {"custom": custom_filter}
    )
    selections = {
        name: case_filter.apply(read_routed_cases(spark, data_dir))
        for name, case_filter in filters.items()
    }
    panel_tasks = [
        partial(_panel_metrics, *selection, name)
        for selection in selections.items()
        for name in PANELS
    ]
    export_tasks = [
        partial(
            warehouse.export_csv,
            f"case_report_{name}",
            aggregate_monthly_report(selections[name]),
        )
        for name in selections
    ]
    metric_dfs = run_concurrently(spark, panel_tasks + export_tasks)[: len(panel_tasks)]
    return warehouse.replace("case_dashboard", union_by_name(metric_dfs))
