"""Beverage sales: revenue, pricing, customers, inventory and volume forecasts."""

from tallyforge.plans.sales.customers import (
    channel_conversion,
    customer_lifecycle,
    customer_purchase_profile,
    customer_segments,
    purchase_frequency,
)
from tallyforge.plans.sales.forecast import (
    forecast_accuracy,
    scenario_inputs,
    trend_changes,
    volume_forecast,
)
from tallyforge.plans.sales.inventory import (
    date_spine,
    inventory_turnover,
    load_inventory,
    seasonal_turnover,
)
from tallyforge.plans.sales.pricing import (
    price_elasticity,
    price_features,
    price_in_force,
    running_promotions,
)
from tallyforge.plans.sales.refresh import refresh_warehouse
from tallyforge.plans.sales.revenue import (
    average_ticket,
    market_share,
    monthly_margin,
    monthly_quantity,
    unit_totals,
)

__all__ = [
    "average_ticket",
    "channel_conversion",
    "customer_lifecycle",
    "customer_purchase_profile",
    "customer_segments",
    "date_spine",
    "forecast_accuracy",
    "inventory_turnover",
    "load_inventory",
    "market_share",
    "monthly_margin",
    "monthly_quantity",
    "price_elasticity",
    "price_features",
    "price_in_force",
    "purchase_frequency",
    "refresh_warehouse",
    "running_promotions",
    "scenario_inputs",
    "seasonal_turnover",
    "trend_changes",
    "unit_totals",
    "volume_forecast",
]
