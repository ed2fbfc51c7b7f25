"""Structured Streaming jobs that incrementally update warehouse tables as files arrive."""

from tallyforge.streaming.jobs import (
    follow_credit_rates,
    follow_customer_files,
    follow_sales,
    follow_waste_register,
)

__all__ = [
    "follow_credit_rates",
    "follow_customer_files",
    "follow_sales",
    "follow_waste_register",
]
