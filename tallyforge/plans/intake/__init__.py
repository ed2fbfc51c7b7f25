"""Landing file audits and customer list ingestion and export."""

from tallyforge.plans.intake.audit import audit_files
from tallyforge.plans.intake.customers import (
    export_customers,
    ingest_waiting_files,
    load_newest_lists,
)

__all__ = [
    "audit_files",
    "export_customers",
    "ingest_waiting_files",
    "load_newest_lists",
]
