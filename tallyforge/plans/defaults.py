"""Default business settings for jobs, which callers can override."""

from datetime import date

OWN_BRAND = "Quelvia"

# Extraction date of the source tables. Jobs never read the system clock, so reruns are deterministic.
RUN_DATE = date(2025, 6, 18)
