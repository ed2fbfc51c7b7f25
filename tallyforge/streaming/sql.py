"""DuckDB reference queries over the full raw tables, used by tests to verify each streaming job's final output."""

from tallyforge.plans.credit.sql import APPROVAL_AGGREGATES_SQL
from tallyforge.plans.intake.sql import CUSTOMER_RECORDS_SQL
from tallyforge.plans.waste.sql import ACTIVE_RECORDS_SQL

UNIQUE_SALES_SQL = "SELECT DISTINCT * FROM ventas"

DAILY_RATES_SQL = f"""
SELECT fecha_solicitud AS day, count(*) AS requests, {APPROVAL_AGGREGATES_SQL}
FROM solicitudes WHERE fecha_solicitud IS NOT NULL GROUP BY fecha_solicitud
"""

DELIVERED_CUSTOMERS_SQL = f"""
SELECT serial, first_name, last_name, email, path, count(*) OVER (PARTITION BY serial) AS deliveries
FROM ({CUSTOMER_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY arrived_at, path, line) = 1
"""

ACTIVE_REGISTER_SQL = f"""
SELECT registro_id, change_id, fecha_registro, ciudad, establecimiento, residuo, tipo_residuo, gestor, cantidad,
    certificado
FROM ({ACTIVE_RECORDS_SQL})
"""
