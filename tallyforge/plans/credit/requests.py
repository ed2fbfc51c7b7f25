"""Column names, value domains and shared expressions for credit requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyforge.functions.arithmetic import percent, recode
from tallyforge.sources.tables import read_table

REQUEST_ID = "solicitud_id"
REQUESTED_ON = "fecha_solicitud"
DECISION = "solicitud_credito"
SCORE = "puntaje_crediticio"
INCOME = "ingresos_anuales"
DEBT = "deuda_actual"
DEPENDANTS = "numero_dependientes"

MEASURES = ("edad", INCOME, SCORE, DEBT, "antiguedad_laboral")
NUMERIC_COLUMNS = (*MEASURES, DEPENDANTS)
CATEGORIES = {
    "historial_pagos": ("Bueno", "Regular", "Malo"),
    "estado_civil": ("Soltero", "Casado", "Divorciado", "Viudo"),
    "tipo_empleo": ("Fijo", "Temporal", "Autonomo", "Desempleado"),
}
LOWEST_SCORE, HIGHEST_SCORE = 300, 850
APPROVED = "Aprobado"
REJECTED = "Rechazado"
PENDING = "Pendiente"


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw credit requests."""
    return read_table(spark, data_dir, "solicitudes")


def is_approved() -> Column:
    """Return whether a request was approved, or null if it is pending."""
    return col(DECISION) == 1


def filter_decided_requests(requests: DataFrame) -> DataFrame:
    """Filter to approved or rejected requests and add the decision as `label`."""
    return requests.where(col(DECISION).isin(0, 1)).withColumn("label", col(DECISION))


def status_label() -> Column:
    """Map the decision code to its status label."""
    return recode(DECISION, {1: APPROVED, 0: REJECTED}, otherwise=PENDING)


def approval_aggregates() -> dict[str, Column]:
    """Return aggregate expressions keyed by alias: `requests`, `reviewed`, `approved` and `approval_pct`."""
    reviewed_count = count(DECISION)
    approved_count = count_if(is_approved())
    aggregates = {
        "requests": count("*"),
        "reviewed": reviewed_count,
        "approved": approved_count,
        "approval_pct": percent(approved_count, reviewed_count),
    }
    return {name: expr.alias(name) for name, expr in aggregates.items()}
