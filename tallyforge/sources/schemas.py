"""Raw table schemas and helpers for validating DataFrames against them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tallyforge.errors import SchemaError

Columns = Mapping[str, str]

TABLES: dict[str, Columns] = {
    "ventas": {
        "venta_id": "bigint",
        "fecha": "date",
        "cliente_id": "bigint",
        "producto_id": "bigint",
        "cantidad": "int",
        "canal_id": "bigint",
        "region_id": "bigint",
        "promocion_id": "bigint",
        "historico_precio_id": "bigint",
    },
    "clientes": {
        "cliente_id": "bigint",
        "nombre": "string",
        "edad": "int",
        "genero": "string",
        "ciudad": "string",
        "frecuencia_compra": "int",
        "ultima_compra": "date",
    },
    "historico_precios": {
        "historico_precio_id": "bigint",
        "producto_id": "bigint",
        "fecha_actualizacion": "date",
        "precio_base": "decimal(12,2)",
        "costo_variable": "decimal(12,2)",
        "nombre_producto": "string",
        "categoria": "string",
        "marca": "string",
        "volumen_ml_base": "int",
        "unidades_caja_base": "int",
    },
    "promociones": {
        "promocion_id": "bigint",
        "nombre_promocion": "string",
        "descuento_porcentaje": "int",
        "fecha_inicio": "date",
        "fecha_fin": "date",
    },
    "employees": {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "age": "int",
        "department": "string",
        "job_role": "string",
        "shift_type": "string",
        "hire_date": "date",
        "termination_date": "date",
        "onleave_date": "date",
        "salary": "decimal(10,2)",
        "location": "string",
        "status": "string",
        "performance_score": "int",
    },
    "time_entries": {
        "entry_id": "bigint",
        "employee_id": "bigint",
        "work_date": "date",
        "hours_worked": "decimal(5,2)",
        "shift_type": "string",
        "overtime_hours": "decimal(5,2)",
    },
    "employee_surveys": {
        "survey_id": "bigint",
        "employee_id": "bigint",
        "survey_date": "date",
        "response": "string",
        "satisfaction_score": "int",
    },
    "solicitudes": {
        "solicitud_id": "bigint",
        "fecha_solicitud": "date",
        "cedula_ciudadania": "string",
        "nombre": "string",
        "apellido": "string",
        "edad": "int",
        "ingresos_anuales": "double",
        "puntaje_crediticio": "int",
        "historial_pagos": "string",
        "deuda_actual": "double",
        "antiguedad_laboral": "int",
        "estado_civil": "string",
        "numero_dependientes": "int",
        "tipo_empleo": "string",
        "solicitud_credito": "int",
    },
    "credit_amendments": {
        "amendment_id": "bigint",
        "solicitud_id": "bigint",
        "action": "string",
        "column_name": "string",
        "new_value": "string",
    },
    "support_cases": {
        "case_id": "bigint",
        "case_date": "date",
        "channel": "string",
        "market": "string",
        "agent_id": "bigint",
        "issue_classification": "string",
        "group_name_history": "string",
        "resolution_time_min": "decimal(9,2)",
        "aht": "decimal(9,2)",
        "talk_time": "decimal(9,2)",
        "hold_time": "decimal(9,2)",
        "wrap_up_time": "decimal(9,2)",
        "resolved_in_sla": "int",
        "first_touch_resolution": "int",
        "csat_rating_received": "int",
        "translated_comments": "string",
        "sentiment_rate": "int",
    },
    "interval_kpis": {
        "queue_id": "bigint",
        "fecha": "date",
        "intervalo": "string",
        "ordenes": "int",
        "cancelados": "int",
        "inflow": "int",
        "cierres": "int",
        "hc_real": "int",
        "horas_conexion": "string",
        "pct_sla": "string",
        "pct_reopen": "string",
        "aht_min": "string",
        "awt": "string",
        "enc_enviadas": "int",
        "enc_realizadas": "int",
        "enc_positivas": "int",
        "enc_neutras": "int",
        "enc_negativas": "int",
    },
    "waste_changes": {
        "change_id": "bigint",
        "registro_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp",
        "fecha_registro": "date",
        "ciudad": "string",
        "establecimiento": "string",
        "residuo": "string",
        "tipo_residuo": "string",
        "gestor": "string",
        "descripcion": "string",
        "cantidad": "decimal(12,2)",
        "certificado": "string",
    },
    "landing_files": {
        "path": "string",
        "arrived_at": "timestamp",
        "content": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(
    df: DataFrame, column_names: Iterable[str], dataset_name: str
) -> None:
    """Raise `SchemaError` listing any required columns missing from `df`."""
    missing = [name for name in column_names if name not in df.columns]
    if missing:
        raise SchemaError(f"{dataset_name} lacks columns: {', '.join(missing)}")


def require_types(df: DataFrame, columns: Columns, dataset_name: str) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type."""
    require_columns(df, columns, dataset_name)
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in columns.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"{dataset_name} has unexpected types: {'; '.join(mismatches)}"
        )


def conform_to_schema(df: DataFrame, columns: Columns, dataset_name: str) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types."""
    require_columns(df, columns, dataset_name)
    return df.select(*(df[name].cast(data_type) for name, data_type in columns.items()))
