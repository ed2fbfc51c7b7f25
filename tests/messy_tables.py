"""Build a copy of the sample tables that simulates worst-case production data: nulls, skewed keys and malformed text.

All malformed text below is synthetic test data.
"""

from pathlib import Path

from tallyforge.sources.schemas import TABLES
from tests.support import add_table_file, connect_duckdb

NON_NULLABLE_COLUMNS = {
    "waste_changes": ("registro_id", "change_type", "changed_at"),
    "landing_files": ("arrived_at",),
}
TABLES_WITH_DUPLICATES = ("ventas", "time_entries", "employee_surveys", "waste_changes")

# Values assigned to about a third of each table's rows to simulate data skew.
HOT_VALUES = {
    "ventas": {"cliente_id": "1", "region_id": "2"},
    "time_entries": {"employee_id": "3"},
    "solicitudes": {
        "fecha_solicitud": "DATE '2024-02-29'",
        "cedula_ciudadania": "'000'",
    },
    "support_cases": {"agent_id": "1", "group_name_history": "'Desk 1, Desk 2'"},
    "waste_changes": {"registro_id": "7"},
}

CUSTOMER_HEADER = "serial,first_name,last_name,email"
STOCK_HEADER = "inventario_id,producto_id,region_id,stock,fecha_actualizacion"
TRAINING_HEADER = (
    "training_id,employee_id,course_name,status,training_date,plan_year,duration_hours"
)
EDGE_CASE_FILES = {
    "customer 2025-01-01.csv": f"{CUSTOMER_HEADER}\n900001,No,Folder,a@b.example",
    "odd/a/customer 2025-02-30.csv": f"{CUSTOMER_HEADER}\n900002,No,Such day,",
    "odd/a/customer 2025-02-28.csv": (
        f'{CUSTOMER_HEADER}\r\n0900003,"Ann, ""Jo""", "Lee" ,nan\r\n\r\n900003,Second,Copy,x\r\n'
        f'{"9" * 19},Too,Long,x\r\n-4,Has,Sign,x\r\n900004,"","NULL", \r\n900005,Short\r\n   \r\n'
    ),
    "odd/b/customer 2025-03-01.csv": "Serial,first_name,last_name,email\n900006,Wrong,Case,x",
    "odd/b/customer 2025-02-01.csv": f"{CUSTOMER_HEADER}\n900007,Older,List,x",
    "odd/b/CUSTOMERS.CSV": f'"email", last_name ,first_name,serial,\nx,{"y" * 20_000},Zoë,900008,',
    "odd/b/customer_training.csv": f"\n{CUSTOMER_HEADER}\n900009,Header,On line two,x",
    "odd/training.csv/notes.txt": TRAINING_HEADER,
    "odd/HR_Training_1.CSV": (
        f"{TRAINING_HEADER}\n990001,1,Safety,completed,2024-01-01,2024,1\n"
        "990001,2,Safety,Completed,2024-02-29,2024,999.9\n"
        "990002,1,Safety,Scheduled,2025-02-29,2025,1\n990003,1,Safety,Scheduled,2025-1-1,2025,1\n"
        "990004,1,Safety,Scheduled,2025-01-01,2025,1.25\n990005,1,NaN,Scheduled,2025-01-01,2025,1"
    ),
    "odd/INVENTARIOS.csv": (
        f"{STOCK_HEADER.upper()}\n-1,1,1,0,2021-12-31\n2,,,,\n,1,1,1,2024-01-01\n3,1,1,1.0,2024-01-01\n"
        "4,1,1,+1,2024-01-01\n5,1,1,1,2024-01-01 10:00\n6,1,1,-5,2024-01-01\n6,1,1,-5,2024-01-01"
    ),
}
EDGE_CASE_CONTACT_TEXTS = (
    (" , ,", "..."),
    ("A,,a , A,", "NOT... good!! never-bad, no no SLOW; the apps crashes 24x7"),
    ("Ñu 1,Zeta", 'Café añejo 😀 naïve\nrésumés "quoted" sing sings uses used'),
    ("A," * 300, "great reply, rude agent. " * 2000),
    ("A", "42"),
)
EDGE_CASE_NUMBERS = (
    " 87,5% ",
    "1.234,5",
    "-3",
    "- 3,0 %",
    "+1",
    ",5",
    "5,",
    "1e3",
    "NaN",
    "\t",
    "7\n",
)
EDGE_CASE_TIMES = ("24:00:00", "23:59:59", "7:00:00", " 07:00:00", "Total")

EDGE_CASE_ROWS = {
    "landing_files": [
        {"path": path, "arrived_at": "2025-06-01 00:00:00", "content": text}
        for path, text in EDGE_CASE_FILES.items()
    ],
    "clientes": [
        {
            "cliente_id": -1,
            "nombre": '  JOHN "Jack",\nJr\\ ',
            "genero": "",
            "ciudad": " two\r\nlines ",
        },
        {"cliente_id": -2, "nombre": "john", "genero": "NULL", "ciudad": '""'},
        {"cliente_id": -3, "nombre": "Johnel Doe"},
        {"cliente_id": -4, "nombre": "John #1", "genero": " ", "ciudad": "\r"},
    ],
    "support_cases": [
        {
            "case_id": -i,
            "case_date": "2023-12-31",
            "group_name_history": group_history,
            "translated_comments": comment,
        }
        for i, (group_history, comment) in enumerate(EDGE_CASE_CONTACT_TEXTS, 1)
    ],
    "interval_kpis": [
        {
            "fecha": "2024-03-31",
            "intervalo": time,
            "pct_sla": number,
            "enc_enviadas": 1,
            "enc_realizadas": -1,
        }
        for number in EDGE_CASE_NUMBERS
        for time in EDGE_CASE_TIMES
    ],
    "promociones": [
        {"promocion_id": -1, "fecha_inicio": "1900-01-01", "fecha_fin": "9999-12-31"}
    ],
    "solicitudes": [
        {
            "solicitud_id": -1,
            "edad": -5,
            "ingresos_anuales": -1.0,
            "solicitud_credito": 2,
        }
    ],
}


def _build_messy_column_sql(table: str, column: str) -> str:
    """Build SQL that injects skew and nulls into a column. Both depend on the row key, so duplicates stay identical."""
    id_column, *_ = TABLES[table]
    row_key = "queue_id, fecha, intervalo" if table == "interval_kpis" else id_column
    expr = column
    if column in HOT_VALUES.get(table, {}):
        expr = f"if(hash({row_key}) % 3 = 0, {HOT_VALUES[table][column]}, {column})"
    if column != row_key and column not in NON_NULLABLE_COLUMNS.get(table, ()):
        expr = f"if(hash(concat({row_key}, '{column}')) % 25 = 0, NULL, {expr})"
    return f"{expr} AS {column}"


def build_messy_tables(sample_dir: str, output_dir: Path) -> str:
    """Write a messy copy of each sample table as a directory of Parquet files and return the output path."""
    connection = connect_duckdb(sample_dir)
    for table, columns in TABLES.items():
        add_table_file(output_dir, table, EDGE_CASE_ROWS.get(table, []))
        messy_sql = f"SELECT {', '.join(_build_messy_column_sql(table, column) for column in columns)} FROM {table}"
        connection.sql(messy_sql).write_parquet(
            f"{output_dir}/{table}.parquet/spoilt.parquet"
        )
        if table in TABLES_WITH_DUPLICATES:
            duplicates_sql = (
                f"SELECT one.* FROM ({messy_sql} ORDER BY 1 LIMIT 1) one, range(2000)"
            )
            connection.sql(duplicates_sql).write_parquet(
                f"{output_dir}/{table}.parquet/resent.parquet"
            )
    return str(output_dir)
