"""DuckDB reference queries over the raw tables, used by the tests to verify the output of the intake jobs."""

from collections.abc import Sequence

_CSV_LINES = r"""
    SELECT *, [trim(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ' ') FOR f IN raw] AS fields
    FROM (
        SELECT *, [trim(f, ' ') FOR f IN regexp_extract_all(text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS raw
        FROM (
            SELECT path, arrived_at, split_part(path, '/', -1) AS file_name,
                unnest(lines) AS text, generate_subscripts(lines, 1) AS line
            FROM (SELECT *, regexp_split_to_array(coalesce(content, ''), '\r?\n') AS lines FROM landing_files)
        )
    )
"""


def build_records_sql(
    name_pattern: str, columns: Sequence[str], any_header_case: bool = False
) -> str:
    """Build a query for the well-formed records of files whose lowercased name matches the LIKE pattern."""
    header_names = (
        "[lower(name) FOR name IN header.fields]"
        if any_header_case
        else "header.fields"
    )
    select_list = ", ".join(
        f"cleaned[list_position(names, '{column}')] AS {column}" for column in columns
    )
    return f"""
        WITH lines AS ({_CSV_LINES})
        SELECT path, arrived_at, file_name, line, {select_list}
        FROM (
            SELECT record.*, {header_names} AS names,
                [if(f IN ('', 'NULL', 'nan', 'NaN'), NULL, f) FOR f IN record.fields] AS cleaned
            FROM lines record JOIN lines header ON header.path = record.path AND header.line = 1
            WHERE record.line > 1 AND record.text <> '' AND len(record.fields) = len(header.fields)
        )
        WHERE lower(file_name) LIKE '{name_pattern}' AND list_has_all(names, {list(columns)})
    """


CUSTOMER_RECORDS_SQL = rf"""
SELECT * REPLACE (serial::BIGINT AS serial)
FROM ({build_records_sql("customer%.csv", ["serial", "first_name", "last_name", "email"])})
WHERE regexp_full_match(serial, '\d{{1,18}}')
"""

NEW_CUSTOMERS_SQL = rf"""
WITH newest AS (
    SELECT arg_max(path, listed_on) AS path
    FROM (
        SELECT path, try_cast(regexp_extract(path, '(?:^|/)customer (\d{{4}}-\d\d-\d\d)\.csv$', 1) AS DATE) AS listed_on
        FROM landing_files
    )
    GROUP BY regexp_replace(path, '[^/]*$', '')
)
SELECT serial, first_name, last_name, email, path
FROM ({CUSTOMER_RECORDS_SQL}) JOIN newest USING (path)
WHERE serial NOT IN (SELECT cliente_id FROM clientes)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY path, line) = 1
"""

INGESTED_CUSTOMERS_SQL = f"""
SELECT serial, first_name, last_name, email, file_name
FROM ({CUSTOMER_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY arrived_at, path, line) = 1
"""

EXPORTED_CUSTOMERS_SQL = (
    "SELECT * FROM clientes WHERE lower(split_part(trim(nombre, ' '), ' ', 1)) = 'john'"
)

FILE_AUDIT_SQL = f"""
WITH lines AS ({_CSV_LINES}),
feeds(feed, required) AS (VALUES
    ('customer', ['serial', 'first_name', 'last_name', 'email']),
    ('inventory', ['inventario_id', 'producto_id', 'region_id', 'stock', 'fecha_actualizacion']),
    ('training',
        ['training_id', 'employee_id', 'course_name', 'status', 'training_date', 'plan_year', 'duration_hours'])
),
headers AS (
    SELECT path,
        CASE WHEN file_name ILIKE 'customer%.csv' THEN 'customer'
             WHEN file_name ILIKE 'inventarios%.csv' THEN 'inventory'
             WHEN file_name ILIKE '%training%.csv' THEN 'training' END AS feed,
        if(file_name ILIKE 'inventarios%', [lower(name) FOR name IN fields], fields) AS names
    FROM lines WHERE line = 1
)
SELECT path, feed, [name FOR name IN required IF NOT list_contains(names, name)] AS missing_columns,
    if(feed IS NULL, NULL, count(*) FILTER (line > 1 AND text <> '')) AS records,
    if(feed IS NULL, NULL, count(*) FILTER (line > 1 AND text <> '' AND len(fields) <> len(names))) AS malformed
FROM headers LEFT JOIN feeds USING (feed) JOIN lines USING (path)
GROUP BY path, feed, required, names
"""
