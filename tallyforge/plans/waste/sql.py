"""DuckDB reference queries over the raw tables, used in tests to verify the output of the waste jobs."""

_VALID_CHANGES = """
    SELECT DISTINCT * FROM waste_changes
    WHERE change_type = 'delete' OR change_type IN ('insert', 'update') AND cantidad > 0
"""

ACTIVE_RECORDS_SQL = f"""
SELECT * FROM ({_VALID_CHANGES})
QUALIFY row_number() OVER (PARTITION BY registro_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
"""

MERGED_REGISTER_SQL = f"""
WITH changes AS ({_VALID_CHANGES}),
last_set AS (
    SELECT *, count(*) OVER (PARTITION BY registro_id) AS versions FROM changes WHERE change_type <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY registro_id ORDER BY changed_at DESC, change_id DESC) = 1
),
ended AS (
    SELECT *, (
        SELECT min(later.changed_at) FROM changes later
        WHERE later.registro_id = s.registro_id AND (later.changed_at, later.change_id) > (s.changed_at, s.change_id)
    ) AS deleted_at
    FROM last_set s
)
SELECT registro_id, if(deleted_at IS NULL, 'live', 'archived') AS state, fecha_registro, ciudad, establecimiento,
    residuo, tipo_residuo, gestor, descripcion, cantidad, certificado, versions, changed_at AS updated_at, deleted_at
FROM ended
"""

CODED_RECORDS_SQL = f"""
WITH named AS (
    SELECT registro_id, trim(COLUMNS(['ciudad', 'establecimiento', 'residuo', 'gestor']), ' ') FROM ({ACTIVE_RECORDS_SQL})
),
coded AS (
    SELECT registro_id, printf('GR-%08d', row_number() OVER (ORDER BY registro_id)) AS codigo,
        dense_rank() OVER (ORDER BY ciudad) AS ciudad_id,
        dense_rank() OVER (ORDER BY establecimiento) AS establecimiento_id,
        dense_rank() OVER (ORDER BY residuo) AS residuo_id,
        dense_rank() OVER (ORDER BY gestor) AS gestor_id
    FROM named WHERE '' NOT IN (ciudad, establecimiento, residuo, gestor)
)
SELECT registro_id, codigo IS NOT NULL AS accepted, coded.* EXCLUDE (registro_id)
FROM named LEFT JOIN coded USING (registro_id)
"""

DASHBOARD_SQL = f"""
WITH live AS ({ACTIVE_RECORDS_SQL}),
keyed AS (
    SELECT 'total' AS breakdown, NULL AS key1, NULL AS key2, * FROM live
    UNION ALL SELECT 'month', strftime(fecha_registro, '%Y-%m'), NULL, * FROM live WHERE fecha_registro IS NOT NULL
    UNION ALL SELECT 'type', tipo_residuo, NULL, * FROM live WHERE tipo_residuo IS NOT NULL
    UNION ALL SELECT 'city', ciudad, NULL, * FROM live WHERE ciudad IS NOT NULL
    UNION ALL SELECT 'site_type', establecimiento, tipo_residuo, * FROM live
        WHERE establecimiento IS NOT NULL AND tipo_residuo IS NOT NULL
)
SELECT breakdown, key1, key2, count(*) AS records, count(*) FILTER (certificado = 'Recibido') AS received,
    count(*) FILTER (certificado = 'Pendiente') AS pending, sum(cantidad) / 1000 AS tonnes,
    sum(if(tipo_residuo ILIKE '%Residuo Peligroso%', cantidad, 0)) / sum(cantidad) * 100 AS hazardous_pct,
    sum(if(tipo_residuo ILIKE '%Residuo No Peligroso%', cantidad, 0)) / sum(cantidad) * 100 AS non_hazardous_pct,
    sum(if(tipo_residuo ILIKE '%Residuo Especial%', cantidad, 0)) / sum(cantidad) * 100 AS special_pct
FROM keyed GROUP BY ALL
"""

PARETO_SQL = f"""
SELECT residuo, row_number() OVER heaviest_first AS position, kg / 1000 AS tonnes,
    sum(kg) OVER heaviest_first / sum(kg) OVER () * 100 AS cumulative_pct
FROM (SELECT residuo, sum(cantidad) AS kg FROM ({ACTIVE_RECORDS_SQL}) WHERE residuo IS NOT NULL GROUP BY residuo)
WINDOW heaviest_first AS (ORDER BY kg DESC, residuo)
"""
