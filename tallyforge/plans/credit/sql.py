"""DuckDB reference queries over the raw tables, used by the tests to verify the output of the credit jobs."""

_MEASURES = (
    "edad, ingresos_anuales, puntaje_crediticio, deuda_actual, antiguedad_laboral"
)
_NUMERIC_COLUMNS = f"{_MEASURES}, numero_dependientes"
_STATUS = "CASE solicitud_credito WHEN 1 THEN 'Aprobado' WHEN 0 THEN 'Rechazado' ELSE 'Pendiente' END"
_REQUESTS = """(
    SELECT * REPLACE (
        if(isnan(ingresos_anuales), NULL, ingresos_anuales) AS ingresos_anuales,
        if(isnan(deuda_actual), NULL, deuda_actual) AS deuda_actual
    ) FROM solicitudes
)"""
_PRECISION_AND_RECALL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall
"""
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"

APPROVAL_AGGREGATES_SQL = """
    count(solicitud_credito) AS reviewed, count(*) FILTER (solicitud_credito = 1) AS approved,
    100 * approved / nullif(reviewed, 0) AS approval_pct
"""

PROCESSED_REQUESTS_SQL = f"""
SELECT solicitud_id, {_STATUS} AS estado_solicitud, coalesce(ingresos_anuales, 0) AS ingresos_anuales,
    coalesce(deuda_actual, 0) AS deuda_actual, coalesce(puntaje_crediticio, 0) AS puntaje_crediticio,
    CASE historial_pagos WHEN 'Bueno' THEN 2 WHEN 'Regular' THEN 1 ELSE 0 END AS historial_pagos_encoded,
    CASE estado_civil WHEN 'Casado' THEN 0 WHEN 'Soltero' THEN 1 WHEN 'Viudo' THEN 2 ELSE 3 END AS estado_civil_encoded,
    CASE tipo_empleo WHEN 'Fijo' THEN 0 WHEN 'Autonomo' THEN 1 WHEN 'Desempleado' THEN 2 ELSE 3 END
        AS tipo_empleo_encoded
FROM {_REQUESTS}
"""

MONTHLY_RATES_SQL = f"""
SELECT date_trunc('month', fecha_solicitud)::DATE AS month, count(*) AS requests, {APPROVAL_AGGREGATES_SQL}
FROM solicitudes GROUP BY month
"""

APPROVAL_BY_SEGMENT_SQL = f"""
WITH banded AS (
    SELECT *, list_max([edge FOR edge IN [0, 18, 30, 40, 50, 60] IF edge <= edad])::VARCHAR AS age,
        list_max([edge FOR edge IN [300, 500, 600, 650, 700, 750] IF puntaje_crediticio BETWEEN edge AND 850])::VARCHAR
            AS score,
        list_max([edge FOR edge IN generate_series(0, 100000, 20000) IF edge <= ingresos_anuales])::VARCHAR AS income
    FROM {_REQUESTS} WHERE solicitud_credito IS NOT NULL
),
segmented AS (
    SELECT 'age_job' AS segmentation, age AS value_a, tipo_empleo AS value_b, * FROM banded WHERE age IS NOT NULL
    UNION ALL SELECT 'civil_job', estado_civil, tipo_empleo, * FROM banded
    UNION ALL SELECT 'score_income', score, income, * FROM banded WHERE score IS NOT NULL AND income IS NOT NULL
)
SELECT segmentation, value_a, value_b, {APPROVAL_AGGREGATES_SQL} FROM segmented GROUP BY segmentation, value_a, value_b
"""

APPROVAL_BY_BAND_SQL = """
WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY attribute) AS low, max(value) OVER (PARTITION BY attribute) AS high
    FROM (UNPIVOT solicitudes ON puntaje_crediticio, ingresos_anuales INTO NAME attribute VALUE value)
    WHERE isfinite(value)
),
banded AS (
    SELECT *, list_min([i FOR i IN [1, 2, 3, 4, 5, 6] IF 6 * (value - low) <= i * (high - low)]) AS band FROM ranged
)
SELECT attribute, band, low + band * (high - low) / 6 AS upper_edge, count(*) AS requests,
    count(*) FILTER (solicitud_credito = 1) AS approved
FROM banded GROUP BY ALL
"""

APPLICANT_SHARES_SQL = f"""
SELECT dimension, value, count(*) AS requests, 100 * requests / (SELECT count(*) FROM solicitudes) AS request_pct,
    count(DISTINCT cedula_ciudadania) AS persons,
    100 * persons / (SELECT greatest(count(DISTINCT cedula_ciudadania), 1) FROM solicitudes) AS person_pct,
    100 * avg((solicitud_credito = 1)::INTEGER) AS approval_pct
FROM (SELECT *, unnest(['estado', 'historial_pagos']) AS dimension, unnest([{_STATUS}, historial_pagos]) AS value
      FROM solicitudes)
GROUP BY dimension, value
"""

RULE_CONFUSION_SQL = f"""
WITH judged AS (
    SELECT solicitud_credito = 1 AS actual, coalesce(puntaje_crediticio > 650 AND ingresos_anuales > 30000
        AND historial_pagos IN ('Bueno', 'Regular') AND deuda_actual < 0.4 * ingresos_anuales, false) AS predicted
    FROM {_REQUESTS} WHERE solicitud_credito IN (0, 1)
)
SELECT count(*) FILTER (actual AND predicted) AS tp, count(*) FILTER (predicted AND NOT actual) AS fp,
    count(*) FILTER (actual AND NOT predicted) AS fn, count(*) FILTER (NOT actual AND NOT predicted) AS tn,
    coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy, {_PRECISION_AND_RECALL},
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity, coalesce(tn / nullif(tn + fn, 0), 0) AS npv, {_F1}
FROM judged
"""

ROC_CURVES_SQL = f"""
WITH ranked AS (
    SELECT predictor, threshold, solicitud_credito AS y,
        sum(y) OVER falling / nullif(sum(y) OVER whole, 0) AS tpr,
        sum(1 - y) OVER falling / nullif(sum(1 - y) OVER whole, 0) AS fpr,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        sum(y) OVER whole AS positives, sum(1 - y) OVER whole AS negatives
    FROM (UNPIVOT {_REQUESTS} ON puntaje_crediticio, ingresos_anuales INTO NAME predictor VALUE threshold)
    WHERE solicitud_credito IN (0, 1)
    WINDOW whole AS (PARTITION BY predictor), rising AS (PARTITION BY predictor ORDER BY threshold),
        falling AS (PARTITION BY predictor ORDER BY threshold DESC)
)
SELECT DISTINCT predictor, threshold, tpr, fpr,
    (sum(y * mid_rank) OVER (PARTITION BY predictor) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked
"""

THRESHOLD_METRICS_SQL = f"""
WITH judged AS (
    SELECT step, solicitud_credito = 1 AS actual, (puntaje_crediticio - 300) * 90 >= (9 + 8 * step) * 550 AS predicted
    FROM range(10) steps(step) LEFT JOIN solicitudes ON solicitud_credito IN (0, 1)
),
trials AS (
    SELECT step::INTEGER AS step, (9 + 8 * step) / 90 AS threshold, count(*) FILTER (actual AND predicted) AS tp,
        count(*) FILTER (predicted AND NOT actual) AS fp, count(*) FILTER (actual AND NOT predicted) AS fn,
        {_PRECISION_AND_RECALL}, {_F1}
    FROM judged GROUP BY judged.step
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, step) = 1 AS best,
    recall >= 0.85 AND row_number() OVER (PARTITION BY recall >= 0.85 ORDER BY f1 DESC, step) = 1 AS best_with_recall
FROM trials
"""

DAILY_CODES_SQL = """
SELECT solicitud_id,
    if(fecha_solicitud IS NULL, NULL, row_number() OVER (PARTITION BY fecha_solicitud ORDER BY solicitud_id))
        AS day_number,
    printf('RA-%s%02d', strftime(fecha_solicitud, '%Y%m%d'), day_number) AS code
FROM solicitudes
"""

REQUEST_PAGES_SQL = f"""
SELECT solicitud_id, ((position + 499) // 500)::INTEGER AS page, position, fecha_solicitud, cedula_ciudadania, nombre,
    apellido, ingresos_anuales, solicitud_credito
FROM (
    SELECT *, row_number() OVER (ORDER BY solicitud_id DESC) AS position FROM {_REQUESTS}
    WHERE fecha_solicitud BETWEEN DATE '2022-07-01' AND DATE '2025-05-31' AND tipo_empleo = 'Fijo'
)
WHERE page IN (1, 3)
"""

DATA_CHECKS_SQL = f"""
WITH missing AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT {_NUMERIC_COLUMNS}, historial_pagos, estado_civil, tipo_empleo FROM {_REQUESTS})
),
outside AS (
    SELECT count(*) FILTER (edad NOT BETWEEN 18 AND 80) AS edad,
        count(*) FILTER (puntaje_crediticio NOT BETWEEN 300 AND 850) AS puntaje_crediticio,
        count(*) FILTER (solicitud_credito NOT IN (0, 1)) AS solicitud_credito,
        count(*) FILTER (historial_pagos NOT IN ('Bueno', 'Regular', 'Malo')) AS historial_pagos,
        count(*) FILTER (estado_civil NOT IN ('Soltero', 'Casado', 'Divorciado', 'Viudo')) AS estado_civil,
        count(*) FILTER (tipo_empleo NOT IN ('Fijo', 'Temporal', 'Autonomo', 'Desempleado')) AS tipo_empleo
    FROM solicitudes
)
SELECT *, 100 * failures / (SELECT greatest(count(*), 1) FROM solicitudes) AS failure_pct, failures = 0 AS passed
FROM (
    SELECT 'missing' AS check_name, * FROM (UNPIVOT missing ON COLUMNS(*) INTO NAME column_name VALUE failures)
    UNION ALL SELECT 'domain', * FROM (UNPIVOT outside ON COLUMNS(*))
)
"""

FEATURE_MATRIX_SQL = f"""
WITH requests AS (SELECT *, solicitud_id % 5 = 0 AS is_test FROM {_REQUESTS}),
numbers AS (
    SELECT solicitud_id, is_test, place, (x - avg(x) FILTER (NOT is_test) OVER (PARTITION BY place))
        / nullif(stddev_pop(x) FILTER (NOT is_test) OVER (PARTITION BY place), 0) AS z
    FROM (SELECT *, unnest([{_MEASURES}]) AS x, unnest(range(5)) AS place FROM requests)
),
texts AS (SELECT *, unnest([historial_pagos, estado_civil, tipo_empleo]) AS x, unnest(range(3)) AS place FROM requests),
levels AS (
    SELECT place, x AS level FROM texts WHERE NOT is_test AND x IS NOT NULL GROUP BY place, x
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY x) > 1
),
flags AS (
    SELECT solicitud_id, list((x IS NOT DISTINCT FROM level)::INTEGER ORDER BY place, level) AS indicators
    FROM texts JOIN levels USING (place) GROUP BY solicitud_id
)
SELECT solicitud_id, is_test, list(coalesce(z, 0) ORDER BY place) AS scaled, coalesce(indicators, []) AS indicators
FROM numbers LEFT JOIN flags USING (solicitud_id) GROUP BY ALL
"""
