"""DuckDB reference queries over the raw tables, used by the tests to verify the output of the sales jobs."""

from tallyforge.plans.intake.sql import build_records_sql

_STOCK_COLUMNS = [
    "inventario_id",
    "producto_id",
    "region_id",
    "stock",
    "fecha_actualizacion",
]

_SALES = """
    SELECT v.*, p.* EXCLUDE (historico_precio_id, producto_id), date_trunc('month', fecha)::DATE AS month,
        coalesce(descuento_porcentaje, 0) AS pct, cantidad * precio_base AS list_value,
        cantidad::BIGINT * volumen_ml_base * unidades_caja_base / 1e6 AS volume
    FROM (SELECT DISTINCT * FROM ventas) v
    LEFT JOIN historico_precios p USING (historico_precio_id)
    LEFT JOIN promociones USING (promocion_id)
"""
_OWN_BRAND_SALES = f"{_SALES} WHERE marca = 'Quelvia'"

VALID_STOCK_RECORDS_SQL = rf"""
SELECT try_cast(COLUMNS('_id|stock') AS BIGINT), try_cast(fecha_actualizacion AS DATE) AS fecha_actualizacion, path
FROM ({build_records_sql("inventarios%.csv", _STOCK_COLUMNS, any_header_case=True)})
WHERE inventario_id IS NOT NULL
    AND list_bool_and([regexp_full_match(n, '-?\d{{1,18}}') FOR n IN [inventario_id, producto_id, region_id, stock]])
    AND fecha_actualizacion IS NOT DISTINCT FROM strftime(try_cast(fecha_actualizacion AS DATE), '%Y-%m-%d')
"""
_STOCK_COUNTS = (
    f"SELECT * FROM ({VALID_STOCK_RECORDS_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)

REFRESH_COUNTS_SQL = """
SELECT 'ventas' AS table_name, count(*) AS rows_read, count(DISTINCT venta_id) AS rows_stored,
    count(DISTINCT venta_id) FILTER (
        cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT cliente_id FROM clientes)
        OR promocion_id IS NOT NULL AND promocion_id NOT IN (SELECT promocion_id FROM promociones)
        OR historico_precio_id IS NOT NULL
            AND historico_precio_id NOT IN (SELECT historico_precio_id FROM historico_precios)
    ) AS broken_links
FROM ventas
UNION ALL SELECT 'clientes', count(*), count(*), 0 FROM clientes
UNION ALL SELECT 'historico_precios', count(*), count(*), 0 FROM historico_precios
UNION ALL SELECT 'promociones', count(*), count(*), 0 FROM promociones
"""

MONTHLY_MARGIN_SQL = f"""
WITH sums AS (
    SELECT region_id, categoria, nombre_producto, month, count(*) AS tickets, sum(cantidad)::BIGINT AS units,
        avg(precio_base) AS avg_price, sum(volume) AS m3,
        sum(list_value) AS g, sum(list_value * pct * 0.01) AS d, sum(cantidad * costo_variable) AS c
    FROM ({_OWN_BRAND_SALES})
    WHERE month IS NOT NULL
        AND NOT (month = DATE '2025-06-01' AND (SELECT max(fecha) FROM ventas) < DATE '2025-07-01')
    GROUP BY ALL
)
SELECT * EXCLUDE (g, d, c), g::DOUBLE AS gross, d::DOUBLE AS discount, c::DOUBLE AS cost, (g - d)::DOUBLE AS net,
    (g - d - c)::DOUBLE AS profit, if(g > 0, 100 * d / g, 0) AS discount_pct,
    if(g > d, 100 * (g - d - c) / (g - d), 0) AS margin_pct
FROM sums
"""

MONTHLY_VOLUME_SQL = f"""
SELECT region_id, nombre_producto, month, sum(volume) AS m3
FROM ({_OWN_BRAND_SALES})
WHERE fecha < DATE '2025-06-01' AND region_id IS NOT NULL AND nombre_producto IS NOT NULL AND volume IS NOT NULL
GROUP BY region_id, nombre_producto, month
QUALIFY count(*) OVER (PARTITION BY region_id, nombre_producto) >= 12
"""

PRICE_SCENARIOS_SQL = f"""
WITH months AS (
    SELECT region_id, nombre_producto, month AS past, avg(precio_base) AS price,
        if(sum(list_value) > 0, sum(list_value * pct) / sum(list_value), 0) AS discount
    FROM ({_OWN_BRAND_SALES})
    WHERE fecha < DATE '2025-06-01' AND region_id IS NOT NULL AND nombre_producto IS NOT NULL AND list_value IS NOT NULL
    GROUP BY ALL
),
planned AS (
    SELECT *, unnest(generate_series(DATE '2025-06-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE AS month FROM months
),
scenarios AS (
    SELECT region_id, nombre_producto, 1 AS scenario, month,
        coalesce(avg(price) FILTER (past >= month - INTERVAL 1 YEAR), avg(price)) AS price,
        coalesce(avg(discount) FILTER (past >= month - INTERVAL 1 YEAR), avg(discount)) AS discount
    FROM planned GROUP BY ALL
    UNION ALL
    SELECT region_id, nombre_producto, 2, month, max(price) * 1.05, avg(discount) FROM planned GROUP BY ALL
)
SELECT * EXCLUDE (price, discount), (ceil(round(price, 6) / 100) * 100)::BIGINT AS list_price,
    round(round(discount, 6))::INTEGER AS discount_pct
FROM scenarios
"""

CUSTOMER_LIFECYCLE_SQL = """
SELECT cliente_id, nombre, ciudad, min(fecha) AS first_purchase, max(fecha) AS last_purchase,
    date_diff('month', min(fecha), DATE '2025-06-18')::INTEGER AS tenure_months,
    date_diff('day', max(fecha), DATE '2025-06-18')::INTEGER AS recency_days
FROM clientes LEFT JOIN ventas USING (cliente_id)
GROUP BY ALL
"""

PURCHASE_PROFILE_SQL = f"""
WITH lines AS (
    SELECT *, list_value * (100 - pct) * 0.01 AS amount,
        count(canal_id) OVER (PARTITION BY cliente_id, canal_id) AS by_channel,
        count(nombre_producto) OVER (PARTITION BY cliente_id, nombre_producto) AS by_product,
        count(categoria) OVER (PARTITION BY cliente_id, categoria) AS by_category
    FROM ({_OWN_BRAND_SALES}) WHERE cliente_id IS NOT NULL
)
SELECT cliente_id, count(*) AS tickets, count(*) / nullif(count(DISTINCT month), 0) AS tickets_per_month,
    sum(cantidad)::BIGINT AS units, sum(cantidad) / nullif(count(DISTINCT month), 0) AS units_per_month,
    sum(amount)::DOUBLE AS billed, sum(amount) / nullif(count(DISTINCT month), 0) AS billed_per_month,
    avg(pct) AS avg_discount, avg((amount - cantidad * costo_variable) / nullif(amount, 0) * 100) AS avg_margin,
    count(DISTINCT canal_id) AS channels, count(DISTINCT producto_id) AS products,
    count(DISTINCT categoria) AS categories, (max(fecha) - min(fecha)) / nullif(count(*) - 1, 0) AS gap_days,
    100 * avg((pct > 0)::INTEGER) AS discounted_pct,
    first(canal_id ORDER BY by_channel DESC, canal_id) AS top_channel,
    first(nombre_producto ORDER BY by_product DESC, nombre_producto) AS top_product,
    first(categoria ORDER BY by_category DESC, categoria) AS top_category
FROM lines GROUP BY cliente_id
"""

PURCHASE_FREQUENCY_SQL = f"""
SELECT cliente_id, nombre, count(*) AS purchases, rank() OVER (ORDER BY count(*) DESC) AS position
FROM ({_OWN_BRAND_SALES}) JOIN clientes USING (cliente_id)
GROUP BY cliente_id, nombre
"""

CHANNEL_CONVERSION_SQL = f"""
SELECT canal_id, ciudad, count(DISTINCT cliente_id) AS buyers,
    buyers / nullif((SELECT count(*) FROM clientes), 0) AS conversion_rate
FROM ({_OWN_BRAND_SALES}) LEFT JOIN clientes USING (cliente_id)
GROUP BY canal_id, ciudad
"""

AVERAGE_TICKET_SQL = f"""
SELECT region_id, canal_id, count(*) AS tickets, sum(list_value)::DOUBLE AS revenue, revenue / tickets AS avg_ticket
FROM ({_OWN_BRAND_SALES}) GROUP BY region_id, canal_id
"""

MARKET_SHARE_SQL = f"""
SELECT categoria, marca, sum(list_value)::DOUBLE AS revenue,
    (sum(sum(list_value)) OVER (PARTITION BY categoria))::DOUBLE AS category_revenue,
    revenue / nullif(category_revenue, 0) AS market_share
FROM ({_SALES}) GROUP BY categoria, marca
"""

PRICE_ELASTICITY_SQL = f"""
WITH steps AS (
    SELECT producto_id, month, lag(avg(precio_base)) OVER in_order AS prev_price, avg(precio_base) AS price,
        lag(sum(cantidad)::BIGINT) OVER in_order AS prev_units, sum(cantidad)::BIGINT AS units
    FROM ({_OWN_BRAND_SALES}) WHERE month IS NOT NULL AND producto_id IS NOT NULL
    GROUP BY producto_id, month
    WINDOW in_order AS (PARTITION BY producto_id ORDER BY month)
),
changes AS (
    SELECT *, (units - prev_units) / nullif((units + prev_units) / 2, 0) AS dq,
        (price - prev_price) / nullif((price + prev_price) / 2, 0) AS dp
    FROM steps WHERE price + prev_price + units + prev_units IS NOT NULL
)
SELECT * EXCLUDE (dq, dp), 100 * dq AS units_change_pct, if(abs(dp) >= 0.0001, dq / dp, NULL) AS elasticity FROM changes
"""

INVENTORY_TURNOVER_SQL = f"""
WITH counts AS (
    SELECT DISTINCT producto_id, region_id, date_trunc('month', fecha_actualizacion)::DATE AS month, stock
    FROM ({_STOCK_COUNTS})
    WHERE producto_id IN (SELECT producto_id FROM historico_precios WHERE marca = 'Quelvia')
)
SELECT producto_id, region_id, month, stock, sum(cantidad)::BIGINT AS units_sold,
    coalesce(units_sold, 0) / nullif(stock, 0) AS turnover
FROM counts LEFT JOIN ({_SALES}) USING (producto_id, region_id, month)
GROUP BY producto_id, region_id, month, stock
"""

SEASONAL_TURNOVER_SQL = f"""
SELECT producto_id, region_id, stock, month(fecha)::INTEGER AS month_of_year, sum(cantidad)::BIGINT AS units_sold,
    avg(cantidad) AS units_per_sale, units_sold / nullif(stock, 0) AS turnover
FROM (SELECT DISTINCT producto_id, region_id, stock FROM ({_STOCK_COUNTS}))
LEFT JOIN ({_SALES} WHERE fecha IS NOT NULL) USING (producto_id, region_id)
GROUP BY producto_id, region_id, stock, month_of_year
"""

DATE_SPINE_SQL = f"""
WITH facts(fecha) AS (SELECT fecha FROM ventas UNION ALL SELECT fecha_actualizacion FROM ({_STOCK_COUNTS})),
spine AS (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS full_date FROM facts)
SELECT full_date, date_trunc('month', full_date)::DATE AS month_start,
    full_date - dayofweek(full_date)::INTEGER AS sunday_week, date_trunc('week', full_date)::DATE AS monday_week
FROM spine
"""

EFFECTIVE_PRICE_SQL = """
SELECT venta_id, p.historico_precio_id AS price_id, precio_base,
    if(price_id IS NULL, NULL, v.historico_precio_id IS DISTINCT FROM price_id) AS differs
FROM ventas v LEFT JOIN historico_precios p ON p.producto_id = v.producto_id AND fecha_actualizacion <= fecha
QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY fecha_actualizacion DESC, price_id DESC) = 1
"""

PRICE_FEATURES_SQL = f"""
SELECT venta_id, producto_id, categoria, marca, precio_base, pct AS descuento_porcentaje,
    month(fecha)::INTEGER AS month_of_year, if(cantidad > 0, 1, 0) AS purchase
FROM ({_SALES}) WHERE precio_base IS NOT NULL
"""

ACTIVE_PROMOTIONS_SQL = """
SELECT venta_id, count(p.promocion_id) AS running, avg(descuento_porcentaje) AS avg_discount,
    if(v.promocion_id IS NULL, NULL, coalesce(bool_or(p.promocion_id = v.promocion_id), false)) AS used_is_running
FROM (SELECT DISTINCT * FROM ventas) v LEFT JOIN promociones p ON fecha BETWEEN fecha_inicio AND fecha_fin
GROUP BY venta_id, v.promocion_id
"""

MONTHLY_QUANTITY_SQL = f"""
SELECT *, units - lag(units) OVER (PARTITION BY categoria, marca ORDER BY month) AS change
FROM (
    SELECT categoria, marca, month, coalesce(sum(cantidad), 0)::BIGINT AS units
    FROM ({_SALES}) WHERE month IS NOT NULL GROUP BY ALL
)
QUALIFY date_diff('month', month, (SELECT max(fecha) FROM ventas)) < 18
"""

UNIT_TOTALS_SQL = f"""
WITH sales AS ({_SALES}),
keyed AS (
    SELECT 'channel' AS breakdown, canal_id, NULL AS categoria, NULL AS marca, cantidad FROM sales
    UNION ALL SELECT 'category', NULL, categoria, NULL, cantidad FROM sales
    UNION ALL SELECT 'brand', NULL, categoria, marca, cantidad FROM sales
)
SELECT * EXCLUDE (cantidad), count(*) AS tickets, sum(cantidad)::BIGINT AS units FROM keyed GROUP BY ALL
"""
