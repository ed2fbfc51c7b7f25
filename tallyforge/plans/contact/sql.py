"""Reference DuckDB SQL over the raw tables. The tests compare the contact-centre jobs' output with these queries."""

_STOP_WORDS = """(
    'the', 'and', 'about', 'was', 'for', 'our', 'with', 'this', 'its',
    'then', 'also', 'over', 'not', 'but', 'nor', 'they', 'from'
)"""
_CASES = rf"""(
    SELECT *, len(stops)::INTEGER AS total_groups, stops[-1] AS rated_group,
        coalesce(resolution_time_min / 1440, if(sla = 1 OR promoter, 0.5, 1)) AS days,
        [word FOR word IN words IF length(word) >= 3 AND word NOT IN {_STOP_WORDS}] AS content_words
    FROM (
        SELECT *, case_date - dayofweek(case_date)::INTEGER AS week_start,
            date_trunc('month', case_date)::DATE AS month, csat_rating_received >= 4 AS promoter,
            coalesce(resolved_in_sla, if(resolution_time_min < 60, 1, 0)) AS sla,
            [trim(s, ' ') FOR s IN string_split(coalesce(group_name_history, ''), ',') IF trim(s, ' ') <> ''] AS stops,
            regexp_extract_all(lower(coalesce(translated_comments, '')), '\p{{L}}+') AS words
        FROM support_cases
    )
)"""
_CSAT_AND_SLA = """
    100 * sum(promoter::INTEGER) / count(*) AS csat_pct, 100 * count(*) FILTER (sla = 1) / count(*) AS sla_pct
"""


def _box_summary_sql(table: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, count(*) AS observations, min(x) AS minimum, q[1] AS q1, q[2] AS median, q[3] AS q3,
            max(x) AS maximum, avg(x) AS mean, stddev_samp(x) AS sd,
            if(minimum < maximum, skewness(deviation), NULL) AS skewness,
            if(minimum < maximum, kurtosis(deviation), NULL) AS kurtosis,
            count(*) FILTER (q[1] - x > 1.5 * (q[3] - q[1]) + 1e-9) AS low_outliers,
            count(*) FILTER (x - q[3] > 1.5 * (q[3] - q[1]) + 1e-9) AS high_outliers
        FROM (
            SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER box AS q, x - avg(x) OVER box AS deviation
            FROM {table} WINDOW box AS (PARTITION BY {group_by})
        )
        WHERE x IS NOT NULL GROUP BY {group_by}, q
    """


PREPARED_CASES_SQL = f"""
SELECT case_id, week_start, month,
    CASE promoter WHEN true THEN 'PROMOTER' WHEN false THEN 'DETRACTOR' END AS classification, sla, days,
    resolution_time_min <= CASE channel WHEN 'chatbot' THEN 10 WHEN 'phone' THEN 30 WHEN 'email' THEN 1440 END
        AS within_limit,
    stops, total_groups, list_unique(stops)::INTEGER AS distinct_groups, rated_group
FROM {_CASES}
"""

MONTHLY_REPORT_SQL = f"""
SELECT month, channel, rated_group, issue_classification, count(*) AS cases, count(*) FILTER (promoter) AS promoters,
    count(*) FILTER (NOT promoter) AS detractors, {_CSAT_AND_SLA}, avg(days) AS avg_days,
    avg(total_groups) AS avg_groups, avg(csat_rating_received) AS avg_rating
FROM {_CASES} WHERE month IS NOT NULL AND total_groups > 0 GROUP BY ALL
"""

KPI_TREND_SQL = f"""
WITH months AS (
    SELECT month, count(*) AS cases, {_CSAT_AND_SLA}, median(days) AS median_days, avg(total_groups) AS avg_groups
    FROM {_CASES} WHERE month IS NOT NULL AND total_groups > 0 GROUP BY month
)
SELECT * EXCLUDE (q), greatest(q[1] - csat_pct, csat_pct - q[2]) > 1.5 * (q[2] - q[1]) + 1e-9 AS csat_outlier
FROM (SELECT *, quantile_cont(csat_pct, [0.25, 0.75]) OVER () AS q FROM months)
"""

KPI_CAPABILITY_SQL = f"""
WITH figures AS (
    SELECT unnest(['csat_pct', 'sla_pct']) AS kpi, unnest([75, 90]) AS target, unnest([csat_pct, sla_pct]) AS x
    FROM ({KPI_TREND_SQL})
    UNION ALL
    SELECT unnest(['days', 'total_groups']), NULL, unnest([days, total_groups])
    FROM {_CASES} WHERE month IS NOT NULL AND total_groups > 0
)
SELECT * EXCLUDE (target), if(abs(mean - median) < 0.1, 'centred', if(mean > median, 'right', 'left')) AS leaning,
    (100 - target) / 6 / nullif(sd, 0) AS cp, cp - abs(mean - (100 + target) / 2) / 3 / sd AS cpk,
    CASE WHEN cpk < 0 THEN 0 WHEN cpk > 2 THEN 6 ELSE 3 * cpk END AS sigma_level
FROM ({_box_summary_sql("figures", "kpi, target")})
"""

REPORT_SPREAD_SQL = f"""
WITH lines AS (
    SELECT unnest(['channel', 'rated_group', 'issue_classification']) AS dimension,
        unnest([channel, rated_group, issue_classification]) AS member, csat_pct AS x
    FROM ({MONTHLY_REPORT_SQL})
)
{_box_summary_sql("lines", "dimension, member")}
"""

PROMOTER_RANGES_SQL = f"""
SELECT channel, count(*) FILTER (promoter) AS promoters,
    quantile_cont(total_groups, 0.25) FILTER (promoter) AS groups_q1,
    quantile_cont(total_groups, 0.75) FILTER (promoter) AS groups_q3,
    quantile_cont(resolution_time_min::DOUBLE, 0.25) FILTER (promoter) AS minutes_q1,
    quantile_cont(resolution_time_min::DOUBLE, 0.75) FILTER (promoter) AS minutes_q3,
    avg((resolved_in_sla = 1)::INTEGER) FILTER (promoter) AS promoter_met,
    coalesce(avg((resolved_in_sla = 0)::INTEGER) FILTER (NOT promoter), 0) AS detractor_missed,
    (promoter_met > 0.5)::INTEGER AS recommended_sla, promoter_met > 0.5 AND detractor_missed > 0.5 AS sla_matters
FROM {_CASES} WHERE total_groups > 0 AND csat_rating_received + resolution_time_min + resolved_in_sla IS NOT NULL
GROUP BY channel HAVING promoters > 0
"""

RATING_BY_SEGMENT_SQL = """
WITH rated AS (SELECT * FROM support_cases WHERE csat_rating_received IS NOT NULL),
times AS (
    SELECT *, quantile_cont(value::DOUBLE, [0.25, 0.75]) OVER (PARTITION BY driver) AS q
    FROM (UNPIVOT rated ON resolution_time_min, aht, hold_time INTO NAME driver VALUE value)
),
segments AS (
    SELECT driver, csat_rating_received,
        CASE WHEN value < q[1] - 1e-9 THEN 'low' WHEN value > q[2] + 1e-9 THEN 'high' ELSE 'middle' END AS segment
    FROM times
    UNION ALL SELECT 'channel', csat_rating_received, if(channel = 'chatbot', 'chatbot', 'other') FROM rated
)
SELECT driver, segment, count(*) AS cases, avg(csat_rating_received) AS avg_rating FROM segments GROUP BY ALL
"""

AGENT_OUTLIERS_SQL = f"""
WITH scores AS (
    SELECT market, agent_id, count(*) AS rated, 100 * sum(promoter::INTEGER) / count(*) AS csat_pct
    FROM {_CASES} WHERE market IS NOT NULL AND agent_id IS NOT NULL AND promoter IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, quantile_cont(csat_pct, [0.25, 0.75]) OVER (PARTITION BY market) AS q,
        greatest(q[1] - csat_pct, csat_pct - q[2]) - 1e-9 AS beyond
    FROM scores
)
SELECT market, agent_id, rated, csat_pct,
    if(beyond > 1.5 * (q[2] - q[1]), if(csat_pct < q[1], 'low', 'high'), NULL) AS outlier,
    beyond > 3 * (q[2] - q[1]) AS extreme
FROM placed
"""

AGENT_HISTOGRAM_SQL = f"""
SELECT bin_start, count(*) AS agents, 100 * count(*) / sum(count(*)) OVER () AS agent_pct
FROM (
    SELECT 10 * least((10 * sum(promoter::INTEGER)) // count(*), 9)::INTEGER AS bin_start
    FROM {_CASES} WHERE agent_id IS NOT NULL AND promoter IS NOT NULL GROUP BY agent_id
)
GROUP BY bin_start
"""

HANDOVER_EDGES_SQL = f"""
WITH transfers AS (
    SELECT *, stops[i] AS source, stops[least(i + 1, total_groups)] AS target
    FROM (SELECT *, unnest(range(1, greatest(total_groups, 2))) AS i FROM {_CASES} WHERE total_groups > 0)
),
edges AS (
    SELECT source, target, count(*) AS weight, count(*) FILTER (NOT promoter) AS detractors,
        count(*) FILTER (sla = 0) AS sla_failures, detractors / weight AS detractor_rate,
        detractors + sla_failures AS problem_score
    FROM transfers GROUP BY source, target
)
SELECT * EXCLUDE (place), if(weight > 1 AND place <= 10, place::INTEGER, NULL) AS problem_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY weight > 1 ORDER BY detractor_rate DESC, weight DESC, source, target)
        AS place
    FROM edges
)
"""

BUSIEST_LINKS_SQL = f"""
SELECT source, target, weight, (row_number() OVER (ORDER BY weight DESC, source, target))::INTEGER AS position
FROM ({HANDOVER_EDGES_SQL}) QUALIFY position <= 10
"""

CRITICAL_PATHS_SQL = f"""
SELECT path, (row_number() OVER (ORDER BY detractors / cases DESC, cases DESC, path))::INTEGER AS position, cases,
    detractors, 100 * detractors / cases AS detractor_pct
FROM (
    SELECT array_to_string(stops, ',') AS path, count(*) AS cases, count(*) FILTER (NOT promoter) AS detractors
    FROM {_CASES} WHERE total_groups > 0 GROUP BY path HAVING cases > 1
)
QUALIFY position <= 5
"""

GROUP_COOCCURRENCE_SQL = f"""
WITH visits AS (SELECT case_id, unnest(stops) AS stop FROM {_CASES}),
pairs AS (
    SELECT a.stop AS group_a, b.stop AS group_b, count(DISTINCT case_id) AS cases, count(*) AS weight
    FROM visits a JOIN visits b USING (case_id) WHERE a.stop <> b.stop GROUP BY ALL
)
SELECT *, (sum(weight) OVER (PARTITION BY group_a))::BIGINT AS total_a,
    (sum(weight) OVER (PARTITION BY group_b))::BIGINT AS total_b
FROM pairs QUALIFY group_a < group_b
"""

_COMPOUND_SCORES = f"""(
    SELECT case_id, week_start, sum(
        CASE WHEN words[i] IN ('great', 'helpful', 'kind', 'quick', 'excellent', 'happy', 'easy', 'good') THEN 2
             WHEN words[i] IN ('awful', 'rude', 'slow', 'useless', 'terrible', 'angry', 'bad', 'wrong') THEN -2
             ELSE 0 END * if(words[i - 1] IN ('not', 'never', 'no'), -0.74, 1)
    )::DOUBLE AS s, s / sqrt(s * s + 15) AS compound
    FROM (SELECT *, generate_subscripts(words, 1) AS i FROM {_CASES}) GROUP BY case_id, week_start
)"""

WEEKLY_SENTIMENT_SQL = f"""
WITH weekly AS (
    SELECT week_start, count(*) AS comments, count(*) FILTER (compound >= 0.2) AS positive,
        count(*) FILTER (abs(compound) < 0.2) AS neutral, count(*) FILTER (compound <= -0.2) AS negative,
        100 * positive / comments AS positive_pct
    FROM {_COMPOUND_SCORES} WHERE week_start IS NOT NULL GROUP BY week_start
)
SELECT *, avg(positive_pct) OVER () AS mean_weekly_pct FROM weekly
"""

COMMENT_ISSUES_SQL = f"""
WITH issues(priority, issue, keywords) AS (VALUES
    (0, 'Other', []),
    (1, 'Delay', ['slow', 'wait', 'late', 'reply', 'answer']),
    (2, 'Support Quality', ['rude', 'attitude', 'agent', 'understand']),
    (3, 'Fraud', ['fraud', 'scam', 'trust', 'money']),
    (4, 'Platform', ['app', 'error', 'bug', 'crash']),
    (5, 'Resolution', ['resolve', 'problem', 'fix', 'nothing']),
    (6, 'Language', ['language', 'translate', 'speak', 'native'])
)
SELECT case_id, issue, hits
FROM (
    SELECT *, len([k FOR k IN keywords IF list_has_any(words, [k, k || 's', k || 'es'])])::INTEGER AS hits
    FROM {_CASES} JOIN issues ON len(words) > 0
)
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY hits DESC, priority) = 1
"""

COMPLAINT_ISSUES_SQL = f"""
SELECT issue, count(*) FILTER (compound > -0.2) AS neutral, count(*) FILTER (compound <= -0.2) AS negative,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({COMMENT_ISSUES_SQL}) JOIN {_COMPOUND_SCORES} USING (case_id) WHERE compound < 0.2 GROUP BY issue
"""

TOP_TERMS_SQL = rf"""
SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INTEGER AS position, count(*) AS occurrences,
    count(DISTINCT case_id) AS comments
FROM (SELECT case_id, regexp_replace(unnest(content_words), '^(.{{3,}}?)(ing|ed|es|s)$', '\1') AS term FROM {_CASES})
GROUP BY term QUALIFY position <= 100
"""

TFIDF_SQL = f"""
WITH terms AS (SELECT case_id, len(content_words) AS size, unnest(content_words) AS term FROM {_CASES})
SELECT case_id, term, count(*)::INTEGER AS occurrences, count(*) OVER (PARTITION BY term) AS documents,
    occurrences / size * log2((SELECT count(DISTINCT case_id) FROM terms) / documents) AS tfidf
FROM terms GROUP BY case_id, size, term
"""

TERM_MATRIX_SQL = """
WITH tokenized AS (
    SELECT case_id, [lower(t) FOR t IN regexp_extract_all(translated_comments, '[A-Za-z0-9]+')] AS tokens
    FROM support_cases
),
terms AS (
    SELECT case_id, unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
    FROM tokenized
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index
    FROM (SELECT term FROM terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 200)
)
SELECT case_id, term, term_index, count(*)::INTEGER AS occurrences FROM terms JOIN vocabulary USING (term) GROUP BY ALL
"""

PARSED_INTERVALS_SQL = r"""
SELECT * EXCLUDE (horas_conexion, pct_sla, pct_reopen, aht_min, awt),
    try_cast(regexp_extract(
        replace(regexp_replace(COLUMNS('horas_conexion|pct_sla|pct_reopen|aht_min|awt'), '[% ]', '', 'g'), ',', '.'),
        '^-?\d+(\.\d+)?$'
    ) AS DOUBLE),
    if(enc_realizadas > 0, 100 * (coalesce(enc_positivas, 0) + coalesce(enc_neutras, 0)) / enc_realizadas, 0) AS csat
FROM interval_kpis
"""

CLEAN_INTERVALS_SQL = rf"""
SELECT queue_id, fecha, fecha - dayofweek(fecha)::INTEGER AS week_start, strftime(fecha, '%w-%A') AS day_name,
    fecha + try_cast(regexp_extract(intervalo, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIME) AS started_at,
    horas_conexion, pct_sla, pct_reopen, aht_min, awt, csat
FROM ({PARSED_INTERVALS_SQL})
"""

INTERVAL_QUALITY_SQL = r"""
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM interval_kpis)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type,
        count(cells.column_name) AS total_rows, total_rows - count(cell) AS missing,
        count(*) FILTER (regexp_full_match(cell, '[ \t\r\n]*')) AS blank,
        count(*) FILTER (cell = '0' AND column_type <> 'VARCHAR') AS zero, count(DISTINCT cell) AS distinct_values
    FROM cells RIGHT JOIN (DESCRIBE interval_kpis) USING (column_name) GROUP BY column_name, column_type
)
SELECT column_name, data_type, (row_number() OVER (ORDER BY missing DESC, column_name))::INTEGER AS position,
    total_rows, missing, blank, zero, distinct_values, 100 * missing / greatest(total_rows, 1) AS missing_pct,
    100 * blank / greatest(total_rows, 1) AS blank_pct, 100 * zero / greatest(total_rows, 1) AS zero_pct
FROM counts
"""

TARGET_DISTRIBUTION_SQL = f"""
WITH targets AS (
    SELECT unnest(['csat', 'pct_sla', 'aht_min']) AS target, unnest([csat, pct_sla, aht_min]) AS x
    FROM ({PARSED_INTERVALS_SQL})
)
{_box_summary_sql("targets", "target")}
"""

TARGET_RANGES_SQL = f"""
WITH features AS (
    SELECT 'csat' AS target, unnest(['inflow', 'cierres', 'pct_sla', 'aht_min', 'awt']) AS feature
    UNION ALL SELECT 'pct_sla', unnest(['pct_reopen', 'awt', 'inflow'])
    UNION ALL SELECT 'aht_min',
        unnest(['inflow', 'pct_reopen', 'horas_conexion', 'awt', 'cierres', 'cancelados', 'ordenes', 'hc_real'])
),
met AS (
    SELECT *, unnest([if(csat >= 75, 'csat', ''), if(pct_sla >= 90, 'pct_sla', ''), if(aht_min <= 7, 'aht_min', '')])
        AS target
    FROM ({PARSED_INTERVALS_SQL})
)
SELECT target, feature, count(value) AS intervals, quantile_cont(value, 0.05) AS low, quantile_cont(value, 0.95) AS high
FROM features LEFT JOIN (
    UNPIVOT met ON COLUMNS(* EXCLUDE (target, fecha, intervalo)) INTO NAME feature VALUE value
) USING (target, feature)
GROUP BY ALL
"""

SAMPLE_SIZES_SQL = """
SELECT queue_id, coalesce(sum(enc_enviadas), 0)::BIGINT AS sent, coalesce(sum(enc_realizadas), 0)::BIGINT AS answered,
    if(sent > 0, ceil(9604 * sent / (25 * (sent - 1) + 9604)), 0)::BIGINT AS required,
    answered >= required AS sufficient,
    if(answered BETWEEN 1 AND sent AND sent > 1, 196 * sqrt(0.25 / answered * (sent - answered) / (sent - 1)), NULL)
        AS margin_pct,
    if(sent > 0, 100 * answered / sent, 0) AS completion_pct
FROM interval_kpis GROUP BY queue_id
"""
