"""DuckDB reference queries over the raw tables, used by the tests to verify the output of the people jobs."""

from tallyforge.plans.intake.feeds import TRAINING
from tallyforge.plans.intake.sql import build_records_sql

PLANNED_COURSES_SQL = rf"""
SELECT training_id::BIGINT AS training_id, employee_id::BIGINT AS employee_id, course_name, status,
    training_date::DATE AS training_date, plan_year::INTEGER AS plan_year,
    duration_hours::DECIMAL(4, 1) AS duration_hours
FROM ({build_records_sql("%training%.csv", TRAINING.columns)})
WHERE regexp_full_match(training_id, '\d{{1,18}}') AND regexp_full_match(employee_id, '\d{{1,18}}')
    AND course_name IS NOT NULL AND status IN ('Completed', 'Scheduled') AND plan_year IN ('2024', '2025')
    AND training_date = strftime(try_cast(training_date AS DATE), '%Y-%m-%d')
    AND regexp_full_match(duration_hours, '\d{{1,3}}(\.\d)?')
QUALIFY row_number() OVER (PARTITION BY training_id::BIGINT ORDER BY arrived_at, path, line) = 1
"""

TRAINING_COMPLETION_SQL = f"""
SELECT employee_id, plan_year, count(*) AS total_courses, count(*) FILTER (status = 'Completed') AS completed_courses,
    (((20000 * completed_courses + total_courses) // (2 * total_courses)) * 0.01)::DECIMAL(5, 2) AS completion_pct
FROM ({PLANNED_COURSES_SQL}) GROUP BY employee_id, plan_year
"""

HEADCOUNT_FEATURES_SQL = """
WITH clock AS (
    SELECT employee_id, avg(hours_worked) AS avg_hours, avg(overtime_hours) AS avg_overtime
    FROM (SELECT DISTINCT * FROM time_entries) GROUP BY employee_id
),
answers AS (
    SELECT employee_id, avg(satisfaction_score) AS avg_satisfaction
    FROM (SELECT DISTINCT * FROM employee_surveys) GROUP BY employee_id
)
SELECT employee_id, department, avg_hours, avg_overtime, avg_satisfaction, if(status = 'Terminated', 1, 0) AS turnover,
    (DATE '2025-06-18' - hire_date) / 365 AS tenure_years,
    coalesce(avg_hours, 8 * (hire_date < DATE '2025-06-17')::INTEGER) AS hours_filled,
    coalesce(avg_overtime, 0) AS overtime_filled
FROM employees LEFT JOIN clock USING (employee_id) LEFT JOIN answers USING (employee_id)
"""

ABSENTEEISM_SQL = """
SELECT department, count(*) AS weekday_entries, count(*) FILTER (hours_worked = 0 AND overtime_hours = 0) AS absences,
    100 * absences / weekday_entries AS absence_pct
FROM (SELECT DISTINCT * FROM time_entries) LEFT JOIN employees USING (employee_id)
WHERE isodow(work_date) <= 5 GROUP BY department
"""

WEEKLY_OVERTIME_SQL = """
SELECT department, work_date - dayofweek(work_date)::INTEGER AS week_start, sum(overtime_hours)::DOUBLE AS total
FROM (SELECT DISTINCT * FROM time_entries) JOIN employees USING (employee_id)
WHERE department IS NOT NULL AND work_date IS NOT NULL AND overtime_hours IS NOT NULL
GROUP BY ALL
"""

OVERTIME_HISTORY_SQL = f"""
SELECT department, week_start, total, coalesce(days_since // 7 - 1, 0)::INTEGER AS weeks_missing,
    hundredths NOT BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_outlier,
    if(is_outlier, q[2] / 100, total) AS cleaned
FROM (
    SELECT *, round(100 * total) AS hundredths,
        quantile_cont(hundredths, [0.25, 0.5, 0.75]) OVER (PARTITION BY department) AS q,
        week_start - lag(week_start) OVER (PARTITION BY department ORDER BY week_start) AS days_since
    FROM ({WEEKLY_OVERTIME_SQL})
)
"""

OVERTIME_DECOMPOSITION_SQL = f"""
WITH totals AS ({WEEKLY_OVERTIME_SQL}),
grid AS (
    SELECT department, avg(total) AS usual,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM totals GROUP BY department HAVING count(*) >= 26
),
trended AS (
    SELECT department, week_start, coalesce(total, usual) AS value, row_number() OVER around % 13 AS phase,
        if(count(*) OVER around = 13, avg(value) OVER around, NULL) AS trend
    FROM grid LEFT JOIN totals USING (department, week_start)
    WINDOW around AS (PARTITION BY department ORDER BY week_start ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
phases AS (
    SELECT department, phase, avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY department) AS seasonal
    FROM trended GROUP BY department, phase
)
SELECT department, week_start, value, trend, seasonal, value - trend - seasonal AS residual
FROM trended JOIN phases USING (department, phase)
"""
