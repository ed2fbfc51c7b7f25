"""Work hours and overtime tests with hand-computed results for synthetic employees."""

from datetime import date, timedelta

import pytest

from tallyforge.plans import people
from tests.support import assert_rows, to_records, write_tables

EMPLOYEES = [
    ("employee_id", "department", "status", "hire_date"),
    (1, "Yard", "Terminated", "2024-06-18"),
    (2, None, "terminated", "2025-06-17"),
    (3, "Yard", None, "2025-06-16"),
    (4, None, None, None),
]
ENTRIES = [
    ("entry_id", "employee_id", "work_date", "hours_worked", "overtime_hours"),
    (1, 1, "2024-01-07", 8, 1),
    (1, 1, "2024-01-07", 8, 1),
    (2, 1, "2024-01-20", 6, 2),
    (3, 1, "2024-01-21", None, 3),
    (4, 1, "2024-02-11", None, 4),
    (5, 1, "2024-02-18", None, 40),
    (6, 9, "2024-01-28", 8, 5),
]
SURVEYS = [
    ("survey_id", "employee_id", "satisfaction_score"),
    (1, 1, 2),
    (1, 1, 2),
    (2, 1, 5),
    (3, 1, None),
]


@pytest.fixture(scope="module")
def yard(tmp_path_factory):
    tables = {
        "employees": EMPLOYEES,
        "time_entries": ENTRIES,
        "employee_surveys": SURVEYS,
    }
    return write_tables(
        tmp_path_factory.mktemp("yard"),
        **{name: to_records(rows) for name, rows in tables.items()}
    )


def test_missing_hours_are_imputed_by_tenure(spark, yard):
    assert_rows(
        people.headcount_features(spark, yard),
        (1, "Yard", 7, 10, 3.5, 1, 1, 7, 10),
        (2, None, None, None, None, 0, 1 / 365, 0, 0),
        (3, "Yard", None, None, None, 0, 2 / 365, 8, 0),
        (4, None, None, None, None, 0, None, None, 0),
    )


def test_overtime_history_counts_missing_weeks_and_replaces_outliers(spark, yard):
    assert_rows(
        people.overtime_history(spark, yard),
        ("Yard", date(2024, 1, 7), 1, 0, False, 1),
        ("Yard", date(2024, 1, 14), 2, 0, False, 2),
        ("Yard", date(2024, 1, 21), 3, 0, False, 3),
        ("Yard", date(2024, 2, 11), 4, 2, False, 4),
        ("Yard", date(2024, 2, 18), 40, 0, True, 3),
    )


def test_linear_trend_with_quarterly_seasonality_decomposes_with_zero_residual(
    spark, tmp_path
):
    entries, expected = [ENTRIES[0]], []
    for week in range(26):
        week_start = date(2024, 1, 7) + timedelta(weeks=week)
        spike = 13 * (week % 13 == 0)
        has_trend = 6 <= week < 20
        trend, residual = (week + 1, 0) if has_trend else (None, None)
        entries.append((week, 1, week_start, 8, week + spike))
        expected.append(("Yard", week_start, week + spike, trend, spike - 1, residual))
    data_dir = write_tables(
        tmp_path, employees=to_records(EMPLOYEES), time_entries=to_records(entries)
    )
    assert_rows(people.overtime_decomposition(spark, data_dir), *expected)
