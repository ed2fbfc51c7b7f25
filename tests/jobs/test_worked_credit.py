"""Credit tests with hand-computed results for four synthetic requests: nulls, NaN, spelling variants and bin edges."""

from datetime import date
from statistics import fmean, pstdev

import pytest

from tallyforge import streaming
from tallyforge.plans import credit
from tests.support import assert_rows, to_records, rows_of, write_tables

REQUESTS = [
    (
        "solicitud_id",
        "fecha_solicitud",
        "edad",
        "ingresos_anuales",
        "puntaje_crediticio",
        "solicitud_credito",
    ),
    (1, "2022-07-01", 18, 20_000.0, 850, 1),
    (2, "2022-07-01", 30, float("nan"), 999, 0),
    (3, "2022-06-30", None, 80_000.0, 399, 1),
    (5, None, 81, 30_000.0, None, None),
]
APPLICANTS = [
    ("cedula_ciudadania", "historial_pagos", "estado_civil", "tipo_empleo"),
    ("01", "Bueno", "Casado", "Fijo"),
    ("01", "bueno", None, "Fijo"),
    ("1", "Regular", "Viudo", "Fijo"),
    (None, None, "Soltero", "Autonomo"),
]


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    rows = [
        request | applicant
        for request, applicant in zip(
            to_records(REQUESTS), to_records(APPLICANTS), strict=True
        )
    ]
    return write_tables(tmp_path_factory.mktemp("bank"), solicitudes=rows)


def test_preprocess_fills_all_nulls(spark, bank):
    assert_rows(
        credit.preprocess(spark, bank),
        (1, "Aprobado", 20_000, 0, 850, 2, 0, 0),
        (2, "Rechazado", 0, 0, 999, 0, 3, 0),
        (3, "Aprobado", 80_000, 0, 399, 1, 2, 0),
        (5, "Pendiente", 30_000, 0, 0, 0, 1, 1),
    )


def test_segments_include_lower_bound_and_max_score(spark, bank):
    assert_rows(
        credit.approval_by_segment(spark, bank),
        ("age_job", "18", "Fijo", 1, 1, 100),
        ("age_job", "30", "Fijo", 1, 0, 0),
        ("civil_job", None, "Fijo", 1, 0, 0),
        ("civil_job", "Casado", "Fijo", 1, 1, 100),
        ("civil_job", "Viudo", "Fijo", 1, 1, 100),
        ("score_income", "300", "80000", 1, 1, 100),
        ("score_income", "750", "20000", 1, 1, 100),
    )


def test_equal_width_bins_include_upper_bound(spark, bank):
    assert_rows(
        credit.approval_by_band(spark, bank),
        ("ingresos_anuales", 1, 30_000, 2, 1),
        ("ingresos_anuales", 6, 80_000, 1, 1),
        ("puntaje_crediticio", 1, 499, 1, 1),
        ("puntaje_crediticio", 5, 899, 1, 1),
        ("puntaje_crediticio", 6, 999, 1, 0),
    )


def test_applicant_is_counted_in_each_matching_category(spark, bank):
    assert_rows(
        credit.applicant_shares(spark, bank),
        ("estado", "Aprobado", 2, 50, 2, 100, 100),
        ("estado", "Pendiente", 1, 25, 0, 0, None),
        ("estado", "Rechazado", 1, 25, 1, 50, 0),
        ("historial_pagos", None, 1, 25, 0, 0, None),
        ("historial_pagos", "Bueno", 1, 25, 1, 50, 100),
        ("historial_pagos", "Regular", 1, 25, 1, 50, 100),
        ("historial_pagos", "bueno", 1, 25, 1, 50, 0),
    )


def test_only_lowest_threshold_recalls_low_score_approval(spark, bank):
    higher_threshold_rows = [
        (step, (9 + 8 * step) / 90, 1, 1, 1, 0.5, 0.5, 0.5, False, False)
        for step in range(1, 10)
    ]
    assert_rows(
        credit.threshold_search(spark, bank),
        (0, 0.1, 2, 1, 0, 2 / 3, 1, 0.8, True, True),
        *higher_threshold_rows,
    )


def test_request_pages_preserve_leading_zeros_and_convert_nan_to_null(spark, bank):
    assert_rows(
        credit.request_pages(spark, bank),
        (1, 1, 2, date(2022, 7, 1), "01", None, None, 20_000, 1),
        (2, 1, 1, date(2022, 7, 1), "01", None, None, None, 0),
    )


def test_data_checks(spark, bank):
    failures = {
        "domain": dict.fromkeys(("edad", "puntaje_crediticio", "historial_pagos"), 1)
        | dict.fromkeys(("solicitud_credito", "estado_civil", "tipo_empleo"), 0),
        "missing": dict.fromkeys(
            ("edad", "ingresos_anuales", "puntaje_crediticio", "historial_pagos"), 1
        )
        | dict.fromkeys(
            ("deuda_actual", "antiguedad_laboral", "numero_dependientes"), 4
        )
        | {"estado_civil": 1, "tipo_empleo": 0},
    }
    expected = [
        (check, name, n, 25 * n, n == 0)
        for check, counts in failures.items()
        for name, n in counts.items()
    ]
    assert_rows(credit.data_checks(spark, bank), *sorted(expected))


def test_feature_transforms_are_fitted_on_training_set_only(spark, bank):
    train_scores = (850, 999, 399)
    z1, z2, z3 = (
        (score - fmean(train_scores)) / pstdev(train_scores) for score in train_scores
    )
    assert rows_of(credit.feature_matrix(spark, bank)) == [
        (1, False, pytest.approx([-1, -1, z1, 0, 0]), [0, 0, 0]),
        (2, False, pytest.approx([1, 0, z2, 0, 0]), [0, 1, 0]),
        (3, False, pytest.approx([0, 1, z3, 0, 0]), [1, 0, 1]),
        (5, True, pytest.approx([9.5, -2 / 3, 0, 0, 0]), [0, 0, 0]),
    ]


def test_daily_rates_exclude_requests_with_null_date(spark, bank):
    rates_df = streaming.follow_credit_rates(spark, bank)
    assert_rows(
        rates_df, (date(2022, 6, 30), 1, 1, 1, 100), (date(2022, 7, 1), 2, 2, 1, 50)
    )
