"""Arithmetic expressions that behave the same with and without ANSI mode and never fail on division by zero."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, exp, lit, nanvl, try_divide, when

from tallyforge.functions import ColumnLike, as_column

Z_95 = 1.96

# Polynomial approximation of the normal tail, lowest power first (Abramowitz and Stegun, formula 26.2.17).
_NORMAL_CDF_SCALE = 0.2316419
_NORMAL_CDF_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def as_double(value: ColumnLike) -> Column:
    """Cast the value to double."""
    return as_column(value).cast("double")


def present(value: ColumnLike) -> Column:
    """Cast the value to double, replacing NaN with null."""
    return nanvl(as_double(value), lit(None).cast("double"))


def ratio(
    numerator: ColumnLike, denominator: ColumnLike, otherwise: float | None = None
) -> Column:
    """Return `numerator / denominator` as a double, or `otherwise` if the result is undefined."""
    quotient = try_divide(as_double(numerator), as_double(denominator))
    return quotient if otherwise is None else coalesce(quotient, lit(float(otherwise)))


def percent(
    numerator: ColumnLike, denominator: ColumnLike, otherwise: float | None = None
) -> Column:
    """Return `100 * numerator / denominator`. Equal ratios of counts yield identical doubles, preserving ties."""
    return ratio(as_double(numerator) * 100, denominator, otherwise)


def percent_of_positive(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `100 * numerator / denominator` if the denominator is positive, otherwise 0."""
    return when(as_column(denominator) > 0, percent(numerator, denominator)).otherwise(
        0.0
    )


def exact_mean(value: ColumnLike) -> Column:
    """Aggregate function: return the mean as a double. Unlike `avg`, it does not round the mean of decimals."""
    return ratio(F.sum(value), count(value))


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Aggregate function: return the weighted mean of the non-null values."""
    value = as_column(value)
    weight = as_column(weight)
    return ratio(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def has_multiple_values(value: ColumnLike) -> Column:
    """Aggregate function: check whether any values differ. Variance is unreliable, as rounding may leave it above 0."""
    return coalesce(F.min(value) < F.max(value), lit(False))


def midpoint_change(current: ColumnLike, previous: ColumnLike) -> Column:
    """Return the change between two values relative to their midpoint, or null if the midpoint is 0."""
    current = as_double(current)
    previous = as_double(previous)
    return ratio(current - previous, (current + previous) / 2)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def as_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return null_as_false(condition).cast("int")


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from `(condition, result)` pairs, evaluated in order."""
    case_expr = when(lit(False), otherwise)
    for condition, result in cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def recode(value: ColumnLike, mapping: Mapping, otherwise: object = None) -> Column:
    """Map values by exact match. Unmapped values and nulls become `otherwise`."""
    return case_when(
        ((as_column(value) == old, new) for old, new in mapping.items()), otherwise
    )


def bin_lower_bound(
    value: ColumnLike, edges: Sequence[int], max_value: float = math.inf
) -> Column:
    """Return the lower bound of the value's bin, or null if the value is missing or out of range."""
    number = present(value)
    return when(
        number <= max_value,
        case_when((number >= edge, edge) for edge in reversed(edges)),
    )


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 7.5e-8."""
    t = 1 / (1 + _NORMAL_CDF_SCALE * F.abs(z))
    polynomial = lit(0.0)
    for coefficient in reversed(_NORMAL_CDF_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    tail = exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
    return when(z < 0, tail).otherwise(1 - tail)
