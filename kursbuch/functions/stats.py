"""Statistical Column expressions that stay inside the JVM.

Everything here builds ``Column`` expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252

# Coefficients of P. J. Acklam's rational approximation of the inverse
# standard normal CDF (relative error below 1.2e-9), central region a/b and
# tail region c/d, split at p = 0.02425.
ACKLAM_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
            1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
ACKLAM_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
            6.680131188771972e01, -1.328068155288572e01)
ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
            -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
            3.754408661907416e00)
ACKLAM_P_LOW = 0.02425


def _horner(coefs, x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF of ``p``; fails the job for p outside (0, 1)."""
    p = p.cast("double")
    checked = F.when(
        (p > 0) & (p < 1), p
    ).otherwise(F.raise_error(F.concat(F.lit("confidence level must lie in (0, 1), got "),
                                       F.coalesce(p.cast("string"), F.lit("NULL")))))
    q_low = F.sqrt(-2 * F.log(checked))
    q_high = F.sqrt(-2 * F.log(1 - checked))
    q_mid = checked - 0.5
    r_mid = q_mid * q_mid

    def tail(q: Column) -> Column:
        return _horner(ACKLAM_C, q) / (_horner(ACKLAM_D, q) * q + 1)

    mid = _horner(ACKLAM_A, r_mid) * q_mid / (_horner(ACKLAM_B, r_mid) * r_mid + 1)
    return (F.when(checked < ACKLAM_P_LOW, tail(q_low))
            .when(checked > 1 - ACKLAM_P_LOW, -tail(q_high))
            .otherwise(mid))


def sorted_quantile(sorted_values: Column, p: float | Column) -> Column:
    """Inclusive quantile of an ascending array, interpolating linearly at p * (k - 1)."""
    k = F.size(sorted_values)
    pos = F.lit(p).cast("double") * (k - 1)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    x_lo = F.element_at(sorted_values, lo + 1)
    x_hi = F.element_at(sorted_values, hi + 1)
    return F.when(k > 0, x_lo + (x_hi - x_lo) * (pos - lo))


def mean_of(values: Column) -> Column:
    """Mean of a numeric array; NULL when it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def mean_at_or_below(values: Column, threshold: Column) -> Column:
    """Mean of the array elements that are <= threshold (lower tail)."""
    return mean_of(F.filter(values, lambda x: x <= threshold))


def mean_at_or_above(values: Column, threshold: Column) -> Column:
    """Mean of the array elements that are >= threshold (upper tail)."""
    return mean_of(F.filter(values, lambda x: x >= threshold))


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or missing."""
    return F.try_divide(a, b)


def nan_to_null(c: Column) -> Column:
    """Spark orders NaN above every number; treat it as missing instead."""
    return F.when(~F.isnan(c), c)
