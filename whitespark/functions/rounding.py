"""Exact half-up rounding of ratios.

Rates and averages are reported rounded half up on the exact value, so that
1.005 to two places is 1.01.  Rounding a floating-point quotient cannot
promise that (1.005 is stored as 1.00499...), so ratios are rounded in
integer arithmetic: for ``n / d`` with ``d > 0`` and ``p`` places,

    round(n / d) = sign(n) * ((2 * |n| * 10^p + d) div (2 * d)) / 10^p

computed in ``decimal(38, 0)``, which is exact for any count Spark can hold.
The result is a double; IEEE division of the integer by ``10^p`` gives the
double nearest to the decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs must be whole numbers (counts or sums of integer ratings).
    A zero or NULL denominator gives NULL.
    """
    scale = 10 ** places
    n = numerator.cast(_EXACT)
    d = denominator.cast(_EXACT)
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def percent(count: Column, total: Column, places: int = 1) -> Column:
    """``100 * count / total`` rounded half up; NULL when ``total`` is 0."""
    return round_ratio(count.cast(_EXACT) * F.lit(100), total, places)


def mean_rounded(total: Column, n: Column, places: int = 2) -> Column:
    """A mean given as its sum and count, rounded half up; NULL when ``n`` is 0."""
    return round_ratio(total, n, places)


def scaled_decimal(value: Column, places: int) -> Column:
    """A double that already holds a ``places``-decimal value, as an exact integer
    count of ``10^-places`` units."""
    return F.round(value.cast(f"decimal(38,{places})") * F.lit(10 ** places), 0).cast(_EXACT)
