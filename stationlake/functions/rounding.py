"""Exact half-up rounding of ratios of integers.

Reports round means and percentages to two decimals, half up, from the
exact ratio (29/200 gives 0.15).  Rounding a binary double, or a decimal
quotient that was already rounded, can land on the wrong side of a tie,
so the rounding is done in integer arithmetic on the sums and counts.
It runs after the aggregation, on one value per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of non-negative decimals ``a`` and ``b`` (b > 0)."""
    return ((a - F.pmod(a, b)) / b).cast(_D)


def round_ratio(num: Column, den: Column, factor: int = 1, decimals: int = 2) -> Column:
    """``round(factor * num / den, decimals)``, half away from zero, exactly.

    ``num`` and ``den`` are integer expressions such as sums or counts.
    NULL when ``den`` is 0 or NULL.  Returns DOUBLE.
    """
    scale = 10 ** decimals
    n = num.cast(_D) * F.lit(factor * scale).cast(_D)
    d = den.cast(_D)
    rounded = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return F.when(d != 0, (signed / F.lit(scale)).cast("double"))


def mean_2dp(total: Column, count: Column) -> Column:
    """Mean from an integer sum and a count, rounded half up to 2 decimals."""
    return round_ratio(total, count)


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals; NULL when whole is 0."""
    return round_ratio(part, whole, factor=100)
