"""Exact arithmetic helpers: integer division and decimal rounding without float error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num, den) -> Column:
    """Integer division truncating toward zero; null when the divisor is zero or null."""
    den = _col(den)
    return F.call_function("div", _col(num), F.when(den != 0, den))


def ratio_rounded(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    The rounding is done on exact integers, so a ratio that is exactly halfway always rounds
    away from zero, whatever its binary floating-point form. Null when ``den`` is 0 or null.
    """
    n = _col(num).cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(10 ** scale))


def percent_rounded(part, whole, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero to ``scale`` decimals."""
    return ratio_rounded(_col(part).cast("decimal(38,0)") * 100, whole, scale)


def percent_truncated(part, whole) -> Column:
    """``100 * part / whole`` with the fraction dropped (integer division)."""
    return int_div(_col(part) * 100, whole).cast("bigint")


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    den = _col(den)
    return F.when(den != 0, _col(num).cast("double") / den.cast("double"))
