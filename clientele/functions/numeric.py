"""Exact rounding of ratios and means.

Shares and averages are reported rounded half away from zero, from the *exact* ratio.
Rounding a double is not exact: 23/80 x 100 is 28.749999... in binary floating point
and would round to 28.7 instead of 28.8.  These helpers therefore round in whole-number
arithmetic: for n >= 0, d > 0 and s decimals, ``round(f*n/d, s) = floor((2*f*10^s*n + d)
/ (2*d)) / 10^s``; a negative ratio rounds its magnitude.  Everything stays a built-in
expression, so it is code-generated inside the surrounding stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero; NULL when ``den`` is 0 or NULL."""
    return F.call_function("div", num, F.nullif(den, F.lit(0)))


def _rounded_ratio(num: Column, den: Column, factor: int, scale: int) -> Column:
    num = num.cast("long")
    den = den.cast("long")
    unit = 10 ** scale
    mag = int_div(F.lit(2 * factor * unit) * F.abs(num) + F.abs(den), F.lit(2) * F.abs(den))
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return (sign * mag).cast("double") / F.lit(float(unit))


def exact_pct(num: Column, den: Column, scale: int = 1) -> Column:
    """``100 * num / den`` rounded half away from zero to ``scale`` decimals.

    NULL when either side is NULL or the denominator is 0.
    """
    return _rounded_ratio(num, den, 100, scale)


def exact_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """``total / count`` (a mean of whole numbers) rounded half away from zero."""
    return _rounded_ratio(total, count, 1, scale)
