"""Exact decimal arithmetic for rates, shares and means.

Spark's integer ``/`` goes through doubles, which misrounds values such as 23/160
(14.375 -> 14.37). All rates here divide decimals, round half-up, and only then
become doubles. Every division is guarded so that a zero denominator gives NULL
instead of an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(20,0)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def half_up(x, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_c(x), places)


def pct(num, den, places: int = 2) -> Column:
    """100 * num / den rounded half-up, as a double; NULL when den is 0 or NULL."""
    n = _c(num).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    return F.round(F.try_divide(n * F.lit(100), d), places).cast("double")


def safe_ratio(num, den, places: int = 2) -> Column:
    """num / den rounded half-up as a double; NULL when den is 0."""
    n = _c(num).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    return F.round(F.try_divide(n, d), places).cast("double")


def exact_mean(x, places: int, in_scale: int = 2, out_type: str | None = None) -> Column:
    """Mean of the non-NULL values, rounded half-up to ``places``, exactly.

    ``x`` has ``in_scale`` decimal places (0 for integers). The sum is taken as an
    integer of units 10^-places, then divided by the count with an integer remainder,
    so the result is rounded once, however large the group. NULL when there are no values.
    """
    if places < in_scale:
        raise ValueError("places must be at least the input scale")
    value = _c(x)
    mean = exact_quotient(F.sum(value), F.count(value), places)
    return mean.cast(out_type) if out_type else mean


def exact_quotient(total, count, places: int) -> Column:
    """``total`` / ``count`` of a group rounded half-up to ``places``, exactly; NULL when ``count`` is 0.

    ``total`` may have at most ``places`` decimal places.
    """
    n = _c(count).cast(_WIDE)
    units = (_c(total) * F.lit(10 ** places)).cast("decimal(38,0)")
    mag = F.abs(units)
    rem = mag % n
    quotient = ((mag - rem) / n).cast("decimal(38,0)")
    rounded = quotient + F.when(rem * 2 >= n, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    scaled = signed.cast(f"decimal(38,{places})") / F.lit(10 ** places).cast("decimal(38,0)")
    return F.when(n > 0, scaled.cast(f"decimal(38,{places})"))


def ratio_at_least(num, den, p: int, q: int) -> Column:
    """Exact test num / den >= p / q by integer cross-multiplication.

    NULL when den is 0, so a banding ``when`` falls through to its ``otherwise``.
    """
    n = _c(num).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    return F.when(d != 0, n * F.lit(q) >= d * F.lit(p))
