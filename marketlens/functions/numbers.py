"""Exact money, rates and averages.

Money is ``decimal(12,2)`` and is summed exactly. Rates and averages are computed on exact
whole numbers and rounded once, halves away from zero, so 23 of 160 is 14.38 and not the 14.37
that floating point gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """An exact sum of money (two places) as ``double``."""
    return _col(c).cast("double")


def _cents(c: Column) -> Column:
    # Exact number of hundredths, as a whole decimal; inputs have at most two places.
    return (c.cast("decimal(38,2)") * F.lit(100)).cast(_WHOLE)


def round_ratio(num: str | Column, den: str | Column, factor: int = 1, places: int = 2) -> Column:
    """``round(factor * num / den, places)`` computed exactly, halves away from zero, as double.

    ``num`` and ``den`` are exact numbers with at most two decimal places (counts, scores or
    money). The result is NULL when either is NULL or when ``den`` is 0.
    """
    n, d = _cents(_col(num)), _cents(_col(den))
    k = F.lit(2 * factor * 10**places).cast(_WHOLE)
    top = F.abs(n) * k + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WHOLE)
    # floor(top / bottom) for non-negative whole numbers, without a rounded division.
    q = ((top - top % bottom) / bottom).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded exactly to ``places``; NULL when ``whole`` is 0."""
    return round_ratio(part, whole, factor=100, places=places)


def ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded exactly to ``places``; NULL when ``den`` is 0."""
    return round_ratio(num, den, factor=1, places=places)


def completed_years(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar years completed from ``earlier`` to ``later``, time of day included.

    2016-02-29 10:00 to 2017-02-28 10:00 is 0 years; 2015-06-15 18:00 to 2016-06-15 06:00 is 0.
    """
    b, a = _col(later), _col(earlier)

    def within_year(t: Column) -> Column:
        return (
            F.month(t).cast("long") * 100_000_000
            + F.dayofmonth(t) * 1_000_000
            + F.hour(t) * 10_000
            + F.minute(t) * 100
            + F.second(t)
        )

    borrow = F.when(within_year(b) < within_year(a), 1).otherwise(0)
    return (F.year(b) - F.year(a) - borrow).cast("int")
