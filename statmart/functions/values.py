"""Column expressions over measures and period labels.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_YEAR_PATTERN = r"^[0-9]{4}-S[12]\z"
YEAR_PATTERN = r"^[0-9]{4}\z"
QUARTER_PATTERN = r"^[0-9]{4}-Q[1-4]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(value: str | Column) -> Column:
    """True when a measure is usable: neither null nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def present_value(value: str | Column) -> Column:
    """The measure, or null when it is null or NaN."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


def share_pct(part: str | Column, total: str | Column) -> Column:
    """part / total, then times 100, rounded half-up to two places; null for a zero total.

    The division comes first and the multiplication second: the order changes
    the rounded result on ties.
    """
    return F.round(F.try_divide(_col(part), F.when(_col(total) != 0, _col(total))) * F.lit(100), 2)


def scaled(value: str | Column, multiplier: str | Column) -> Column:
    """A measure scaled by its power-of-ten multiplier."""
    return _col(value) * F.pow(F.lit(10.0), _col(multiplier))


def half_year_index(period: str | Column) -> Column:
    """Ordinal of a ``YYYY-S1``/``YYYY-S2`` label (year * 2 + half - 1); null for any other text."""
    p = _col(period)
    return F.when(
        p.rlike(HALF_YEAR_PATTERN),
        F.substring(p, 1, 4).cast("int") * 2 + F.substring(p, 7, 1).cast("int") - 1,
    )


def half_year_label(index: str | Column) -> Column:
    """Inverse of :func:`half_year_index`."""
    i = _col(index)
    return F.format_string("%04d-S%d", F.floor(i / 2).cast("int"), (i % 2 + 1).cast("int"))


def period_start(period: str | Column) -> Column:
    """First day of a year, half-year or quarter label; null for other text."""
    p = _col(period)
    year = F.substring(p, 1, 4).cast("int")
    return (
        F.when(p.rlike(YEAR_PATTERN), F.make_date(year, F.lit(1), F.lit(1)))
        .when(p.rlike(HALF_YEAR_PATTERN),
              F.make_date(year, (F.substring(p, 7, 1).cast("int") - 1) * 6 + 1, F.lit(1)))
        .when(p.rlike(QUARTER_PATTERN),
              F.make_date(year, (F.substring(p, 7, 1).cast("int") - 1) * 3 + 1, F.lit(1)))
    )


def period_months(period: str | Column) -> Column:
    """Length in months of a recognised period label; null for other text."""
    p = _col(period)
    return (
        F.when(p.rlike(YEAR_PATTERN), F.lit(12))
        .when(p.rlike(HALF_YEAR_PATTERN), F.lit(6))
        .when(p.rlike(QUARTER_PATTERN), F.lit(3))
    )
