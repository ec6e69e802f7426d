"""Column helpers shared by the reports.

All helpers build Spark column expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TEXT = "[NULL]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A code trimmed and upper-cased; empty becomes NULL."""
    v = F.upper(F.trim(col(c)))
    return F.when(v != "", v)


def text(c: str | Column) -> Column:
    """Free text trimmed, with ``[NULL]``, empty and blank meaning missing."""
    v = F.trim(col(c))
    return F.when((v != "") & (F.upper(v) != MISSING_TEXT), v)


def cap_first(c: str | Column) -> Column:
    """First character upper-cased, the rest lower-cased (``mary ANN`` -> ``Mary ann``)."""
    v = col(c)
    return F.concat(F.upper(F.substring(v, 1, 1)), F.lower(F.substring(v, 2, 1 << 30)))


def gl_major(c: str | Column) -> Column:
    """Integer part of a dotted GL number, leading zeros ignored; NULL if not digits."""
    head = F.regexp_replace(F.substring_index(F.trim(col(c)), ".", 1), "^0+(?=[0-9])", "")
    return F.when(head.rlike("^[0-9]{1,9}$"), head.cast(T.IntegerType()))


def gl_key(c: str | Column) -> Column:
    """A GL number normalised for matching: trimmed, leading zeros stripped."""
    v = F.regexp_replace(F.trim(col(c)), "^0+(?=[0-9])", "")
    return v


def ladder(value: Column, steps: Sequence[tuple], default: str | Column | None = None) -> Column:
    """Label ``value`` by ordered ``(lower, upper, label)`` steps, bounds inclusive.

    ``None`` as a bound means open on that side.  The first matching step wins,
    so gaps between steps fall through to ``default``, as the business rules do.
    """
    expr = None
    for lo, hi, label in steps:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
        lab = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def below(value: Column, cuts: Sequence[tuple], default: str) -> Column:
    """Label by strict upper cuts: ``[(183, "a"), (365, "b")]`` means < 183 is a, < 365 is b."""
    expr = None
    for cut, label in cuts:
        cond = value < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``."""
    return F.datediff(col(end), col(start))


def completed_months(start: str | Column, end: str | Column) -> Column:
    """Whole months from ``start`` to ``end`` (31 Jan to 28 Feb is 0)."""
    return F.timestamp_diff("MONTH", col(start), col(end)).cast(T.IntegerType())


def completed_years(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("YEAR", col(start), col(end)).cast(T.IntegerType())


def pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` as a double, NULL on a zero or NULL base."""
    n = num.cast(T.DoubleType())
    d = den.cast(T.DoubleType())
    return F.when(d != 0, n / d * F.lit(100.0))


def exact_pct(num: Column, den: Column) -> Column:
    """``num * 100 / den`` in decimal arithmetic, NULL on a zero or NULL base.

    For comparing with band edges: 9.50 of 950.00 is exactly 1, where the
    same ratio in doubles comes out a hair under 1 and lands in the band
    below.  ``num`` and ``den`` are money or whole numbers.
    """
    n = num.cast(T.DecimalType(20, 2))
    d = den.cast(T.DecimalType(20, 2))
    return F.when(d != 0, n * F.lit(100) / d)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL on a zero or NULL base."""
    n = num.cast(T.DoubleType())
    d = den.cast(T.DoubleType())
    return F.when(d != 0, n / d)


def money_sum(c: str | Column) -> Column:
    """Sum of money as decimal(25,2)."""
    return F.sum(col(c)).cast(T.DecimalType(25, 2))


def dlit(d: dt.date) -> Column:
    return F.lit(d).cast(T.DateType())


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def dated_from(date_col: str, start: Column) -> Column:
    """``date_col >= start``, with the same bound on the ``month`` column.

    The clean journal and ledger carry ``month`` (the first of ``date_col``'s
    month) and are stored by it, so the second test lets Spark skip whole
    months when it reads them; on rows cleaned in the same query it changes
    nothing."""
    return (F.col(date_col) >= start) & (F.col("month") >= F.trunc(start, "month"))


def dated_before(date_col: str, end: Column) -> Column:
    """``date_col < end`` for ``end`` on the first of a month, with the same
    bound on ``month`` (see ``dated_from``)."""
    return (F.col(date_col) < end) & (F.col("month") < end)


def is_true_flag(c: str | Column) -> Column:
    """Boolean from 0/1, Y/N or true/false text."""
    v = F.upper(F.trim(col(c).cast(T.StringType())))
    return F.when(v.isin("1", "Y", "YES", "TRUE", "T"), True).when(v.isNotNull(), False)


def round_ratio(
    num: Column, den: Column, scale: int, num_scale: int, den_scale: int, precision: int = 18
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are decimals (or integers) with ``num_scale`` and
    ``den_scale`` places.  Both are turned into whole numbers and the rounded
    quotient is the whole part of ``(2N + D) / 2D``; no double is involved.
    NULL when ``den`` is zero or NULL.
    """
    whole = T.DecimalType(38, 0)
    n = (F.abs(num) * F.lit(10**num_scale)).cast(whole)
    d = (F.abs(den) * F.lit(10**den_scale)).cast(whole)
    e = den_scale - num_scale + scale
    if e >= 0:
        n = n * F.lit(10**e)
    else:
        d = d * F.lit(10 ** (-e))
    top = (n * F.lit(2) + d).cast(whole)
    bottom = F.nullif((d * F.lit(2)).cast(whole), F.lit(0).cast(whole))
    q = F.call_function("div", top, bottom).cast(whole)
    signed = F.when(F.signum(num) * F.signum(den) < 0, -q).otherwise(q)
    value = (signed / F.lit(10**scale)).cast(T.DecimalType(precision, scale))
    return F.when(d != 0, value)
