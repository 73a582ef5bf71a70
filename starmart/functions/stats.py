"""Exact rounded means and rates for the reports.

Spark's ``avg`` of a decimal is already rounded to a fixed scale, so rounding
it again to two places can round twice (454 values of 12.4 and 555 of 12.3
would give 12.35 instead of 12.34). These helpers work on exact integer sums
and counts and round once, half away from zero. They are aggregate
expressions for ``groupBy().agg()`` and combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor(num / den) for longs with den > 0.

    A double quotient is within one of the answer; the remainder corrects it.
    """
    q0 = F.floor(num.cast("double") / den.cast("double")).cast("long")
    r = num - q0 * den
    return q0 - F.when(r < 0, 1).otherwise(0) + F.when(r >= den, 1).otherwise(0)


def _div_round_half_away(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer (den > 0)."""
    magnitude = _floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def rounded_ratio(units: Column, den: Column, places: int, precision: int) -> Column:
    """units / den, in units of the last place, rounded once; decimal(precision, places), null if den is 0."""
    q = _div_round_half_away(units, den)
    out = q.cast(f"decimal({precision},0)") / F.lit(10 ** places).cast(f"decimal({precision},0)")
    return F.when(den > 0, out.cast(f"decimal({precision},{places})"))


def rounded_mean(value: str | Column, places: int = 2, value_scale: int = 1,
                 precision: int = 5) -> Column:
    """Mean of a decimal column rounded once, half away from zero.

    ``value_scale`` is the column's decimal scale. Nulls are ignored; a group
    with no value gives null. Returns decimal(precision, places).
    """
    c = F.col(value) if isinstance(value, str) else value
    # Summed as whole units: a sum of narrow decimals overflows in very large groups.
    units = F.sum((c * F.lit(10 ** value_scale)).cast("long"))
    n = F.count(c)
    if places >= value_scale:
        units = units * F.lit(10 ** (places - value_scale))
    else:
        n = n * F.lit(10 ** (value_scale - places))
    return rounded_ratio(units, n, places, precision)


def rounded_rate(flag: str | Column, places: int = 1, precision: int = 4) -> Column:
    """Percentage of rows whose flag is true, rounded once, half away from zero.

    Every row counts in the denominator and a null flag counts as false.
    Returns decimal(precision, places).
    """
    c = F.col(flag) if isinstance(flag, str) else flag
    hits = F.count_if(F.coalesce(c, F.lit(False))).cast("long")
    rows = F.count(F.lit(1))
    return rounded_ratio(hits * F.lit(100 * 10 ** places), rows, places, precision)
