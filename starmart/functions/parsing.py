"""Strict text-to-value parsing as column expressions.

Spark's casts are lenient (they trim blanks and accept ``2024-2-3``); the
feeds' rules are not. Each helper pairs a whole-string pattern with a
``try_`` conversion so a value is accepted only when it has exactly the
expected shape and converts without overflow. ``\\z`` anchors at the very end
of the text, so a trailing newline does not pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: str | Column, sql_type: str) -> Column:
    """An optional '-' and digits that fit ``sql_type``, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(sql_type))


def strict_long(c: str | Column) -> Column:
    """An optional '-' and digits that fit a long, else null."""
    return strict_integer(c, "bigint")


def strict_short(c: str | Column) -> Column:
    """An optional '-' and digits that fit a smallint, else null."""
    return strict_integer(c, "smallint")


def strict_date(c: str | Column) -> Column:
    """Exactly yyyy-MM-dd naming a real day (2009-02-30 is not), else null.

    The pattern fixes the shape; the cast then rejects impossible days.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def decimal_text_ok(c: str | Column) -> Column:
    """An optional '-', digits, and an optional '.' followed by digits."""
    return _col(c).rlike(DECIMAL_TEXT)


def hundredths_truncated(c: str | Column) -> Column:
    """The decimal text cut (not rounded) after two decimals, as decimal(38,2).

    Rounding half away from zero to one place depends only on the first two
    decimals, and comparing with a whole-number threshold depends only on the
    digits before them, so this keeps both exact for any length of text.
    Null when the text is not decimal text or has too many integer digits.
    """
    c = _col(c)
    head = F.regexp_extract(c, r"^(-?[0-9]+(\.[0-9]{1,2})?)", 1)
    return F.when(decimal_text_ok(c), head.try_cast("decimal(38,2)"))


def round_one_place(hundredths: Column) -> Column:
    """Round half away from zero to one decimal place (decimal HALF_UP)."""
    return F.round(hundredths, 1)
