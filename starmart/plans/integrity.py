"""Integrity check jobs over a stored warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.calendar import calendar
from starmart.operators import checks
from starmart.sources.tables import read_table

WAREHOUSE = ("dim_school", "dim_course", "dim_student", "fact_grades")
# Years of the calendar that fact exam-date keys must name.
CALENDAR_YEARS = (2019, 2026)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in WAREHOUSE}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column, the number of nulls, for columns holding any (every warehouse column
    is declared non-null).
    """
    t = _tables(spark, root)
    return checks.union_all([checks.not_null(t[n], n) for n in WAREHOUSE])


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose school type, gender or exam type is outside its allowed set (exact comparison;
    nulls pass).
    """
    t = _tables(spark, root)
    return checks.union_all([checks.domain(t[name], name, col, allowed)
                             for (name, col), allowed in checks.DOMAINS.items()])


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a grade outside 0..20 or an attempt number below 1, one row per row and
    column.
    """
    return checks.range_violations(read_table(spark, root, "fact_grades"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Values of surrogate and natural keys that occur on more than one row, with their counts."""
    t = _tables(spark, root)
    return checks.union_all([checks.unique(t[name], name, col)
                             for name, cols in checks.UNIQUE.items() for col in cols])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose student, course, school or exam-day key matches no dimension row (a null key
    fails).
    """
    t = _tables(spark, root)
    return checks.foreign_keys(t["fact_grades"], t["dim_student"], t["dim_course"],
                               t["dim_school"], calendar(spark, *CALENDAR_YEARS))


def check_no_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Student versions that are inverted or share a day with another version of the same student.
    """
    return checks.no_overlap(read_table(spark, root, "dim_student"))


def check_one_current(spark: SparkSession, root: str) -> DataFrame:
    """Students that do not have exactly one current version (zero included)."""
    return checks.one_current(read_table(spark, root, "dim_student"))


def integrity_gate(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every check per table, zero counts included, as loads run them before
    writing.
    """
    return checks.gate(_tables(spark, root), calendar(spark, *CALENDAR_YEARS))
