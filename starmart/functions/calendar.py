"""The calendar dimension: one row per day, generated on the cluster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The academic year starts on the first day of this month.
ACADEMIC_YEAR_START_MONTH = 9


def date_key(d: Column) -> Column:
    """YYYYMMDD as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_of_year(d: Column) -> Column:
    """Week number 0..53 with weeks starting on Monday; days before the year's
    first Monday are week 0 (not the ISO week)."""
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("short")


def academic_year(d: Column, start_month: int = ACADEMIC_YEAR_START_MONTH) -> Column:
    """Label such as 2024-2025; the year turns on the first of ``start_month``. Null for no date."""
    first = F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)
    return F.concat(first.cast("string"), F.lit("-"), (first + 1).cast("string"))


def calendar_columns(d: Column) -> list[Column]:
    """All dim_date columns derived from a date column."""
    return [
        date_key(d).alias("date_sk"),
        d.alias("full_date"),
        F.year(d).cast("short").alias("year"),
        F.quarter(d).cast("short").alias("quarter"),
        F.month(d).cast("short").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("short").alias("day_of_month"),
        (F.weekday(d) + 1).cast("short").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        week_of_year(d).alias("week_of_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        academic_year(d).alias("academic_year"),
    ]


def day_count(start_year: int, end_year: int) -> int:
    """Days from 1 January of ``start_year`` to 31 December of ``end_year`` (0 if reversed)."""
    if end_year < start_year:
        return 0
    return (dt.date(end_year, 12, 31) - dt.date(start_year, 1, 1)).days + 1


def calendar(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """Every day from 1 January of ``start_year`` to 31 December of ``end_year``.

    A reversed range gives no rows. The row count is fixed by the two years
    (at most 366 per year), so the result is safe to broadcast in joins.
    """
    first = dt.date(start_year, 1, 1)
    days = day_count(start_year, end_year)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(0, days, 1, numPartitions=1).select(*calendar_columns(d))
