"""Integrity checks that return violations instead of rejecting writes.

Parquet tables cannot enforce NOT NULL, CHECK, UNIQUE, foreign keys or
exclusion constraints, so each rule is a query that returns the offending
rows. Loads run them on what they are about to write and refuse to write
when any new violation appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas

# Allowed values per (table, column), compared exactly.
DOMAINS = {
    ("dim_school", "school_type"): schemas.SCHOOL_TYPES,
    ("dim_student", "gender"): schemas.GENDERS,
    ("fact_grades", "exam_type"): schemas.EXAM_TYPES,
}

# Columns whose values must not repeat.
UNIQUE = {
    "dim_school": ("school_sk", "school_code"),
    "dim_course": ("course_sk", "course_code"),
    "dim_student": ("student_sk",),
    "fact_grades": ("grade_id",),
}

FIRST_COLUMN = {"dim_school": "school_sk", "dim_course": "course_sk",
                "dim_student": "student_sk", "fact_grades": "grade_id"}


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outside_domain(column: str, allowed: tuple[str, ...]) -> Column:
    """True where a non-null value is outside the allowed set."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*allowed)


def grade_out_of_range() -> Column:
    """True where a grade lies outside 0..20 (nulls pass)."""
    g = F.col("grade_value")
    return g.isNotNull() & ((g < 0) | (g > 20))


def attempt_out_of_range() -> Column:
    """True where an attempt number is below 1 (nulls pass)."""
    a = F.col("attempt_number")
    return a.isNotNull() & (a < 1)


def not_null(table: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for columns holding nulls.

    One pass computes every column's count; the wide row is then unpivoted.
    """
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    long = counts.unpivot([], table.columns, "column_name", "null_count")
    return (long.where(F.col("null_count") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("null_count").cast("bigint")))


def domain(table: DataFrame, table_name: str, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Rows whose value is outside the allowed set (nulls are not violations)."""
    return (table.where(outside_domain(column, allowed))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(FIRST_COLUMN[table_name]).cast("bigint").alias("row_id"),
                    F.col(column).cast("string").alias("value")))


def range_violations(fact: DataFrame) -> DataFrame:
    """Grades outside 0..20 and attempts below 1, one row per fact and column."""
    grades = fact.where(grade_out_of_range()).select(
        F.lit("grade_value").alias("column_name"), F.col("grade_id").alias("row_id"),
        F.col("grade_value").cast("string").alias("value"))
    attempts = fact.where(attempt_out_of_range()).select(
        F.lit("attempt_number").alias("column_name"), F.col("grade_id").alias("row_id"),
        F.col("attempt_number").cast("string").alias("value"))
    return grades.unionByName(attempts)


def unique(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """Values that occur on more than one row (nulls ignored)."""
    c = F.col(column)
    return (table.where(c.isNotNull()).groupBy(c.alias("_v"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("_v").cast("string").alias("value"), "occurrences"))


def foreign_keys(fact: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
                 calendar: DataFrame) -> DataFrame:
    """Facts whose key matches no dimension row (a null key fails), one row per
    fact and failing column."""
    refs = [
        ("student_sk", student.select("student_sk")),
        ("course_sk", course.select("course_sk")),
        ("school_sk", school.select("school_sk")),
        ("exam_date_sk", F.broadcast(calendar.select(F.col("date_sk").alias("exam_date_sk")))),
    ]
    parts = []
    for col, dim in refs:
        keys = dim.where(F.col(col).isNotNull()).distinct() if col != "exam_date_sk" else dim
        orphans = fact.select("grade_id", col).join(keys, col, "left_anti")
        parts.append(orphans.select(F.lit(col).alias("column_name"),
                                    F.col("grade_id").alias("row_id"),
                                    F.col(col).cast("bigint").alias("value")))
    return union_all(parts)


def no_overlap(dim: DataFrame, key: str = "student_code", sk: str = "student_sk",
               start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Versions that are inverted, or share a day with another non-empty,
    non-inverted version of the same key. Empty versions never violate.

    A proper version [s, e) overlaps another one exactly when another version
    starts on the same day s, or a version starting earlier ends after s, or
    the next later start is before e. So only one row per (key, start day) is
    needed: its row count, its largest end, and across a key's start days the
    largest earlier end and the next start. Nested versions are found too, and
    no key is ever sorted row by row in one task.
    """
    s, e = F.col(start), F.col(end)
    inverted = dim.where(e < s).select(sk, key, F.lit("inverted").alias("problem"))
    # A null code names no student, so it pairs with nothing.
    proper = dim.where((s < e) & F.col(key).isNotNull())
    days = (proper.groupBy(key, start)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(end).alias("_max_end")))
    by_start = Window.partitionBy(key).orderBy(start)
    days = (days.withColumn("_end_before", F.max("_max_end").over(
                by_start.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_next_start", F.lead(start).over(by_start))
            .select(key, start, "_n", "_end_before", "_next_start"))
    flagged = proper.join(days, [key, start])
    overlaps = (flagged.where((F.col("_n") > 1) | (F.col("_end_before") > s)
                              | (F.col("_next_start") < e))
                .select(sk, key, F.lit("overlap").alias("problem")))
    return inverted.unionByName(overlaps)


def one_current(dim: DataFrame, key: str = "student_code") -> DataFrame:
    """Keys whose number of current rows is not exactly one (zero included)."""
    return (dim.groupBy(key)
            .agg(F.count_if(F.col("is_current") == F.lit(True)).alias("n_current"))
            .where(F.col("n_current") != 1))



def _row_rule_counts(table: DataFrame, name: str) -> DataFrame:
    """Counts of the row-level rules of one table in a single pass: columns
    holding nulls, rows outside a domain, and (facts) values out of range."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in table.columns]
    domain_cols = [col for (t, col) in DOMAINS if t == name]
    aggs += [F.count_if(outside_domain(col, DOMAINS[(name, col)])).alias(f"_domain_{col}")
             for col in domain_cols]
    if name == "fact_grades":
        aggs.append((F.count_if(grade_out_of_range()) + F.count_if(attempt_out_of_range()))
                    .alias("_range"))
    counts = table.agg(*aggs)
    nulls = sum((F.col(f"_null_{c}") > 0).cast("bigint") for c in table.columns)

    def entry(check: str, count: Column) -> Column:
        return F.struct(F.lit(check).alias("check_name"), F.lit(name).alias("table_name"),
                        count.cast("bigint").alias("violations"))

    out = [entry("not_null", nulls)]
    if domain_cols:
        out.append(entry("domain", sum(F.col(f"_domain_{col}") for col in domain_cols)))
    if name == "fact_grades":
        out.append(entry("range", F.col("_range")))
    return counts.select(F.explode(F.array(*out)).alias("r")).select("r.*")


def gate(tables: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Violation counts per check and table, zero counts included.

    Columns: check_name, table_name, violations, passed. Row-level rules read
    each table once; keys and uniqueness need their own joins and groupings.
    """
    school, course = tables["dim_school"], tables["dim_course"]
    student, fact = tables["dim_student"], tables["fact_grades"]
    rows = [_row_rule_counts(tables[name], name)
            for name in ("dim_school", "dim_course", "dim_student", "fact_grades")]

    def add(check: str, table: str, df: DataFrame) -> None:
        rows.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                    .select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                            "violations"))

    add("foreign_keys", "fact_grades", foreign_keys(fact, student, course, school, calendar))
    for name, cols in UNIQUE.items():
        add("unique", name, union_all([unique(tables[name], name, c) for c in cols]))
    add("no_overlap", "dim_student", no_overlap(student))
    add("one_current", "dim_student", one_current(student))
    return union_all(rows).withColumn("passed", F.col("violations") == 0)


class IntegrityError(ValueError):
    """A table about to be written breaks an integrity rule."""


def require_clean(violations: dict[str, DataFrame]) -> None:
    """Raise when any table of violations, given by what it shows, has a row. All are run as one query."""
    sample = union_all([rows.select(F.lit(what).alias("what"), F.to_json(F.struct("*")).alias("row"))
                        for what, rows in violations.items()]).limit(5).collect()
    if sample:
        raise IntegrityError("; ".join(f"{r['what']}: {r['row']}" for r in sample))
