"""Pass chances and fair school means against plain calculations on small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import estimates

FACT = "student_sk long, course_sk int, school_sk int, exam_date_sk int, grade_value decimal(4,1), is_passing boolean"
STUDENT = "student_sk long, student_code string, valid_from date"


def fact_rows(rng, n):
    """Made-up exams of 30 student versions, 6 courses and 5 schools; the first school has most."""
    grades = rng.integers(0, 201, n)
    return [(int(rng.integers(30)), int(rng.integers(6)), int(min(rng.integers(12), 4)), 20210915,
             Decimal(int(g)) / 10, bool(g >= 100)) for g in grades]


def tables(spark, rows):
    # Versions i and i + 15 belong to one student; version 29 has no code.
    versions = [(i, None if i == 29 else f"S{i % 15}", dt.date(2020, 9, 1)) for i in range(30)]
    return (spark.createDataFrame(rows, FACT), spark.createDataFrame(versions, STUDENT),
            spark.range(5).select(F.col("id").cast("int").alias("course_sk")),
            spark.range(6).select(F.col("id").cast("int").alias("school_sk"), F.lit("K").alias("school_code"),
                                  F.lit(None).cast("string").alias("school_name")))


def test_fair_means_equal_a_dense_least_squares_solution(spark):
    rows = fact_rows(np.random.default_rng(3), 300)
    rows += rows[:20] + [(1, 1, 1, 20210915, None, None), (99, 1, 1, 20210915, Decimal(9), False)]
    got = {r["school_sk"]: r for r in estimates.fair_school_means(*tables(spark, rows)).collect()}

    used = [r for r in rows if r[0] < 29 and r[1] < 5 and r[4] is not None]
    design = np.zeros((len(used), 1 + 15 + 5 + 5))
    for line, r in zip(design, used):
        line[[0, 1 + r[0] % 15, 16 + r[1], 21 + r[2]]] = 1
    grades = np.array([float(r[4]) for r in used])
    penalty = 5 * np.diag([0] + [1] * 25)
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ grades)
    assert sorted(got) == [0, 1, 2, 3, 4]
    for k, row in got.items():
        own = grades[[r[2] == k for r in used]]
        assert row["exam_count"] == len(own) and row["avg_grade"] == pytest.approx(own.mean())
        assert row["adjusted_grade"] == pytest.approx(effects[0] + effects[21 + k], abs=1e-8)


def test_fair_means_of_no_grades_are_empty(spark):
    assert estimates.fair_school_means(*tables(spark, [])).count() == 0


def test_pass_chances_ignore_the_forecast_year(spark):
    rng = np.random.default_rng(5)
    past = [(*r[:3], day, *r[4:]) for day in (20200915, 20211001) for r in fact_rows(rng, 100)]
    year = [(1, 0, 0, 20220901, Decimal(12), True), (16, 0, 0, 20230831, Decimal(2), False),
            (1, 0, 0, 20230901, Decimal(12), True), (1, 0, 0, 20230230, Decimal(12), True)]
    student = tables(spark, [])[1]
    late = spark.createDataFrame([(50, "NEW", dt.date(2022, 9, 2)), (51, "S1", dt.date(2023, 2, 1))], STUDENT)

    def chances(rows, versions):
        found = estimates.pass_chances(spark.createDataFrame(rows, FACT), versions, 2022).collect()
        return {r["student_code"]: r for r in found}

    without, with_year = chances(past, student), chances(past + year, student.union(late))
    assert set(without) == set(with_year) == {f"S{i}" for i in range(15)}
    assert all(without[c]["pass_chance"] == pytest.approx(with_year[c]["pass_chance"], abs=1e-9) for c in without)
    assert (with_year["S1"]["exams"], with_year["S1"]["passed"]) == (2, 1)
    assert (with_year["S2"]["exams"], with_year["S2"]["passed"]) == (0, 0)


def test_pass_chances_without_any_exam_are_even(spark):
    fact, student, _, _ = tables(spark, [])
    assert {round(r["pass_chance"], 6) for r in estimates.pass_chances(fact, student, 2022).collect()} == {0.5}
