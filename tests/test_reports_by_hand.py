"""Reports and checks over a small warehouse whose results are worked out by hand.

Student S1 moved (version 1 closed, version 2 current), S2 has one version, S3 none that is
current. Fact 15 points to nothing but a student, on a day that doesn't exist.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from starmart import schemas
from starmart.plans import integrity

OPEN, STAMP = schemas.OPEN_END, dt.datetime(2023, 9, 1)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Made-up rows.
TABLES = {
    "dim_school": [(1, "K1", "Oak", "public", "Ely", "E", STAMP), (2, "K2", "Oak", "public", "Ely", "W", STAMP),
                   (3, "K3", "Elm", "Private", None, "W", STAMP)],
    "dim_course": [(1, "C1", "Algebra", "maths", 3, STAMP), (2, "C2", "Calculus", "maths", 3, STAMP),
                   (3, "C3", "Poetry", "arts", 2, STAMP), (4, "C3", "Prose", "arts", 2, STAMP)],
    "dim_student": [
        (1, "S1", "Ann", "Lee", "F", day("2005-01-01"), "Ely", 2, "higher", day("2021-09-01"), day("2022-09-01"), False),
        (2, "S1", "Ann", "Lee", "F", day("2005-01-01"), "Rye", 6, "higher", day("2022-09-01"), OPEN, True),
        (3, "S2", "Bo", "Ray", "f", day("2005-02-01"), "Ely", 12, None, day("2022-02-01"), OPEN, True),
        (4, "S3", "Cy", "Fox", "M", day("2005-03-01"), "Ely", 5, "higher", day("2022-09-01"), day("2023-02-01"), False)],
    "fact_grades": [
        (10, 1, 1, 1, 20220110, "final", D("10.0"), "D", True, 1, STAMP),
        (11, 2, 1, 1, 20220901, "final", D("12.5"), "C", True, 1, STAMP),
        (12, 2, 2, 2, 20220930, "quiz", D("13.0"), "C", True, 1, STAMP),
        (12, 2, 2, 2, 20220930, "quiz", D("13.0"), "C", True, 1, STAMP),
        (13, 3, 3, 3, 20220831, "oral", D("20.5"), None, None, 0, STAMP),
        (14, 4, 3, 3, 20230110, "quiz", D("9.9"), "F", False, 1, STAMP),
        (15, 3, 9, 9, 20230230, "quiz", D("8.0"), "F", False, 1, STAMP)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small-warehouse")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.WAREHOUSE_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_gate_counts_each_rule(spark, root):
    found = {(r["check_name"], r["table_name"]): (r["violations"], r["passed"])
             for r in integrity.integrity_gate(spark, root).collect()}
    broken = {key: n for key, (n, passed) in found.items() if not passed}
    assert broken == {("not_null", "dim_school"): 1, ("not_null", "dim_student"): 1, ("not_null", "fact_grades"): 2,
                      ("domain", "dim_school"): 1, ("domain", "dim_student"): 1, ("domain", "fact_grades"): 1,
                      ("range", "fact_grades"): 2, ("foreign_keys", "fact_grades"): 3, ("unique", "dim_course"): 1,
                      ("unique", "fact_grades"): 1, ("one_current", "dim_student"): 1}
    assert found["no_overlap", "dim_student"] == (0, True)
