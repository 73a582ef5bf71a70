"""Repairs of stored tables on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart import schemas
from starmart.operators import repair
from tests.test_history import LINE_SCHEMA, OPEN, day, line, version


def test_history_is_rebuilt_from_starts_and_snapshots(spark):
    stored = [version(1, "S1", "A", 0, 9, False), version(2, "S1", "B", 4, None, True),  # overlap: ends don't count
              version(3, "S1", "X", 6, None, True), version(4, "S1", "Y", 6, None, True),  # one day: the larger key
              version(5, "S2", "A", 1, None, False), {**version(6, "S2", "A", 1, None, True), "valid_from": None}]
    # The later line of a day wins over the earlier one and over the stored version.
    lines = [line(1, "S1", "C", 4), line(2, "S1", "A", 4), line(3, "S2", "A", 5, last="New"), line(4, "S3", "Z", 2)]
    got = repair.history_from_states(spark.createDataFrame(stored, schemas.DIM_STUDENT), spark.createDataFrame(lines, LINE_SCHEMA))
    rows = sorted((r["student_code"], r["city"], r["last_name"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got.collect())
    assert rows == [("S1", "A", "Doe", day(0), day(6), False), ("S1", "Y", "Doe", day(6), OPEN, True),
                    ("S2", "A", "Doe", day(1), OPEN, True), ("S3", "Z", "Doe", day(2), OPEN, True)]


def fact(grade_id, student=1, on=20240102, loaded=1, **other):
    row = {"grade_id": grade_id, "student_sk": student, "course_sk": 1, "school_sk": 1, "exam_date_sk": on, "exam_type": "quiz",
           "grade_value": Decimal("12.0"), "grade_letter": "C", "is_passing": True, "attempt_number": 1,
           "loaded_at": dt.datetime(2024, 1, loaded)}
    return {**row, **other}
