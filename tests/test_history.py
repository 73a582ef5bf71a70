"""Type 2 merge: edge cases and random inputs against the one-line-at-a-time model."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import strategies as st
from pyspark.sql import types as T

from starmart import schemas
from tests.sequential_model import Conflict, apply_lines

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("student_code", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("study_hours_per_week", T.ShortType()),
    T.StructField("parent_education", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])
DAY0 = dt.date(2024, 1, 1)
BIRTH = dt.date(2006, 5, 4)
OPEN = schemas.OPEN_END


def day(n: int) -> dt.date:
    return DAY0 + dt.timedelta(days=n)


def line(seq: int, code: str, city: str, on: int, hours: int = 5, last: str = "Doe") -> dict:
    return {"file_name": f"f{seq:04d}.csv", "received_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=seq),
            "line_no": 1, "student_code": code, "first_name": "Ann", "last_name": last,
            "gender": "F", "birth_date": BIRTH, "city": city, "study_hours_per_week": hours,
            "parent_education": "higher", "snapshot_date": day(on)}


def version(sk: int, code: str, city: str, start: int, end: int | None, current: bool) -> dict:
    return {"student_sk": sk, "student_code": code, "first_name": "Ann", "last_name": "Doe",
            "gender": "F", "birth_date": BIRTH, "city": city, "study_hours_per_week": 5,
            "parent_education": "higher", "valid_from": day(start),
            "valid_to": OPEN if end is None else day(end), "is_current": current}


def spans(result) -> list[tuple]:
    rows = result.dimension.orderBy("student_code", "valid_from", "student_sk").collect()
    return [(r["student_code"], r["city"], r["valid_from"], r["valid_to"], r["is_current"])
            for r in rows]


CITIES = st.sampled_from(["A", "B", "C", "A "])
LINES = st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), CITIES,
                           st.integers(min_value=0, max_value=6),
                           st.sampled_from([2, 10])), min_size=1, max_size=14)


def test_model_raises_on_conflict():
    with pytest.raises(Conflict):
        apply_lines([], [line(1, "S1", "A", 5), line(2, "S1", "B", 1)])
