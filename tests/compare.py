"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("school_feed", "course_feed", "student_snapshot", "grade_feed",
          "dim_school", "dim_course", "dim_student", "fact_grades")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def normalised(rows) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in rows]


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = normalised(df.collect())
    exp = normalised(expected)
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
