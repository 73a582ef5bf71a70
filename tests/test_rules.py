"""Scalar rules, Type 1 upserts, fact deduplication, checks and staged writes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import stats
from starmart.functions.calendar import calendar
from starmart.operators import checks, facts, validation
from starmart.operators.keys import assign_keys
from starmart.plans.ingest import feed_file_validation, write_rejected_files
from starmart.session import fresh_folder
from tests.conftest import data_dir

LOAD_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def test_calendar_columns_match_python_on_every_day(spark):
    for row in calendar(spark, 2019, 2026).collect():
        day = row["full_date"]
        autumn = day.year if day.month >= 9 else day.year - 1
        assert row["date_sk"] == int(day.strftime("%Y%m%d"))
        assert (row["year"], row["quarter"], row["month"]) == (day.year, (day.month + 2) // 3, day.month)
        assert (row["month_name"], row["day_name"]) == (day.strftime("%B"), day.strftime("%A"))
        assert (row["day_of_week"], row["is_weekend"]) == (day.isoweekday(), day.isoweekday() > 5)
        assert row["academic_year"] == f"{autumn}-{autumn + 1}"


def test_calendar_sizes(spark):
    assert calendar(spark, 2019, 2026).count() == 2922
    assert calendar(spark, 2026, 2024).count() == 0


def test_week_of_year_matches_python(spark):
    rows = calendar(spark, 2023, 2026).select("full_date", "week_of_year").collect()
    assert all(r["week_of_year"] == int(r["full_date"].strftime("%W")) for r in rows)


def test_rounding_once(spark):
    values = [(Decimal("12.4"), True)] * 454 + [(Decimal("12.3"), False)] * 555
    df = spark.createDataFrame(values, "g decimal(4,1), p boolean")
    row = df.agg(stats.rounded_mean("g").alias("m")).first()
    assert row["m"] == Decimal("12.34")
    rate = spark.createDataFrame([(i < 501,) for i in range(1001)], "p boolean")
    assert rate.agg(stats.rounded_rate("p").alias("r")).first()["r"] == Decimal("50.0")


def grade_line(line_no, gid, value="12.5", exam_type="quiz", attempt="1", date="2024-03-04",
               file_name="g1.csv", course="C1"):
    return (file_name, dt.datetime(2024, 3, 10), line_no, gid, "S1", course, "K1", date, exam_type,
            value, attempt)


def grade_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.feed_schema("grade"))


def test_grade_typing_rules(spark):
    # Made-up feed lines, each breaking one rule.
    rows = [grade_line(1, "1", value="9.96"), grade_line(2, "2", value="20.04"),
            grade_line(3, "3", value="15.95"), grade_line(4, "G12"), grade_line(5, "1e5"),
            grade_line(6, "6", value="NaN"), grade_line(7, "7", value="20.1"),
            grade_line(8, "8", value="13,5"), grade_line(9, "9", exam_type="Quiz"),
            grade_line(10, "10", date="2024-2-3"), grade_line(11, "11", date="2024-13-01"),
            grade_line(12, "12", attempt="0"), grade_line(13, "13", attempt="1.0"),
            grade_line(14, "14", value="-0.5"), grade_line(15, "15", exam_type=" midterm")]
    typed = validation.grade_bands(validation.type_grade_lines(grade_frame(spark, rows)))
    got = {r["line_no"]: r for r in typed.collect()}
    assert (got[1]["grade_value"], got[1]["grade_letter"], got[1]["is_passing"]) == (Decimal("10.0"), "F", False)
    assert (got[2]["grade_value"], got[2]["grade_letter"], got[2]["is_passing"]) == (Decimal("20.0"), "A", True)
    assert (got[3]["grade_value"], got[3]["grade_letter"], got[3]["is_passing"]) == (Decimal("16.0"), "B", True)
    errors = {n: got[n]["error"] for n in got}
    assert errors == {1: None, 2: None, 3: None, 4: "grade_id", 5: "grade_id", 6: "grade_value",
                      7: "grade_value", 8: "grade_value", 9: "exam_type", 10: "exam_date",
                      11: "exam_date", 12: "attempt_number", 13: "attempt_number",
                      14: "grade_value", 15: "exam_type"}


def test_invalid_line_rejects_whole_file(spark):
    rows = [grade_line(1, "1"), grade_line(2, "x"), grade_line(1, "3", file_name="g2.csv")]
    acc = validation.accepted_lines(grade_frame(spark, rows), "grade")
    assert [(r["file_name"], r["line_no"]) for r in acc.collect()] == [("g2.csv", 1)]


def test_lines_are_not_shuffled_to_meet_their_files(spark):
    frame = grade_frame(spark, [grade_line(1, "1")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = validation.accepted_lines(frame, "grade")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_joining_accepted_lines_by_date_repeats_no_other_check(spark):
    lines = validation.accepted_lines(grade_frame(spark, [grade_line(1, "1")]), "grade")
    days = calendar(spark, 2024, 2024).select(F.col("full_date").alias("exam_date"), "date_sk")
    plan = lines.join(days, "exam_date")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("grade_value" in line or "attempt_number" in line for line in filters)


def test_text_of_grade_lines_comes_back_as_delivered(spark):
    # Made-up lines: plain spellings, then others of valid values.
    rows = [grade_line(1, "7", value="14.0"), grade_line(2, "007", value="14"), grade_line(3, "-0", value="9.960")]
    lines = validation.without_plain_text(validation.accepted_lines(grade_frame(spark, rows), "grade"))
    assert [r["grade_id_text"] for r in lines.orderBy("line_no").collect()] == [None, "007", "-0"]
    text = validation.delivered_text()
    got = lines.orderBy("line_no").select(text["grade_id"], text["grade_value"], "value_2dp").collect()
    assert [tuple(r) for r in got] == [("7", "14.0", Decimal("14.00")), ("007", "14", Decimal("14.00")),
                                       ("-0", "9.960", Decimal("9.96"))]


def test_first_resolving_line_of_a_repeated_id_is_stored(spark):
    # One id three times; the first names an unknown course.
    rows = [grade_line(1, "7", course="ZZZ0000", value="3.0"), grade_line(2, "7", value="14.0"),
            grade_line(3, "7", value="18.0")]
    lines = validation.accepted_lines(grade_frame(spark, rows), "grade")
    student = spark.createDataFrame([(1, "S1", dt.date(2020, 1, 1), schemas.OPEN_END)],
                                    "student_sk long, student_code string, valid_from date, valid_to date")
    course = spark.createDataFrame([(5, "C1")], "course_sk int, course_code string")
    school = spark.createDataFrame([(9, "K1")], "school_sk int, school_code string")
    cand = facts.derive_fact_columns(
        facts.resolve(lines, student, course, school, calendar(spark, 2024, 2024)), LOAD_TS)
    stored = spark.createDataFrame([], schemas.FACT_GRADES)
    out = facts.new_facts(cand, stored).collect()
    assert [(r["grade_id"], r["grade_value"]) for r in out] == [(7, Decimal("14.0"))]
    stored = spark.createDataFrame([(7,)], "grade_id long")
    assert facts.new_facts(cand, stored).count() == 0


def test_nested_overlap_reports_both_inner_versions(spark):
    rows = [(1, "S1", dt.date(2024, 1, 1), dt.date(2024, 1, 9)),
            (2, "S1", dt.date(2024, 1, 2), dt.date(2024, 1, 3)),
            (3, "S1", dt.date(2024, 1, 4), dt.date(2024, 1, 5)),
            (4, "S2", dt.date(2024, 1, 4), dt.date(2024, 1, 4)),
            (5, "S2", dt.date(2024, 1, 1), dt.date(2024, 1, 4)),
            (6, "S2", dt.date(2024, 1, 4), dt.date(2024, 1, 8)),
            (7, "S3", dt.date(2024, 1, 5), dt.date(2024, 1, 1))]
    dim = spark.createDataFrame(rows, "student_sk long, student_code string, valid_from date, valid_to date")
    got = {(r["student_sk"], r["problem"]) for r in checks.no_overlap(dim).collect()}
    assert got == {(1, "overlap"), (2, "overlap"), (3, "overlap"), (7, "inverted")}


def test_exam_on_change_day_belongs_to_new_version(spark):
    student = spark.createDataFrame(
        [(1, "S1", dt.date(2024, 1, 2), dt.date(2024, 1, 6)),
         (2, "S1", dt.date(2024, 1, 6), schemas.OPEN_END),
         (3, "S1", dt.date(2024, 1, 3), dt.date(2024, 1, 3))],
        "student_sk long, student_code string, valid_from date, valid_to date")
    lines = spark.createDataFrame(
        [("f", n, "S1", dt.date(2024, 1, d)) for n, d in ((1, 1), (2, 5), (3, 6), (4, 3))],
        "file_name string, line_no long, student_code string, exam_date date")
    got = {r["line_no"]: r["student_sk"] for r in facts.attach_version(lines, student, "left").collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: 1}


INTERVALS = st.lists(st.tuples(st.sampled_from(["S1", "S2"]), st.integers(0, 6), st.integers(0, 6)),
                     min_size=1, max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(INTERVALS)
def test_overlap_check_matches_brute_force(spark, raw):
    base = dt.date(2024, 1, 1)
    rows = [(i + 1, code, base + dt.timedelta(days=a), base + dt.timedelta(days=b))
            for i, (code, a, b) in enumerate(raw)]
    expected = set()
    for sk, code, f, t in rows:
        if t < f:
            expected.add((sk, "inverted"))
        elif f < t and any(o_sk != sk and o_code == code and o_f < o_t and o_f < t and f < o_t
                           for o_sk, o_code, o_f, o_t in rows):
            expected.add((sk, "overlap"))
    dim = spark.createDataFrame(rows, "student_sk long, student_code string, valid_from date, valid_to date")
    assert {(r["student_sk"], r["problem"]) for r in checks.no_overlap(dim).collect()} == expected


def test_late_snapshot_leaves_fact_on_old_version_and_drift_reports_it(spark):
    student = spark.createDataFrame(
        [(1, "S1", dt.date(2024, 1, 1), dt.date(2024, 1, 5)),
         (2, "S1", dt.date(2024, 1, 5), schemas.OPEN_END)],
        "student_sk long, student_code string, valid_from date, valid_to date")
    # A fact loaded before the second snapshot arrived, still pointing at version 1.
    fact = spark.createDataFrame([(10, 1, 20240107)], "grade_id long, student_sk long, exam_date_sk int")
    got = [(r["grade_id"], r["stored_sk"], r["expected_sk"]) for r in facts.version_drift(fact, student).collect()]
    assert got == [(10, 1, 2)]


def test_assign_keys_are_consecutive_and_ordered(spark):
    # Rows spread over many partitions, in scrambled order.
    rows = spark.range(0, 5000, 1, numPartitions=13).select(
        ((F.col("id") * 7919) % 5000).alias("pos"))
    out = assign_keys(rows, [F.col("pos")], "k", 41, "bigint").collect()
    pairs = sorted((r["pos"], r["k"]) for r in out)
    assert [k for _, k in pairs] == list(range(42, 42 + 5000))


def test_rejected_file_list_is_written(spark):
    root = data_dir("sf0.001")
    verdicts = feed_file_validation(spark, root)
    path = fresh_folder(spark, "rejected")
    write_rejected_files(verdicts, path)
    written = spark.read.parquet(path)
    assert written.count() == verdicts.where(~F.col("accepted")).count() > 0
