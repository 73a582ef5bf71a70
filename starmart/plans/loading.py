"""Grade fact jobs: load, append, and the reports about what a load does."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar
from starmart.operators import facts, validation
from starmart.sources.tables import read_feed, read_table

# Audit timestamp stamped on rows a load writes; pass the run's own time.
LOAD_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
# Years of the calendar dimension that exam dates must fall in.
CALENDAR_YEARS = (2019, 2026)


def _inputs(spark: SparkSession, root: str):
    lines = validation.accepted_lines(read_feed(spark, root, "grade"), "grade")
    return (lines, read_table(spark, root, "dim_student"), read_table(spark, root, "dim_course"),
            read_table(spark, root, "dim_school"), calendar(spark, *CALENDAR_YEARS))


def load_candidates(lines: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
                    cal: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Resolved lines as fact rows, still carrying their line position."""
    return facts.derive_fact_columns(facts.resolve(lines, student, course, school, cal), load_ts)


def fact_load(spark: SparkSession, root: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Fact rows a load appends: resolved, first of each id, not yet stored."""
    lines, student, course, school, cal = _inputs(spark, root)
    cand = load_candidates(lines, student, course, school, cal, load_ts)
    return facts.new_facts(cand, read_table(spark, root, "fact_grades")).select(
        *facts.FACT_COLUMNS)


def fact_idempotent_append(spark: SparkSession, root: str,
                           load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """The fact table after the append: stored rows untouched plus new ones."""
    stored = read_table(spark, root, "fact_grades").select(*facts.FACT_COLUMNS)
    return stored.unionByName(fact_load(spark, root, load_ts))


def fact_unresolved(spark: SparkSession, root: str) -> DataFrame:
    """Accepted grade lines a load drops, with the dimensions each missed."""
    return facts.unresolved(*_inputs(spark, root)).drop("received_at")


def dimension_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Course, school and exam-date keys of accepted grade lines that match all three."""
    lines, _, course, school, cal = _inputs(spark, root)
    return facts.lookup_keys(lines, course, school, cal).select(
        "file_name", "line_no", "course_sk", "school_sk", "exam_date_sk")


def point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """The student version in force on each accepted grade line's exam date."""
    lines, student, _, _, _ = _inputs(spark, root)
    return facts.attach_version(lines, student, "inner",
                                keep=("city", "study_hours_per_week")).select(
        "file_name", "line_no", "student_sk", "city", "study_hours_per_week")


def fact_load_file_report(spark: SparkSession, root: str,
                          load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Per grade file: lines read, verdict, lines resolved, facts appended and
    lines skipped because their id was stored or taken earlier."""
    raw = read_feed(spark, root, "grade")
    verdicts = validation.file_verdicts(validation.type_grade_lines(raw), "grade")
    lines, student, course, school, cal = _inputs(spark, root)
    # Counting takes no more of a line than its place and id.
    cand = load_candidates(lines, student, course, school, cal, load_ts).select(*facts.ORDER, "grade_id")
    resolved = cand.groupBy("file_name").agg(F.count(F.lit(1)).alias("resolved"))
    appended = (facts.new_facts(cand, read_table(spark, root, "fact_grades"))
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("appended")))
    zero = F.lit(0).cast("bigint")
    out = (verdicts.join(resolved, "file_name", "left").join(appended, "file_name", "left")
           .select("file_name", "received_at", "lines", "accepted",
                   F.coalesce("resolved", zero).alias("resolved"),
                   F.coalesce("appended", zero).alias("appended")))
    return (out.withColumn("skipped_known", F.col("resolved") - F.col("appended"))
            .orderBy("received_at", "file_name"))


def late_grades(lines: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
                cal: DataFrame, days: int = 30) -> DataFrame:
    """Per exam month, the lines that arrived over ``days`` days after the exam, and how
    many of those resolve all their keys."""
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    dated = lines.withColumns({"year": F.year("exam_date").cast("short"),
                               "month": F.month("exam_date").cast("short"),
                               "late": F.date_diff(arrived, "exam_date") > days})
    months = dated.groupBy("year", "month").agg(F.count_if("late").alias("late_lines"))
    resolved = (facts.resolve(dated.where("late"), student, course, school, cal)
                .groupBy(F.year("exam_date").cast("short").alias("year"),
                         F.month("exam_date").cast("short").alias("month"))
                .agg(F.count(F.lit(1)).alias("late_resolved")))
    return months.join(resolved, ["year", "month"], "left").fillna(0, ["late_resolved"])


def late_grade_report(spark: SparkSession, root: str) -> DataFrame:
    """Late grade lines of accepted files per exam month; months without any show zero."""
    return late_grades(*_inputs(spark, root))


def grade_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Grade ids delivered more than once or already stored."""
    lines = validation.accepted_lines(read_feed(spark, root, "grade"), "grade")
    return facts.grade_id_conflicts(lines, read_table(spark, root, "fact_grades"))


def fact_version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts whose student version is not the one valid on their exam date."""
    return facts.version_drift(read_table(spark, root, "fact_grades"),
                               read_table(spark, root, "dim_student"))
