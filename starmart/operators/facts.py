"""Grade fact loading: key resolution, the point-in-time student join,
insert-only deduplication, and the reports about what a load drops.

Grade lines are the largest input. Small dimensions (course, school) are
plain equi-joins that adaptive execution broadcasts once it has measured
them; the calendar is broadcast outright because its size is fixed by its
year range. The student join hashes on the student code and checks the
validity interval as a residual condition, so it never becomes a nested loop.
Deduplication by grade id is a partial aggregation followed by an anti-join
on the same key, so both share one shuffle of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import grading

ORDER = list(schemas.LINE_ORDER)
FACT_COLUMNS = [f.name for f in schemas.FACT_GRADES.fields]


def _calendar_days(calendar: DataFrame) -> DataFrame:
    # Bounded by the calendar's year range (at most 366 rows a year): safe to broadcast.
    return F.broadcast(calendar.select(F.col("full_date").alias("exam_date"),
                                       F.col("date_sk").alias("exam_date_sk")))


def validity_slices(student: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Who is in force from when to when: versions cut so that no two of a student overlap.

    Each slice runs from one start or end of the student's versions to the next. Of the versions
    that cover it, the latest valid_from and then the largest key wins. Every step works by
    student code, so the history is shuffled once.
    """
    v = (student.where("student_code IS NOT NULL AND valid_from < valid_to")
         .select(F.col("student_code").alias("slice_code"), F.struct("valid_from", "student_sk", *keep).alias("version"),
                 "valid_from", "valid_to"))
    following = F.lead("slice_from").over(Window.partitionBy("slice_code").orderBy("slice_from"))
    cuts = (v.select("slice_code", F.explode(F.array("valid_from", "valid_to")).alias("slice_from"))
            .withColumn("slice_to", following).where("slice_from < slice_to"))
    covered = cuts.join(v, "slice_code").where("valid_from <= slice_from AND slice_from < valid_to")
    return (covered.groupBy("slice_code", "slice_from", "slice_to").agg(F.max("version").alias("version"))
            .select("slice_code", "slice_from", "slice_to", "version.student_sk", *[f"version.{c}" for c in keep]))


def attach_version(lines: DataFrame, student: DataFrame, how: str = "inner",
                   date_col: str = "exam_date", keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach the student version in force on each line's date.

    A version matches when its code equals the line's exactly and
    valid_from <= date < valid_to; with several, the latest valid_from and
    then the largest key wins. ``how='left'`` keeps unmatched lines with a
    null ``student_sk``.

    Slices of a student don't overlap, so each line meets at most one and a single join
    answers all lines. It hashes on the code; the interval is a residual condition.
    """
    d = F.col(date_col)
    in_force = (F.col("student_code") == F.col("slice_code")) & (F.col("slice_from") <= d) & (d < F.col("slice_to"))
    return lines.join(validity_slices(student, keep), in_force, how).drop("slice_code", "slice_from", "slice_to")


def lookup_keys(lines: DataFrame, course: DataFrame, school: DataFrame,
                calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Resolve course_sk, school_sk and exam_date_sk by exact natural key.

    ``how='left'`` keeps every line, with null keys where nothing matched.
    """
    # Codes should be unique; if one repeats, its smallest key is used, every time.
    c = course.groupBy("course_code").agg(F.min("course_sk").alias("course_sk"))
    k = school.groupBy("school_code").agg(F.min("school_sk").alias("school_sk"))
    return (lines.join(c, "course_code", how).join(k, "school_code", how)
            .join(_calendar_days(calendar), "exam_date", how))


def resolve(lines: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
            calendar: DataFrame) -> DataFrame:
    """Accepted grade lines that resolve all four keys, with the keys added."""
    keyed = lookup_keys(lines, course, school, calendar, "inner")
    return attach_version(keyed, student, "inner")


def derive_fact_columns(resolved: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Letter and pass flag from the unrounded value, audit timestamp, fact columns
    (plus the line position)."""
    v = F.col("value_2dp")
    return resolved.select(
        *ORDER,
        "grade_id", "student_sk", "course_sk", "school_sk", "exam_date_sk", "exam_type",
        F.col("grade_value").cast("decimal(4,1)").alias("grade_value"),
        grading.letter(v).alias("grade_letter"),
        grading.passing(v).alias("is_passing"),
        F.col("attempt_number").cast("short").alias("attempt_number"),
        F.lit(load_ts).cast("timestamp").alias("loaded_at"))


def new_facts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert-only deduplication: of each grade id keep the first line in
    delivery order, and drop ids the fact table already holds.

    The smallest line combines map-side, so a grade id repeated on many lines is
    reduced before the shuffle. The result keeps the line position columns.
    """
    # The position leads, so it decides which line is smallest.
    payload = ORDER + [c for c in candidates.columns if c not in ("grade_id", *ORDER)]
    first = (candidates.groupBy("grade_id")
             .agg(F.min(F.struct(*payload)).alias("_r"))
             .select("grade_id", "_r.*"))
    # Distinct ids: stored repeats of one id collapse map-side, and the result is
    # already hashed on grade_id, which the anti-join reuses.
    known = stored.select("grade_id").where(F.col("grade_id").isNotNull()).distinct()
    return first.join(known, "grade_id", "left_anti")


def resolve_or_name(lines: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Every line with the keys it matches and ``missing``, the dimensions it doesn't match
    (student, course, school, date, comma-separated in that order; empty if it resolves)."""
    keyed = lookup_keys(lines, course, school, calendar, "left")
    withv = attach_version(keyed, student, "left")
    parts = [
        F.when(F.col("student_sk").isNull(), F.lit("student")),
        F.when(F.col("course_sk").isNull(), F.lit("course")),
        F.when(F.col("school_sk").isNull(), F.lit("school")),
        F.when(F.col("exam_date_sk").isNull(), F.lit("date")),
    ]
    return withv.withColumn("missing", F.concat_ws(",", *parts))


def unresolved(lines: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
               calendar: DataFrame) -> DataFrame:
    """Accepted lines that do not resolve, with the dimensions they missed."""
    return (resolve_or_name(lines, student, course, school, calendar).where(F.col("missing") != "")
            .select("file_name", "received_at", "line_no", "grade_id", "student_code", "missing"))


def grade_id_conflicts(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Grade ids sent on two or more accepted lines, or on a line and already
    stored, with the number of differing versions sent."""
    text = F.struct("student_code", "course_code", "school_code", "exam_date_text", "exam_type",
                    "grade_value_text", "attempt_number_text")
    per_id = (lines.where(F.col("grade_id").isNotNull()).groupBy("grade_id")
              .agg(F.count(F.lit(1)).alias("feed_copies"),
                   F.count_distinct(text).alias("variants")))
    known = stored.select("grade_id").distinct().withColumn("stored", F.lit(True))
    return (per_id.join(known, "grade_id", "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
            .where((F.col("feed_copies") >= 2) | F.col("stored"))
            .select("grade_id", "feed_copies", "stored", "variants"))


def real_day_of_key(date_sk: Column) -> Column:
    """The day a YYYYMMDD key names, or null when it names none (20230230)."""
    text = date_sk.cast("string")
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def version_drift(fact: DataFrame, student: DataFrame) -> DataFrame:
    """Stored facts pointing to a version other than the one valid on their
    exam date under the current history (or to a version when none is valid)."""
    pointed = student.select("student_sk", "student_code")
    facts = (fact.select("grade_id", "student_sk", "exam_date_sk")
             .withColumn("exam_date", real_day_of_key(F.col("exam_date_sk")))
             .where(F.col("exam_date").isNotNull())
             .dropDuplicates(["grade_id", "student_sk", "exam_date_sk"])
             .join(pointed, "student_sk")
             .withColumnRenamed("student_sk", "stored_sk"))
    expected = attach_version(facts, student, "left")
    expected = expected.withColumnRenamed("student_sk", "expected_sk")
    return (expected.where(F.col("expected_sk").isNull()
                           | (F.col("expected_sk") != F.col("stored_sk")))
            .select("grade_id", "student_code", "stored_sk", "expected_sk"))

