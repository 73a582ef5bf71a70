"""Feed validation and typing jobs.

A feed file is accepted only when every one of its lines is valid; lines of
rejected files never reach a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import validation
from starmart.sources.tables import FEED_TABLES, read_feed


def feed_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered file of every feed, with its verdict."""
    feeds = {feed: read_feed(spark, root, feed) for feed in FEED_TABLES}
    return validation.all_file_verdicts(feeds)


def write_rejected_files(verdicts: DataFrame, path: str) -> None:
    """Write the list of rejected files (feed, file, arrival, invalid lines)."""
    (verdicts.where(~F.col("accepted"))
     .select("feed", "file_name", "received_at", "lines", "invalid_lines")
     .write.mode("overwrite").parquet(path))


def typed_ingest_grades(spark: SparkSession, root: str) -> DataFrame:
    """Every grade line typed, with its first error and its file's verdict."""
    typed = validation.type_grade_lines(read_feed(spark, root, "grade"))
    return validation.with_file_ok(typed, "grade").select(
        "file_name", "line_no", "grade_id", "exam_date", "raw_value", "grade_value",
        "attempt_number", "error", "file_ok")


def typed_ingest_students(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot line typed, with its first error and its file's verdict."""
    typed = validation.type_student_lines(read_feed(spark, root, "student"))
    return validation.with_file_ok(typed, "student").select(
        "file_name", "line_no", "student_code", "birth_date", "study_hours_per_week",
        "snapshot_date", "error", "file_ok")


def grade_banding(spark: SparkSession, root: str) -> DataFrame:
    """Stored grade, letter and pass flag of each line of an accepted grade file."""
    lines = validation.accepted_lines(read_feed(spark, root, "grade"), "grade")
    return validation.grade_bands(lines).select(
        "file_name", "line_no", "grade_value", "grade_letter", "is_passing")


def accepted_student_lines(spark: SparkSession, root: str,
                           snapshot_date: dt.date | None = None) -> DataFrame:
    """Typed lines of accepted snapshot files, optionally of one snapshot date."""
    lines = validation.accepted_lines(read_feed(spark, root, "student"), "student")
    if snapshot_date is not None:
        lines = lines.where(F.col("snapshot_date") == F.lit(snapshot_date))
    return lines
