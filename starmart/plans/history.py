"""Student history (Type 2) jobs over a warehouse folder and its snapshot feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import scd2, validation
from starmart.plans.ingest import accepted_student_lines
from starmart.sources.tables import read_feed, read_table

# Default day for the as-of view of the history.
AS_OF = dt.date(2022, 3, 15)


def scd2_current(spark: SparkSession, root: str) -> DataFrame:
    """Current versions of the student dimension, as stored."""
    return scd2.current_versions(read_table(spark, root, "dim_student"))


def scd2_as_of(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Versions valid on ``as_of`` (start included, end excluded)."""
    return scd2.versions_as_of(read_table(spark, root, "dim_student"), as_of)


def merge_snapshots(spark: SparkSession, root: str) -> scd2.MergeResult:
    """Apply every accepted snapshot line to the stored history."""
    return scd2.merge_history(read_table(spark, root, "dim_student"),
                              accepted_student_lines(spark, root))


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """The whole student dimension after merging all accepted snapshots.

    Fails on a conflicting backdated line.
    """
    result = merge_snapshots(spark, root)
    scd2.require_no_conflict(result)
    return result.dimension


def scd2_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """How each accepted snapshot line applies: new, unchanged, changed,
    replayed or conflict."""
    return merge_snapshots(spark, root).lines.select("file_name", "line_no", "student_code",
                                                     "action")


def build_history(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """A history built from scratch out of the given accepted lines."""
    result = scd2.merge_history(scd2.empty_dimension(spark), lines)
    scd2.require_no_conflict(result)
    return result.dimension


def scd2_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """History from scratch out of the earliest snapshot date's accepted files."""
    lines = accepted_student_lines(spark, root)
    first = lines.agg(F.min("snapshot_date").alias("d")).first()["d"]
    return build_history(spark, lines.where(F.col("snapshot_date") == F.lit(first)))


def scd2_multi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """History from scratch out of every accepted snapshot file, in arrival order."""
    return build_history(spark, accepted_student_lines(spark, root))


def snapshot_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot file: verdict and versions opened, closed and replayed."""
    raw = read_feed(spark, root, "student")
    verdicts = validation.file_verdicts(validation.type_student_lines(raw), "student")
    dates = raw.groupBy("file_name").agg(F.min("snapshot_date").alias("snapshot_date"))
    per_file = (merge_snapshots(spark, root).lines.groupBy("file_name")
                .agg(F.count_if(F.col("action").isin("new", "changed")).alias("inserted"),
                     F.count_if(F.col("action") == "changed").alias("closed"),
                     F.count_if(F.col("action") == "replayed").alias("replayed")))
    zero = F.lit(0).cast("bigint")
    return (verdicts.join(dates, "file_name", "left").join(per_file, "file_name", "left")
            .select("file_name", "snapshot_date", "lines", "accepted",
                    F.coalesce("inserted", zero).alias("inserted"),
                    F.coalesce("closed", zero).alias("closed"),
                    F.coalesce("replayed", zero).alias("replayed")))
