"""Read warehouse tables and raw feeds stored as Parquet under one folder.

A table called ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder
of part files); tables that loads have changed are read as of their last change. Reads are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import WAREHOUSE_TABLES
from starmart.sources.versions import TableStore

FEED_TABLES = {
    "school": "school_feed",
    "course": "course_feed",
    "student": "student_snapshot",
    "grade": "grade_feed",
}


def table_path(root: str, name: str) -> str:
    """Where the table called ``name`` lives under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table by name."""
    if name in WAREHOUSE_TABLES:
        store = TableStore(spark, root)
        if name in store.version()["tables"]:
            return TableStore(spark, root, WAREHOUSE_TABLES).read(name)
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A raw feed (school, course, student or grade): one row per delivered line."""
    return read_table(spark, root, FEED_TABLES[feed])
