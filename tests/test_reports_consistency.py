"""Per-file reports add up to the totals of the loads they describe."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import history, loading
from tests.conftest import data_dir


def test_snapshot_file_report_sums_to_merge_counts(spark):
    root = data_dir("sf0.01")
    totals = history.merge_snapshots(spark, root).counts()
    row = history.snapshot_file_report(spark, root).agg(
        F.sum("inserted").alias("i"), F.sum("closed").alias("c"), F.sum("replayed").alias("r"),
        F.sum(F.when(~F.col("accepted"), F.col("inserted") + F.col("closed"))).alias("rejected"),
    ).first()
    assert (row["i"], row["c"], row["r"]) == (totals["inserted"], totals["closed"], totals["replayed"])
    assert (row["rejected"] or 0) == 0


def test_fact_file_report_sums_to_fact_load(spark):
    root = data_dir("sf0.01")
    report = loading.fact_load_file_report(spark, root)
    row = report.agg(F.sum("appended").alias("a"), F.sum("resolved").alias("r"),
                     F.sum("skipped_known").alias("s"), F.sum("lines").alias("n")).first()
    assert row["a"] == loading.fact_load(spark, root).count()
    assert row["r"] - row["a"] == row["s"]
    assert row["n"] == spark.read.parquet(f"{root}/grade_feed.parquet").count()
