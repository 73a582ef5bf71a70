"""Contiguous shards of nearly equal byte size.

Documents are laid end to end in a given order; the line is cut at equal
targets, and each document goes to the shard that holds its middle. The
positions come from prefix sums over per-partition totals, so the order is
global but no task handles more than one partition of thin rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import running_totals


def assign_shards(docs: DataFrame, shards: int, size: str = "size",
                  order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``size`` names a column of bytes; null and negative sizes count as 0. Every
    shard's bytes differ from total / shards by less than its largest document.
    Null order values come first; repeated rows get slots of their own; existing
    columns called ``shard`` or ``slot`` are replaced. An empty table stays empty.
    If all sizes are 0, every document goes to shard 0.
    """
    rows = docs.drop("shard", "slot").withColumns({
        "__size": F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)),
        "__one": F.lit(1).cast("long")})
    placed = running_totals(rows, list(order), {"__before": "__size", "__row": "__one"})
    total = placed.agg(F.sum("__size")).first()[0] or 0
    middle = F.col("__before") + F.col("__size") / 2
    cut = F.floor(middle * shards / max(total, 1)).cast("int")
    placed = placed.withColumn("shard", F.least(cut, F.lit(shards - 1)))
    firsts = placed.groupBy(F.col("shard").alias("__shard")).agg(F.min("__row").alias("__first"))
    return (placed.join(F.broadcast(firsts), F.col("shard") == F.col("__shard"))  # one row a shard
            .withColumn("slot", F.col("__row") - F.col("__first"))
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write documents with ``shard`` and ``slot`` as one folder per shard, in slot order."""
    parts = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (sharded.repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
