"""Surrogate keys for new dimension rows.

New rows get consecutive keys above the stored maximum, in a given order,
without funnelling the rows through one partition: the rows are
range-partitioned by the order, numbered inside each partition, and shifted by
the row counts of the partitions before them (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_keys(rows: DataFrame, order: list[str | Column], key: str, start: int,
                key_type: str = "bigint") -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order over ``rows`` for the keys to repeat from
    run to run. The numbered rows are checkpointed once so every later use
    sees the same numbers.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (rows.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = numbered.withColumn("_part", F.shiftright("_rid", _LOW_BITS))
    # One row per partition, never per data row: small enough for one task and a broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    new_key = (F.lit(start) + F.col("_offset") + local + F.lit(1)).cast(key_type)
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(key, new_key).drop("_part", "_rid", "_offset"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table."""
    v = df.agg(F.max(key).alias("m")).first()["m"]
    return int(v) if v is not None else 0
