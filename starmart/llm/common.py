"""Helpers shared by the corpus operators: words, per-text Python steps, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts handed to Python at once; bounds a worker's memory whatever the batch size is.
SLICE_ROWS = 500

#: Whether Spark removes a statement's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder once, and read them from there.

    Used where a later step must see exactly the same rows again, or where
    recomputing them would parse every text a second time. Nothing needs the shuffle
    files of this step afterwards, so Spark removes them at once.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for frames made under it; ``rows`` itself may run again.
        return rows.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def sample(rows: DataFrame, most: int, within: str | None = None) -> DataFrame:
    """About ``most`` different rows, never more, of the table or of each value of ``within``.

    Rows fall into ``most`` classes by a hash of their content, and each class gives the one
    with the smallest hash. So repeats count once, runs agree, and tasks pass on at most one
    number a class however many rows there are. Values of ``within`` must not be null.
    """
    keys = [within] if within else []
    hashed = rows.withColumn("__order", F.xxhash64(*rows.columns)).withColumn(
        "__class", F.pmod(F.xxhash64("__order"), F.lit(most)))
    least = hashed.groupBy(*keys, "__class").agg(F.min("__order").alias("__order"))
    # No larger than the sample itself, which callers collect.
    return hashed.join(F.broadcast(least), [*keys, "__class", "__order"], "left_semi").select(*rows.columns).distinct()


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: list[T.StructField],
              make: Callable[[], Callable[[list[str | None]], tuple[list[int], list]]]) -> DataFrame:
    """Run a Python step over every text, in Arrow batches.

    ``make`` is called once per task and returns a function from a list of
    texts to (row numbers, columns): each output row belongs to the text with
    that number, and gets its id as the first column.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows, columns = step(part.column(1).to_pylist())
                ids = part.column(0).take(pa.array(rows, pa.int64()))
                arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays([ids, *arrays], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, str],
                   within: str | None = None) -> DataFrame:
    """Add, for each ``totals`` entry (new column: value column), the sum of the
    values of all earlier rows.

    ``order`` sorts the rows; equal rows get some order among themselves. With
    ``within`` the totals start again at every value of that column (nulls are a
    value). Values must not be negative or null.

    The rows are range-partitioned, each partition is summed on its own, and the
    partitions' totals, one row each, shift the sums of those that follow. So no
    task ever sees more than one partition, however many rows share a key.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ([within] if within else []) + list(order) + ["__tie"]
    # Range partitioning samples its input first, so the input is stored.
    ranged = stored(stored(rows.withColumn("__tie", F.monotonically_increasing_id()))
                    .repartitionByRange(parts, *keys)
                    .withColumn("__part", F.spark_partition_id()))
    here = Window.partitionBy("__part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("__part").agg(*[F.sum(v).alias(f"__{k}") for k, v in totals.items()])
              .select("__part", *[F.coalesce(F.sum(f"__{k}").over(before), F.lit(0)).alias(f"__{k}")
                                  for k in totals]))
    # One row per partition, so the broadcast is bounded by the number of partitions.
    out = (ranged.withColumns({k: F.sum(v).over(here) - F.col(v) for k, v in totals.items()})
           .join(F.broadcast(shifts), "__part")
           .withColumns({k: F.col(k) + F.col(f"__{k}") for k in totals}))
    if within:
        firsts = out.groupBy(F.col(within).alias("__within")).agg(
            *[F.min(k).alias(f"__first_{k}") for k in totals])
        out = (out.join(firsts, F.col(within).eqNullSafe(F.col("__within")))
               .withColumns({k: F.col(k) - F.col(f"__first_{k}") for k in totals}))
    return out.select(*rows.columns, *totals)
