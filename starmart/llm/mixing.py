"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, at most ``most`` times its
own size; what a capped source leaves is shared among the others. Within a
source longer documents may expect more copies than short ones, and every document
first gets the whole number of copies that is certain.
The rest is a sample without replacement: documents are ranked by their random
odds u / (1 - u) divided by their inclusion odds p / (1 - p), and the first ones
are taken until the source's remaining words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import running_totals, stored

#: How much more than a source's mean a document may expect at most, as a share of it.
TILT = 0.5


def source_targets(sizes: DataFrame, weight: Column, most: int) -> DataFrame:
    """Words each source should contribute: ``source, source_size, target``.

    ``sizes`` has one row per document with ``source`` and ``size``; ``weight``
    may use ``place``, the source's position (0, 1, ...) by code point, null last.
    Targets add up to all words. The cap is solved directly: with sources sorted
    by size over weight, those up to some point are capped and the others share
    the rest by weight. All of it works on one row per source.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    up_to, everything = tightest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("place", F.row_number().over(in_order) - 1)
                  .withColumn("weight", weight.cast("double"))
                  .withColumn("cap", F.col("source_size") * float(most)))
    # The rate (words per unit of weight) if all sources before this one are capped.
    rates = (per_source
             .withColumn("rest", F.sum("source_size").over(everything)
                         - F.coalesce(F.sum("cap").over(up_to), F.lit(0.0)))
             .withColumn("open", F.sum("weight").over(everything)
                         - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
             .withColumn("rate", F.col("rest") / F.col("open")))
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    rated = rates.withColumn("rate", F.first(fits, ignorenulls=True).over(
        tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return rated.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(F.col("rate") * F.col("weight"), F.col("cap"))).alias("target"))


def expected_copies(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Add ``expected``, how many copies of a document the mix takes on average.

    It grows with the logarithm of the size, around the source's mean, in such a way that a
    source's expected words are its target and no document expects more than ``most`` copies.
    """
    log, weight = F.log("size"), F.sum("size")
    middle = F.round(F.sum(F.col("size") * log) / weight, 6)  # rounded, so that the order of adding doesn't matter
    shape = sizes.where("size > 0").groupBy(F.col("source").alias("own")).agg(
        middle.alias("middle"), F.greatest(F.max(log) - middle, middle - F.min(log)).alias("spread"))
    ratio = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most)))
    above = F.coalesce(F.try_divide(log - F.col("middle"), "spread"), F.lit(0.0))
    tilt = F.least(F.lit(TILT), F.coalesce(F.try_divide(F.lit(float(most)), ratio) - 1, F.lit(0.0)))
    return (sizes.withColumnRenamed("source", "__source")
            .join(targets.join(shape, F.col("source").eqNullSafe(F.col("own")), "left"),
                  F.col("__source").eqNullSafe(F.col("source")))
            .select(*sizes.columns, "source_size", "target", (ratio * (1 + tilt * above)).alias("expected")))


def copies(docs: DataFrame, id_col: str, size: Column, source_col: str, weight: Column,
           most: int = 3, seed: int = 17, draw_col: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id, source, size, source_size, target, copies``, one row per input
    row. A source's words are as near its target as whole documents allow: off
    by at most half of one document. Null sources form a source of their own;
    documents of size 0 may be taken and add nothing; rows that repeat an id draw
    the same random number and are separate documents. Runs repeat exactly; where ids
    change from run to run, ``draw_col`` names a column to draw the numbers from instead.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               size.alias("size"), F.col(draw_col or id_col).cast("string").alias("draw")))
    targets = source_targets(sizes, weight, most)
    u = (F.xxhash64(F.lit(seed), F.col("draw")).bitwiseAND((1 << 52) - 1) + 0.5) / (1 << 52)
    chance = F.greatest(F.col("expected") - F.col("whole"), F.lit(1e-12))
    rows = (expected_copies(sizes, targets, most).withColumn("whole", F.floor("expected"))
            .withColumn("rank", (u / (1 - u)) / (chance / (1 - chance))))
    ranked = running_totals(rows, ["rank", "id"], {"before": "size"}, within="source")
    certain = rows.groupBy(F.col("source").alias("own")).agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    wanted = F.col("target") - F.col("certain")
    extra = (wanted > 0) & (F.col("before") + F.col("size") / 2 <= wanted) & (F.col("whole") < most)
    return ranked.join(certain, F.col("source").eqNullSafe(F.col("own"))).select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"))
