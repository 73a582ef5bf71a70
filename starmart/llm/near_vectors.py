"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order. Each
pivot has a list of the vectors that name it; two vectors are compared if they
share enough pivots. Lists are cut into blocks, so a large group of near copies is
spread over tasks, and a block returns counts and one root per vector, never its
pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import sample, stored
from starmart.llm.components import components

#: Reference points: this many times the root of the number of vectors, at most the limit.
PIVOTS_A_ROOT, MOST_PIVOTS = 4, 16_384
#: Reference points closer than this are one, or those in a dense group would split its lists.
PIVOT_COSINE = 0.8
#: Pivots that describe a vector, and how many two vectors must share.
NEAREST, SHARED = 8, 2
#: Vectors of a list compared with as many others in one task.
BLOCK = 2048


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Reference points, as unit rows: a bounded sample decided by a hash, close ones left out."""
    most = min(MOST_PIVOTS, math.ceil(PIVOTS_A_ROOT * math.sqrt(n)))
    rows = sample(vectors.select("vector"), most).orderBy(F.xxhash64("vector"), "vector").collect()
    points = np.array([r["vector"] for r in rows], np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    kept: list[int] = []
    for i, p in enumerate(points):
        if not kept or (points[kept] @ p).max() < PIVOT_COSINE:
            kept.append(i)
    return points[kept].astype(np.float32)


def _describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``pivots``: the numbers of each vector's nearest reference points, nearest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # at most MOST_PIVOTS rows

    def run(batches):
        points = shared.value
        k = min(NEAREST, len(points))
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                x = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                near = np.argsort(-(x.astype(np.float32) @ points.T), axis=1, kind="stable")[:, :k]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, k), pa.int32()),
                                                 pa.array(near.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "vector", "n", "pivots"])

    return vectors.select("id", "vector", "n").mapInArrow(
        run, f"id {vectors.schema['id'].dataType.simpleString()}, vector array<double>, n long, pivots array<int>")


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            front = np.array([i])
            root[i] = i
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & (root < 0))
                root[front] = i
    return root


def _compare(ids: np.ndarray, x: np.ndarray, n: np.ndarray, pivots: np.ndarray, chunk: np.ndarray,
             pivot: int, across: bool, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within a block of one pivot's list: (row, other vectors linked, smallest row reached).

    With ``across``, only vectors of different chunks are compared.
    """
    order = np.argsort(ids, kind="stable")
    x, n, pivots, chunk = x[order], n[order], pivots[order], chunk[order]
    names, codes = np.unique(pivots, return_inverse=True)
    named = np.zeros((len(ids), len(names)), np.float32)
    np.put_along_axis(named, codes.reshape(pivots.shape), 1, axis=1)
    candidates = named @ named.T >= min(SHARED, pivots.shape[1])
    earlier = named[:, names < pivot]
    candidates &= earlier @ earlier.T == 0  # else the pair is counted in an earlier pivot's list
    if across:
        candidates &= chunk[:, None] != chunk[None, :]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = candidates & (unit @ unit.T >= threshold)
    np.fill_diagonal(linked, False)
    rows = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(rows, rows)]
    return order[rows], linked @ n[rows], order[rows[_groups(linked)]]


def near_vectors(rows: DataFrame, id_col: str, vector_col: str, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``: ``id, n_links, component``.

    Every input row gets one row: the number of other vectors linked to it and the
    smallest id that links lead to, its own included. Vectors that are null, zero or
    hold null or non-finite components link with nothing; shorter vectors count as
    filled with zeros. Equal vectors are compared once and counted as often as they
    occur. Ids must be unique.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    longest = given.where(usable).agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return given.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), longest)), 1, longest)
    valid = given.where(usable).select("id", filled.alias("vector"))
    distinct = stored(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))

    described = stored(_describe(distinct, choose_pivots(distinct, distinct.count())))
    listed = described.withColumn("pivot", F.explode("pivots"))
    # One row a reference point, at most MOST_PIVOTS.
    lengths = listed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("chunks"))
    blocks = (listed.join(F.broadcast(lengths), "pivot")
              .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("chunks") - 1).cast("int"))))
              .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
              .select("pivot", "low", "high", "id", "vector", "n", "pivots", "chunk"))

    def compare(block: pa.Table) -> pa.Table:
        size = block.num_rows

        def column(name: str) -> pa.Array:
            return block.column(name).combine_chunks()

        def matrix(name: str) -> np.ndarray:
            return column(name).flatten().to_numpy().reshape(size, -1)

        ids = column("id")
        at, links, root = _compare(ids.to_numpy(zero_copy_only=False), matrix("vector"), column("n").to_numpy(),
                                   matrix("pivots"), column("chunk").to_numpy(), column("pivot")[0].as_py(),
                                   block["low"][0].as_py() != block["high"][0].as_py(), threshold)
        return pa.table({"id": ids.take(pa.array(at)), "links": pa.array(links.astype(np.int64)),
                         "root": ids.take(pa.array(root))})

    kind = distinct.schema["id"].dataType.simpleString()
    found = stored(blocks.groupBy("pivot", "low", "high").applyInArrow(
        compare, f"id {kind}, links long, root {kind}"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found, "id", "root").withColumnsRenamed({"node": "id"})
    merged = (distinct.join(links, "id", "left").join(groups, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    linked = valid.join(merged, "vector").select("id", "n_links", "component")
    alone = given.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone)
