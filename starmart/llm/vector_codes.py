"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

The codebooks are learned over all distinct parts, each weighted by how often it occurs.
To compare parts with the entries, they are sorted, which makes them a trie: parts that
begin with the same components share a path, and the distances to all entries are
accumulated once for every step of it. A part's leaf then takes the nearest entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

#: Integer steps a unit of a component is divided into.
STEPS = 4096
#: Largest integer component. Larger ones count as this, so that sums and squares stay exact.
LARGEST = 1 << 24
#: Leaves of the trie visited at once; bounds the distances held at any time.
LEAVES = 8192


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` its nearest row of ``entries``, and the squared distance.

    Of equally near entries the first one counts. Rows must be sorted; they may repeat.
    """
    fresh = np.ones(parts.shape, bool)  # where a row leaves the path of the row before it
    fresh[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    which, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), LEAVES):
        rows, begins = parts[at:at + LEAVES], fresh[at:at + LEAVES]
        begins[:1] = True
        node, total = np.zeros(len(rows), np.int64), np.zeros((1, len(entries)), np.int64)
        for depth in range(parts.shape[1]):
            first = np.flatnonzero(begins[:, depth])
            total = total[node[first]] + (rows[first, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(begins[:, depth]) - 1
        which[at:at + LEAVES] = total.argmin(1)[node]
        error[at:at + LEAVES] = total.min(1)[node]
    return which, error


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def as_integers(vector: Column, length: int) -> Column:
    """Components in whole steps, rounded down, filled with zeros up to ``length``."""
    filled = F.slice(F.concat(vector, F.array_repeat(F.lit(0.0), length)), 1, length)
    return F.transform(filled, lambda x: F.greatest(F.least(F.floor(x * STEPS), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def entry_sums(parts: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``place, entry, n, s0, s1, ...``: how many parts are nearest to each entry, and their sums."""
    width = codebooks[0].shape[1]
    names = ["place", "entry", "n", *(f"s{i}" for i in range(width))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(codebooks), len(codebooks[0]), width + 1), np.int64)
        for b in batches:
            place, n, rows = b.column(0).to_numpy(), b.column(2).to_numpy(), _matrix(b.column(1))
            for p in np.unique(place):
                own = place == p
                which, _ = nearest(rows[own], codebooks[p])
                np.add.at(sums[p], which, np.column_stack([n[own], rows[own] * n[own, None]]))
        place, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (place, entry, *sums[place, entry].T)], names)

    found = parts.mapInArrow(run, ", ".join(f"{c} long" for c in names))
    return found.groupBy("place", "entry").agg(*[F.sum(c).alias(c) for c in names[2:]])


def learn(vectors: DataFrame, n_parts: int, n_entries: int, rounds: int) -> list[np.ndarray]:
    """A codebook for each part of the vectors in ``id, vector`` (whole numbers, equally long).

    Codebooks start as the parts of the vectors with the smallest ids. Each round moves every
    entry to the mean, rounded down, of the parts nearest to it; an entry without any stays.
    """
    ids = [r["id"] for r in vectors.select("id").orderBy("id").limit(n_entries).collect()]
    chosen = sorted(vectors.where(F.col("id").isin(ids)).collect(), key=lambda r: r["id"])[:n_entries]
    books = np.split(np.array([r["vector"] for r in chosen], np.int64), n_parts, axis=1)
    width = books[0].shape[1]
    cut = F.array(*[F.slice("vector", 1 + i * width, width) for i in range(n_parts)])
    distinct = (vectors.select(F.posexplode(cut).alias("place", "part"))
                .groupBy("place", "part").agg(F.count(F.lit(1)).alias("n")))
    # Neighbours in the order lie in one task, where they share their path.
    trie = stored(distinct.repartitionByRange("place", "part").sortWithinPartitions("place", "part"))
    for _ in range(rounds):
        for r in entry_sums(trie, books).collect():  # one row an entry
            books[r["place"]][r["entry"]] = [r[f"s{i}"] // r["n"] for i in range(width)]
    return books


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Add ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to it.

    ``vectors`` has a column ``vector`` of whole numbers, which is left out of the result.
    """
    others = [c for c in vectors.columns if c != "vector"]
    width = codebooks[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = _matrix(b.column(len(others)))
            codes, error = np.empty((len(rows), len(codebooks)), np.uint8), np.zeros(len(rows), np.int64)
            for p, book in enumerate(codebooks):
                part = rows[:, p * width:(p + 1) * width]
                order = np.lexsort(part.T[::-1])
                which, far = nearest(part[order], book)
                codes[order, p] = which
                error[order] += far
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:len(others)], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                [*others, "code", "error"])

    schema = vectors.select(*others).schema.add("code", "string").add("error", "long")
    return vectors.select(*others, "vector").mapInArrow(run, schema)


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def compress(rows: DataFrame, id_col: str, vector_col: str, label_col: str, n_parts: int = 8,
             n_entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """``id, label, code, error`` for every usable vector, and the codebooks that decode it.

    Vectors that are null or hold null or non-finite components are left out; shorter ones
    count as filled with zeros, and so do lengths that ``n_parts`` doesn't divide. With fewer
    vectors than entries the codebooks are smaller; an empty table gives no codes and none.
    Rows with equal vectors get equal codes. At most 256 entries fit a code.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector")).where(F.coalesce(finite, F.lit(False)))
    longest = given.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return given.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    length = max(1, -(-longest // n_parts)) * n_parts
    vectors = given.withColumn("vector", as_integers(F.col("vector"), length))
    codebooks = learn(vectors.select("id", "vector"), n_parts, n_entries, rounds)
    return encode(vectors, codebooks), codebooks
