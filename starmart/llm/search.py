"""Ranked search over an index whose documents are grouped by length.

A document's length enters its score only through a whole number, the normaliser. Documents
with equal normalisers form a stratum. A term's postings are ordered by stratum, then by
how often the term occurs in the document, so its share of a score is computed once for all
documents that agree in both. Its largest share in a stratum is known as well: summed over a query's
terms it bounds every score there. Strata are visited from the highest bound down, until
none can hold a better document than those found.

The index is a folder of segments, each over some of the documents, which are searched apart.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A term is a run of ASCII letters, digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same over UTF-8 bytes: what separates terms becomes a space, A to Z become small.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

#: Postings of a segment, about, and most terms of queries searched at once; both bound a task's memory.
SEGMENT, QUERY_TERMS = 1 << 20, 1 << 20
#: Strata of the first visit; each further one takes twice as many.
FIRST_VISIT = 16


def _split(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def terms(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    return Counter(_split(text))


def _utf8(text_col: str) -> Column:
    return F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))


def _segment(number: int, ids: pa.Array, lengths: list[int], sizes: list[int], codes: list[int], often: list[int],
             vocabulary: dict[bytes, int], n_docs: int, n_terms: int) -> pa.RecordBatch:
    """The posting lists of some documents, one row a term."""
    norm = 25 + 75 * np.array(lengths, np.int64) * n_docs // n_terms
    doc = np.repeat(np.arange(len(sizes)), sizes)
    term, tf = np.array(codes, np.int64), np.array(often, np.int64)
    order = np.lexsort((doc, tf, norm[doc], term))
    ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(vocabulary)))]), pa.int32())
    doc = doc[order]
    lists = [pa.ListArray.from_arrays(ends, c) for c in (
        ids.take(pa.array(doc)), pa.array(norm[doc]), pa.array(tf[order]))]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(vocabulary), number)), pa.array([t.decode("utf-8", "replace") for t in vocabulary]), *lists],
        ["segment", "term", "ids", "norms", "often"])


def document_totals(docs: DataFrame, text_col: str) -> DataFrame:
    """One row ``n_docs, n_terms``: how many texts have a term, and all their terms with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        for b in batches:
            for text in b.column(0):
                found = len(_split(text.as_py()))
                n_docs += found > 0
                n_terms += found
        yield pa.RecordBatch.from_arrays([pa.array([n_docs]), pa.array([n_terms])], ["n_docs", "n_terms"])

    return docs.select(_utf8(text_col)).mapInArrow(count, "n_docs long, n_terms long").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_docs", "n_terms")])


def build_index(docs: DataFrame, id_col: str, text_col: str, folder: str) -> None:
    """Write the index of all documents to a new folder.

    Null texts and texts without terms are in no posting list and don't count as documents.
    Rows that repeat an id within a segment are one document, so ids should be unique.
    """
    document_totals(docs, text_col).write.parquet(os.path.join(folder, "totals"))
    n_docs, n_terms = docs.sparkSession.read.parquet(os.path.join(folder, "totals")).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, sizes, codes, often, vocabulary = [], [], [], [], [], {}
        for b in batches:
            for id_, text in zip(b.column(0), b.column(1)):
                found = terms(text.as_py())
                if found:
                    ids.append(id_.as_py())
                    lengths.append(found.total())
                    sizes.append(len(found))
                    codes += [vocabulary.setdefault(t, len(vocabulary)) for t in found]
                    often += found.values()
                if len(codes) >= SEGMENT:
                    yield _segment(number, pa.array(ids, b.column(0).type), lengths, sizes, codes, often, vocabulary, n_docs, n_terms)
                    number += 1
                    ids, lengths, sizes, codes, often, vocabulary = [], [], [], [], [], {}
        if codes:
            yield _segment(number, pa.array(ids, b.column(0).type), lengths, sizes, codes, often, vocabulary, n_docs, n_terms)

    kind = docs.schema[id_col].dataType.simpleString()
    docs.select(F.col(id_col).alias("id"), _utf8(text_col)).mapInArrow(
        run, f"segment long, term string, ids array<{kind}>, norms array<long>, often array<long>").write.parquet(
        os.path.join(folder, "postings"))


class _Segment:
    """The postings of one segment for the terms of some queries, numbered from 0."""

    def __init__(self, term: np.ndarray, lists: pa.Table, weight: np.ndarray):
        sizes = lists.column("ids").combine_chunks().value_lengths().to_numpy()
        start = np.cumsum(sizes) - sizes
        self.start, self.end = np.zeros(len(weight), np.int64), np.zeros(len(weight), np.int64)
        self.start[term], self.end[term] = start, start + sizes
        ids = lists.column("ids").combine_chunks().flatten().dictionary_encode()
        rank = pc.sort_indices(ids.dictionary).to_numpy()
        self.ids = ids.dictionary.take(pa.array(rank))
        place = np.empty(len(rank), np.int64)
        place[rank] = np.arange(len(rank))
        self.doc = place[ids.indices.to_numpy()]
        norm = lists.column("norms").combine_chunks().flatten().to_numpy()
        often = lists.column("often").combine_chunks().flatten().to_numpy()
        owner = np.repeat(term, sizes)
        norms, self.stratum = np.unique(norm, return_inverse=True)
        self.strata = len(norms)
        # Documents that agree in stratum and frequency are neighbours in a list: one share for all.
        new_stratum = np.ones(len(norm), bool)
        new_stratum[1:] = (norm[1:] != norm[:-1]) | (owner[1:] != owner[:-1])
        new = new_stratum.copy()
        new[1:] |= often[1:] != often[:-1]
        first = np.flatnonzero(new)
        share = weight[owner[first]] * (1_000_000_000 * often[first] // (1000 * often[first] + 8 * norm[first]))
        self.share = np.repeat(share, np.diff(np.append(first, len(norm)))).astype(np.float64)
        # The last posting of a term in a stratum has its highest frequency, so the largest share.
        self.last = np.flatnonzero(np.append(new_stratum[1:], True)) if len(norm) else first

    def _postings(self, asked: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the postings of the asked terms, and how often the query has each one's term."""
        sizes = self.end[asked] - self.start[asked]
        before = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.start[asked] - before, sizes), np.repeat(counts, sizes)

    def best(self, asked: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0 for a query, and their scores."""
        at, times = self._postings(asked, counts)
        low, high = np.searchsorted(self.last, self.start[asked]), np.searchsorted(self.last, self.end[asked])
        tops = np.concatenate([self.last[a:b] for a, b in zip(low, high)]) if len(asked) else self.last[:0]
        bound = np.bincount(self.stratum[tops], self.share[tops] * np.repeat(counts, high - low), self.strata)
        visits = np.argsort(-bound, kind="stable")
        doc, score, done, step = np.empty(0, np.int64), np.empty(0), 0, FIRST_VISIT
        stratum, places, shares = self.stratum[at], self.doc[at], self.share[at] * times
        while done < len(visits) and bound[visits[done]] > 0 and (len(score) < k or bound[visits[done]] >= score[-1]):
            visited = np.zeros(self.strata, bool)
            visited[visits[done:done + step]] = True
            here = visited[stratum]
            sums = np.bincount(places[here], shares[here])
            more = np.flatnonzero(sums)
            if len(more) > k:
                more = more[sums[more] >= np.partition(sums[more], -k)[-k]]
            doc, score = np.append(doc, more), np.append(score, sums[more])
            top = np.lexsort((doc, -score))[:k]
            doc, score, done, step = doc[top], score[top], done + step, 2 * step
        return doc, score


def _query_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item, term, times`` for all queries."""
    kind = items.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [terms(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))),
                 pa.array([t.decode("utf-8", "replace") for f in found for t in f], pa.string()),
                 pa.array([n for f in found for n in f.values()], pa.int64())], ["item", "term", "times"])

    return (items.select(id_col, text_col).distinct().select(id_col, _utf8(text_col)).mapInArrow(
        run, f"item {kind}, term string, times long").groupBy("item", "term").agg(F.sum("times").alias("times")))


def search(spark: SparkSession, folder: str, items: DataFrame, id_col: str, text_col: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for every query: ``item, rank, id, score``.

    Equal scores are ranked by id. Queries without terms, and those whose terms no document
    has, get no row. Different texts under one query id are one query; repeated rows count once.
    """
    postings = spark.read.parquet(os.path.join(folder, "postings"))
    n_docs = spark.read.parquet(os.path.join(folder, "totals")).first()["n_docs"]
    asked = _query_terms(items, id_col, text_col)
    kinds = [postings.schema["ids"].dataType.elementType.simpleString(), items.schema[id_col].dataType.simpleString()]
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    found = None
    for block in range(blocks):  # one for each QUERY_TERMS terms of queries
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        best = _search_block(postings, own, n_docs, k, *kinds)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def _search_block(postings: DataFrame, asked: DataFrame, n_docs: int, k: int, id_kind: str, item_kind: str) -> DataFrame:
    """Each segment's best documents for some queries: ``item, id, score``."""
    lists = postings.join(asked.select("term").distinct(), "term")
    often = lists.groupBy("term").agg(F.sum(F.size("ids")).alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    rows = asked.join(often.select("term", weight.alias("weight")), "term").toArrow()  # at most about QUERY_TERMS rows
    term, item = (rows.column(c).combine_chunks().dictionary_encode("encode") for c in ("term", "item"))
    weights = np.zeros(len(term.dictionary), np.int64)
    weights[term.indices.to_numpy()] = rows.column("weight").to_numpy()
    order = np.argsort(item.indices.to_numpy(), kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(item.indices.to_numpy(), minlength=len(item.dictionary))))
    shared = asked.sparkSession.sparkContext.broadcast((
        term.dictionary, weights, item.dictionary, term.indices.to_numpy()[order], rows.column("times").to_numpy()[order], ends))

    def run(segment: pa.Table) -> pa.Table:
        names, weights, items, terms_of, times, ends = shared.value
        data = _Segment(pc.index_in(segment.column("term"), names).to_numpy(), segment, weights)
        best = [data.best(terms_of[a:b], times[a:b], k) for a, b in zip(ends, ends[1:])]
        docs = np.concatenate([np.empty(0, np.int64), *(d for d, _ in best)]).astype(np.int64)
        return pa.table({"item": items.take(pa.array(np.repeat(np.arange(len(best)), [len(d) for d, _ in best]))),
                         "id": data.ids.take(pa.array(docs)),
                         "score": np.concatenate([np.empty(0), *(s for _, s in best)]).astype(np.int64)})

    return lists.groupBy("segment").applyInArrow(run, f"item {item_kind}, id {id_kind}, score long")
