"""Documents whose sets of word n-grams have a Jaccard similarity of a threshold or more.

The sets form a sparse matrix, documents by n-grams; multiplying it by its transpose
gives the overlap of every two documents. Only the part that can matter is computed.
Each document brings its rarest n-grams: so many that it shares one with every
document similar enough. Overlaps are accumulated over them, n-gram by n-gram, and a
pair whose count cannot reach what the two sizes require is discarded; the rest is
compared in full.

Groups of near copies would still give a pair for every two members. So the matrix is
multiplied in parts: first each document with a few partners. Documents that are not all
connected by then form families around the n-grams that most of them share. Within a large
family the rows of the matrix are cut into blocks and every two blocks are multiplied whole
in one task, which returns only the components that they connect. At last come the pairs of
different families that are not connected yet. That is enough to find every component.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import map_texts, stored
from starmart.llm.components import components

#: Python steps look hashes up in tables of fixed size, whatever the corpus: 16 million
#: frequencies (16 MB), and 16 million bits (2 MB) that say which hashes are wanted.
FREQUENCY_BITS, WANTED_BITS = 24, 24
_SLICE = 1 << 18

#: How many partners a set meets at first.
PARTNERS = 6

#: Families of more sets than this are compared as blocks of the matrix.
SMALL_FAMILY = 16

#: What a set weighs in a block besides its n-grams, and what a block weighs at most.
SET_WEIGHT, BLOCK_WEIGHT = 200, 1 << 19

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct n-grams of words, A to Z lower-cased.

    A text with fewer than ``n`` words has one, all its words; one without words has none.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = len(words) - n + 1
    mixed = np.zeros(size, np.uint64)
    for i in range(n):
        mixed = (mixed ^ hashed[i:i + size]) * _MIX[i % len(_MIX)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_key(grams: np.ndarray) -> int | None:
    """One number for a whole set, so that equal sets are one row of the matrix."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64)) if len(grams) else None


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How frequent n-grams are: logarithms, by the first bits of an n-gram's hash.

    Each task counts in a table of its own, whose size is fixed, and sends it in
    compressed slices of logarithms, a byte each. They are exact for small counts; for large
    ones that is enough, as frequencies only decide which n-grams are tried first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                grams = [shingles(t, n) for t in b.column(0).slice(at, 500).to_pylist()]
                slots, often = np.unique(_slots(np.concatenate(grams), FREQUENCY_BITS), return_counts=True)
                table[slots] += often.astype(np.uint32)
        part = TaskContext.get().partitionId() % 16
        for at in range(0, len(table), _SLICE):
            if table[at:at + _SLICE].any():
                yield packed(at, part, table[at:at + _SLICE])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, at = np.zeros(_SLICE, np.uint32), 0
        for b in parts:
            at = b.column("at")[0].as_py()
            for counts in b.column("counts"):
                total += value[np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)]
        yield packed(at, 0, total)

    def packed(at: int, part: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part]), pa.array(
            [zlib.compress(logarithm(counts).tobytes(), 1)])], ["at", "part", "counts"])

    def logarithm(counts: np.ndarray) -> np.ndarray:
        return (np.log2(counts + 1.0) * 7.9).astype(np.uint8)

    value = np.minimum(np.ceil(2 ** (np.arange(256) / 7.9) - 1), 2 ** 32 - 1).astype(np.uint32)

    schema = "at long, part long, counts binary"
    # Tasks' slices are added in two steps, so that no task gets one from every other task.
    sums = (texts.mapInArrow(count, schema).groupBy("at", "part").applyInArrow(add, schema)
            .groupBy("at").applyInArrow(add, schema))
    table = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    for r in sums.collect():
        table[r["at"]:r["at"] + _SLICE] = np.frombuffer(zlib.decompress(r["counts"]), np.uint8)
    return table


def wanted_hashes(rows: DataFrame) -> np.ndarray:
    """A bit for each hash in a column; others may have it too, so a join must follow."""
    # Spark numbers bitmaps, and the bits in them, from the value 1 on.
    slot = (F.shiftrightunsigned(F.col(rows.columns[0]), 64 - WANTED_BITS) + 1).alias("slot")
    maps = rows.select(slot).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros((1 << WANTED_BITS) // 8, np.uint8)
    for r in maps.collect():  # all bitmaps together are a table of fixed size
        at = (r["bucket"] - 1) * len(r["bits"])
        table[at:at + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return table


def is_wanted(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes, WANTED_BITS)
    return (table[slots >> 3] >> (slots & 7) & 1).astype(bool)


def _required(percent: int, size: Column | int) -> Column | int:
    """Least overlap of a set with one that is similar enough: percent * size / 100, rounded up."""
    return (percent * size + 99) // 100 if isinstance(size, int) else F.ceil(size * percent / 100)


def between_parts(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of n-grams that sets of different parts have; others have no pair left to compare."""
    known = shared.join(parts.select("key", "size", "part"), "key")
    open_grams = known.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where(
        "low < high").select("gram")
    return stored(known.join(open_grams, "gram"))


def families(known: DataFrame) -> DataFrame:
    """``key, name``: for each set an n-gram that names its family.

    It is the set's most shared n-gram, or the one that is so for most sets that have it.
    """
    often = known.groupBy("gram").agg(F.count(F.lit(1)).alias("often"))
    top = known.join(often, "gram").groupBy("key").agg(F.max_by("gram", F.struct("often", "gram")).alias("top"))
    named = known.join(top, "key").groupBy("gram").agg(F.mode("top", True).alias("name"))
    return top.join(named.withColumnRenamed("gram", "top"), "top").select("key", "name")


def connected(part: np.ndarray, block: np.ndarray, grams: pa.ListArray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Parts that similar sets connect, each with the first of the parts it is connected to.

    Sets of one block are compared with those of the other; with one block only, with each other.
    """
    sizes = grams.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, often = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # N-grams of one set only add nothing to an overlap.
    owner, column = owner[often[column] > 1], column[often[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    both = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        low, high = np.searchsorted(column, (first, first + 1024))
        has = np.zeros((len(sizes), 1024), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        both += has[left] @ has[right].T
    either = sizes[left][:, None] + sizes[right][None, :] - both
    a, b = np.nonzero((100 * both >= percent * either) & (part[left][:, None] != part[right][None, :]))
    a, b = part[left][a], part[right][b]
    first = np.arange(part.max() + 1)
    while (first[a] != first[b]).any():
        least = np.minimum(first[a], first[b])
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
    joined = np.flatnonzero(first != np.arange(len(first)))
    return joined, first[joined]


class NgramJoin:
    """The join over one table of documents; see :func:`ngram_components`."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, n: int, percent: int):
        self.docs, self.id_col, self.text_col, self.n, self.percent = docs, id_col, text_col, n, percent
        self.spark = docs.sparkSession
        frequency = self.spark.sparkContext.broadcast(
            frequencies(docs.select(F.col(text_col).alias("text")), n))  # a table of fixed size
        fields = [T.StructField("n_shingles", T.LongType()), T.StructField("key", T.LongType()),
                  T.StructField("last", T.LongType()), T.StructField("rare", T.ArrayType(T.LongType(), False))]

        def make():
            def step(texts):
                sizes, keys, lasts, rare = [], [], [], []
                for text in texts:
                    s = shingles(text, n)
                    often = frequency.value[_slots(s, FREQUENCY_BITS)].astype(np.uint64)
                    rank = often << np.uint64(55) | s >> np.uint64(9)
                    order = np.argsort(rank)[:len(s) - _required(percent, len(s)) + 1]
                    sizes.append(len(s))
                    keys.append(set_key(s))
                    lasts.append(int(rank[order[-1]]) if len(s) else None)
                    rare.append(s[order].view(np.int64))
                return list(range(len(texts))), [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                                 pa.array(lasts, pa.int64()), pa.array(rare, pa.list_(pa.int64()))]
            return step

        #: Every document's number of n-grams, its set's key and its rarest n-grams, rarest first: as
        #: many as it needs to share one with any set similar enough. ``last`` is the rank of the last.
        self.rows = stored(map_texts(docs, id_col, text_col, fields, make))
        #: One document for each distinct set.
        self.sets = stored(self.rows.where("key IS NOT NULL").groupBy("key").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("last").alias("last")))

    def shared_grams(self) -> DataFrame:
        """``gram, key, place``: the rare n-grams that two or more sets have, and their place in
        the set's ranking."""
        shared = stored(self.rows.where("key IS NOT NULL").select("key", F.explode("rare").alias("gram"))
                        .groupBy("gram").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                        .where("least < most").select("gram"))
        wanted = self.spark.sparkContext.broadcast(wanted_hashes(shared))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for at in range(0, b.num_rows, 1000):
                    part = b.slice(at, 1000)
                    grams = part.column(1).flatten().to_numpy()
                    sizes = part.column(1).value_lengths().to_numpy()
                    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    kept = is_wanted(wanted.value, grams)
                    keys = np.repeat(part.column(0).to_numpy(), sizes)
                    yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (keys, grams, place)],
                                                     ["key", "gram", "place"])

        rare = self.rows.where("key IS NOT NULL").select("key", "rare").mapInArrow(keep, "key long, gram long, place long")
        return stored(rare.join(shared, "gram").distinct())

    def candidates(self, matches: DataFrame) -> DataFrame:
        """Pairs that may be similar enough: ``a, b, n``, n being the rare n-grams they share.

        ``matches`` has a row ``a, b, place_a, place_b`` for each of those. What else two
        sets can share lies behind the last match in both rankings, and behind all of
        the rarest n-grams of the set whose ranking stops first.
        """
        a = self.sets.select(F.col("key").alias("a"), F.col("size").alias("size_a"), F.col("last").alias("last_a"))
        b = self.sets.select(F.col("key").alias("b"), F.col("size").alias("size_b"), F.col("last").alias("last_b"))
        counted = matches.groupBy("a", "b").agg(
            F.count(F.lit(1)).alias("n"), F.max("place_a").alias("place_a"), F.max("place_b").alias("place_b"))

        def left(side: str, first: Column) -> Column:
            size = F.col(f"size_{side}")
            return F.when(first, _required(self.percent, size) - 1).otherwise(size - F.col(f"place_{side}") - 1)

        rest = F.least(left("a", F.col("last_a") <= F.col("last_b")), left("b", F.col("last_b") <= F.col("last_a")))
        needed = F.ceil((F.col("size_a") + F.col("size_b")) * self.percent / (100 + self.percent))
        return counted.join(a, "a").join(b, "b").where(F.col("n") + rest >= needed).select("a", "b", "n")

    def whole_sets(self, named: DataFrame) -> DataFrame:
        """All n-grams of the sets in ``named`` (key, id), as ``id, key, grams`` and its other columns."""
        n = self.n
        wanted = self.spark.sparkContext.broadcast(wanted_hashes(named.select(F.xxhash64("id"))))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for at in range(0, b.num_rows, 500):
                    part = b.slice(at, 500)
                    part = part.filter(pa.array(is_wanted(wanted.value, part.column(2).to_numpy())))
                    sets = [shingles(t, n) for t in part.column(1).to_pylist()]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([set_key(s) for s in sets], pa.int64()),
                         pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "key", "grams"])

        kind = self.sets.schema["id"].dataType.simpleString()
        return (self.docs.select(self.id_col, self.text_col, F.xxhash64(self.id_col))
                .mapInArrow(keep, f"id {kind}, key long, grams array<long>").join(named, ["id", "key"]))

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of set keys that are similar enough, as documents ``a, b``."""
        whole = self.whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(
            self.sets.select("key", "id"), "key"))
        left = whole.select(F.col("key").alias("a"), F.col("id").alias("id_a"), F.col("grams").alias("grams_a"))
        right = whole.select(F.col("key").alias("b"), F.col("id").alias("id_b"), F.col("grams").alias("grams_b"))
        both = F.size(F.array_intersect("grams_a", "grams_b"))
        either = F.size("grams_a") + F.size("grams_b") - both
        return stored(pairs.join(left, "a").join(right, "b").where(100 * both >= self.percent * either)
                      .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))

    def parts(self, links: DataFrame) -> DataFrame:
        """Every set's ``key, id, size`` and ``part``, the component it is in so far."""
        return self.sets.join(components(links).withColumnRenamed("node", "id"), "id", "left").select(
            "key", "id", "size", F.coalesce("component", "id").alias("part"))

    def components(self) -> DataFrame:
        """``node, component`` of every document whose set is linked to another set."""
        shared = self.shared_grams()
        links = self.links(stored(self.some_pairs(shared)))
        parts = stored(self.parts(links))
        known = between_parts(shared, parts)
        member = parts.join(families(known), "key")
        large = member.groupBy("name").agg(
            F.count(F.lit(1)).alias("members"), F.sum(F.col("size") + SET_WEIGHT).alias("weight")).where(
            F.col("members") > SMALL_FAMILY)
        member = stored(member.join(large, "name"))
        links = links.unionByName(self.family_links(member))
        known = known.join(member.select("key", "name"), "key", "left")
        return components(links.unionByName(self.links(stored(self.all_pairs(known)))))

    def family_links(self, member: DataFrame) -> DataFrame:
        """Pairs ``a, b`` of parts of one family that similar sets connect.

        A family's sets are dealt into blocks, and every two blocks meet in one task. The
        number of blocks grows with the root of the family's weight, so that neither the
        copies of a set nor a block grow as fast as the family.
        """
        blocks = F.greatest(F.ceil(F.sqrt(F.col("weight") / 4096)), F.ceil(F.col("weight") / BLOCK_WEIGHT)).cast("int")
        dealt = self.whole_sets(member.select("key", "id", "part", "name", blocks.alias("blocks")))
        own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
        met = (dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("name", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "own", "part", "grams"))
        kind, percent = self.sets.schema["id"].dataType.simpleString(), self.percent

        def multiply(rows: pa.Table) -> pa.Table:
            part = rows.column("part").combine_chunks()
            code = part.dictionary_encode()
            a, b = connected(code.indices.to_numpy(), rows.column("own").to_numpy(),
                             rows.column("grams").combine_chunks(), percent)
            return pa.table({"a": code.dictionary.take(pa.array(a)), "b": code.dictionary.take(pa.array(b))})

        return stored(met.groupBy("name", "i", "j").applyInArrow(multiply, f"a {kind}, b {kind}").distinct())

    def some_pairs(self, shared: DataFrame) -> DataFrame:
        """For each set, the few most promising of a few partners that each n-gram names.

        The n-gram's partners are the first of its sets in several random orders, so sets
        that share many n-grams are offered the same ones.
        """
        item = F.struct("key", "place")
        firsts = shared.groupBy("gram").agg(*[
            F.min_by(item, F.xxhash64(F.lit(i), "key")).alias(f"p{i}") for i in range(PARTNERS)])
        named = firsts.select("gram", F.explode(F.array_distinct(
            F.array(*[f"p{i}" for i in range(PARTNERS)]))).alias("p")).select(
            "gram", F.col("p.key").alias("b"), F.col("p.place").alias("place_b"))
        matches = shared.join(named, "gram").where(F.col("key") != F.col("b")).select(
            F.col("key").alias("a"), "b", F.col("place").alias("place_a"), "place_b")
        best = F.slice(F.sort_array(F.collect_list(F.struct("n", "b")), False), 1, PARTNERS)
        return self.candidates(matches).groupBy("a").agg(best.alias("best")).select(
            "a", F.explode("best.b").alias("b"))

    def all_pairs(self, known: DataFrame) -> DataFrame:
        """Every pair of sets that may be similar enough and is in different parts and families.

        Sets without a large family have no ``name``.
        """
        a = known.select("gram", F.col("key").alias("a"), *[F.col(c).alias(f"{c}_a") for c in ("place", "size", "part", "name")])
        b = known.select("gram", F.col("key").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("place", "size", "part", "name")])
        # Two similar sets can't differ much in size, nor in the place of an n-gram that both have.
        needed = (F.col("size_a") + F.col("size_b")) * self.percent / (100 + self.percent)
        fits = (F.least("place_a", "place_b") + F.least(
            F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) >= needed)
        return self.candidates(a.join(b, "gram").where(
            (F.col("a") < F.col("b")) & (F.col("part_a") != F.col("part_b"))
            & F.coalesce(F.col("name_a") != F.col("name_b"), F.lit(True)) & fits)).select("a", "b")


def ngram_components(docs: DataFrame, id_col: str, text_col: str, n: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component`` for every document.

    Two documents are linked if their sets of distinct word n-grams overlap in at
    least ``percent`` per cent of their union; ``component`` is the smallest id that
    links lead to, its own included. Texts with fewer than ``n`` words have one n-gram,
    all their words; null texts and texts without words have none and no links. Ids
    must be unique.
    """
    join = NgramJoin(docs, id_col, text_col, n, percent)
    linked = join.components().withColumnRenamed("node", "id")
    sets = join.sets.join(linked, "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    return join.rows.join(sets, "key", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))
