"""Pack tokenised documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: documents are cut into pieces of
at most one sequence, only the number of pieces of each length is gathered, and
patterns (which lengths share a sequence, and how often) are built from those
counts, longest pieces first, each into the emptiest pattern with room for it.
Pieces then find their place by their rank among the pieces of their length.
The histogram has one entry per length, so the driver's part does not grow with
the corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from starmart.llm.common import map_texts, running_totals, stored

#: How a byte-level BPE splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's path in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _vocabulary(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary of a byte-level BPE, as bytes, and its added tokens, as text.

    The file writes printable bytes as themselves and the others, in order, as
    the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    content = json.loads(definition)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i
            for token, i in content["model"]["vocab"].items() if token not in added}, added


def id_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit bytes.

    ``definition`` is the content of a byte-level BPE's tokenizer file; its merges are
    run by ``tiktoken``, which gives the same ids several times faster. Added tokens
    written out in a text, such as an end mark, get their own ids. Texts that ``tiktoken``
    refuses, those with a million white-space characters in a row, go to ``tokenizers``.
    """
    ranks, added = _vocabulary(definition)
    bpe = tiktoken.Encoding("bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
    whole = cache(lambda: Tokenizer.from_str(definition))

    def encode(text: str) -> bytes:
        try:
            ids = bpe.encode(text, allowed_special="all")
        except ValueError:
            ids = whole().encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    return encode


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, length: int,
           with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, followed by the end id 0, into pieces of at most ``length``.

    Returns ``id, start, length, ids_crc32, doc_tokens`` and, if asked, the ids
    themselves (``ids``, little-endian unsigned 32-bit). A null text is an empty one.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary: a few MB
    names = ["start", "length", "ids_crc32", "doc_tokens"]
    fields = [T.StructField(n, T.LongType()) for n in names]
    fields += [T.StructField("ids", T.BinaryType())] if with_ids else []

    def make():
        encode = id_encoder(definition.value)

        def step(texts):
            rows, out, blobs = [], [], []
            for i, text in enumerate(texts):
                ids = encode(text or "") + b"\0\0\0\0"
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    rows.append(i)
                    out.append((at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
                    if with_ids:
                        blobs.append(part)
            table = np.array(out, np.int64).reshape(-1, 4)
            return rows, [*(pa.array(table[:, k]) for k in range(4)),
                          *([pa.array(blobs, pa.binary())] if with_ids else [])]
        return step

    return map_texts(docs, id_col, text_col, fields, make)


def pack_patterns(histogram: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences use each.

    Lengths are placed longest first. All pieces of a length go into the patterns
    with most free space first; a pattern that is only partly needed is split.
    What fits nowhere starts new sequences.
    """
    by_space: dict[int, dict[tuple[int, ...], int]] = {}

    def put(space: int, pattern: tuple[int, ...], n: int) -> None:
        group = by_space.setdefault(space, {})
        group[pattern] = group.get(pattern, 0) + n

    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            space = max(by_space, default=0)
            if space < size:
                put(length - size, (size,), left)
                break
            pattern, n = by_space[space].popitem()
            if not by_space[space]:
                del by_space[space]
            used = min(n, left)
            put(space - size, (*pattern, size), used)
            if n > used:
                put(space, pattern, n - used)
            left -= used
    return [(p, n) for group in by_space.values() for p, n in group.items()]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which ranks go to which sequences:
    (length, first rank, rank after the last, first sequence, offset)."""
    out, ranks, sequence = [], {}, 0
    for pattern, n in patterns:
        offset = 0
        for size in pattern:
            first = ranks.get(size, 0)
            out.append((size, first, first + n, sequence, offset))
            ranks[size] = first + n
            offset += size
        sequence += n
    return out


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer: str,
         length: int = 1024) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``length`` tokens.

    Returns the columns of :func:`pieces`, ``sequence_id`` and ``offset`` (where the
    piece begins in its sequence; pieces leave no gaps). Every document has at least
    its end id, empty and null texts too; repeated rows are packed as often as they
    occur. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    cut = stored(pieces(docs, id_col, text_col, tokenizer, length))
    histogram = {r["length"]: r["n"] for r in  # at most one row per length
                 cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(
        _places(pack_patterns(histogram, length)),
        "size long, first long, past long, sequence long, offset long")
    ranked = running_totals(cut.withColumn("__one", F.lit(1).cast("long")), ["id", "start"],
                            {"__rank": "__one"}, within="length")
    # Patterns come from the histogram: their number depends on the sequence length alone.
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("size"))
                        & (F.col("__rank") >= F.col("first")) & (F.col("__rank") < F.col("past")))
            .select(*cut.columns, (F.col("sequence") + F.col("__rank") - F.col("first")).alias("sequence_id"),
                    "offset"))


def sequences(docs: DataFrame, id_col: str, text_col: str, tokenizer: str,
              length: int = 1024) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, tokens, ids``.

    ``ids`` holds ``tokens`` ids as little-endian unsigned 32-bit numbers, in offset
    order, then zeros up to ``length``.
    """
    placed = pack(docs, id_col, text_col, tokenizer, length).select(
        "id", "start", "ids_crc32", "sequence_id", "offset")
    cut = pieces(docs, id_col, text_col, tokenizer, length, with_ids=True)
    # Rows that repeat an id and a start are told apart by their content; equal ones are interchangeable.
    same = ["id", "start", "ids_crc32"]
    numbered = placed.groupBy(*same).agg(F.collect_list(F.struct("sequence_id", "offset")).alias("at"))
    joined = cut.dropDuplicates(same).join(numbered, [
        cut["id"].eqNullSafe(numbered["id"]), cut["start"] == numbered["start"],
        cut["ids_crc32"] == numbered["ids_crc32"]])
    parts = joined.select("length", "ids", F.explode("at").alias("at")).select("length", "ids", "at.*")
    return parts.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", "tokens", F.rpad(F.concat(F.aggregate(
            "parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))),
            4 * length, F.lit(b"\0")).alias("ids"))
