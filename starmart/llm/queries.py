"""The corpus operators over the stored tables, one job each.

Every job takes a session and a folder of tables and returns one row per document,
vector or piece, identified by its integer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (language, licenses, mixing, near_vectors, ngram_join, packing, quality, search, secrets,
                          sharding, vector_codes, wrappers)
from starmart.llm.common import stored, word_count
from starmart.session import fresh_folder
from starmart.sources.tables import read_table

#: Shards of the published corpus.
SHARDS = 40


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Which licence each document is, and which licences its lines declare."""
    return licenses.scan(_documents(spark, root), "doc_id", "text").withColumnRenamed("id", "doc_id")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the embeddings: links of each vector and the group it belongs to."""
    found = near_vectors.near_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding", 0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, weights 5, 2, 1 in turn."""
    mix = mixing.copies(_documents(spark, root), "doc_id", word_count(F.col("text")), "source",
                        repeating_weights(5, 2, 1))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))


def repeating_weights(*weights: int) -> Column:
    """Weights that repeat over the sources in code-point order."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))


def text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the documents: 4-word shingles, Jaccard similarity of 0.85 or more."""
    return ngram_join.ngram_components(_documents(spark, root), "doc_id", "text", n=4, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of equal bytes over the documents in id order; 16 bytes a row are overhead."""
    rows = _documents(spark, root).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a third of them is held out from training."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labelled = language.training_windows(docs, "text", "lang", ~held_out)
    net = language.train(*map(list, zip(*labelled))) if labelled else None
    found = language.identify(docs, "doc_id", "text", net).withColumnRenamed("id", "doc_id")
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    placed = packing.pack(_documents(spark, root), "doc_id", "text", tokenizer or packing.tokenizer_file(), 1024)
    return placed.withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts, a digest of those in fixed formats, and all spans."""
    docs = _documents(spark, root)
    found = secrets.scan(docs, "doc_id", "text", secrets.train_on(docs, "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    return found.select(F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"), F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document is kept after its lines are cleaned, with the counts behind it."""
    return quality.clean(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, found through its site's wrapper."""
    found = wrappers.extract(read_table(spark, root, "pages"), "page_id", "url", "html")
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark text, to see where benchmarks leak into the corpus."""
    folder = fresh_folder(spark, "index")
    search.build_index(_documents(spark, root), "doc_id", "text", folder)
    found = search.search(spark, folder, read_table(spark, root, "benchmark"), "item_id", "text", 10)
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"})


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as a code of eight bytes, with its error and that of all vectors of its label."""
    codes, codebooks = vector_codes.compress(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label")
    codes = stored(codes)
    labels = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))
