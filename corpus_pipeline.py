"""From raw documents to packed training sequences, one stage after another.

Each stage takes a session, the documents its predecessor kept and the folder of
tables; all but the last return documents with the same columns. Stages are written
as Parquet in between, so a lost executor costs a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import mixing, ngram_join, packing, quality, secrets
from starmart.llm.common import word_count
from starmart.llm.queries import repeating_weights
from starmart.session import fresh_folder
from starmart.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, as ids may repeat or be missing.

    They are stored, since every pass over them must see the same numbers.
    """
    path = f"{fresh_folder(spark, 'numbered')}/documents"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk lines, and documents that are poor or lose too much of their text."""
    # The verdict's columns must not meet those that documents bring along.
    judged = quality.clean(docs.select("text", F.struct(*docs.columns).alias("__doc"))).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(docs.schema["n_chars"].dataType)}
    return judged.select(*[changed.get(c, F.col("__doc")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: one with the smallest id, nulls last.

    Rows that repeat an id, or have none, are documents of their own.
    """
    numbered = _numbered(spark, docs)
    groups = ngram_join.ngram_components(numbered, "__row", "text", n=5, percent=80)
    first = F.min_by("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("__row")
    kept = (numbered.select("__row", "doc_id").join(groups.withColumnRenamed("id", "__row"), "__row")
            .groupBy("component").agg(first))
    return numbered.join(kept, "__row", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    hidden = secrets.redact(docs, "text", secrets.train_on(docs, "text"))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights' share of all words."""
    numbered = _numbered(spark, docs)
    mix = mixing.copies(numbered, "__row", word_count(F.col("text")), "source", repeating_weights(5, 2, 1),
                        draw_col="doc_id")
    often = mix.where("copies > 0").select(F.col("id").alias("__row"), F.col("copies").cast("int").alias("__copies"))
    return (numbered.join(often, "__row")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1024."""
    return packing.pack(docs, "doc_id", "text", packing.tokenizer_file(), 1024).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_rules", clean_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", hide_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns what the last one wrote."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
