"""Each stage of the corpus pipeline on made-up documents with repeated ids, nulls and clashing columns."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int, size long, copies string, spans int"


def prose(word: str, n: int = 80) -> str:
    return " ".join(f"{word}{i}" for i in range(n)) + "."


def document(doc_id, text, source="a"):
    return (doc_id, text, "en", source, -1, "mine", -7, -8, "own", -9)


@pytest.fixture(scope="module")
def docs(spark):
    key = "q7Zt9LmXv2Rk4WbN8cYp3HdF"  # made up for the test
    rows = [document(1, prose("x")), document(1, prose("y") + "\nAll rights reserved."), document(None, prose("z"), None),
            document(None, prose("v"), None), document(2, prose("x")), document(3, None), document(4, ""), document(5, "too short"),
            document(6, f"{prose('w')} token = {key}", "b")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.schema.simpleString() == docs.schema.simpleString()
    assert {(r["kept"], r["n_words"], r["size"], r["copies"], r["spans"]) for r in got.collect()} == {("mine", -7, -8, "own", -9)}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_stages_one_after_another(spark, docs):
    texts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        texts.append(Counter(r["text"] for r in docs.collect()))
    cleaned, distinct, hidden, mixed = texts
    assert cleaned[prose("x")] == 2 and cleaned[prose("y")] == 1 and cleaned.total() == 6
    assert distinct[prose("x")] == 1 and distinct.total() == 5
    assert f"{prose('w')} [secret]" in hidden and hidden.total() == 5
    assert set(mixed) <= set(hidden) and max(mixed.values()) <= 3
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(r["start"] == 0 for r in packed) == mixed.total()
