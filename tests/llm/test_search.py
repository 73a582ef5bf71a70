"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import search

TERM = re.compile(search.TERM)


def scores_by_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def terms(text):
        return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    found = {i: terms(t) for i, t in docs}
    found = {i: c for i, c in found.items() if c}
    n, total = len(found), sum(c.total() for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in found.items():
            m = 25 + 75 * c.total() * n // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms(text).items())
            if score:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with frequent and rare words, separators of all kinds, copies and odd texts."""
    rng = random.Random(5)
    words = [rng.choice("ABCdeéß漢x") + str(i) for i in range(300)]
    out = ["".join(w + rng.choice([" ", "-", "\n", "_", "  "]) for w in rng.choices(
        words, [1 / (i + 1) for i in range(300)], k=rng.choice([1, 5, 40, 41, 42, 400]))) for _ in range(400)]
    return [*out, *out[:40], *[out[7]] * 20, "", None, " \n--", "A1"]


@pytest.mark.parametrize("segment, visit", [(1 << 20, 16), (900, 1)])
def test_best_documents_equal_brute_force(spark, tmp_path, monkeypatch, texts, segment, visit):
    monkeypatch.setattr(search, "SEGMENT", segment)
    monkeypatch.setattr(search, "FIRST_VISIT", visit)
    docs = list(enumerate(texts))
    items = [(i, texts[3 * i]) for i in range(30)] + [(30, "unknown"), (31, None), (32, ""), (33, "d1 D1 a1"), (34, texts[400])]
    search.build_index(spark.createDataFrame(docs, "i long, t string").repartition(3), "i", "t", str(tmp_path / "index"))
    asked = spark.createDataFrame(items + items[:2], "i long, t string")
    got = search.search(spark, str(tmp_path / "index"), asked, "i", "t", 10)
    assert sorted(map(tuple, got.collect())) == scores_by_force(docs, items, 10)


def test_queries_in_blocks_give_the_same_result(spark, tmp_path, monkeypatch, texts):
    search.build_index(spark.createDataFrame(list(enumerate(texts)), "i long, t string"), "i", "t", str(tmp_path / "index"))
    asked = spark.createDataFrame([(i, texts[i]) for i in range(40)], "i long, t string")
    whole = search.search(spark, str(tmp_path / "index"), asked, "i", "t", 3).collect()
    monkeypatch.setattr(search, "QUERY_TERMS", 300)
    assert sorted(search.search(spark, str(tmp_path / "index"), asked, "i", "t", 3).collect()) == sorted(whole)


def test_empty_tables_have_no_best_documents(spark, tmp_path):
    none, some = (spark.createDataFrame(rows, "i long, t string") for rows in ([], [(1, "word")]))
    for name, docs, items in (("a", none, some), ("b", some, none), ("c", none, none)):
        search.build_index(docs, "i", "t", str(tmp_path / name))
        assert search.search(spark, str(tmp_path / name), items, "i", "t").count() == 0


def test_totals_count_every_term_of_every_text(spark):
    found = ["One two, two", None, "", " .,! ", "caf\u00e9\u00a0x\x00y", "a_b-c"]
    row = search.document_totals(spark.createDataFrame([(t,) for t in found], "text string"), "text").first()
    sizes = [len(TERM.findall(t or "")) for t in found]
    assert (row["n_docs"], row["n_terms"]) == (sum(s > 0 for s in sizes), sum(sizes))
    assert tuple(search.document_totals(spark.createDataFrame([], "text string"), "text").first()) == (0, 0)
