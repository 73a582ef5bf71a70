"""Vector codes against a plain computation of codebooks, codes and errors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starmart.llm import vector_codes


def codes_by_force(vectors: dict[int, list[float]], n_parts: int, n_entries: int, rounds: int):
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // n_parts
    parts = {i: [v[p * width:(p + 1) * width] for p in range(n_parts)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = {i: nearest(parts[i][p], book)[1] for i in parts}
            for k in set(near.values()):
                own = [parts[i][p] for i in parts if near[i] == k]
                book[k] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [nearest(parts[i][p], books[p]) for p in range(n_parts)] for i in parts}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n", [3, 250])
def test_codes_equal_brute_force(spark, n, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 16)
    rng = np.random.default_rng(3)
    # Few different components, so that parts share prefixes and distances tie.
    x = (rng.integers(-3, 4, (n, 12)) / 8).tolist()
    odd = [(n, None), (n + 1, [float("nan")] * 12), (n + 2, [None] * 12)]
    rows = [(i, v, [1, 2, None][i % 3], "clash") for i, v in enumerate(x)] + [(i, v, 1, "clash") for i, v in odd]
    table = spark.createDataFrame(rows, "i long, v array<double>, label int, code string").repartition(3)
    got, books = vector_codes.compress(table, "i", "v", "label", n_parts=4, n_entries=16, rounds=3)
    expected, expected_books = codes_by_force(dict(enumerate(x)), 4, 16, 3)
    assert {r["id"]: (r["code"], r["error"]) for r in got.collect()} == expected
    assert [b.tolist() for b in books] == expected_books


def test_short_vectors_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [0.5]), (2, [0.5, 0.0, 0.25]), (3, [])], "i long, v array<double>")
    table = rows.withColumn("label", rows["i"])
    got, books = vector_codes.compress(table, "i", "v", "label", n_parts=2)
    assert {r["id"]: (r["code"], r["error"]) for r in got.collect()} == {1: ("0000", 0), 2: ("0001", 0), 3: ("0200", 0)}
    assert [b.shape for b in books] == [(3, 2), (3, 2)]
    none, books = vector_codes.compress(table.limit(0), "i", "v", "label")
    assert none.count() == 0 and books == [] and none.columns == got.columns
