"""The corpus operators against brute force, on small rows that hold nulls, empty texts and repeats."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import (archives, language, licenses, mixing, near_vectors, ngram_join, packing, quality,
                          secrets, sharding)
from starmart.llm.common import sample, word_count
from starmart.llm.queries import repeating_weights

SCHEMA = "doc_id long, text string, source string, lang string, shard string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose; near copies differ from an earlier text in one word."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioustrnlm", k=rng.randint(2, 8))) for _ in range(400)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for i in range(0, 30, 2):
        w = out[i].split()
        w[len(w) // 2] = "changed"
        out.append(" ".join(w))
    return [*out, out[0], out[0].upper(), "", None, " \n\t ", "one two", "One\ntwo", "a b a b a b a b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", "c", None][i % 4], "xx", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ngram_components_by_force(texts):
    def grams(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}

    sets, root = [grams(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_ngram_components_equal_brute_force(docs, texts):
    got = {r["id"]: (r["n_shingles"], r["component"])
           for r in ngram_join.ngram_components(docs, "doc_id", "text", 4, 85).collect()}
    assert got == ngram_components_by_force(texts)


def test_large_group_of_copies_around_the_threshold(spark):
    """Made-up copies of one text, each with up to eight words changed: some link, some don't."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(250):
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(1, 8)):
            copy[at] = f"x{rng.randint(0, 9)}"
        texts.append(" ".join(copy))
    expected = ngram_components_by_force(texts)
    assert 20 < len({root for _, root in expected.values()}) < 240
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: (r["n_shingles"], r["component"])
           for r in ngram_join.ngram_components(docs, "doc_id", "text", 4, 85).collect()}
    assert got == expected


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(
        [(1, a), (2, b), (3, c), (None, d), (4, None), (4, None)])


@pytest.mark.parametrize("blocks", [1, 2])
def test_blocks_of_the_matrix_connect_the_same_parts_as_set_overlaps(blocks):
    rng = np.random.default_rng(4)
    sets = [np.sort(rng.choice(2500, rng.integers(1, 2400), replace=False)) for _ in range(40)]
    part, block = rng.integers(0, 15, 40), rng.integers(0, blocks, 40)
    a, b = ngram_join.connected(part, block, pa.array(sets, pa.list_(pa.int64())), 40)
    root = list(range(15))
    for i in range(40):
        for j in range(i):
            if (part[i] != part[j] and (blocks == 1 or block[i] != block[j])
                    and 100 * len(np.intersect1d(sets[i], sets[j])) >= 40 * len(np.union1d(sets[i], sets[j]))):
                low, high = sorted((root[part[i]], root[part[j]]))
                root = [low if r == high else r for r in root]
    assert dict(zip(a.tolist(), b.tolist())) == {p: r for p, r in enumerate(root) if p != r} != {}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 16))
    x[60:100] = x[:40] + rng.normal(size=(40, 16)) * 0.03
    x[100:] = x[5]
    odd = [(120, None), (121, [0.0] * 16), (122, [float("nan")] * 16), (123, [])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "i long, v array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    got = {r["id"]: r for r in near_vectors.near_vectors(rows, "i", "v").collect()}
    assert [got[i]["n_links"] for i in range(124)] == [*(linked.sum(1) - 1).tolist(), 0, 0, 0, 0]
    assert got[119]["component"] == 5 and got[123]["component"] == 123


def test_mix_comes_near_its_targets(docs):
    rows = mixing.copies(docs, "doc_id", word_count(F.col("text")), "source", repeating_weights(5, 2, 1)).collect()
    assert len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert max(r["copies"] for r in rows) <= 3


def test_documents_are_taken_as_often_as_expected(spark):
    """Equal sources and documents of equal size stand for as many draws."""
    sizes = [1, 2, 5, 10, 20, 20, 50, 100, 200, 400]
    rows = [(100 * (60 * s + k) + i, f"{s:03d}", n) for s in range(30) for k in range(60) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows + [(-1, "all", 600_000)], "i long, source string, n long")
    weight = F.when(F.col("source") == "all", 1.0).otherwise(0.05)
    got = mixing.copies(docs, "i", F.col("n"), "source", weight).where("source != 'all'")
    mean = dict(got.groupBy(F.pmod("id", F.lit(100))).agg(F.avg("copies")).collect())
    sized = docs.select(F.col("i").alias("id"), "source", F.col("n").alias("size"))
    expected = dict(mixing.expected_copies(sized, mixing.source_targets(sized, weight, 3), 3).where("source != 'all'")
                    .groupBy(F.pmod("id", F.lit(100))).agg(F.avg("expected")).collect())
    assert expected[9] > expected[4] + 0.1 > expected[0] + 0.2
    assert all(abs(mean[i] - expected[i]) < 0.06 for i in expected), (mean, expected)


def test_samples_are_bounded_and_hold_no_repeats(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 7, id) AS x", "if(id % 2 = 0, 'a', 'b') AS g").repartition(40)
    got = [tuple(r) for r in sample(rows, 50, "g").collect()]
    assert len(got) == len(set(got)) == 100 and sum(g == "a" for _, g in got) == 50
    assert set(got) == {tuple(r) for r in sample(rows.repartition(3), 50, "g").collect()}
    assert sample(rows.limit(0), 50).count() == 0


def test_shards_are_contiguous_and_even(docs):
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    rows = sorted(sharding.assign_shards(sized, 4).collect(), key=lambda r: r["doc_id"])
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for k in range(4):
        own = [r for r in rows if r["shard"] == k]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest


def test_packing_holds_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    reference = Tokenizer.from_file(path)
    rows = packing.pack(docs, "doc_id", "text", path, 64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["id"]].append((r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    wanted = [len(reference.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    for parts, size in [*((by_doc[i], n) for i, n in enumerate(wanted)), *((p, None) for p in by_sequence.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size or size is None and at <= 64


def test_token_ids_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    with open(packing.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    reference, encode = Tokenizer.from_str(definition), packing.id_encoder(definition)
    for text in ("", "it's  'll\n\n we", "  x  y ", "１２ ab3 é 漢字 🙂", "one <|endoftext|> two",
                 "<|endoftext|><|endoftext|>\n  <|endoftext", "a  <|endoftext|>  b", "a" + " " * 1_000_000 + "b",
                 "\n" * 1_000_000):
        assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_quality_counts_and_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(80)) + "."
    menu = " | ".join(f"item{i}" for i in range(80))
    rows = spark.createDataFrame([(0, clean), (1, menu), (2, None), (3, ""), (4, "a b c d a b c"),
                                  (5, clean + "\nAll rights reserved.\n" + clean)], "i long, text string")
    got = {r["i"]: r for r in quality.clean(rows).collect()}
    assert [got[i]["kept"] for i in range(6)] == [True, False, False, False, False, False]
    assert got[4]["n_repeat_words"] == 6 and got[5]["n_dup_lines"] == 1
    assert "rights" not in got[5]["clean_text"] and got[2]["clean_text"] is None


def test_lines_that_stay_and_lines_that_go(spark):
    stay = ["AT&T agreed.", "Sales rose 5%.", "# Contents", "### Contents", "* Buy milk", "**Note** this", "",
            "R&D, M&A and Q&A", "Up 5%, 6% and 7%.", "The senator said that the privacy policy was never read.",
            "Our privacy policy changed.", "He waited...", "The New York Times", "About Home Insurance", "either / or"]
    go = ["Home · News · Sport · Contact", "Home About Products Contact", "Home | About us", "of%%% is*** the&&& at$$$",
          "BUY IT NOW!!", "© 2024 Example Inc. All rights reserved.", "Terms of Use - Privacy Policy",
          "Please enable JavaScript to view this page.", "The match was close… Read more »"]
    rows = spark.createDataFrame([("\n".join(stay + go),)], "text string")
    assert quality.clean(rows).first()["clean_text"].split("\n") == stay


def test_secrets_are_found_and_hidden(spark):
    """The credentials are made up for the test."""
    key = "q7Zt9LmXv2Rk4WbN8cYp3HdF"
    text = f"The token = abcdef123 and {key} but not ordinary_identifier_name_12"
    rows = spark.createDataFrame([(0, text), (1, None)], "i long, text string")
    corpus = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = secrets.train_on(corpus, "text")
    got = {r["id"]: [text[s["start"]:s["end"]] for s in r["spans"]] for r in secrets.scan(rows, "i", "text", model).collect()}
    assert got == {0: ["token = abcdef123", key], 1: []}
    hidden = {r["i"]: r["text"] for r in secrets.redact(rows, "text", model).collect()}
    assert key not in hidden[0] and hidden[0].endswith("ordinary_identifier_name_12") and hidden[1] is None


def test_secrets_of_letters_alone(spark):
    """The keys are random strings, made up for the test."""
    corpus = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = secrets.train_on(corpus, "text")
    rng, letters = random.Random(6), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    for alphabet, least in ((letters, 0.98), (letters[:26], 0.85), (letters[26:], 0.85)):
        keys = ["".join(rng.choices(alphabet, k=rng.randint(16, 32))) for _ in range(500)]
        assert sum(secrets.is_random(model, k) for k in keys) >= least * len(keys)
    for word in ("internationalization", "INTERNATIONALIZATION", "getElementsByTagName", "path/to/some/directory",
                 "----------------", "xxxxxxxxxxxxxxxxxxxx", "ACKNOWLEDGEMENTS-AND-CREDITS"):
        assert not secrets.is_random(model, word), word
    long_words = {w for r in corpus.select("text").collect() for w in re.findall(r"\b[A-Za-z]{16,}\b", r["text"] or "")}
    assert long_words and sum(secrets.is_random(model, w) for w in long_words) <= 0.01 * len(long_words)


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    net = language.train(*map(list, zip(*language.training_windows(docs, "text", "lang", ~held_out))))
    found = language.identify(docs.where(held_out), "doc_id", "text", net).join(docs, F.col("id") == F.col("doc_id"))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_licence_texts_and_notices(spark):
    with open(os.path.join(os.path.dirname(licenses.__file__), "licences", "MIT.txt"), encoding="utf-8") as f:
        mit = f.read()
    rows = spark.createDataFrame([(0, "Copyright (c) 2020 Someone\n\n" + mit.upper()), (1, "Prose.\nReleased under the MIT Licence!"),
                                  (2, None), (3, "...")], "i long, text string")
    got = {r["id"]: (r["license_id"], r["notices"]) for r in licenses.scan(rows, "i", "text").collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}


def test_licence_texts_with_titles_and_holders(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "licences")

    def text(name):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as f:
            return f.read()

    wrapped = text("BSD-3-Clause").replace("above copyright notice", "above\ncopyright notice").replace(
        "THE COPYRIGHT HOLDER", "THE\nCOPYRIGHT HOLDER")
    rows = [("MIT", "MIT License\n\nCopyright The Foo Authors\n\n" + text("MIT")),
            ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Foo\n\n" + text("MIT")),
            ("ISC", "# ISC License\n\nCopyright Foo, Inc. All rights reserved.\n\n" + text("ISC")),
            ("BSD-3-Clause", wrapped), ("ISC", text("ISC")),
            ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttps://www.apache.org/licenses/\n"
             + text("Apache-2.0").replace("http://", "https://").split("APPENDIX")[0]),
            ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n" + text("GPL-3.0")),
            ("CC-BY-SA-4.0", text("CC-BY-SA-4.0")), (None, text("MIT") + "\nNot for use on Mondays.")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "i long, text string")
    got = {r["id"]: r["license_id"] for r in licenses.scan(docs, "i", "text").collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_archives_keep_every_byte(spark, tmp_path):
    bodies = [b"\xff\x00\r\n\r\n", b"same", b"same", b""]
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://t.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about + b"\n"
    for i, body in enumerate(bodies):
        arc += b"http://host/%d 192.0.2.1 20240102030405 image/png %d\n" % (i, len(body)) + body + b"\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "t.arc").write_bytes(arc)
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), F.regexp_extract("url", r"(\d+)$", 1).cast("int"))
    rows = sorted(archives.read_warc(spark, str(tmp_path / "warc")).collect(), key=lambda r: r["url"])
    assert [bytes(r["payload"]) for r in rows] == [bodies[0], b"", b"same", b""]
    assert [r["record_type"] for r in rows] == ["response", "revisit", "response", "response"]
    assert rows[1]["refers_to"] == rows[2]["record_id"] and re.fullmatch(r"2024-01-02T03:04:05Z", rows[0]["date"])


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("off", [-3, 0, 5, 60, 10_000])
def test_archives_go_on_after_a_wrong_length(version, off, caplog):
    """The archive is made up, and one declared length in it is wrong on purpose."""
    more = " 200 - - 0 t.arc" if version == 2 else ""
    about = b"%d 0 test\n" % version
    arc = b"filedesc://t.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about + b"\n"
    bodies = [b"first body", b"second body", b"third body", b"last body"]
    for i, body in enumerate(bodies):
        size = len(body) + (off if i == 1 else 0)
        arc += f"http://host/{i} b 192.0.2.1 20240102030405 text/html{more} {size}\n".encode() + body + b"\n"
    got = [(r[1], r[-1]) for r in archives.parse_arc(arc)][1:]
    bodies[1] = bodies[1][:off] if off < 0 else bodies[1]
    assert got == [(f"http://host/{i} b", body) for i, body in enumerate(bodies)]
    assert ("skipped 3 bytes" in caplog.text) == (off < 0)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_join.ngram_components(none, "doc_id", "text").count() == 0
    assert packing.pack(none, "doc_id", "text", packing.tokenizer_file()).count() == 0
    assert mixing.copies(none, "doc_id", word_count(F.col("text")), "source", repeating_weights(1)).count() == 0
    assert sharding.assign_shards(none.withColumn("size", F.lit(1)), 3).count() == 0
    assert quality.clean(none).count() == 0 and licenses.scan(none, "doc_id", "text").count() == 0
