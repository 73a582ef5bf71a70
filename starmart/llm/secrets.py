"""Find secrets in texts: fixed credential formats, and strings that look random.

Two first-order Markov models of characters, one trained on random strings and
one on ordinary identifiers, score every long token; where the random model wins
clearly, the token is reported. Formats that name themselves (assignments, access
keys, long hexadecimal strings) are found by pattern and always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import map_texts, sample

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: What the models score.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_DIGIT, _LETTERS = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]{2,}")

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(128, len(_ALPHABET), np.int64)
_CODE[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))

#: Mean log-likelihood ratio a character above which a token counts as random.
THRESHOLD = 0.5

#: The same for tokens without a digit, most of which are words. Of held-out random strings of 16
#: letters it finds over 99 % in mixed case and 89 % in one case; long ordinary words stay below.
LETTERS_THRESHOLD = 1.5
#: Fewest different letters of such a token; rows of one letter and laughter have less.
LEAST_LETTERS = 8

#: Most labelled strings of either class that training uses.
TRAINING_STRINGS = 20_000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of fixed formats as (start, kind, end), in code points, end exclusive."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def random_strings(n: int, seed: int = 5) -> list[str]:
    """Labelled examples of random strings: alphanumeric, base64 and hexadecimal ones."""
    rng = np.random.default_rng(seed)
    kinds = ["A-Za-z0-9", "all", "0-9a-f", "A-Z0-9"]
    letters = {"A-Za-z0-9": _ALPHABET[:62], "all": _ALPHABET[:64], "0-9a-f": "0123456789abcdef",
               "A-Z0-9": _ALPHABET[:26] + "0123456789"}
    return ["".join(rng.choice(list(letters[kinds[i % 4]]), rng.integers(16, 48))) for i in range(n)]


def _transitions(strings: list[str]) -> np.ndarray:
    """Log-probabilities of a character after another, smoothed."""
    k = len(_ALPHABET)
    counts = np.full((k, k), 0.1)
    for s in strings:
        codes = _CODE[np.frombuffer(s.encode("ascii"), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(1, keepdims=True))


def train(random: list[str], ordinary: list[str]) -> np.ndarray:
    """Log-likelihood ratios of character pairs from labelled strings of the alphabet."""
    return _transitions(random) - _transitions(ordinary)


def score(model: np.ndarray, token: str) -> float:
    """Mean log-likelihood ratio a character; positive if the token looks random."""
    codes = _CODE[np.frombuffer(token.encode("ascii"), np.uint8)]
    return float(model[codes[:-1], codes[1:]].mean())


def is_random(model: np.ndarray, token: str, threshold: float = THRESHOLD) -> bool:
    """Whether a token looks random.

    Without a digit, only its runs of letters count, those in capitals as small ones,
    so that paths, rules and headings are judged by their words.
    """
    if _DIGIT.search(token):
        return score(model, token) > threshold
    runs = [w.lower() if w.isupper() else w for w in _LETTERS.findall(token)]
    pairs = sum(len(w) - 1 for w in runs)
    if 2 * pairs < len(token) or len(set("".join(runs).lower())) < LEAST_LETTERS:
        return False
    return sum(score(model, w) * (len(w) - 1) for w in runs) > max(threshold, LETTERS_THRESHOLD) * pairs


def ordinary_strings(docs: DataFrame, text_col: str, n: int = TRAINING_STRINGS) -> list[str]:
    """Labelled examples of ordinary identifiers from the corpus itself.

    Words of letters and their usual joints (``_``, ``-``, a number at the end),
    taken from at most ``n / 4`` lines; which lines is decided by a hash, so runs agree.
    """
    lines = docs.select(F.explode(F.split(F.col(text_col), "\n")).alias("line"))
    picked = (sample(lines.select(F.expr("substring(line, 1, 400)").alias("line")), n // 4)
              .orderBy(F.xxhash64("line"), "line").collect())
    words = [w for r in picked for w in re.findall(r"[A-Za-z]{3,}(?:[_-][A-Za-z]+)*", r["line"])][:n]
    # Identifiers in code join words: pairs stand for them.
    return words + [f"{a}{joint}{b}" for a, b, joint in zip(words, words[1:], "_-1" * len(words))] + [
        f"{a}_{i % 1000}" for i, a in enumerate(words)]


def train_on(docs: DataFrame, text_col: str) -> np.ndarray:
    """The model for a corpus: random strings against the corpus's own ordinary ones."""
    return train(random_strings(TRAINING_STRINGS // 4), ordinary_strings(docs, text_col))


def scan(docs: DataFrame, id_col: str, text_col: str, model: np.ndarray,
         threshold: float = THRESHOLD) -> DataFrame:
    """Every document's secrets: ``id, spans`` with ``spans`` an array of (start, kind, end).

    Spans are sorted by start, then by kind (a number into ``KINDS``). Tokens inside
    a span of a fixed format aren't reported again. Null and empty texts have none.
    """
    span = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "kind", "end")]))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))

    def spans_of(text: str) -> list[tuple[int, int, int]]:
        found = base_spans(text)
        starts = [s for s, _, _ in found]
        ends = list(accumulate((e for _, _, e in found), max, initial=0))
        more = [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text)
                # Of the spans that begin before the token ends, none reaches into it.
                if ends[bisect_left(starts, m.end())] <= m.start() and is_random(model, m[0], threshold)]
        return sorted(found + more)

    def make():
        def step(texts):
            out = [[dict(zip(("start", "kind", "end"), s)) for s in spans_of(t or "")] for t in texts]
            return list(range(len(texts))), [pa.array(out, kind)]
        return step

    return map_texts(docs, id_col, text_col, [T.StructField("spans", span)], make)


def redact(docs: DataFrame, text_col: str, model: np.ndarray, mark: str = "[secret]",
           threshold: float = THRESHOLD) -> DataFrame:
    """Documents with every secret replaced by ``mark``; all other columns are kept."""
    schema = docs.schema
    at = docs.columns.index(text_col)

    def hide(text: str | None) -> str | None:
        if not text:
            return text
        out, done = [], 0
        found = base_spans(text)
        found += [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text) if is_random(model, m[0], threshold)]
        for start, _, end in sorted(found):
            if end > done:
                out += [text[done:start], mark] if start >= done else []
                done = end
        return "".join([*out, text[done:]])

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = pa.array([hide(t) for t in part.column(at).to_pylist()], pa.string())
                yield part.set_column(at, part.schema.field(at).with_type(pa.string()), texts)

    return docs.mapInArrow(run, schema)
