"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes, the
maximum of each filter over the window goes into a softmax. The network is
trained in numpy on a bounded sample of labelled windows; every window of every
text is then scored, and a text's languages are the mean over its windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import map_texts, sample

#: Bytes in a window.
WINDOW = 128
#: Filters of each width, in bytes.
WIDTHS, FILTERS = (2, 3, 4), 12
#: Most training windows of a language.
SAMPLE = 1000
#: Windows scored at once.
BATCH = 256

UNKNOWN = "und"


@dataclass
class Network:
    """``tables[w][j][b]`` is what byte ``b`` at place ``j`` adds to the filters of width ``w``."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    #: Where each filter was largest in the last batch; training sends gradients there.
    _peaks: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> Network:
        tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, tables, dense, np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each window (rows of bytes), 0 at least."""
        self._peaks, out = [], []
        for table in self.tables:
            width = len(table)
            n = windows.shape[1] - width + 1
            response = table[0][windows[:, :n]]
            for j in range(1, width):
                response += table[j][windows[:, j:j + n]]
            self._peaks.append(response.argmax(1))
            out.append(np.take_along_axis(response, self._peaks[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(out, 1), 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.dense + self.bias
        e = np.exp(scores - scores.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy: of each table, the dense layer and its bias."""
        pooled = self.pooled(windows)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.dense.T) * (pooled > 0)
        out, rows, filters = [], np.arange(len(labels))[:, None], np.arange(FILTERS)
        for k, (table, peaks) in enumerate(zip(self.tables, self._peaks)):
            grad = np.zeros_like(table)
            for j in range(len(table)):
                np.add.at(grad[j], (windows[rows, peaks + j], filters),
                          back[:, k * FILTERS:(k + 1) * FILTERS])
            out.append(grad)
        return [*out, pooled.T @ error, error.sum(0)]


def train(texts: list[bytes], labels: list[str], epochs: int = 8, batch: int = 64,
          rate: float = 0.01, seed: int = 11) -> Network:
    """Fit a network to labelled windows with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    net = Network.new(languages, rng)
    x = np.stack([as_windows(t)[0] for t in texts])
    y = np.array([languages.index(label) for label in labels])
    weights = [*net.tables, net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, step = order[at:at + batch], step + 1
            for w, m, v, g in zip(weights, first, second, net.gradients(x[rows], y[rows])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def as_windows(text: bytes) -> np.ndarray:
    """A text's bytes as rows of ``WINDOW``; the last row is filled with spaces."""
    n = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(n * WINDOW), np.uint8).reshape(n, WINDOW)


def training_windows(docs: DataFrame, text_col: str, lang_col: str, usable: Column,
                     most: int = SAMPLE) -> list[tuple[bytes, str]]:
    """At most ``most`` different labelled windows of each language, from rows where ``usable`` holds.

    The window's place in its text and the choice of rows follow from a hash of the
    text, so they are spread evenly and runs agree.
    """
    text = F.encode(F.col(text_col), "UTF-8")
    spread = F.xxhash64(F.lit(1), F.col(text_col))
    start = F.pmod(spread, F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    rows = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.substring(text, start, F.lit(WINDOW)).alias("window"))
    picked = sample(rows, most, "lang").orderBy("lang", F.xxhash64("window"), "window")
    return [(bytes(r["window"]), r["lang"]) for r in picked.collect()]


def identify(docs: DataFrame, id_col: str, text_col: str, net: Network | None) -> DataFrame:
    """The language of every whole text: ``id, lang_pred, score``.

    ``score`` is the mean probability of the language over the text's windows. Texts
    that are null or have no letters are ``und`` with score 0, and so is every text
    if there is no network because nothing was labelled. Equally likely languages go by
    name. Rows that repeat get equal results, and an empty table gives an empty one.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    def make():
        def step(texts):
            known = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                windows = [as_windows(texts[i].encode("utf-8")) for i in known]
                starts = np.cumsum([0, *map(len, windows)])[:-1]
                rows = np.concatenate(windows)
                p = np.concatenate([net.probabilities(net.pooled(rows[k:k + BATCH]))
                                    for k in range(0, len(rows), BATCH)]).astype(np.float64)
                mean = np.add.reduceat(p, starts) / np.array([len(w) for w in windows])[:, None]
                for i, m in zip(known, mean):
                    names[i], scores[i] = net.languages[m.argmax()], float(min(1.0, m.max()))
            return list(range(len(texts))), [pa.array(names), pa.array(scores)]
        return step

    return map_texts(docs, id_col, text_col, fields, make)
