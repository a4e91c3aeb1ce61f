"""Text quality scores by a generalised additive model with pairwise interactions.

Each text gives a few plain measures (shares of letters, capitals, digits and
symbols, word lengths, repetition). Cyclic boosting of trees with at most four
leaves learns one lookup table for each measure, then tables for the pairs of
measures that explain most of what is left. A score adds the table entries of a
text's bins, for a whole batch at once, so every contribution can be inspected.

Learning uses a bounded sample of labelled rows (``per_class`` of each label);
scoring reads every whole text in one pass over the data without a shuffle.

Defined cases: a NULL or empty text has all measures 0 and is scored like any
other; without training rows of both classes every score is the share of good
texts in the sample (1 without any, so that nothing is rejected); repeated
rows score alike; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm.common import text_bytes
from energy_rules.llm.learning import labelled_sample, sigmoid

PER_CLASS = 5000
BINS = 32
ROUNDS = 60
RATE = 0.15
PAIRS = 6
MEASURES = (
    "length", "capitals", "digits", "stops", "symbols", "non_ascii", "blanks", "line_length",
    "word_length", "long_words", "distinct_words", "repeated_lines", "symbol_words",
)

_KIND = np.full(256, 5)
_KIND[128:] = 4
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2),
                      (b".,;:?!'\"()-", 3), (b" \t\n\r\x0b\x0c", 6)):
    _KIND[list(_chars)] = _kind
_PLAIN = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.,;:?!'\"()-" + bytes(range(128, 256))


def measures(text: bytes) -> list[float]:
    """The values of :data:`MEASURES` for one text."""
    n = len(text)
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    by_kind = np.bincount(_KIND, weights=np.bincount(np.frombuffer(text, np.uint8), minlength=256), minlength=7)
    lines = [x for x in text.split(b"\n") if x]
    w = len(words)
    lengths = list(map(len, words))
    odd = text.translate(None, _PLAIN).split()
    return [
        np.log1p(w), by_kind[1] / n, by_kind[2] / n, by_kind[3] / n, by_kind[5] / n, by_kind[4] / n, by_kind[6] / n,
        np.log1p(n / len(lines)), sum(lengths) / w, sum(x > 20 for x in lengths) / w,
        len(set(words)) / w**0.85, 1 - len(set(lines)) / len(lines), len(odd) / w,
    ]


@dataclass
class QualityModel:
    """Bin edges of each measure, and lookup tables by one or two measures."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)
    constant: float = 30.0

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of measures."""
        total = np.full(len(x), self.constant)
        if self.tables and len(x):
            b = self.bins(x)
            for key, table in self.tables.items():
                total += table[tuple(b[:, i] for i in key)]
        return sigmoid(total)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _best_cut(g: np.ndarray, h: np.ndarray) -> int:
    """Where cutting a row of bins in two gains most."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0
    return 1 + int(np.argmax(_gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)))


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A depth-two tree over the bins of one measure (a row) or two (a table), as values by bin."""
    out = np.zeros_like(g)
    table = g.ndim == 2
    cut = _best_cut(g.sum(axis=1), h.sum(axis=1)) if table else _best_cut(g, h)
    for part in (slice(None, cut), slice(cut, None)):
        gp, hp, values = g[part], h[part], out[part]
        inner = _best_cut(gp.sum(axis=0), hp.sum(axis=0)) if table else _best_cut(gp, hp)
        for side in (slice(None, inner), slice(inner, None)):
            at = (slice(None), side) if table else side
            values[at] = RATE * gp[at].sum() / (hp[at].sum() + 1.0)
    return out


def train(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the lookup tables; ``y`` is 1 for good quality."""
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean(), 1e-9, 1 - 1e-9)) if len(y) else 1 - 1e-9
        return QualityModel(constant=float(np.log(share / (1 - share))))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model = QualityModel(edges, {}, float(np.log(y.mean() / (1 - y.mean()))))
    b = model.bins(x)
    total = np.full(len(y), model.constant)

    def sums(key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        shape = [len(edges[i]) + 1 for i in key]
        at = np.ravel_multi_index([b[:, i] for i in key], shape)
        size = int(np.prod(shape))
        return (np.bincount(at, y - p, size).reshape(shape), np.bincount(at, p * (1 - p), size).reshape(shape))

    def boost(keys: list[tuple[int, ...]]) -> None:
        nonlocal total
        for key in keys:
            model.tables[key] = np.zeros([len(edges[i]) + 1 for i in key])
        for _ in range(ROUNDS):
            for key in keys:
                step = _tree(*sums(key))
                model.tables[key] += step
                total = total + step[tuple(b[:, i] for i in key)]

    boost([(i,) for i in range(x.shape[1])])

    def left_over(key: tuple[int, ...]) -> float:
        """What a table of the pair would gain over tables of its single measures."""
        g, h = sums(key)
        return float(_gain(g, h).sum() - _gain(g.sum(axis=0), h.sum(axis=0)).sum() - _gain(g.sum(axis=1), h.sum(axis=1)).sum())

    boost(sorted(combinations(range(x.shape[1]), 2), key=left_over, reverse=True)[:PAIRS])
    return model


def with_quality(
    docs: DataFrame, labels: DataFrame, allowed: Column, name: str = "score", per_class: int = PER_CLASS
) -> DataFrame:
    """``docs`` with a column ``name``, the probability of good quality; ``labels`` has ``doc_id`` and ``quality``.

    Labels are learnt only from rows for which ``allowed`` holds. A column
    ``name`` that ``docs`` already has is replaced.
    """

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, "quality", allowed, per_class)
    rows = sample.select("doc_id", measured(text_bytes()).alias("x"), "label").toArrow().sort_by("doc_id").to_pydict()
    model = train(np.array(rows["x"], float).reshape(-1, len(MEASURES)), np.array(rows["label"], float))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        x = np.array([measures(t.as_py()) for t in texts], float).reshape(-1, len(MEASURES))
        return pa.array(shared.value.score(x), pa.float64())

    return docs.withColumn(name, quality(text_bytes()))
