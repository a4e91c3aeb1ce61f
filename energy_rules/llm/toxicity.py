"""Toxicity scores by compression distance.

Two zstandard dictionaries share a background of ordinary text; the toxic one
also holds the fragments that occur mainly in toxic training texts. The
whole text is cut into short overlapping windows and each is compressed with
both dictionaries. The toxic dictionary saves bytes only where the window
resembles toxic text. A logistic regression, fitted on training texts that the
dictionaries haven't seen, turns the savings (largest, three largest, mean,
share of marked windows) into a probability. Of several sizes of the toxic
dictionary, the one that explains the labels of those texts best is kept.

Learning uses a bounded sample of labelled rows (``per_class`` of each label);
scoring reads every whole text in one pass over the data without a shuffle.

Defined cases: a NULL, empty or blank text has one empty window; without
training texts of both classes every score is the share of toxic texts in the
sample (0 without any); repeated rows score alike; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm.common import text_bytes
from energy_rules.llm.learning import fit_logistic, labelled_sample, sigmoid

PER_CLASS = 2500
WINDOW = 64
STEP = 52
FRAGMENT_BYTES = (600, 1200, 2400, 4800, 9600)
BACKGROUND_BYTES = 60_000
_MARKED = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and the calibration of the savings."""

    toxic: bytes
    ordinary: bytes
    centre: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()
    share: float = 0.0


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=16, chain_log=16, search_log=5, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary or b"\n", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


@lru_cache(maxsize=4)
def _compressors(toxic: bytes, ordinary: bytes):
    return _compressor(toxic).compress, _compressor(ordinary).compress


def _running(text: bytes) -> bytes:
    """The text in lower case, with single blanks between and around its words."""
    return b" " + b" ".join(text.lower().split()) + b" "


def savings(text: bytes, model: ToxicityModel) -> list[float]:
    """What the toxic dictionary saves over the ordinary one, summarised over the text's windows."""
    toxic, ordinary = _compressors(model.toxic, model.ordinary)
    content = _running(text)
    saved = sorted(
        (len(ordinary(w)) - len(toxic(w)) for i in range(0, max(1, len(content) - WINDOW + STEP), STEP)
         if (w := content[i:i + WINDOW]) is not None),
        reverse=True,
    )
    n = len(saved)
    total = sum(saved)
    return [saved[0], sum(saved[:3]), total / n, sum(s >= _MARKED for s in saved) / n, total / n**0.5, log(n)]


def _fragments(text: bytes) -> set[bytes]:
    """What a dictionary can hold of a text: beginnings of words, with the blank before them, and neighbouring words."""
    words = text.lower().split()
    parts = {w[:k] for word in set(words) for w in [b" " + word + b" "] for k in range(5, min(len(w), 14) + 1)}
    return parts | {b" %b %b " % pair for pair in zip(words, words[1:]) if len(pair[0]) + len(pair[1]) < WINDOW // 2}


def _dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> list[tuple[bytes, bytes]]:
    """A toxic and an ordinary dictionary for each of :data:`FRAGMENT_BYTES`."""
    counts = [Counter(), Counter()]
    for count, texts in zip(counts, (ordinary, toxic)):
        for text in texts:
            count.update(_fragments(text))
    scored = []
    for fragment, c in counts[1].items():
        odds = ((c + 0.5) / (len(toxic) + 1)) / ((counts[0][fragment] + 0.5) / (len(ordinary) + 1))
        if c >= 3 and odds > 4:
            scored.append((-c * log(odds), len(fragment), fragment))
    each = BACKGROUND_BYTES // max(1, min(len(ordinary), 100))
    background = b" ".join(_running(t)[:each] for t in ordinary[:100])
    found: list[tuple[bytes, bytes]] = []
    chosen: list[bytes] = []
    joined, size = b"", 0
    for _, _, fragment in sorted(scored):
        while len(found) < len(FRAGMENT_BYTES) and size >= FRAGMENT_BYTES[len(found)]:
            found.append((_joined(chosen, background), background))
        if len(found) == len(FRAGMENT_BYTES):
            return found
        if fragment not in joined:
            chosen.append(fragment)
            joined += fragment + b"\n"
            size += len(fragment)
    return [*found, (_joined(chosen, background), background)]


def _joined(chosen: list[bytes], background: bytes) -> bytes:
    """The best fragments next to the background, since nearer matches cost fewer bytes."""
    return b"\n".join(reversed(chosen)) + b"\n" + background


def train(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Fit dictionaries on two thirds of the texts and their size and calibration on the rest."""
    share = sum(labels) / len(labels) if labels else 0.0
    parts: list[list[tuple[bytes, int]]] = [[], []]
    seen = Counter()
    for text, label in zip(texts, labels):
        parts[seen[label] % 3 == 2].append((text, label))
        seen[label] += 1
    fitted, rest = parts
    if {y for _, y in fitted} != {0, 1} or {y for _, y in rest} != {0, 1}:
        return ToxicityModel(b"", b"", share=share)
    y = np.array([y for _, y in rest], float)
    best, least = None, np.inf
    for toxic, ordinary in _dictionaries([t for t, y in fitted if y], [t for t, y in fitted if not y]):
        model = ToxicityModel(toxic, ordinary, share=share)
        x = np.array([savings(t, model) for t, _ in rest], float)
        centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        model = replace(model, centre=tuple(centre), scale=tuple(scale), weights=tuple(fit_logistic((x - centre) / scale, y)))
        p = np.clip(_probability(x, model), 1e-9, 1 - 1e-9)
        loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
        if loss < least:
            best, least = model, loss
    return best


def _probability(x: np.ndarray, model: ToxicityModel) -> np.ndarray:
    z = (x - np.array(model.centre)) / np.array(model.scale)
    return sigmoid(z @ np.array(model.weights[:-1]) + model.weights[-1])


def score(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic."""
    if not model.weights:
        return np.full(len(texts), model.share)
    return _probability(np.array([savings(t, model) for t in texts], float).reshape(len(texts), -1), model)


def toxicity_scores(docs: DataFrame, labels: DataFrame, allowed: Column, per_class: int = PER_CLASS) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``; ``labels`` has ``doc_id`` and ``toxic``.

    Labels are learnt only from rows for which ``allowed`` holds.
    """
    sample = labelled_sample(docs, labels, "toxic", allowed, per_class)
    rows = sample.select("doc_id", text_bytes().alias("text"), "label").toArrow().sort_by("doc_id").to_pydict()
    shared = docs.sparkSession.sparkContext.broadcast(train(rows["text"], rows["label"]))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score([t.as_py() for t in texts], shared.value), pa.float64())

    return docs.select("doc_id", toxicity(text_bytes()).alias("score"))
