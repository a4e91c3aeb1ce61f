"""Exact token counts of whole texts, however long.

A text of up to one chunk is encoded at once. A longer one is encoded in
overlapping chunks with offsets. Two neighbouring encodings are spliced at a
boundary that both contain and that is proven stable: a single space between
two characters that aren't white space always starts a new piece of the
tokenizer's split, whatever stands around it. When an overlap holds no such
boundary it is widened, in the end to the whole rest of the text, so the
count always equals that of the text encoded as a whole.

Most words recur, so counts of short pieces between stable boundaries are
kept in a bounded cache instead of being encoded again.

Defined cases: a NULL or empty text has 0 bytes and 0 tokens; repeated rows
and ties count alike; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from energy_rules.llm.common import text_of

CHUNK = 65_536
OVERLAP = 256
_CACHED_PIECES = 400_000
_CACHED_LENGTH = 64
#: Texts split into pieces together; the pieces take many times the room of the texts.
_TEXTS_AT_ONCE = 64
_STABLE = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts tokens as ``tokenizer`` gives them, without added begin or end tokens."""

    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        split = [None if len(t) > self.chunk else self._pieces(t) for t in texts]
        known = self.known
        new = list({p for pieces in split if pieces for p in pieces if p not in known})
        found = dict(zip(new, map(len, self.tokenizer.encode_batch(new, add_special_tokens=False))))
        known.update(found)
        counts = [
            self._count_huge(t) if pieces is None else sum(map(known.__getitem__, pieces))
            for t, pieces in zip(texts, split)
        ]
        if len(known) > _CACHED_PIECES:
            known.clear()
        else:
            for piece in new:
                if len(piece) > _CACHED_LENGTH:
                    del known[piece]
        return counts

    @staticmethod
    def _pieces(text: str) -> list[str]:
        first, *rest = _STABLE.split(text)
        return [first, *[" " + r for r in rest]]

    def _encode(self, text: str) -> list[tuple[int, int]]:
        return self.tokenizer.encode(text, add_special_tokens=False).offsets

    def _count_huge(self, text: str) -> int:
        total, start, end = 0, 0, self.chunk
        left = self._encode(text[:end])
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, end - overlap)
                after = min(len(text), end + self.chunk)
                right = self._encode(text[begin:after])
                at = self._common_boundary(text, left, start, right, begin, end)
                if at or begin == start:
                    break
                overlap *= 4
            if at:
                boundary, before = at
                total += before
                skipped = bisect_left(right, boundary - begin, key=lambda o: o[0])
                left = [(a + begin - boundary, b + begin - boundary) for a, b in right[skipped:]]
                start = boundary
            else:
                left = right
            end = after
        return total + len(left)

    @staticmethod
    def _common_boundary(text, left, start, right, begin, end) -> tuple[int, int] | None:
        """The last stable boundary that both encodings have, and the number of left tokens before it."""
        for m in reversed(list(_STABLE.finditer(text, begin, end))):
            if m.start() <= start:
                continue
            ranks = []
            for offsets, origin in ((left, start), (right, begin)):
                k = bisect_left(offsets, m.start() - origin, key=lambda o: o[0])
                if 0 < k < len(offsets) and offsets[k - 1][1] <= m.start() - origin:
                    ranks.append(k)
            if len(ranks) == 2:
                return m.start(), ranks[0]
        return None


@lru_cache(maxsize=4)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(Tokenizer.from_str(definition))


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``docs``.

    ``tokenizer_json`` is the tokenizer's definition, the content of its
    ``.json`` file. ``over_limit`` tells whether there are more than ``limit`` tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for texts in batches:
            counts = []
            for i in range(0, len(texts), _TEXTS_AT_ONCE):
                counts += counter.count(texts.slice(i, _TEXTS_AT_ONCE).to_pylist())
            yield pa.array(counts, pa.int64())

    return docs.select("doc_id", F.octet_length(text_of()).cast("bigint").alias("n_bytes"), count(text_of()).alias("n_tokens")).select(
        "*", (F.col("n_tokens") > limit).alias("over_limit")
    )


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer's ``.json`` file, which only the driver needs to reach."""
    with open(path, encoding="utf-8") as file:
        return file.read()
