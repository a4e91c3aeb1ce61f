"""Token ids of whole texts in binary files, with keyed access to every document.

:func:`write_token_files` makes a folder of three parts:

* ``kind=ids/shard=<n>``: raw little-endian token ids (16 bits each if the
  vocabulary fits, else 32), nothing else, for trainers that map files into
  memory. Every document ends with id 0. Shards and the documents in them
  ascend by ``doc_id``.
* ``kind=keys/shard=<n>``: per document of the shard its id and number of tokens.
* ``index``: a minimal perfect hash of all documents, in partitions of about
  :data:`KEYS_IN_PART`. A document's slot holds a fingerprint of its key, its
  shard and its place there, so that one lookup reads one partition of the
  index and one shard, however many documents there are.

Spark's own writers commit the files on any file system that the cluster
shares, so tasks lost with an executor are repeated. Texts are moved once, by
ranges of ids; a task holds the ids of one shard.

Texts are encoded piece by piece. A space before a character that isn't white
space always starts a new piece of a byte-level tokenizer's split, so pieces
between such spaces have the same ids alone as in their text. Each distinct piece
of a batch is encoded once; texts with other white space after a space are encoded whole.

Defined cases: a NULL or empty text is the end id alone; documents without a
``doc_id`` come first; documents that share an id are told apart by their
number ``nth`` among them (0 for the first) and follow each other in any order;
no documents give an empty folder part and no rows; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from energy_rules.llm import perfect_hash
from energy_rules.llm.common import text_of

SHARD_BYTES = 16 << 20
KEYS_IN_PART = 100_000
_TEXT_AT_ONCE = 4 << 20
_WORDS_JOINED = 256
_GROUPS = 32
_CACHED_PIECES = 500_000
_KEY = np.dtype([("doc_id", "<i8"), ("given", "?"), ("n", "<u4")])
_SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("start", "<u8"), ("n", "<u4")])
_PLACE = "doc_id bigint, nth bigint, shard bigint, offset bigint, start bigint, n_tokens bigint"


class PieceEncoder:
    """Encodes texts with a byte-level ``tokenizer``; ids of recurring pieces are kept."""

    def __init__(self, tokenizer: Tokenizer, width: int):
        self.tokenizer, self.kind = tokenizer, np.dtype(f"<u{width}")
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.starts = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # a leading space
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as bytes."""
        # The first piece has no space before it; a line end in its place keeps it apart from the others.
        marked = pc.binary_join_element_wise("\n", texts, "")
        split = pc.split_pattern(marked, " ")
        words = pc.dictionary_encode(split.flatten())
        trimmed = pc.utf8_ltrim_whitespace(words.dictionary)
        blank = pc.or_(pc.not_equal(trimmed, words.dictionary), pc.equal(trimmed, "")).to_numpy(zero_copy_only=False)
        pieces = pa.array(self._ids(words.dictionary.to_numpy(zero_copy_only=False), blank), pa.binary()).take(words.indices)
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        odd = np.diff(np.concatenate([[0], np.cumsum(blank[words.indices.to_numpy()])])[ends]) != 1
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:][: len(pieces) + 1][ends]
        found = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.tobytes()), pieces.buffers()[2]])
        if odd.any():
            whole = [self._encode(t) for t in texts.filter(pa.array(odd)).to_pylist()]
            found = pc.replace_with_mask(found, pa.array(odd), pa.array(whole, pa.binary()))
        return found

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _ids(self, words: np.ndarray, blank: np.ndarray) -> list[bytes]:
        """The ids of each word after a space; ``blank`` ones are the first of their text after a mark, or belong to odd texts."""
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        known = self.known
        found = list(map(known.get, words))
        for i in np.flatnonzero(blank).tolist():
            found[i] = self._encode(words[i][1:]) if words[i][:1] == "\n" else b""
        new = [i for i, ids in enumerate(found) if ids is None]
        for i in range(0, len(new), _GROUPS * _WORDS_JOINED):  # encodings take many times the room of their ids
            some = new[i : i + _GROUPS * _WORDS_JOINED]
            groups = [some[j : j + _WORDS_JOINED] for j in range(0, len(some), _WORDS_JOINED)]
            encoded = self.tokenizer.encode_batch_fast([" " + " ".join(words[g]) for g in groups], add_special_tokens=False)
            for group, joined in zip(groups, encoded):
                ids = np.array(joined.ids, self.kind)
                starts = np.flatnonzero(self.starts[ids])
                data, at = ids.tobytes(), (np.append(starts, len(ids)) * self.kind.itemsize).tolist()
                # Unless an added token took a space, every word starts with one.
                whole = len(starts) == len(group)
                for n, k in enumerate(group):
                    found[k] = known[words[k]] = data[at[n] : at[n + 1]] if whole else self._encode(" " + words[k])
        return found


@lru_cache(maxsize=2)
def _encoder(definition: str, width: int) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(Tokenizer.from_str(definition), width)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about :data:`_TEXT_AT_ONCE` bytes of text each."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
    begin = 0
    while begin < batch.num_rows:
        limit = (sizes[begin - 1] if begin else 0) + _TEXT_AT_ONCE
        end = max(begin + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every text of ``docs`` (``doc_id`` an integer) into a new folder ``path``.

    ``tokenizer_json`` is the definition of a byte-level tokenizer. A shard holds
    about ``shard_bytes`` of text.
    """
    spark = docs.sparkSession
    width = 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4
    definition = spark.sparkContext.broadcast(tokenizer_json)
    total = docs.agg(F.sum(F.octet_length(text_of()) + 64)).first()[0] or 0
    parts = "kind string, shard bigint, value binary"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, keys = _encoder(definition.value, width), [], []
        for batch in (part for whole in batches for part in _slices(whole)):
            found = encoder.encode(batch.column("text"))
            key = np.zeros(batch.num_rows, _KEY)
            key["doc_id"] = pc.fill_null(batch.column("doc_id"), 0).to_numpy()
            key["given"] = pc.is_valid(batch.column("doc_id")).to_numpy(zero_copy_only=False)
            key["n"] = pc.binary_length(found).to_numpy() // width + 1
            keys.append(key.tobytes())
            ids.append(pc.binary_join(pa.ListArray.from_arrays([0, len(found)], found), bytes(width))[0].as_py())
        # The worker lives on with the tasks that read: let it return its memory.
        encoder.known.clear()
        pa.default_memory_pool().release_unused()
        if keys:  # the writer ends each file with the last document's end id
            shard = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array(["ids", "keys"]), pa.array([shard, shard]), pa.array([bytes(width).join(ids), b"".join(keys)], pa.binary())],
                ["kind", "shard", "value"],
            )

    placed = (
        docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange(max(1, -(-total // shard_bytes)), "doc_id", "row")
        .sortWithinPartitions("doc_id", "row")
    )
    values = placed.select("doc_id", "text").mapInArrow(packed, parts)
    if not total:  # readers find a shard even so
        values = spark.createDataFrame([("ids", 0, b""), ("keys", 0, b"")], parts)
    (
        values.select("kind", "shard", F.col("value").cast("string").alias("value"))
        .write.partitionBy("kind", "shard").option("lineSep", "\0" * width).option("compression", "none").text(path)
    )
    _write_index(spark, path, width)


def _files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/kind={kind}").select(F.col("shard").cast("bigint").alias("shard"), "content")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Number and keys of each shard that holds documents."""
    for batch in batches:
        for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
            if size := len(content.as_py()) // _KEY.itemsize:
                yield shard, np.frombuffer(content.as_py(), _KEY, size)


def _same_as_before(keys: np.ndarray) -> np.ndarray:
    """Whether each document but the first has the id of the one before it."""
    return (keys["doc_id"][1:] == keys["doc_id"][:-1]) & (keys["given"][1:] == keys["given"][:-1])


def documents_in(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, nth, shard, offset, start, n_tokens)`` of every written document, from the lists of keys."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys in _listed(batches):
            changes = np.flatnonzero(~_same_as_before(keys))
            last = len(keys) - (int(changes[-1]) + 1 if len(changes) else 0)
            ends = [int(keys["doc_id"][i]) if keys["given"][i] else None for i in (0, -1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], pa.int64()) for v in (shard, *ends, len(keys), last, int(keys["n"].sum(dtype=np.int64)))],
                ["shard", "first", "final", "docs", "last_run", "tokens"],
            )

    files = _files(spark, path, "keys")
    shape = "shard bigint, first bigint, final bigint, docs bigint, last_run bigint, tokens bigint"
    before, start, run, final = {}, 0, 0, ()
    for s in files.mapInArrow(summed, shape).orderBy("shard").collect():  # one row per shard
        carried = run if (s["first"],) == final else 0
        before[s["shard"]] = (start, carried)
        start += s["tokens"]
        run, final = s["last_run"] + (carried if s["last_run"] == s["docs"] else 0), (s["final"],)
    shared = spark.sparkContext.broadcast(before)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys in _listed(batches):
            start, carried = shared.value[shard]
            at = np.arange(len(keys))
            begins = np.concatenate([[True], ~_same_as_before(keys)])
            run = np.maximum.accumulate(np.where(begins, at, 0))
            offset = np.cumsum(keys["n"], dtype=np.int64) - keys["n"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys["doc_id"], mask=~keys["given"]), pa.array(at - run + np.where(run == 0, carried, 0)),
                 pa.array(np.full(len(keys), shard)), pa.array(offset), pa.array(start + offset), pa.array(keys["n"].astype(np.int64))],
                ["doc_id", "nth", "shard", "offset", "start", "n_tokens"],
            )

    return files.mapInArrow(listed, _PLACE)


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "nth"), parts).alias("part")


def _numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of documents as pairs of integers; a missing id counts its documents downwards from -1."""
    nth = table.column("nth").to_numpy()
    return pc.fill_null(table.column("doc_id"), 0).to_numpy(), np.where(pc.is_null(table.column("doc_id")).to_numpy(), -1 - nth, nth)


def _write_index(spark: SparkSession, path: str, width: int) -> None:
    def indexed(table: pa.Table) -> pa.Table:
        keys = _numbers(table)
        levels = perfect_hash.build(*keys)
        entries = np.zeros(len(table), _SLOT)
        at = perfect_hash.slots(levels, *keys)
        entries["fingerprint"][at] = perfect_hash.fingerprints(*keys)
        for name, column in (("shard", "shard"), ("offset", "offset"), ("start", "start"), ("n", "n_tokens")):
            entries[name][at] = table.column(column).to_numpy()
        return pa.table({
            "part": table.column("part")[:1], "levels": pa.array([levels], pa.list_(pa.binary())),
            "slots": pa.array([entries.tobytes()], pa.binary()),
        })

    documents = documents_in(spark, path)
    parts = -(-documents.count() // KEYS_IN_PART) or 1
    (
        documents.withColumn("part", _part(F.lit(parts))).groupBy("part")
        .applyInArrow(indexed, "part bigint, levels array<binary>, slots binary")
        .withColumns({"parts": F.lit(parts), "width": F.lit(width)}).write.parquet(f"{path}/index")
    )


def read_token_files(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``(doc_id, nth, start, n_tokens, ids)`` of the documents named by ``keys`` (``doc_id``, ``nth``).

    ``start`` is the number of ids of all documents before it, ``ids`` are its ids with
    the end id, as little-endian 32-bit integers. Keys that no document has give no
    row, but for one in four thousand million; repeated keys give one.
    """
    index = spark.read.parquet(f"{path}/index")
    parts, width = index.select("parts", "width").first() or (1, 2)

    def located(asked: pa.Table, index: pa.Table) -> pa.Table:
        if not len(index) or not len(asked):
            return pa.table({c: pa.array([], pa.int64()) for c in ("doc_id", "nth", "shard", "offset", "start", "n_tokens")})
        numbers = _numbers(asked)
        entries = np.frombuffer(index.column("slots")[0].as_py(), _SLOT)
        at = perfect_hash.slots(index.column("levels")[0].as_py(), *numbers)
        known = (at >= 0) & (entries["fingerprint"][at] == perfect_hash.fingerprints(*numbers))
        found, asked = entries[at[known]], asked.filter(pa.array(known))
        return pa.table({
            "doc_id": asked.column("doc_id"), "nth": asked.column("nth"),
            **{c: found[name].astype(np.int64) for c, name in (("shard", "shard"), ("offset", "offset"), ("start", "start"), ("n_tokens", "n"))},
        })

    def read(places: pa.Table, shard: pa.Table) -> pa.Table:
        kept = places.select(["doc_id", "nth", "start", "n_tokens"])
        if not len(places):
            return kept.append_column("ids", pa.array([], pa.binary()))
        ids = np.frombuffer(shard.column("content")[0].as_buffer(), f"<u{width}")
        lengths = places.column("n_tokens").to_numpy()
        found = np.concatenate([ids[a : a + n] for a, n in zip(places.column("offset").to_pylist(), lengths.tolist())]).astype("<u4")
        ends = np.concatenate([[0], np.cumsum(4 * lengths)]).astype(np.int32)
        return kept.append_column("ids", pa.BinaryArray.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(ends), pa.py_buffer(found)]))

    asked = keys.select("doc_id", "nth").distinct().withColumn("part", _part(F.lit(parts)))
    places = asked.groupBy("part").cogroup(index.select("part", "levels", "slots").groupBy("part")).applyInArrow(located, _PLACE)
    return places.groupBy("shard").cogroup(_files(spark, path, "ids").groupBy("shard")).applyInArrow(
        read, "doc_id bigint, nth bigint, start bigint, n_tokens bigint, ids binary"
    )
