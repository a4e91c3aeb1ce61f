"""Token files, clusters and Merkle proofs on small made-up rows, against plain Python versions."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from energy_rules.llm import centroids, merkle, perfect_hash, queries, token_files
from energy_rules.llm.common import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, node string, shard string"


def made_up_documents(spark, n=300):
    """Random texts, with NULLs, blanks, odd white space, special strings, a very long one and repeated rows."""
    made_up = random.Random(5)
    texts = [" ".join("".join(made_up.choices("abcdé'1.", k=made_up.randint(1, 9))) for _ in range(made_up.randint(1, 40))) for _ in range(n)]
    texts += [None, "", " ", "  two  spaces \n\n x", " lead", "<|endoftext|> a <|endoftext|>", "don't 's  'll", "a\n b", "漢字" * 3000, "long word " * 20_000]
    rows = [(i * 3 - 50, t, made_up.choice(["en", "de", "fr", None]), made_up.choice(["s", None]), made_up.choice([len(t or ""), None]), "x", "y", "z")
            for i, t in enumerate(texts)]
    rows += [(7, "copy", "en", "s", 4, "x", "y", "z")] * 40 + [(None, "no id", "en", None, 1, "x", "y", "z"), (None, None, None, None, None, "x", "y", "z")]
    made_up.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_gives_every_key_its_own_slot(n):
    made_up = np.random.default_rng(n)
    keys, more = np.arange(n) * 7 - 100, made_up.integers(0, 3, n)
    levels = perfect_hash.build(keys, more)
    assert sorted(perfect_hash.slots(levels, keys, more)) == list(range(n))
    assert len(set(perfect_hash.fingerprints(keys, more))) >= n - 2


def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_token_files_return_what_the_tokenizer_gives(spark):
    docs, path = made_up_documents(spark), new_folder(spark)
    tokenizer = Tokenizer.from_str(tokenizer_json())
    token_files.write_token_files(docs, tokenizer_json(), path, shard_bytes=50_000)
    written = token_files.documents_in(spark, path)
    found = sorted(token_files.read_token_files(spark, path, written).collect(), key=lambda r: r["start"])
    expected = Counter(
        (r["doc_id"], tuple(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0])) for r in docs.collect()
    )
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == expected
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    ids = [-math.inf if r["doc_id"] is None else r["doc_id"] for r in found]
    assert ids == sorted(ids)
    assert [r["nth"] for r in found if r["doc_id"] == 7] == list(range(41))
    assert written.select("shard").distinct().count() > 3


def test_token_files_find_single_keys_and_no_unknown_ones(spark):
    path = new_folder(spark)
    token_files.write_token_files(spark.createDataFrame([(1, "one"), (5, "five six")], "doc_id long, text string"), tokenizer_json(), path)
    asked = spark.createDataFrame([(5, 0), (5, 0), (5, 1), (2, 0), (None, 0)], "doc_id long, nth long")
    assert [r["doc_id"] for r in token_files.read_token_files(spark, path, asked).collect()] == [5]


def test_token_files_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.write_token_ids(spark, str(tmp_path)).count() == 0


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, sha(f"3:{r[0]}"), r[1]))
    centres = [v for _, v in order[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centres)]
    found = [(i, *near(v)) for i, v in kept]
    inertia = Counter()
    for _, d, c in found:
        inertia[c] += d
    return Counter((i, c, d, inertia[c], sum(inertia.values()), sha(",".join(map(str, centres[c])))) for i, d, c in found)


@pytest.mark.parametrize("n", [0, 3, 90])
def test_clusters_equal_plain_kmeans(spark, tmp_path, n):
    made_up = random.Random(n)
    rows = [(i, [made_up.gauss(i % 5 / 3, 0.2) for _ in range(64)]) for i in range(n)]
    if n > 3:
        rows += rows[:20] + [(None, [0.25] * 64), (900, None), (901, []), (902, [0.1] * 63), (903, [None] + [0.1] * 63), (904, [math.nan] * 64),
                             (905, [math.inf] * 64), (906, [-0.0] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert Counter(map(tuple, queries.cluster_embeddings(spark, str(tmp_path)).collect())) == plain_clusters(rows)


def test_clusters_bound_huge_components(spark):
    rows = [(1, [3.4e38] * 64), (2, [-3.4e38] * 64), (3, [3.3e38] * 64)]
    found = centroids.centroid_clusters(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), clusters=1, rounds=1).collect()
    assert len(found) == 3 and all(r["distance"] > 0 for r in found)


def plain_proofs(rows):
    """The root, proof and folded root of every row, level by level."""
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def leaf(r, n_chars):
        return sha(*map(field, (r["doc_id"], r["source"], r["lang"], n_chars, r["text"])))

    def levels(hashes):
        built = [hashes]
        while len(built[-1]) > 1:
            built.append([sha(*built[-1][i : i + 2]) for i in range(0, len(built[-1]), 2)])
        return built

    def order(r):
        return r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["n_chars"])

    groups = [list(g) for _, g in groupby(sorted(rows, key=order), key=lambda r: r["lang"])]
    trees = [levels([leaf(r, r["n_chars"]) for r in g]) for g in groups]
    top = levels([t[-1][0] for t in trees]) if trees else []
    for number, (group, tree) in enumerate(zip(groups, trees)):
        for place, r in enumerate(group):
            altered = r["n_chars"] is not None and r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0
            folded, proof = leaf(r, r["n_chars"] + 1 if altered else r["n_chars"]), ""
            for built, at in ((tree, place), (top, number)):
                for level in built[:-1]:
                    sibling = level[at ^ 1] if at ^ 1 < len(level) else ""
                    folded, proof, at = sha(sibling, folded) if at % 2 else sha(folded, sibling), proof + sibling, at // 2
            yield r["doc_id"], tree[0][place], tree[-1][0], top[-1][0], sha(proof), folded, folded == top[-1][0]


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_proofs_equal_a_plain_tree(spark, tmp_path, rows):
    docs = made_up_documents(spark) if rows == 300 else made_up_documents(spark).where("doc_id = 10").limit(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.prove_documents(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, found)) == Counter(plain_proofs(docs.collect()))
    assert len({r["verified"] for r in found}) == min(rows, 2)


def test_proofs_do_not_depend_on_the_size_of_blocks(spark):
    docs = made_up_documents(spark).withColumn("leaf", merkle.document_hash()).withColumn("claimed", F.col("leaf"))
    small, large = (Counter(map(tuple, merkle.proofs(docs, step).collect())) for step in (2, 8))
    assert small == large and all(r[-1] for r in small)
