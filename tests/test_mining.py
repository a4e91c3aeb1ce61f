"""Itemsets, rules, pruning and ranking on small hand-made baskets, against brute force."""

import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from energy_rules.operators.mining import (
    association_rules,
    fpgrowth_itemsets,
    grouped_itemsets,
    pack,
    prune_rules,
    rank_rules,
    target_rules,
)

EIGHT = (
    [["rate=q4", "cpu=q4", "netType=wifi"]] * 2
    + [["rate=q4", "cpu=q4", "netType=mobile"]] * 2
    + [["rate=q1", "cpu=q1", "netType=wifi"]] * 2
    + [["rate=q1", "cpu=q1", "netType=mobile"]]
    + [["rate=q4", "cpu=q1", "netType=mobile"]]
)


def basket_df(spark, baskets):
    return spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "sample_id long, items array<string>")


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = max(1, math.ceil(min_support * n))
    counts = Counter()
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {c: f for c, f in counts.items() if f >= need}


def brute_rules(baskets, min_support, min_conf):
    sets = brute_itemsets(baskets, min_support)
    out = {}
    for s, f in sets.items():
        if len(s) < 2:
            continue
        for x in s:
            ant = tuple(i for i in s if i != x)
            conf = f / sets[ant]
            if conf >= min_conf:
                out[(ant, x)] = conf
    return out


def brute_prune(rules):
    kept = {}
    for (ant, c), conf in rules.items():
        dominated = any(
            c2 == c and conf2 == conf and len(a2) < len(ant) and set(a2) <= set(ant)
            for (a2, c2), conf2 in rules.items()
        )
        if not dominated:
            kept[(ant, c)] = conf
    return kept


def test_eight_basket_case(spark):
    itemsets, n, _ = fpgrowth_itemsets(basket_df(spark, EIGHT), 0.25)
    assert n == 8 and itemsets.count() == 18
    rules = association_rules(itemsets, n, 0.5)
    assert rules.count() == 26
    target = target_rules(rules).select("antecedent", "consequent", "confidence")
    assert target.count() == 8
    ranked = rank_rules(prune_rules(target)).orderBy("position").collect()
    got = [(tuple(r["antecedent"]), r["consequent"], r["confidence"]) for r in ranked]
    assert got == [
        (("cpu=q1", "netType=wifi"), "rate=q1", 1.0),
        (("cpu=q4",), "rate=q4", 1.0),
        (("cpu=q1",), "rate=q1", 0.75),
        (("netType=mobile",), "rate=q4", 0.75),
        (("netType=wifi",), "rate=q1", 0.5),
        (("netType=wifi",), "rate=q4", 0.5),
    ]


def test_support_threshold_is_ceil_in_doubles(spark):
    # 7 of 100 baskets at support 0.07 needs ceil(7.000000000000001) = 8.
    baskets = [["a=1"]] * 7 + [["b=1"]] * 93
    itemsets, _, _ = fpgrowth_itemsets(basket_df(spark, baskets), 0.07)
    assert [r["items"] for r in itemsets.collect()] == [["b=1"]]


def _random_baskets(seed, n):
    rnd = random.Random(seed)
    features = [("rate", 4), ("cpu", 3), ("net", 3), ("screen", 2)]
    out = []
    for _ in range(n):
        b = []
        for name, values in features:
            if rnd.random() < 0.85:
                b.append(f"{name}=q{rnd.randint(1, values)}")
        out.append(b)
    return out


def test_fpgrowth_and_grouped_miner_match_brute_force(spark):
    groups = {"g1": _random_baskets(1, 120), "g2": _random_baskets(2, 60) + [[]] * 5}
    for support in (0.05, 0.2):
        for g, baskets in groups.items():
            expected = brute_itemsets(baskets, support)
            fp, n, _ = fpgrowth_itemsets(basket_df(spark, baskets), support)
            assert n == len(baskets)
            assert {tuple(r["items"]): r["freq"] for r in fp.collect()} == expected
        rows = []
        for g, baskets in groups.items():
            for b in baskets:
                cols = {p.split("=")[0]: p for p in b}
                rows.append((g, cols.get("rate"), cols.get("cpu"), cols.get("net"), cols.get("screen")))
        df = spark.createDataFrame(rows, "g string, i0 string, i1 string, i2 string, i3 string")
        got = grouped_itemsets(df, ["g"], ["i0", "i1", "i2", "i3"], support).collect()
        for g, baskets in groups.items():
            mine = {tuple(r["items"]): r["freq"] for r in got if r["g"] == g}
            assert mine == brute_itemsets(baskets, support), (g, support)
            assert {r["n"] for r in got if r["g"] == g} == {len(baskets)}


def test_groups_mined_in_slices_keep_exact_counts(spark):
    odd = "cpu=\x1f1\x1e0"  # made up: an item holding the signs that separate items
    baskets = [b + ([odd] if i % 3 else []) for i, b in enumerate(_random_baskets(5, 90))]
    rows = [("g", *[next((x for x in b if x.startswith(name) and x != odd), None) for name in ("rate", "cpu", "net", "screen")],
             odd if odd in b else None) for b in baskets]
    df = spark.createDataFrame(rows, "g string, i0 string, i1 string, i2 string, i3 string, i4 string")
    for support in (0.0, 0.08):
        got = grouped_itemsets(df, ["g"], ["i0", "i1", "i2", "i3", "i4"], support, slice_rows=20).collect()
        assert {tuple(r["items"]): r["freq"] for r in got} == brute_itemsets(baskets, support)
        assert len({tuple(r["items"]) for r in got}) == len(got)


def test_slices_are_mined_only_once_where_one_basket_is_enough(spark, monkeypatch):
    baskets = _random_baskets(3, 60)
    df = spark.createDataFrame([("g", *[next((x for x in b if x.startswith(name)), None) for name in ("rate", "cpu", "net")]) for b in baskets],
                               "g string, i0 string, i1 string, i2 string")
    monkeypatch.setattr(type(df.groupBy("g")), "cogroup", None)  # a second pass would call it
    got = grouped_itemsets(df, ["g"], ["i0", "i1", "i2"], 0.0, slice_rows=20).collect()
    expected = brute_itemsets([[x for x in b if not x.startswith("screen")] for b in baskets], 0.0)
    assert {tuple(r["items"]): r["freq"] for r in got} == expected and len(got) == len(expected)


def test_items_packed_in_numbers_are_mined_like_items_in_texts(spark):
    known = [[f"{name}=q{i}" for i in range(1, n + 1)] for name, n in (("rate", 4), ("cpu", 3))]
    baskets = _random_baskets(11, 90)
    rows = []
    for b in baskets:
        item = {x.split("=")[0]: x for x in b}
        rows.append(("g", *[items.index(item[name]) + 1 if name in item else 0 for name, items in zip(("rate", "cpu"), known)],
                     item.get("net"), item.get("screen")))
    df = spark.createDataFrame(rows, "g string, rate int, cpu int, net string, screen string")
    for slice_rows in (20, 1000):
        got = grouped_itemsets(df, ["g"], ["net", "screen"], 0.05, slice_rows, pack([F.col("rate"), F.col("cpu")]), known).collect()
        assert {tuple(r["items"]): r["freq"] for r in got} == brute_itemsets(baskets, 0.05)


def test_rules_and_pruning_match_brute_force(spark):
    baskets = _random_baskets(7, 150)
    fp, n, _ = fpgrowth_itemsets(basket_df(spark, baskets), 0.03)
    rules = association_rules(fp, n, 0.3)
    got = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules.collect()}
    expected = brute_rules(baskets, 0.03, 0.3)
    assert got == expected
    target = target_rules(rules).select("antecedent", "consequent", "confidence")
    pruned = prune_rules(target)
    got_pruned = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in pruned.collect()}
    exp_target = {k: v for k, v in expected.items() if k[1].startswith("rate=")}
    assert got_pruned == brute_prune(exp_target)
    # Pruning twice changes nothing.
    again = {(tuple(r["antecedent"]), r["consequent"]) for r in prune_rules(pruned).collect()}
    assert again == set(got_pruned)


def test_ranking_orders_by_confidence_then_consequent_then_antecedent(spark):
    rules = spark.createDataFrame(
        [(["b"], "rate=q1", 0.5), (["a", "b"], "rate=q1", 0.5), (["a"], "rate=q1", 0.5), (["z"], "rate=q2", 0.9),
         (["a"], "rate=q0", 0.5)],
        "antecedent array<string>, consequent string, confidence double",
    )
    order = [(r["antecedent"], r["consequent"]) for r in rank_rules(rules).orderBy("position").collect()]
    assert order == [(["z"], "rate=q2"), (["a"], "rate=q0"), (["a"], "rate=q1"), (["a", "b"], "rate=q1"), (["b"], "rate=q1")]


def test_empty_input_mines_nothing(spark):
    itemsets, n, _ = fpgrowth_itemsets(basket_df(spark, []), 0.01)
    assert n == 0 and itemsets.count() == 0
    assert association_rules(itemsets, n, 0.5).count() == 0
    assert F is not None
