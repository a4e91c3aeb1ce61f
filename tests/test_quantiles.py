"""Exact and approximate cut points against brute force, with ties, NaN, NULL and empty populations."""

import math
import random

from energy_rules.functions.features import Interval, NumericFeature
from energy_rules.operators.quantiles import fit_cuts, population_sizes

SPEC = (
    NumericFeature("x", "x", 4, Interval(0.0, 100.0)),
    NumericFeature("y", "y", 3, Interval()),
)


def brute(values, buckets):
    vals = sorted(values)
    n = len(vals)
    if n == 0:
        return []
    return [vals[math.ceil(((1.0 / buckets) * i) * n) - 1] for i in range(1, buckets)]


def _data(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = rnd.choice([rnd.uniform(-10, 110), float(rnd.randint(0, 5)), None, math.nan])
        y = rnd.choice([rnd.gauss(0, 1), 1.0, math.inf, None, math.nan])
        rows.append((i % 3, x, y))
    return rows


def _valid_x(v):
    return v is not None and not math.isnan(v) and 0 <= v <= 100


def _valid_y(v):
    return v is not None and not math.isnan(v)


def test_exact_cuts_match_brute_force_per_group(spark):
    rows = _data(3, 900)
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {(r["g"], r["feature"]): r["cuts"] for r in fit_cuts(df, SPEC, ["g"], exact=True).collect()}
    for g in range(3):
        xs = [r[1] for r in rows if r[0] == g and _valid_x(r[1])]
        ys = [r[2] for r in rows if r[0] == g and _valid_y(r[2])]
        assert got[(g, "x")] == brute(xs, 4)
        assert got[(g, "y")] == brute(ys, 3)


def test_exact_cuts_with_a_tiny_sketch_still_exact(spark):
    # A sketch far coarser than the data forces the fallback path for missed brackets.
    rows = _data(5, 600)
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {r["feature"]: r["cuts"] for r in fit_cuts(df, SPEC, exact=True, accuracy=4).collect()}
    assert got["x"] == brute([r[1] for r in rows if _valid_x(r[1])], 4)
    assert got["y"] == brute([r[2] for r in rows if _valid_y(r[2])], 3)


def test_empty_population_gives_empty_cuts(spark):
    df = spark.createDataFrame([(0, -5.0, None), (0, None, math.nan)], "g int, x double, y double")
    got = {r["feature"]: r["cuts"] for r in fit_cuts(df, SPEC, exact=True).collect()}
    assert got == {"x": [], "y": []}
    got = {r["feature"]: r["cuts"] for r in fit_cuts(df, SPEC, exact=False).collect()}
    assert got == {"x": [], "y": []}


def test_approximate_cuts_are_within_rank_error(spark):
    rnd = random.Random(11)
    xs = [float(rnd.randint(0, 100)) for _ in range(5000)]
    df = spark.createDataFrame([(0, x, x) for x in xs], "g int, x double, y double")
    got = {r["feature"]: r["cuts"] for r in fit_cuts(df, SPEC, exact=False, accuracy=100).collect()}
    vals = sorted(xs)
    n = len(vals)
    for i, cut in enumerate(got["x"], start=1):
        target = math.ceil(0.25 * i * n)
        ranks = [k + 1 for k, v in enumerate(vals) if v == cut]
        assert min(abs(r - target) for r in ranks) <= n / 100


def test_population_sizes_add_up(spark):
    rows = _data(9, 300)
    df = spark.createDataFrame(rows, "g int, x double, y double")
    sizes = {r["feature"]: r for r in population_sizes(df, SPEC).collect()}
    for f in ("x", "y"):
        s = sizes[f]
        assert s["valid"] + s["missing"] + s["invalid"] == len(rows)
    assert sizes["x"]["valid"] == sum(1 for r in rows if _valid_x(r[1]))


def test_exact_cuts_on_a_large_tied_population(spark):
    # Many ties and a population far above the sketch accuracy used here.
    rnd = random.Random(21)
    rows = [(0, float(rnd.randint(0, 40)) if rnd.random() < 0.5 else rnd.uniform(0, 100), rnd.gauss(0, 5)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {r["feature"]: r["cuts"] for r in fit_cuts(df, SPEC, exact=True, accuracy=500).collect()}
    assert got["x"] == brute([r[1] for r in rows if _valid_x(r[1])], 4)
    assert got["y"] == brute([r[2] for r in rows], 3)


def test_source_cuts_redo_missed_brackets(spark):
    from energy_rules.plans.app_rules import fit_source_cuts

    rows = _data(13, 2000)
    df = spark.createDataFrame(rows, "g int, x double, y double")
    for accuracy in (4, 10000):
        got = fit_source_cuts(df, exact=True, accuracy=accuracy, features=SPEC)
        assert got["x"] == brute([r[1] for r in rows if _valid_x(r[1])], 4)
        assert got["y"] == brute([r[2] for r in rows if _valid_y(r[2])], 3)


def test_no_task_gets_all_values_of_a_feature(spark):
    df = spark.range(50_000).selectExpr("'a' AS g", "cast(id % 997 AS double) AS x", "cast(id AS double) AS y")
    plan = fit_cuts(df, SPEC, exact=True)._jdf.queryExecution().executedPlan().toString()
    moved = [below for line, below in zip(plan.splitlines(), plan.splitlines()[1:]) if "Exchange" in line]
    # Values are summed or counted before they are moved, and never sent to every task.
    assert moved and not [line for line in moved if "value#" in line and "Aggregate" not in line]
