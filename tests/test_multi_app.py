from collections import defaultdict
from dataclasses import replace
from math import ceil

from conftest import data_dir

from energy_rules.functions.features import DEFAULT_FEATURES, cut_features
from energy_rules.operators.cohort import to_features
from energy_rules.operators.quantiles import population
from energy_rules.plans.app_jobs import app_drain_rules_job, fit_all_cuts_job, mine_app_rules_job
from energy_rules.sources import read_named_table

COLUMNS = ["antecedent", "consequent", "confidence", "position"]


def test_the_report_has_the_exact_cuts_and_the_ranked_rules(spark):
    folder = data_dir("sf0.001")
    report = mine_app_rules_job(spark, folder).first()
    alone = app_drain_rules_job(spark, folder).orderBy("position").collect()
    assert [(r["antecedents"], r["consequents"][0], r["confidence"]) for r in report["rules"]] == [
        (r["antecedent"], r["consequent"], r["confidence"]) for r in alone
    ]


def test_cuts_over_all_rates_lie_at_their_ranks(spark):
    for folder in (data_dir("odd"), data_dir("sf0.01")):
        cuts = {r["feature"]: r["cuts"] for r in fit_all_cuts_job(spark, folder).collect()}
        features = [replace(f, buckets=4) for f in cut_features(DEFAULT_FEATURES)]
        values = defaultdict(list)
        for r in population(to_features(read_named_table(spark, folder, "drain_rates")), features).collect():
            values[r["feature"]].append(r["value"])
        for feature, found in values.items():
            found.sort()
            assert cuts[feature] == [found[ceil(p * len(found)) - 1] for p in (0.25, 0.5, 0.75)], feature
