"""Each job against its expected-result SQL, row for row, on the small and the dirty tables."""

import pytest

from conftest import assert_same_rows, data_dir
from energy_rules.plans import app_jobs, app_sql, table_jobs, table_sql

CASES = [
    ("app_cohort", app_jobs.app_cohort_job, app_sql.APP_COHORT_SQL),
    ("app_features", app_jobs.app_features_job, app_sql.APP_FEATURES_SQL),
    ("quantile_cuts", app_jobs.quantile_cuts_job, app_sql.QUANTILE_CUTS_SQL),
    ("quantile_population_sizes", app_jobs.quantile_population_sizes_job, app_sql.QUANTILE_POPULATION_SIZES_SQL),
    ("build_baskets", app_jobs.build_baskets_job, app_sql.BUILD_BASKETS_SQL),
    ("encode_features", app_jobs.encode_features_job, app_sql.ENCODE_FEATURES_SQL),
    ("feature_item_counts", app_jobs.feature_item_counts_job, app_sql.FEATURE_ITEM_COUNTS_SQL),
    ("bin_edges", app_jobs.bin_edges_job, app_sql.BIN_EDGES_SQL),
    ("frequent_itemsets", app_jobs.frequent_itemsets_job, app_sql.FREQUENT_ITEMSETS_SQL),
    ("association_rules", app_jobs.association_rules_job, app_sql.ASSOCIATION_RULES_SQL),
    ("target_rules", app_jobs.target_rules_job, app_sql.TARGET_RULES_SQL),
    ("app_drain_rules", app_jobs.app_drain_rules_job, app_sql.APP_DRAIN_RULES_SQL),
    ("mine_recent_app_rules", app_jobs.mine_recent_app_rules_job, app_sql.MINE_RECENT_APP_RULES_SQL),
    ("load_device_samples", table_jobs.load_device_samples_job, table_sql.LOAD_DEVICE_SAMPLES_SQL),
    ("write_rates_by_day", table_jobs.write_rates_by_day_job, table_sql.WRITE_RATES_BY_DAY_SQL),
    ("recent_rates", table_jobs.recent_rates_job, table_sql.RECENT_RATES_SQL),
    ("pairs_to_rates", table_jobs.pairs_to_rates_job, table_sql.PAIRS_TO_RATES_SQL),
    ("samples_to_rates", table_jobs.samples_to_rates_job, table_sql.SAMPLES_TO_RATES_SQL),
    ("samples_to_recent_rates", table_jobs.samples_to_recent_rates_job, table_sql.SAMPLES_TO_RECENT_RATES_SQL),
    ("attach_registrations", table_jobs.attach_registrations_job, table_sql.ATTACH_REGISTRATIONS_SQL),
    ("pair_rate_quality", table_jobs.pair_rate_quality_job, table_sql.PAIR_RATE_QUALITY_SQL),
    ("app_counts_json", table_jobs.app_counts_json_job, table_sql.APP_COUNTS_JSON_SQL),
    ("app_stats_tsv", table_jobs.app_stats_tsv_job, table_sql.APP_STATS_TSV_SQL),
    ("recent_app_stats", table_jobs.recent_app_stats_job, table_sql.RECENT_APP_STATS_SQL),
    ("parse_feature_lines", table_jobs.parse_feature_lines_job, table_sql.PARSE_FEATURE_LINES_SQL),
    ("quarantine_feature_lines", table_jobs.quarantine_feature_lines_job, table_sql.QUARANTINE_FEATURE_LINES_SQL),
    ("resolve_mining_requests", table_jobs.resolve_mining_requests_job, table_sql.RESOLVE_MINING_REQUESTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, duck, folder, name, job, sql):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), duck(tables).sql(sql))
