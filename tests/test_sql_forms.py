"""Check that each query with a SQL equivalent matches the DuckDB result for that SQL."""

import pytest

from claimlens.queries import (
    cleaning,
    cleaning_sql,
    detection,
    detection_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    mining,
    mining_sql,
    profiles,
    profiles_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    validation,
    validation_sql,
)
from tests.support import assert_same_rows, run_queries, run_sql

SQL_EQUIVALENTS = {
    cleaning.clean_claims_export: cleaning_sql.CLEANED_CLAIMS,
    cleaning.publish_claims_by_month: cleaning_sql.MONTHLY_TOTALS,
    cleaning.audit_raw_claims: cleaning_sql.RAW_CLAIMS_AUDIT,
    cleaning.rejected_claim_rows: cleaning_sql.REJECTED_ROWS,
    cleaning.cleaning_reconciliation: cleaning_sql.RECONCILIATION,
    cleaning.repeated_claim_ids: cleaning_sql.REPEATED_CLAIM_IDS,
    cleaning.payment_range_counts: cleaning_sql.PAYMENT_RANGE_COUNTS,
    cleaning.diagnosis_frequency: cleaning_sql.DIAGNOSIS_FREQUENCY,
    cleaning.provider_claim_counts: cleaning_sql.PROVIDER_CLAIM_COUNTS,
    detection.ecod_scores: detection_sql.ECOD_SCORES,
    detection.ecod_flag_reasons: detection_sql.ECOD_FLAG_REASONS,
    features.claim_features: features_sql.LABELLED_FEATURES,
    features.raw_claims_to_features: features_sql.RAW_CLAIM_FEATURES,
    features.refresh_features_incrementally: features_sql.LABELLED_FEATURES,
    features.drg_peer_profile: features_sql.DRG_PEER_PROFILE,
    features.peer_zscores_assigned_drgs: features_sql.ASSIGNED_DRG_ZSCORES,
    features.physician_pair_table: features_sql.PHYSICIAN_PAIRS,
    features.duplicate_billing_pairs: features_sql.DUPLICATE_PAIRS,
    features.duplicate_billing_links: features_sql.DUPLICATE_LINKS,
    features.duplicate_billing_episodes: features_sql.DUPLICATE_EPISODES,
    features.scaled_feature_matrix: features_sql.SCALED_FEATURES,
    features.flag_top_daily_payments: features_sql.TOP_DAILY_PAYMENTS,
    features.overlapping_stays: features_sql.OVERLAPPING_STAYS,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    loading.load_export_files: loading_sql.LOADED_CLAIMS,
    loading.audit_export_files: loading_sql.EXPORT_FILES_AUDIT,
    loading.upsert_claim_feed: loading_sql.CURRENT_CLAIMS,
    mining.association_rule_report: mining_sql.ASSOCIATION_RULES,
    mining.export_files_to_rules: mining_sql.EXPORT_FILE_RULES,
    mining.claim_baskets: mining_sql.CLAIM_BASKETS,
    mining.payment_stay_buckets: mining_sql.PAYMENT_STAY_BUCKETS,
    mining.basket_summary: mining_sql.BASKET_SUMMARY,
    mining.frequent_itemsets: mining_sql.FREQUENT_ITEMSETS,
    mining.top_rules: mining_sql.TOP_RULES,
    mining.rule_threshold_sweep: mining_sql.RULE_THRESHOLD_SWEEP,
    mining.high_payment_rule_claims: mining_sql.HIGH_PAYMENT_RULE_CLAIMS,
    mining.recheck_rules_on_feed: mining_sql.RULES_RECHECKED_ON_FEED,
    profiles.payment_band_shares: profiles_sql.PAYMENT_BANDS,
    profiles.physician_roles: profiles_sql.PHYSICIAN_ROLES,
    profiles.physician_overlap: profiles_sql.PHYSICIAN_OVERLAP,
    profiles.claims_in_history_order: profiles_sql.HISTORY_ORDER,
    profiles.top_payment_outliers: profiles_sql.TOP_PAYMENT_OUTLIERS,
    profiles.provider_peak_days: profiles_sql.PROVIDER_PEAK_DAYS,
    profiles.provider_payment_excess: profiles_sql.PROVIDER_PAYMENT_EXCESS,
    profiles.physician_ring_groups: profiles_sql.PHYSICIAN_RINGS,
    profiles.physician_triangles: profiles_sql.PHYSICIAN_TRIANGLES,
    steps.drop_negative_claims: steps_sql.UNREVERSED_ROWS,
    steps.drop_all_blank: steps_sql.ROWS_WITH_PHYSICIAN,
    steps.fill_blank_nominals: steps_sql.FILLED_ROWS,
    steps.payment_zscore: steps_sql.PAYMENT_ZSCORES,
    steps.los_zscore: steps_sql.STAY_ZSCORES,
    steps.provider_velocity: steps_sql.PROVIDER_VELOCITY,
    steps.pair_concentration: steps_sql.PAIR_CONCENTRATION,
    steps.duplicate_billing: steps_sql.DUPLICATE_COUNTS,
    steps.payment_quartiles: steps_sql.CLAIM_BUCKETS,
    steps.rules_by_lift: mining_sql.RANKED_RULES,
    steps.known_physicians: steps_sql.KNOWN_PHYSICIANS,
    steps.physicians_in_both_roles: steps_sql.PHYSICIANS_IN_BOTH_ROLES,
    steps.physicians_in_one_role: steps_sql.PHYSICIANS_IN_ONE_ROLE,
    streams.stream_export_file_ingest: loading_sql.LOADED_CLAIMS,
    streams.stream_clean_claims: cleaning_sql.CLEANED_CLAIMS,
    streams.stream_intake_audit: streams_sql.INTAKE_AUDIT,
    streams.stream_provider_velocity: streams_sql.FEED_PROVIDER_VELOCITY,
    streams.stream_duplicate_billing: streams_sql.DUPLICATE_ALERTS,
    streams.stream_pair_concentration: streams_sql.FEED_PHYSICIAN_PAIRS,
    streams.stream_drg_peer_stats: streams_sql.FEED_PEER_PROFILE,
    streams.stream_payment_alerts: streams_sql.PAYMENT_ALERTS,
    validation.single_feature_validation: validation_sql.SINGLE_FEATURE_VALIDATION,
    validation.contamination_sweep: validation_sql.CONTAMINATION_SWEEP,
}

# The queries whose plans change when a lookup is too large to broadcast.
LOOKUP_QUERIES = [
    cleaning.cleaning_reconciliation,
    cleaning.repeated_claim_ids,
    steps.drop_negative_claims,
    features.claim_features,
    features.duplicate_billing_pairs,
    features.duplicate_billing_episodes,
    features.overlapping_stays,
    detection.ecod_flag_reasons,
    mining.high_payment_rule_claims,
    mining.recheck_rules_on_feed,
    profiles.physician_triangles,
]

# One query per micro-batch merge strategy.
MICRO_BATCH_QUERIES = [
    loading.upsert_claim_feed,
    streams.stream_clean_claims,
    streams.stream_duplicate_billing,
    streams.stream_drg_peer_stats,
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with run_queries(spark, SQL_EQUIVALENTS, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(query, results, data_dir):
    assert_same_rows(results[query].result(), run_sql(SQL_EQUIVALENTS[query], data_dir))


def test_results_do_not_depend_on_broadcasts(spark, awkward_dir, without_broadcasts):
    with run_queries(spark, LOOKUP_QUERIES, awkward_dir) as futures:
        for query, future in futures.items():
            assert_same_rows(
                future.result(), run_sql(SQL_EQUIVALENTS[query], awkward_dir)
            )


def test_results_do_not_depend_on_batch_merge_frequency(
    spark, awkward_dir, frequent_merges
):
    with run_queries(spark, MICRO_BATCH_QUERIES, awkward_dir) as futures:
        for query, future in futures.items():
            assert_same_rows(
                future.result(), run_sql(SQL_EQUIVALENTS[query], awkward_dir)
            )
