"""Tests that each insurance report matches the result of its reference SQL query."""

import pytest

from plumbline.insurance import (
    corrections,
    discovery,
    files,
    integrity,
    loads,
    profiles,
    quality_runs,
    reconciliation,
    rule_reports,
    streams,
)
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_REPORT = {
    corrections.corrections_merge_recheck: corrections.CORRECTION_EFFECTS_SQL,
    corrections.stream_corrections: corrections.CORRECTED_CONTACTS_SQL,
    discovery.column_inclusions: discovery.COLUMN_INCLUSIONS_SQL,
    discovery.functional_dependencies: discovery.MINIMAL_DEPENDENCIES_SQL,
    discovery.invalid_value_repairs: discovery.CODE_REPAIRS_SQL,
    discovery.minimal_keys: discovery.MINIMAL_KEYS_SQL,
    discovery.suggest_rules: discovery.SUGGESTED_RULES_SQL,
    files.csv_cell_types: files.CELL_TYPES_SQL,
    files.csv_malformed_lines: files.MALFORMED_LINES_SQL,
    files.csv_schema_drift: files.SCHEMA_DRIFT_SQL,
    files.csv_typed_load: files.TYPED_PAYMENTS_SQL,
    files.profile_csv_folder: files.FILE_PROFILES_SQL,
    files.profile_csv_glob_append: files.APPENDED_FILE_PROFILES_SQL,
    files.profile_feed: files.FEED_PROFILES_SQL,
    files.stream_profile_files: files.FILE_PROFILES_SQL,
    integrity.composite_key_uniqueness: integrity.CLAIM_KEY_UNIQUENESS_SQL,
    integrity.duplicate_contact_clusters: integrity.CONTACT_CLUSTERS_SQL,
    integrity.duplicate_values: integrity.DUPLICATE_CONTACT_VALUES_SQL,
    integrity.join_fanout_audit: integrity.JOIN_FANOUT_SQL,
    integrity.key_conflicts: integrity.CONTACT_VERSIONS_SQL,
    integrity.merge_chain_check: integrity.MERGE_OUTCOMES_SQL,
    integrity.near_duplicate_contacts: integrity.SIMILAR_CONTACTS_SQL,
    integrity.referential_integrity: integrity.REFERENTIAL_INTEGRITY_SQL,
    loads.arrival_timeliness: loads.ARRIVAL_LAGS_SQL,
    loads.breach_episodes: loads.BREACH_EPISODES_SQL,
    loads.daily_metrics_upsert: loads.DAILY_RULE_METRICS_SQL,
    loads.incremental_summary: loads.SUMMARY_HISTORY_SQL,
    loads.invalid_value_register: loads.INVALID_VALUE_HISTORY_SQL,
    loads.load_gate: loads.LOAD_DECISIONS_SQL,
    loads.metric_anomalies: loads.METRIC_ANOMALIES_SQL,
    profiles.profile_correlations: profiles.ANSWER_CORRELATIONS_SQL,
    profiles.profile_drift: profiles.MONTHLY_DRIFT_SQL,
    profiles.profile_histograms: profiles.AMOUNT_BINS_SQL,
    profiles.profile_many_tables: profiles.TABLE_PROFILES_SQL,
    profiles.profile_missing_patterns: profiles.MISSING_PATTERNS_SQL,
    profiles.profile_nested_fields: profiles.ATTACHMENT_FIELDS_SQL,
    profiles.profile_numeric_stats: profiles.MEASURE_STATS_SQL,
    profiles.profile_outliers: profiles.AMOUNT_OUTLIERS_SQL,
    profiles.profile_sql_table: profiles.CLAIMS_PROFILE_SQL,
    profiles.profile_text_hygiene: profiles.TEXT_HYGIENE_SQL,
    profiles.profile_text_shapes: profiles.TEXT_PATTERNS_SQL,
    profiles.profile_top_values: profiles.TOP_CONTACT_VALUES_SQL,
    quality_runs.compare_executions: quality_runs.EXECUTION_COMPARISON_SQL,
    quality_runs.invalid_records: quality_runs.INVALID_CLAIM_VALUES_SQL,
    quality_runs.invalid_records_top: quality_runs.TOP_INVALID_CLAIM_VALUES_SQL,
    quality_runs.quality_run: quality_runs.CONTACT_SUMMARY_SQL,
    quality_runs.quality_run_all_use_cases: quality_runs.USE_CASE_STATUS_SQL,
    quality_runs.quality_run_joined_source: quality_runs.COVER_SUMMARY_SQL,
    quality_runs.quality_run_long_text: quality_runs.DOCUMENT_SUMMARY_SQL,
    quality_runs.quality_run_nested_columns: quality_runs.ATTACHMENT_SUMMARY_SQL,
    quality_runs.quality_run_wide_table: quality_runs.QUOTE_SUMMARY_SQL,
    reconciliation.extraction_differences: reconciliation.EXTRACTION_CHANGES_SQL,
    reconciliation.key_sequence_gaps: reconciliation.SEQUENCE_GAPS_SQL,
    reconciliation.replayed_loads: reconciliation.REDELIVERED_CLAIMS_SQL,
    rule_reports.constraint_verdicts: rule_reports.POLICY_VERDICTS_SQL,
    rule_reports.invalid_count_reconciliation: rule_reports.INVALID_COUNT_GAPS_SQL,
    rule_reports.invalid_rows: rule_reports.FAILING_CLAIMS_SQL,
    rule_reports.metrics_long: rule_reports.CLAIM_METRICS_SQL,
    rule_reports.quarantine_split: rule_reports.CLAIM_DESTINATIONS_SQL,
    rule_reports.rule_change_impact: rule_reports.CHANGED_VERDICTS_SQL,
    rule_reports.rule_cofailure: rule_reports.RULE_PAIRS_SQL,
    rule_reports.scorecard_rollup: rule_reports.SCORECARD_SQL,
    rule_reports.summary_by_segment: rule_reports.BROKER_SUMMARY_SQL,
    streams.stream_duplicate_keys: streams.DUPLICATE_CLAIM_KEYS_SQL,
    streams.stream_invalid_top: streams.TOP_INVALID_CONTACT_VALUES_SQL,
    streams.stream_quarantine: streams.QUARANTINED_CONTACTS_SQL,
    streams.stream_reference_check: streams.EARLY_CLAIMS_SQL,
    streams.stream_summary: streams.ALL_CLAIMS_SUMMARY_SQL,
    streams.stream_window_validity: streams.WINDOW_VALIDITY_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_REPORT, ids=lambda job: job.__name__)
def test_report_matches_reference_sql(spark, data_root, job):
    folder = data_root / "sf0.01"
    assert_matches_sql(job(spark, str(folder)), EXPECTED_SQL_BY_REPORT[job], folder)
