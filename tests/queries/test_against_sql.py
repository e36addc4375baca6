"""Compare each query that has a SQL equivalent with its reference SQL, run by DuckDB on the same files."""

import pytest

from cadinho.queries import (
    get_available_queries,
    bronze,
    bronze_sql,
    dashboards,
    dashboards_sql,
    drills,
    drills_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    medallion,
    medallion_sql,
    membership,
    membership_sql,
    quality,
    quality_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_result, run_duckdb_sql

SQL_BY_QUERY = {
    bronze.ingest: bronze_sql.INGESTED_COLUMNS_SQL,
    bronze.ingest_strict: bronze_sql.COMPLETE_RUNS_SQL,
    bronze.run_report: bronze_sql.RUN_REPORT_SQL,
    bronze.append_raw: bronze_sql.RECORD_HISTORY_SQL,
    bronze.plan_rows: bronze_sql.PLAN_ROWS_SQL,
    bronze.scan_audit: bronze_sql.SCAN_AUDIT_SQL,
    bronze.page_quarantine: bronze_sql.REJECTED_RESPONSES_SQL,
    bronze.key_discovery: bronze_sql.KEY_INVENTORY_SQL,
    bronze.schema_drift: bronze_sql.SCHEMA_DRIFT_SQL,
    bronze.nested_paths: bronze_sql.NESTED_PATHS_SQL,
    bronze.repeated_records: bronze_sql.REPEATED_RECORDS_SQL,
    bronze.record_changes: bronze_sql.RECORD_CHANGES_SQL,
    bronze.flatten_signers: bronze_sql.SIGNERS_SQL,
    silver.refresh: silver_sql.TYPED_COLUMNS_SQL,
    silver.protect_identifiers: silver_sql.IDENTIFIER_EVIDENCE_SQL,
    silver.type_profile: silver_sql.TYPE_PROFILE_SQL,
    silver.infer_tolerant: silver_sql.TOLERANT_TYPES_SQL,
    silver.column_stats: silver_sql.COLUMN_STATS_SQL,
    silver.type_drift: silver_sql.TYPE_DRIFT_SQL,
    silver.cast_agreements: silver_sql.TYPED_AGREEMENTS_SQL,
    silver.cast_losses: silver_sql.CAST_LOSSES_SQL,
    silver.quarantine_accounts: silver_sql.QUARANTINED_ACCOUNTS_SQL,
    silver.repair_values: silver_sql.REPAIRED_AGREEMENTS_SQL,
    silver.normalise_names: silver_sql.COLUMN_NAMES_SQL,
    silver.link_type_check: silver_sql.LINK_TYPES_SQL,
    history.latest_accounts: history_sql.LATEST_ACCOUNTS_SQL,
    history.account_changes: history_sql.ACCOUNT_CHANGES_SQL,
    history.account_versions: history_sql.ACCOUNT_VERSIONS_SQL,
    history.upsert_accounts: history_sql.CURRENT_ACCOUNTS_SQL,
    quality.key_conflicts: quality_sql.KEY_CONFLICTS_SQL,
    quality.link_integrity: quality_sql.LINK_INTEGRITY_SQL,
    quality.rule_violations: quality_sql.RULE_VIOLATIONS_SQL,
    quality.dedupe_history: quality_sql.DEDUPLICATED_HISTORY_SQL,
    quality.tax_id_check: quality_sql.TAX_ID_CHECK_SQL,
    quality.recover_tax_ids: quality_sql.PROPOSED_TAX_IDS_SQL,
    gold.plans: gold_sql.PLANS_SQL,
    gold.beneficiaries: gold_sql.BENEFICIARIES_SQL,
    gold.plan_children: gold_sql.PLAN_CHILDREN_SQL,
    gold.programmes: gold_sql.PROGRAMMES_SQL,
    gold.report_reviews: gold_sql.REPORT_REVIEWS_SQL,
    gold.report_review_signers: gold_sql.REPORT_REVIEW_SIGNERS_SQL,
    gold.goal_actions: gold_sql.GOAL_ACTIONS_SQL,
    gold.cascade: gold_sql.CASCADE_COUNTS_SQL,
    gold.configured_cascade: gold_sql.WHOLESALE_COUNTS_SQL,
    gold.key_sets: gold_sql.KEY_SETS_SQL,
    gold.dropped_actions: gold_sql.DROPPED_ACTIONS_SQL,
    gold.mixed_key_types: gold_sql.MEMBER_ACCOUNTS_SQL,
    drills.resume_after_stop: drills_sql.FINISHING_ATTEMPTS_SQL,
    drills.empty_root: drills_sql.EMPTY_ROOT_SQL,
    drills.stale_children: drills_sql.STALE_CHILDREN_SQL,
    membership.member_change: membership_sql.MEMBER_CHANGE_SQL,
    membership.by_state: membership_sql.ROWS_BY_STATE_SQL,
    membership.state_members: membership_sql.STATE_MEMBERS_SQL,
    membership.missed_members: membership_sql.MISSED_MEMBERS_SQL,
    membership.onward_transfers: membership_sql.ONWARD_TRANSFERS_SQL,
    membership.shared_account_groups: membership_sql.ACCOUNT_GROUPS_SQL,
    medallion.full_refresh: medallion_sql.TIER_COUNTS_SQL,
    medallion.member_history: medallion_sql.MEMBER_HISTORY_SQL,
    medallion.inferred_schemas: medallion_sql.INFERRED_SCHEMAS_SQL,
    medallion.plan_review_signers: medallion_sql.PLAN_REVIEW_SIGNERS_SQL,
    dashboards.plan_summary: dashboards_sql.PLAN_SUMMARY_SQL,
    dashboards.amount_reconciliation: dashboards_sql.AMOUNT_MISMATCHES_SQL,
    dashboards.open_accountability: dashboards_sql.OPEN_ACCOUNTABILITY_SQL,
    dashboards.transfer_totals: dashboards_sql.TRANSFER_TOTALS_SQL,
    dashboards.top_recipients: dashboards_sql.TOP_RECIPIENTS_SQL,
    dashboards.programme_uptake: dashboards_sql.PROGRAMME_UPTAKE_SQL,
    dashboards.status_transitions: dashboards_sql.STATUS_TRANSITIONS_SQL,
    dashboards.monthly_backlog: dashboards_sql.MONTHLY_BACKLOG_SQL,
    dashboards.status_at_report: dashboards_sql.STATUS_AT_REPORT_SQL,
    dashboards.signer_workload: dashboards_sql.SIGNER_WORKLOAD_SQL,
    dashboards.star_schema: dashboards_sql.STAR_FACTS_SQL,
    dashboards.fund_execution: dashboards_sql.FUND_EXECUTION_SQL,
    streams.bronze_append: streams_sql.APPENDED_RECORDS_SQL,
    streams.run_completion: streams_sql.READINESS_SQL,
    streams.type_watch: streams_sql.WATCHED_TYPES_SQL,
    streams.silver_upsert: streams_sql.NEWEST_PLANS_SQL,
    streams.gold_history: streams_sql.MEMBER_EVENTS_SQL,
    streams.daily_status_counts: streams_sql.DAILY_STATUS_COUNTS_SQL,
    streams.gold_cascade: streams_sql.RELEASED_REVIEWS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query",
    SQL_BY_QUERY,
    ids=lambda query: f"{query.__module__.rpartition('.')[2]}.{query.__name__}",
)


@parametrize_queries
def test_matches_sql_on_dirty_data(spark, rough_dir, query):
    expected = run_duckdb_sql(SQL_BY_QUERY[query], rough_dir)
    assert expected.num_rows > 0
    assert_same_result(query(spark, str(rough_dir)), expected)


@pytest.mark.thorough
@parametrize_queries
def test_matches_sql_with_alternate_session_config(other_spark, rough_dir, query):
    assert_same_result(
        query(other_spark, str(rough_dir)),
        run_duckdb_sql(SQL_BY_QUERY[query], rough_dir),
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_result(
        query(spark, str(empty_dir)), run_duckdb_sql(SQL_BY_QUERY[query], empty_dir)
    )


def test_all_queries_have_reference_sql_unless_exempt():
    queries_without_sql = [
        name
        for name, query in get_available_queries().items()
        if query not in SQL_BY_QUERY
    ]
    exempt_prefixes = (
        "estimates.",
        "predictions.",
        "silver.infer_sampled",
        "medallion.catalog_runs",
    )
    assert all(name.startswith(exempt_prefixes) for name in queries_without_sql)
