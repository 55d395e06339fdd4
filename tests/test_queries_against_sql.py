"""Compare every query that has an exact result with its reference SQL in DuckDB."""

import pytest

from runledger.plans import (
    audit,
    audit_table,
    cluster,
    exports,
    failures,
    logs,
    runs,
    security,
    streams,
)
from tests.support import assert_same_table, run_reference_query

QUERIES_WITH_SAME_NAME_SQL = [
    audit.export_job_audit,
    audit.incremental_job_audit,
    audit.work_order_audit_trail,
    audit.request_intake,
    audit.coded_state_events,
    audit.final_states,
    audit.run_status,
    audit.run_outcomes,
    audit.running_records,
    audit.closing_records,
    audit_table.job_log_upsert,
    audit_table.latest_write_per_work_order,
    audit_table.job_log_change_report,
    audit_table.work_order_status_history,
    audit_table.daily_audit_backlog,
    audit_table.write_order_conflicts,
    audit_table.job_log_validation,
    audit_table.job_log_remask,
    audit_table.job_log_password_scrub,
    audit_table.audit_log_search,
    cluster.effective_conf,
    cluster.launch_param_validation,
    cluster.conf_changes_between_reruns,
    cluster.resource_usage_by_app,
    cluster.hourly_peak_concurrency,
    cluster.attach_history,
    cluster.history_attempts,
    cluster.history_reconciliation,
    exports.table_export,
    failures.app_failure_streaks,
    failures.source_failure_spikes,
    failures.run_root_causes,
    failures.top_root_causes_daily,
    failures.missed_sql_failures,
    failures.failure_template_lift,
    failures.failure_incidents,
    logs.log_file_decode,
    logs.run_log_lines,
    logs.mask_secret_lines,
    logs.log_records,
    logs.sql_failure_context,
    logs.log_template_counts,
    logs.log_delivery_gaps,
    runs.input_integrity_report,
    runs.daily_status_rollup,
    runs.work_order_reruns,
    runs.overlapping_runs,
    runs.stuck_runs,
    runs.run_durations,
    runs.state_transition_stats,
    runs.state_sequence_faults,
    security.mask_coverage_audit,
    security.exposed_database_accounts,
    security.request_password_redaction,
    security.export_access_report,
    security.export_volume_outliers,
    security.export_lineage,
]
STATEMENTS = {query: query.__name__ for query in QUERIES_WITH_SAME_NAME_SQL} | {
    exports.job_log_csv_export: "audit_columns",
    logs.log_archive_retention: "retained_log_days",
    streams.stream_export_job_audit: "export_job_audit",
    streams.stream_job_log: "job_log_upsert",
    streams.stream_final_states: "final_states",
    streams.stream_hourly_state_counts: "hourly_state_counts",
    streams.stream_silent_runs: "silent_runs",
    streams.stream_log_file_ingest: "masked_file_lines",
    streams.stream_masked_lines: "masked_shipped_lines",
    streams.stream_sql_failure_alerts: "sql_failure_alerts",
    streams.stream_start_deadlines: "start_deadlines",
    streams.stream_resubmission_bursts: "resubmission_bursts",
}

parametrize_queries = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_reference_on_sample_tables(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir), run_reference_query(sample_dir, STATEMENTS[query])
    )


@parametrize_queries
@pytest.mark.usefixtures("split_everything")
def test_matches_reference_on_edge_cases_with_forced_key_splitting(
    spark, odd_dir, query
):
    expected = run_reference_query(odd_dir, STATEMENTS[query])
    assert expected.num_rows > 0
    assert_same_table(query(spark, odd_dir), expected)


@parametrize_queries
def test_matches_reference_on_empty_tables(spark, empty_dir, query):
    assert_same_table(
        query(spark, empty_dir), run_reference_query(empty_dir, STATEMENTS[query])
    )
