"""Queries that build the audit table from raw feeds, end to end or one stage at a time."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.audit import run_audit
from runledger.jobs.incremental import apply_load, seed_audit
from runledger.jobs.intake import ingest_requests
from runledger.jobs.job_log import AUDIT
from runledger.jobs.trail import publish_trail
from runledger.operators import records, requests, states, status
from runledger.sources.feeds import read_feeds, read_table
from runledger.sources.scratch import scratch_path
from runledger.sources.store import Store

LOAD_CUTOFFS = (datetime(2025, 3, 19, tzinfo=UTC), datetime(2025, 4, 2, tzinfo=UTC))
LOG_LAG = timedelta(days=1)


def export_job_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table with each work order's latest status and masked log."""
    return run_audit(spark, data_dir, scratch_path(spark, "audit"))


def incremental_job_audit(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[datetime, ...] = LOAD_CUTOFFS,
    log_lag: timedelta = LOG_LAG,
) -> DataFrame:
    """Merge the raw feeds into the stored audit table in incremental loads and return it."""
    target = scratch_path(spark, "incremental-audit")
    feeds = read_feeds(spark, data_dir)
    seed_audit(read_table(spark, data_dir, "job_log"), target)
    for start, end in zip((None, *cuts), (*cuts, None)):
        apply_load(
            feeds.arrived_between(start, end, log_lag), target, f"{start} to {end}"
        )
    return Store(spark, target).read(AUDIT)


def work_order_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each work order's requests, callbacks, log lines and launch errors, masked and ordered."""
    return publish_trail(read_feeds(spark, data_dir), scratch_path(spark, "trail"))


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its validation result and, if accepted, its work order and fields."""
    raw_df = read_table(spark, data_dir, "export_requests")
    return ingest_requests(raw_df, scratch_path(spark, "requests"))


def job_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each accepted request as the Base64 argument that its export job receives."""
    return requests.build_job_payloads(read_table(spark, data_dir, "export_requests"))


def coded_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated callbacks, each with its status code and final-state flag."""
    return states.with_state_codes(
        read_table(spark, data_dir, "state_events")
    ).distinct()


def final_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the callback that ended each run."""
    return states.final_states(read_table(spark, data_dir, "state_events"))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's status from its final state, launch error and log."""
    return status.run_status(read_feeds(spark, data_dir)).selectExpr(
        "run_id",
        "submitted_at",
        "app_name",
        "work_order_code",
        "final_state",
        "sql_failed",
        "job_status",
        "application_id",
        "closed_at",
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's response: a success flag, or the application id if asynchronous."""
    return status.get_run_outcomes(status.run_status(read_feeds(spark, data_dir)))


def running_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit write that marks each submitted run as running."""
    return records.running_records(read_table(spark, data_dir, "export_requests"))


def closing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit write that closes each ended run, with its full masked log."""
    return records.closing_records(read_feeds(spark, data_dir))
