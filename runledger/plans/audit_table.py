"""Queries over the stored audit table and its queue of pending writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.job_log import redact_job_log, remask_job_log, upsert_job_log
from runledger.jobs.summaries import store_status_history
from runledger.operators.upsert import compact_writes
from runledger.reports import audit_table, write_queue
from runledger.sources.feeds import read_table, read_tables
from runledger.sources.scratch import scratch_path

SEARCH_PHRASES = ("sqlexception", "gave up", "权限", "<mask>**", "db03.corp")


def job_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending writes into the audit table and return the result."""
    job_log_df, writes_df = read_tables(spark, data_dir, "job_log", "job_log_writes")
    return upsert_job_log(writes_df, scratch_path(spark, "job-log"), initial=job_log_df)


def latest_write_per_work_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pending write for each work order."""
    return compact_writes(read_table(spark, data_dir, "job_log_writes"))


def job_log_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the changes that the pending writes would make to the audit table."""
    return write_queue.classify_pending_changes(
        *read_tables(spark, data_dir, "job_log", "job_log_writes")
    )


def work_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each audit row with its validity period (SCD Type 2)."""
    writes_df = read_table(spark, data_dir, "job_log_writes")
    return store_status_history(writes_df, scratch_path(spark, "status-history"))


def daily_audit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the work orders in each status at the end of every day."""
    return write_queue.compute_daily_backlog(
        read_table(spark, data_dir, "job_log_writes")
    )


def write_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work orders whose row would be wrong if writes were applied in arrival order."""
    return write_queue.find_write_order_conflicts(
        read_table(spark, data_dir, "job_log_writes")
    )


def job_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audit rows that violate a constraint their writer should enforce."""
    return audit_table.find_audit_violations(read_table(spark, data_dir, "job_log"))


def job_log_remask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table after masking the rows that were saved unmasked."""
    return remask_job_log(
        read_table(spark, data_dir, "job_log"), scratch_path(spark, "remasked")
    )


def job_log_password_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table with database passwords redacted from its running records."""
    return redact_job_log(
        read_table(spark, data_dir, "job_log"), scratch_path(spark, "redacted")
    )


def audit_log_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES
) -> DataFrame:
    """Find where each phrase occurs in the stored logs."""
    return audit_table.search_logs(read_table(spark, data_dir, "job_log"), phrases)


def audit_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 5% sample of audit rows, stratified by status, for manual review."""
    return audit_table.sample_by_status(
        read_table(spark, data_dir, "job_log"), seed=seed
    )
