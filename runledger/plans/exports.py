"""Verified full-table exports."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.exports import export_job_log_csv, export_table
from runledger.sources.feeds import read_table, table_path
from runledger.sources.scratch import scratch_path


def table_export(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Export a table and read back the verified copy."""
    return export_table(
        spark, table_path(data_dir, table), scratch_path(spark, "export")
    ).copy


def job_log_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit table to CSV for auditors and read it back."""
    job_log_df = read_table(spark, data_dir, "job_log")
    return export_job_log_csv(job_log_df, scratch_path(spark, "job-log-csv")).copy
