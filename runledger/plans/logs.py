"""Decoding, masking, parsing and archiving logs."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.archive import summarise_archive_by_day, archive_lines
from runledger.operators.logs import decode_files, get_masked_lines, get_run_lines
from runledger.reports import estimates, integrity, logs
from runledger.sources.feeds import read_logs, read_table
from runledger.sources.scratch import scratch_path


def log_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log file as UTF-8, falling back to GBK."""
    decoded_df = decode_files(read_table(spark, data_dir, "log_files"))
    return decoded_df.selectExpr("run_id", "charset", "log_text")


def run_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's numbered log lines from its file, falling back to its shipped lines."""
    return get_run_lines(*read_logs(spark, data_dir))


def mask_secret_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line with its position, masked if it looks like an encoded secret."""
    return get_masked_lines(*read_logs(spark, data_dir))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble masked log lines into records, keeping each stack trace with its message."""
    return logs.assemble_log_records(*read_logs(spark, data_dir))


def sql_failure_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the masked lines around every SQL failure."""
    return logs.extract_failure_context(*read_logs(spark, data_dir))


def log_template_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and runs for each log message template."""
    return logs.count_templates(*read_logs(spark, data_dir))


def log_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of lines that were lost during log shipping."""
    return integrity.find_delivery_gaps(read_table(spark, data_dir, "log_lines"))


def log_archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and archive the shipped lines with 30-day retention, and summarise the retained days."""
    lines_df = read_table(spark, data_dir, "log_lines")
    return summarise_archive_by_day(
        archive_lines(lines_df, scratch_path(spark, "archive"))
    )


def approx_noisy_log_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs and templates that account for at least 1% of the live log feed."""
    return estimates.find_noisy_sources(read_table(spark, data_dir, "log_lines"))
