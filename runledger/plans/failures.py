"""Queries for export failure trends, root causes and incidents."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.status import run_status
from runledger.reports import failures, runs
from runledger.sources.feeds import read_feeds, read_logs


def app_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per application."""
    feeds = read_feeds(spark, data_dir)
    return runs.find_failure_streaks(run_status(feeds), feeds.export_requests)


def source_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source database's daily failure rate with that of the preceding week."""
    return runs.detect_failure_spikes(run_status(read_feeds(spark, data_dir)))


def run_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the root cause exception from each run's last stack trace."""
    return failures.extract_root_causes(*read_logs(spark, data_dir))


def top_root_causes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's three most common root causes of unsuccessful exports."""
    feeds = read_feeds(spark, data_dir)
    return failures.rank_daily_causes(
        run_status(feeds), failures.extract_root_causes(*feeds.logs)
    )


def missed_sql_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that logged an SQL exception type that the failure marker misses."""
    return failures.find_missed_sql_failures(read_feeds(spark, data_dir))


def failure_template_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift to find the log templates associated with failure."""
    return failures.compute_template_lift(read_feeds(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unsuccessful runs into incidents."""
    feeds = read_feeds(spark, data_dir)
    return failures.group_incidents(
        run_status(feeds), failures.extract_root_causes(*feeds.logs)
    )
