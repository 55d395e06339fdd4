"""Queries over runs and their state callbacks."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.summaries import store_daily_sketches
from runledger.operators import states
from runledger.operators.status import run_status
from runledger.reports import estimates, integrity, lifecycle, runs
from runledger.sources.feeds import read_feeds, read_table, read_tables
from runledger.sources.scratch import scratch_path


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw feed with the requests."""
    feeds = {name: read_table(spark, data_dir, name) for name in integrity.FEED_KEYS}
    return integrity.check_feed_integrity(feeds)


def daily_rejected_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and log files that the audit has to quarantine, by day and reason."""
    return integrity.count_rejected_input(
        *read_tables(spark, data_dir, "export_requests", "log_files")
    )


def daily_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run counts and success rates by day and application, with subtotals."""
    return runs.compute_status_rollup(run_status(read_feeds(spark, data_dir)))


def work_order_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each work order's attempts and flag whether a rerun overwrote a success."""
    feeds = read_feeds(spark, data_dir)
    return runs.summarize_reruns(run_status(feeds), feeds.export_requests)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs submitted while another run of the same work order was in progress."""
    feeds = read_feeds(spark, data_dir)
    return runs.find_overlapping_runs(run_status(feeds), feeds.export_requests)


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that have been open for more than six hours."""
    return runs.find_stuck_runs(read_feeds(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's queue time and run time."""
    return states.run_durations(read_table(spark, data_dir, "state_events"))


def state_transition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise launcher state transitions and the time spent in the preceding state."""
    return lifecycle.compute_transition_stats(
        read_table(spark, data_dir, "state_events")
    )


def state_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the callbacks that violate the run lifecycle."""
    return lifecycle.find_sequence_violations(
        read_table(spark, data_dir, "state_events")
    )


def approx_active_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct work orders per day and over trailing 7 and 30 days from stored sketches."""
    raw_df = read_table(spark, data_dir, "export_requests")
    return estimates.estimate_active_work_orders(
        store_daily_sketches(raw_df, scratch_path(spark, "sketches"))
    )
