"""Queries over launch settings, cluster usage and application history."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.intake import ingest_history
from runledger.operators import history, launch
from runledger.reports import capacity, estimates, lifecycle
from runledger.sources.feeds import read_table, read_tables
from runledger.sources.scratch import scratch_path


def effective_conf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the settings that each run was launched with, after overrides."""
    return launch.resolve_effective_conf(read_table(spark, data_dir, "launch_params"))


def launch_param_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or invalid launch settings."""
    return launch.find_launch_violations(read_table(spark, data_dir, "launch_params"))


def launch_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``spark-submit`` arguments for every run that passes launch validation."""
    tables = read_tables(spark, data_dir, "export_requests", "launch_params")
    return launch.build_launch_arguments(*tables)


def conf_changes_between_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settings that changed between consecutive runs of a work order."""
    return capacity.find_conf_changes(
        *read_tables(spark, data_dir, "export_requests", "launch_params")
    )


def resource_usage_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core hours and memory hours charged to each application."""
    tables = read_tables(
        spark, data_dir, "export_requests", "launch_params", "state_events"
    )
    return capacity.compute_usage_by_app(*tables)


def hourly_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent exports in each hour."""
    return capacity.compute_hourly_concurrency(
        read_table(spark, data_dir, "state_events")
    )


def approx_run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run time percentiles per application."""
    tables = read_tables(spark, data_dir, "export_requests", "state_events")
    return estimates.estimate_run_time_percentiles(*tables)


def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each synchronous run to its application's history document."""
    tables = read_tables(
        spark, data_dir, "export_requests", "state_events", "app_history"
    )
    return history.attach_history(*tables)


def history_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history documents into one typed row per application attempt."""
    history_df = read_table(spark, data_dir, "app_history")
    return ingest_history(history_df, scratch_path(spark, "history"))


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's launcher events with the cluster's application history."""
    return lifecycle.reconcile_history(
        *read_tables(spark, data_dir, "state_events", "app_history")
    )
