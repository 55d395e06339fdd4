"""Forecasting and log triage with models trained on past runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from runledger.learning import anomalies, forecasts, templates, triage
from runledger.operators.status import run_status
from runledger.sources.feeds import read_feeds, read_logs, read_table, read_tables
from runledger.sources.scratch import scratch_path

TRAINING_CUTOFF = datetime(2025, 4, 7, tzinfo=UTC)


def failure_risk_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict failure probability, as of submission, for runs submitted at or after ``cut``."""
    runs_df = run_status(read_feeds(spark, data_dir))
    launch_params_df = read_table(spark, data_dir, "launch_params")
    return forecasts.forecast_failures(
        runs_df, launch_params_df, cut, scratch_path(spark, "risk-model")
    )


def run_time_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict run time, as of submission, for runs submitted at or after ``cut``."""
    tables = read_tables(
        spark, data_dir, "export_requests", "launch_params", "state_events"
    )
    return forecasts.forecast_run_times(
        *tables, cut, scratch_path(spark, "run-time-model")
    )


def failure_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause of each unlabelled failure with a model trained on operators' labels."""
    feeds = read_feeds(spark, data_dir)
    labels_df = read_table(spark, data_dir, "failure_labels")
    return triage.classify_causes(feeds, labels_df, scratch_path(spark, "cause-model"))


def similar_triaged_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labelled run with the most similar log for each unlabelled failure."""
    labels_df = read_table(spark, data_dir, "failure_labels")
    return triage.find_similar_failures(read_feeds(spark, data_dir), labels_df)


def failure_log_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unsuccessful runs by log similarity and join any labels for comparison."""
    clusters_df = triage.cluster_failures(
        read_feeds(spark, data_dir), scratch_path(spark, "clusters")
    )
    return clusters_df.join(
        read_table(spark, data_dir, "failure_labels"), "run_id", "left"
    )


def log_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs without a failure marker by log anomaly score."""
    return anomalies.score_anomalies(
        read_feeds(spark, data_dir), scratch_path(spark, "profile")
    )


def learned_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn message templates and their variable slots from English and Chinese log lines."""
    return templates.learn_templates(*read_logs(spark, data_dir))
