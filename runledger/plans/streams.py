"""Run the streaming jobs on a replay of the stored tables until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.job_log import AUDIT
from runledger.jobs.log_ingest import LINES
from runledger.sources.feeds import RunFeeds, read_table
from runledger.streaming import audit, logs, requests, states
from runledger.streaming.replay import drain, replay, replay_all


def stream_export_job_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table that the streaming audit builds from the five raw feeds."""
    feeds = RunFeeds(*replay_all(spark, data_dir, *RunFeeds._fields))
    return drain(spark, audit.start_audit, feeds).read(AUDIT)


def stream_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending writes into the stored audit table and return the result."""
    writes = replay(spark, data_dir, "job_log_writes")
    job_log = read_table(spark, data_dir, "job_log")
    return drain(spark, audit.start_job_log, writes, initial=job_log).read(AUDIT)


def stream_final_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that reached a final state according to the callback feed."""
    events = replay(spark, data_dir, "state_events")
    return drain(spark, states.start_final_states, events).read(states.ENDED_RUNS)


def stream_hourly_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of on-time and late callbacks per state."""
    events = replay(spark, data_dir, "state_events")
    return drain(spark, states.start_hourly_counts, events).read(states.HOURLY_COUNTS)


def stream_silent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 30 minutes in which an unfinished run sent no callback."""
    events = replay(spark, data_dir, "state_events")
    return drain(spark, states.start_silence_alerts, events).read(
        states.INACTIVITY_GAPS
    )


def stream_log_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files as they arrive and return their masked lines."""
    return drain(
        spark, logs.start_file_ingest, replay(spark, data_dir, "log_files")
    ).read(LINES)


def stream_masked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live log feed as a masked, deduplicated table."""
    lines = replay(spark, data_dir, "log_lines")
    return (
        drain(spark, logs.start_masked_lines, lines)
        .read(logs.MASKED_LINES)
        .drop("log_day")
    )


def stream_sql_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per run whose live log contains an SQL failure."""
    lines = replay(spark, data_dir, "log_lines")
    raw_requests = read_table(spark, data_dir, "export_requests")
    return drain(spark, logs.start_sql_alerts, lines, raw_requests).read(
        logs.SQL_ALERTS
    )


def stream_start_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each submission started running within five minutes."""
    feeds = replay_all(spark, data_dir, "export_requests", "state_events")
    return drain(spark, requests.start_deadline_watch, *feeds).read(requests.VERDICTS)


def stream_resubmission_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of repeated submissions of the same work order."""
    raw_requests = replay(spark, data_dir, "export_requests")
    return drain(spark, requests.start_burst_watch, raw_requests).read(requests.BURSTS)
