"""Input table readers and explicit schemas. Schema inference is never used."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.times import timestamp_literal

AUDIT_SCHEMA = (
    "work_order_code STRING, log_content STRING, job_status INT, application_id STRING, "
    "run_id BIGINT, phase INT"
)

SCHEMAS = {
    "export_requests": "run_id BIGINT, submitted_at TIMESTAMP_LTZ, request_text STRING",
    "launch_params": (
        "run_id BIGINT, jar_path STRING, main_class STRING, master STRING, deploy_mode STRING, "
        "driver_memory STRING, executor_memory STRING, executor_cores STRING, "
        "other_conf MAP<STRING, STRING>"
    ),
    "state_events": (
        "run_id BIGINT, seq BIGINT, state STRING, application_id STRING, "
        "event_time TIMESTAMP_LTZ, received_at TIMESTAMP_LTZ"
    ),
    "launch_errors": "run_id BIGINT, failed_at TIMESTAMP_LTZ, message STRING",
    "log_files": "run_id BIGINT, modified_at TIMESTAMP_LTZ, content BINARY",
    "log_lines": "run_id BIGINT, line_no BIGINT, line STRING, logged_at TIMESTAMP_LTZ",
    "job_log": AUDIT_SCHEMA,
    "job_log_writes": f"{AUDIT_SCHEMA}, written_at TIMESTAMP_LTZ",
    "app_history": "application_id STRING, body STRING",
    "failure_labels": "run_id BIGINT, cause STRING",
}


class RunFeeds(NamedTuple):
    """The five raw feeds that determine each run's status. Any may contain duplicate rows."""

    export_requests: DataFrame
    state_events: DataFrame
    launch_errors: DataFrame
    log_files: DataFrame
    log_lines: DataFrame

    @property
    def logs(self) -> tuple[DataFrame, DataFrame]:
        return self.log_files, self.log_lines

    def arrived_between(
        self,
        start: datetime | None,
        end: datetime | None,
        log_lag: timedelta = timedelta(0),
    ) -> "RunFeeds":
        """Return the rows that arrived in ``[start, end)`` as one incremental load.

        Either bound may be None for no limit. Logs arrive ``log_lag`` after they were written.
        """

        def filter_by_arrival(
            feed: DataFrame, time_col: str, lag: timedelta = timedelta(0)
        ) -> DataFrame:
            start_condition = (
                f"{time_col} >= {timestamp_literal(start - lag)}" if start else "true"
            )
            end_condition = (
                f"{time_col} < {timestamp_literal(end - lag)}" if end else "true"
            )
            return feed.filter(f"{start_condition} AND {end_condition}")

        return RunFeeds(
            filter_by_arrival(self.export_requests, "submitted_at"),
            filter_by_arrival(self.state_events, "received_at"),
            filter_by_arrival(self.launch_errors, "failed_at"),
            filter_by_arrival(self.log_files, "modified_at", log_lag),
            filter_by_arrival(self.log_lines, "logged_at", log_lag),
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_feeds(spark: SparkSession, data_dir: str) -> RunFeeds:
    return RunFeeds(*read_tables(spark, data_dir, *RunFeeds._fields))


def read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "log_files", "log_lines")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``<data_dir>/<name>.parquet``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(table_path(data_dir, name))
    )
