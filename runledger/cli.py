"""Command-line interface: ``python -m runledger <command> ...``. No command prints table data."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import runledger
from runledger.conventions import AUDIT_DATABASE_TABLE
from runledger.jobs import (
    archive,
    audit,
    audited_exports,
    exports,
    incremental,
    intake,
    job_log,
)
from runledger.jobs.database_upsert import upsert_into_database
from runledger.jobs.log_ingest import ingest_log_folder
from runledger.jobs.requested_exports import run_requested_exports
from runledger.jobs.trail import publish_trail
from runledger.plans.catalog import QUERIES
from runledger.session import build_session
from runledger.sources.database import Database
from runledger.sources.feeds import RunFeeds, read_feeds, read_stream, read_table
from runledger.sources.formats import FORMAT_OPTIONS, file_writer
from runledger.sources.log_folders import read_log_folder_stream
from runledger.sources.store import Store
from runledger.streaming import audit as audit_streams
from runledger.streaming import logs, requests, states

# Streaming job name -> (start function, streaming input tables, static input tables).
STREAMS = {
    "audit": (audit_streams.start_audit, RunFeeds._fields, ()),
    "job-log": (audit_streams.start_job_log, ["job_log_writes"], ()),
    "database-job-log": (audit_streams.start_database_job_log, ["job_log_writes"], ()),
    "final-states": (states.start_final_states, ["state_events"], ()),
    "hourly-counts": (states.start_hourly_counts, ["state_events"], ()),
    "silences": (states.start_silence_alerts, ["state_events"], ()),
    "log-files": (logs.start_file_ingest, ["log_files"], ()),
    "masked-lines": (logs.start_masked_lines, ["log_lines"], ()),
    "sql-alerts": (logs.start_sql_alerts, ["log_lines"], ["export_requests"]),
    "deadlines": (
        requests.start_deadline_watch,
        ["export_requests", "state_events"],
        (),
    ),
    "bursts": (requests.start_burst_watch, ["export_requests"], ()),
}

_ARGUMENT_CHOICES = {"file_format": FORMAT_OPTIONS, "job": STREAMS, "name": QUERIES}


class Commands:
    """CLI subcommands, one per public method. Parameters without a default are positional."""

    @property
    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    def audit(self, input_dir, target):
        """Rebuild the audit table from the raw feeds."""
        audit.run_audit(self._spark, input_dir, target)

    def seed(self, source, target):
        """Initialize the target of 'load' or 'stream audit' from an existing audit table."""
        incremental.seed_audit(self._audit_table(source), target)

    def load(self, input_dir, target, load_id):
        """Merge one incremental load of the raw feeds into the audit table."""
        is_new = incremental.apply_load(
            read_feeds(self._spark, input_dir), target, load_id
        )
        print(f"Load {load_id} {'applied' if is_new else 'was applied before'}")

    def trail(self, input_dir, target):
        """Write every work order's requests, callbacks, log lines and errors in time order."""
        publish_trail(read_feeds(self._spark, input_dir), target)

    def upsert(self, input_dir, target):
        """Upsert pending audit writes into the file-based audit table."""
        job_log.upsert_job_log(
            read_table(self._spark, input_dir, "job_log_writes"), target
        )

    def upsert_database(self, input_dir, table=AUDIT_DATABASE_TABLE):
        """Upsert pending audit writes into the relational audit table, creating it if needed."""
        writes_df = read_table(self._spark, input_dir, "job_log_writes")
        upsert_into_database(writes_df, Database.from_environment(), table)

    def remask(self, source, target):
        """Mask the logs of an audit table. Source and target may be the same."""
        job_log.remask_job_log(self._audit_table(source), target)
        self._warn_of_leftovers(target)

    def redact(self, source, target):
        """Redact passwords in an audit table's running records, optionally in place."""
        job_log.redact_job_log(self._audit_table(source), target)
        self._warn_of_leftovers(target)

    def intake(self, input_dir, target):
        """Validate raw requests and load them into a typed table."""
        intake.ingest_requests(
            read_table(self._spark, input_dir, "export_requests"), target
        )

    def history(self, input_dir, target):
        """Flatten history documents into a table of attempts."""
        intake.ingest_history(read_table(self._spark, input_dir, "app_history"), target)

    def ingest_logs(self, log_folder, target):
        """Load a folder of raw log files into a table of masked lines."""
        ingest_log_folder(self._spark, log_folder, target)

    def follow_logs(self, log_folder, target, until_drained=False):
        """Stream raw log files into a table of masked lines as they land in a folder."""
        log_files = read_log_folder_stream(self._spark, log_folder)
        logs.start_file_ingest(log_files, target, until_drained).awaitTermination()
        # The streaming source skips empty files, so run a batch pass to include them in the report.
        ingest_log_folder(self._spark, log_folder, target)

    def archive(self, input_dir, target, keep_days=30):
        """Append shipped log lines to the masked archive and drop expired daily partitions."""
        archive.archive_lines(
            read_table(self._spark, input_dir, "log_lines"), target, keep_days
        )
        self._warn_of_leftovers(target)

    def export(self, source, destination, file_format="parquet"):
        """Export a Parquet table and verify the output."""
        _print_export_summary(
            exports.export_table(self._spark, source, destination, file_format)
        )

    def export_database(self, table, key, destination, file_format="parquet"):
        """Export a database table, with parallel reads partitioned on the integer column 'key'."""
        source = (Database.from_environment(), table, key)
        _print_export_summary(
            exports.export_database_table(
                self._spark, *source, destination, file_format
            )
        )

    def export_audit_csv(self, source, destination):
        """Export an audit table as CSV files."""
        _print_export_summary(
            exports.export_job_log_csv(self._audit_table(source), destination)
        )

    def export_batch(self, requests_file, target):
        """Run and audit the export requests in a JSON Lines file."""
        lines = Path(requests_file).read_text(encoding="utf-8").split("\n")
        export_requests = [
            audited_exports.ExportRequest(**json.loads(line)) for line in lines if line
        ]
        audited_exports.run_exports(self._spark, export_requests, target)

    def export_requests(self, input_dir, destination, application_ids=""):
        """Run raw requests as database exports and record them in the relational audit table."""
        application_ids_df = (
            self._spark.read.parquet(application_ids) if application_ids else None
        )
        requests_df = read_table(self._spark, input_dir, "export_requests")
        run_requested_exports(
            requests_df, Database.from_environment(), destination, application_ids_df
        )

    def stream(self, job, input_dir, target, files_per_batch=1000, until_drained=False):
        """Start or resume a streaming job on the files that land in the input folder."""
        start_job, streaming_tables, static_tables = STREAMS[job]
        inputs = [
            read_stream(self._spark, input_dir, name, files_per_batch)
            for name in streaming_tables
        ]
        inputs = [RunFeeds(*inputs)] if streaming_tables == RunFeeds._fields else inputs
        inputs += [read_table(self._spark, input_dir, name) for name in static_tables]
        start_job(*inputs, target, until_drained).awaitTermination()

    def query(self, name, input_dir, output_dir, file_format="parquet"):
        """Write the result of a predefined query to a new folder."""
        file_writer(QUERIES[name](self._spark, input_dir), file_format).save(output_dir)

    def queries(self):
        """List the predefined queries."""
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")

    def tables(self, target):
        """List the data folders of each table in a job's target."""
        snapshot = Store(self._spark, target).snapshot()
        for table in snapshot.tables():
            for path in snapshot.paths(table):
                print(f"{table.name}\t{path}")

    def reclaimable(self, target):
        """List the folders of a target that are no longer in use and can be reclaimed."""
        for path in Store(self._spark, target).reclaimable():
            print(path)

    def _warn_of_leftovers(self, target: str) -> None:
        if folders := Store(self._spark, target).reclaimable():
            print(
                f"{len(folders)} folders still hold old rows; see 'reclaimable'",
                file=sys.stderr,
            )

    def _audit_table(self, source: str) -> DataFrame:
        """Read the audit table of a job's target, or fall back to an input folder's ``job_log``."""
        snapshot = Store(self._spark, source).snapshot()
        if snapshot.has(job_log.AUDIT):
            return snapshot.read(job_log.AUDIT)
        return read_table(self._spark, source, "job_log")


def _print_export_summary(export: exports.Export) -> None:
    print(f"Exported {export.rows_written} rows")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runledger", description=runledger.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in inspect.getmembers(Commands, inspect.isfunction):
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(name.replace("_", "-"), help=method.__doc__)
        subparser.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            choices = _ARGUMENT_CHOICES.get(parameter.name)
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, choices=choices, metavar=parameter.name
                )
            elif parameter.default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                default = parameter.default
                subparser.add_argument(
                    flag, type=type(default), default=default, choices=choices
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    arguments.pop("method")(Commands(), **arguments)
