"""Tests for stopping, resuming and replaying the streaming jobs."""

import itertools

import pyarrow.parquet as pq
import pytest

from runledger.cli import main
from runledger.jobs.job_log import AUDIT
from runledger.jobs.log_ingest import LINES
from runledger.session import scoped_conf
from runledger.sources.feeds import read_stream, table_path
from runledger.sources.partitions import RUN_IDS_PER_PARTITION, SECONDS_PER_PARTITION
from runledger.sources.store import Store
from runledger.streaming import logs, requests, states
from tests.support import at_minute, make_table, collect_sorted_tuples

RAW_FEEDS = [
    "export_requests",
    "state_events",
    "launch_errors",
    "log_files",
    "log_lines",
]
JOBS = {
    "audit": (RAW_FEEDS, lambda store: store.read(AUDIT), "export_job_audit"),
    "final-states": (
        ["state_events"],
        lambda store: store.read(states.ENDED_RUNS),
        "final_states",
    ),
    "hourly-counts": (
        ["state_events"],
        lambda store: store.read(states.HOURLY_COUNTS),
        "hourly_state_counts",
    ),
    "silences": (
        ["state_events"],
        lambda store: store.read(states.INACTIVITY_GAPS),
        "silent_runs",
    ),
    "log-files": (["log_files"], lambda store: store.read(LINES), "masked_file_lines"),
    "masked-lines": (
        ["log_lines"],
        lambda store: store.read(logs.MASKED_LINES).drop("log_day"),
        "masked_shipped_lines",
    ),
    "sql-alerts": (
        ["log_lines"],
        lambda store: store.read(logs.SQL_ALERTS),
        "sql_failure_alerts",
    ),
    "deadlines": (
        RAW_FEEDS[:2],
        lambda store: store.read(requests.VERDICTS),
        "start_deadlines",
    ),
    "bursts": (
        RAW_FEEDS[:1],
        lambda store: store.read(requests.BURSTS),
        "resubmission_bursts",
    ),
    "job-log": (["job_log_writes"], lambda store: store.read(AUDIT), "job_log_upsert"),
}


@pytest.fixture
def feed(spark, tmp_path, target):
    """Return a function that writes a batch to one input table and runs a job until it is consumed."""
    batch_ids = itertools.count()

    def run_batch(start_job, table_name, rows, **options):
        landing_path = f"{table_path(str(tmp_path), table_name)}/{next(batch_ids)}"
        make_table(spark, table_name, rows).write.parquet(landing_path)
        start_job(
            read_stream(spark, str(tmp_path), table_name), target, True, **options
        ).awaitTermination()
        return Store(spark, target)

    return run_batch


def make_state_event(run_id, minute, state="RUNNING"):
    return (run_id, minute, state, None, at_minute(minute), at_minute(minute))


def test_inactivity_alert_is_triggered_by_other_runs_and_updated_by_late_events(
    spark, feed
):
    def process_events(*events):
        with scoped_conf(spark, {RUN_IDS_PER_PARTITION: "1"}):
            store = feed(states.start_silence_alerts, "state_events", events)
        return collect_sorted_tuples(store.read(states.INACTIVITY_GAPS))

    assert process_events(make_state_event(1, 0), make_state_event(2, 30)) == []
    assert process_events(make_state_event(2, 31, "FINISHED")) == [
        (1, at_minute(0), None)
    ]
    assert process_events(make_state_event(1, 100)) == [
        (1, at_minute(0), at_minute(100))
    ]
    assert process_events(make_state_event(1, 50)) == [
        (1, at_minute(0), at_minute(50)),
        (1, at_minute(50), at_minute(100)),
    ]
    assert process_events(make_state_event(1, 20, "KILLED")) == []


def test_late_request_merges_bursts_across_time_partitions(spark, feed):
    def process_requests(*minutes):
        rows = [(minute, at_minute(minute), '{"jobBizId":"A"}') for minute in minutes]
        with scoped_conf(spark, {SECONDS_PER_PARTITION: "600"}):
            store = feed(requests.start_burst_watch, "export_requests", rows)
        return collect_sorted_tuples(
            store.read(requests.BURSTS).select("first_at", "runs")
        )

    assert process_requests(0, 10, 40, 50) == [(at_minute(0), 2), (at_minute(40), 2)]
    assert process_requests(25, 50) == [(at_minute(0), 5)]
    assert process_requests(-29, 79, 200) == [(at_minute(-29), 7)]


@pytest.mark.parametrize(
    "job",
    [
        "final-states",
        "hourly-counts",
        "silences",
        "masked-lines",
        "deadlines",
        "bursts",
    ],
)
def test_rows_read_per_in_order_batch_stay_constant_as_history_grows(
    spark, tmp_path, target, rows_opened, job
):
    def run_batch(days):
        runs = [(day * 10 + n, day * 1_440 + 60 * n) for day in days for n in range(10)]
        rows_by_table = {
            "export_requests": [
                (run_id, at_minute(minute), "{}") for run_id, minute in runs
            ],
            "state_events": [
                make_state_event(run_id, minute) for run_id, minute in runs
            ]
            + [
                make_state_event(run_id, minute + 40, "FINISHED")
                for run_id, minute in runs
            ],
            "log_lines": [
                (run_id, 0, "line", at_minute(minute)) for run_id, minute in runs
            ],
        }
        for table_name in JOBS[job][0]:
            landing_path = f"{table_path(str(tmp_path), table_name)}/{days[0]}"
            make_table(spark, table_name, rows_by_table[table_name]).write.parquet(
                landing_path
            )
        with scoped_conf(spark, {RUN_IDS_PER_PARTITION: "10"}):
            main(["stream", job, str(tmp_path), target, "--until-drained"])
        return rows_opened()

    _, early_rows_read, _, late_rows_read = map(
        run_batch, [range(3), [3], range(4, 20), [20]]
    )
    assert 0 < late_rows_read == early_rows_read
