"""Tests for full and incremental audit loads. Tokens and corrupted bytes are synthetic."""

from datetime import timedelta

import pytest

from runledger.conventions import INDENTED_MASK, MASK, SUCCESS_BANNER, WAITING_NOTICE
from runledger.jobs import incremental
from runledger.jobs.audit import publish_audit, run_audit
from runledger.jobs.incremental import apply_load, seed_audit
from runledger.jobs.job_log import AUDIT, redact_job_log, remask_job_log, upsert_job_log
from runledger.plans.audit import incremental_job_audit
from runledger.session import scoped_conf
from runledger.sources.feeds import read_table
from runledger.sources.partitions import RUN_IDS_PER_PARTITION, WORK_ORDER_BUCKETS
from runledger.sources.store import Store
from tests.support import (
    assert_same_table,
    at_minute,
    run_reference_query,
    make_feeds,
    make_table,
    collect_sorted_tuples,
)

SQL_FAILURE_LINE = "java.sql.SQLException: x"


def make_request_body(work_order):
    return f'{{"jobBizId":"{work_order}"}}'


def make_running_log(work_order):
    return f"入参：{make_request_body(work_order)}\n{WAITING_NOTICE}"


def make_final_event(run_id, state, seq=9):
    return (run_id, seq, state, f"app-{run_id}", at_minute(5), at_minute(5))


def test_audit_status_and_log_content_for_each_run_outcome(spark, target):
    logs = {
        1: ["a", None, "a"],
        3: [f"{SQL_FAILURE_LINE} [eyJ"],
        4: ["a"],
        6: [SQL_FAILURE_LINE],
        7: [SQL_FAILURE_LINE],
    }
    audit_df = publish_audit(
        make_feeds(
            spark,
            export_requests=[
                (run_id, at_minute(0), make_request_body(run_id))
                for run_id in range(1, 10)
            ],
            state_events=[
                make_final_event(run_id, "FINISHED")
                for run_id in (1, 2, 3, 4, 5, 7, 8, 9)
            ]
            + [make_final_event(4, "KILLED", seq=8)],
            launch_errors=[(5, at_minute(1), None), (8, at_minute(1), None)],
            log_files=[
                (7, at_minute(5), b""),
                (8, at_minute(5), b"\xff"),
                (9, at_minute(5), b"\n"),
            ],
            log_lines=[
                (run_id, line_no, line, at_minute(1))
                for run_id, lines in logs.items()
                for line_no, line in enumerate(lines)
            ],
        ),
        target,
    )
    assert collect_sorted_tuples(audit_df) == [
        ("1", f"{SUCCESS_BANNER}\n\na\n\na", 4, "app-1", 1, 1),
        ("2", f"{SUCCESS_BANNER}\n", 4, "app-2", 2, 1),
        ("3", INDENTED_MASK, 5, "app-3", 3, 1),
        ("4", "a", 6, "app-4", 4, 1),
        ("5", "", 5, None, 5, 1),
        ("6", make_running_log(6), 3, None, 6, 0),
        ("7", f"{SUCCESS_BANNER}\n", 4, "app-7", 7, 1),
        ("8", make_running_log(8), 3, None, 8, 0),
        ("9", f"{SUCCESS_BANNER}\n\n", 4, "app-9", 9, 1),
    ]


def test_seeded_closing_record_is_restored_when_run_reopens(spark, target):
    seed_row = ("A", "from before", 4, "app-1", 1, 1)
    seed_audit(make_table(spark, "job_log", [seed_row]), target)
    closing_feeds = make_feeds(
        spark,
        export_requests=[(1, at_minute(0), make_request_body("A"))],
        state_events=[make_final_event(1, "LOST")],
    )
    apply_load(closing_feeds, target, "closes")
    assert collect_sorted_tuples(Store(spark, target).read(AUDIT)) == [
        ("A", "", 7, "app-1", 1, 1)
    ]
    apply_load(
        make_feeds(spark, log_files=[(1, at_minute(5), b"\xff")]), target, "reopens"
    )
    assert collect_sorted_tuples(Store(spark, target).read(AUDIT)) == [seed_row]


def test_interrupted_load_commits_nothing_and_retry_is_idempotent(
    spark, target, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    seed_audit(make_table(spark, "job_log"), target)
    feeds = make_feeds(
        spark, export_requests=[(1, at_minute(0), make_request_body("A"))]
    )
    store = Store(spark, target)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(incremental, "_update_audit", raise_interrupt)
        apply_load(feeds, target, "first")
    assert store.read(AUDIT).isEmpty() and not store.snapshot().has(incremental.JOURNAL)
    assert apply_load(feeds, target, "first")
    assert not apply_load(feeds, target, "first")
    assert apply_load(feeds, target, "first, sent again")
    assert collect_sorted_tuples(store.read(AUDIT)) == [
        ("A", make_running_log("A"), 3, None, 1, 0)
    ]


def test_rows_read_by_small_load_stay_constant_as_history_grows(
    spark, target, rows_opened
):
    def load_and_count_rows_read(load_name, run_ids, work_order=None):
        feeds = make_feeds(
            spark,
            export_requests=[
                (run_id, at_minute(0), make_request_body(work_order or run_id))
                for run_id in run_ids
            ],
            state_events=[make_final_event(run_id, "KILLED") for run_id in run_ids],
            log_lines=[(run_id, 0, load_name, at_minute(1)) for run_id in run_ids],
        )
        apply_load(feeds, target, load_name)
        return rows_opened()

    partition_conf = {RUN_IDS_PER_PARTITION: "2", WORK_ORDER_BUCKETS: "100000"}
    with scoped_conf(
        spark, {**partition_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        load_and_count_rows_read("2 ranges", range(4))
        load_and_count_rows_read("3 ranges", range(4, 6))
        early_rows_read = load_and_count_rows_read("early rerun", [6], work_order=1)
        load_and_count_rows_read("20 ranges", range(8, 40))
        late_rows_read = load_and_count_rows_read("late rerun", [40], work_order=3)
    assert 0 < late_rows_read == early_rows_read
    content_by_run = dict(
        collect_sorted_tuples(
            Store(spark, target).read(AUDIT).select("run_id", "log_content")
        )
    )
    assert (
        content_by_run.keys() == set(range(41)) - {1, 3, 7}
        and content_by_run[40] == "late rerun"
    )


def test_all_jobs_share_one_audit_table_readable_as_plain_parquet(spark, target):
    def make_request_feeds(*runs):
        return make_feeds(
            spark,
            export_requests=[
                (run_id, at_minute(0), make_request_body(code)) for code, run_id in runs
            ],
        )

    with scoped_conf(spark, {RUN_IDS_PER_PARTITION: "10"}):
        publish_audit(make_request_feeds(("A", 1), ("B", 11), ("C", 21)), target)
        apply_load(make_request_feeds(("A", 31)), target, "first")
        writes = [
            (code, "written", 4, None, run_id, 1, at_minute(0))
            for code, run_id in [("B", 41), ("C", 2)]
        ]
        upsert_job_log(make_table(spark, "job_log_writes", writes), target)
        apply_load(
            make_request_feeds(("A", 12), ("B", 41), ("C", 51)), target, "second"
        )
    parquet_df = spark.read.parquet(*Store(spark, target).snapshot().paths(AUDIT))
    actual = collect_sorted_tuples(
        parquet_df.select("work_order_code", "run_id", "job_status")
    )
    assert actual == [("A", 31, 3), ("B", 41, 4), ("C", 51, 3)]


def test_redacting_truncated_password_preserves_waiting_notice(spark, target):
    content_template = '入参：{{"dbPassword":"{}\n' + WAITING_NOTICE
    job_log_df = make_table(
        spark, "job_log", [("A", content_template.format("made-up"), 3, None, 1, 0)]
    )
    redacted_df = redact_job_log(job_log_df, target)
    assert collect_sorted_tuples(redacted_df) == [
        ("A", content_template.format(MASK), 3, None, 1, 0, 1)
    ]


def test_incremental_audit_is_independent_of_load_cutoffs(spark, odd_dir):
    cutoffs = (at_minute(30), at_minute(1_500), at_minute(13_000), at_minute(40_000))
    audit_df = incremental_job_audit(
        spark, odd_dir, cutoffs, log_lag=timedelta(days=-3)
    )
    assert_same_table(audit_df, run_reference_query(odd_dir, "incremental_job_audit"))


def test_upsert_handles_out_of_order_and_overlapping_batches(spark, odd_dir, target):
    job_log_df, writes_df = (
        read_table(spark, odd_dir, name) for name in ("job_log", "job_log_writes")
    )
    for batch_filter in ("phase = 1", "run_id < 1500", "phase = 0"):
        upserted_df = upsert_job_log(
            writes_df.filter(batch_filter), target, initial=job_log_df
        )
    assert_same_table(upserted_df, run_reference_query(odd_dir, "job_log_upsert"))


def test_remasking_in_place_is_idempotent(spark, odd_dir, target):
    first_df = remask_job_log(read_table(spark, odd_dir, "job_log"), target)
    second_df = remask_job_log(Store(spark, target).read(AUDIT), target)
    assert collect_sorted_tuples(second_df) == [
        (*row[:-1], 0) for row in collect_sorted_tuples(first_df)
    ]
