"""Incrementally update the audit table from successive loads of the raw feeds.

A run's request, final state, launch error and log may arrive in different loads and in any order.
In addition to ``audit`` and ``quarantine``, the target therefore stores:

``journal``
    The status evidence and log text of every load, parsed, decoded and masked once.
``runs``
    The facts aggregated so far for each run.
``baseline``
    Closing records already in the audit table, from a seed or another job, for runs that later
    appeared in a load.

All are partitioned by run range, like the audit table. A load reads only the partitions containing
its runs and, within those, only the log text of the runs it closes or corrects. A run can only be
corrected if its request has arrived in a load.
"""

from pyspark.sql import DataFrame

from runledger.conventions import CLOSING_PHASE, RUNNING
from runledger.functions.logtext import has_sql_failure
from runledger.functions.sql import union_by_name, aggregate_by
from runledger.functions.states import IS_CLOSED
from runledger.jobs.job_log import AUDIT, merge_into_audit, replace_audit
from runledger.jobs.quarantine import FILE_DEFECT, REQUEST_DEFECT, set_aside
from runledger.operators import records, status
from runledger.operators.filters import prefilter_by_keys
from runledger.operators.logs import decode_files, get_shipped_lines
from runledger.operators.requests import parse_requests
from runledger.operators.upsert import apply_writes
from runledger.session import run_in_parallel
from runledger.sources.feeds import RunFeeds
from runledger.sources.partitions import BY_RUN_RANGE
from runledger.sources.scratch import materialize
from runledger.sources.store import UNPARTITIONED, Store, Table, Transaction

BASELINE = Table("baseline", BY_RUN_RANGE)
JOURNAL = Table("journal", BY_RUN_RANGE)
RUNS = Table("runs", BY_RUN_RANGE)

_RUN_KEYS = ["work_order_code", "run_id"]


def seed_audit(job_log: DataFrame, target: str) -> None:
    """Initialize ``target`` from an existing audit table, unless it already has one."""
    store = Store(job_log.sparkSession, target)
    if not store.snapshot().has(AUDIT):
        with store.transaction() as transaction:
            replace_audit(transaction, job_log)


def apply_load(feeds: RunFeeds, target: str, load_id: str) -> bool:
    """Merge one load into ``target``. Return False if ``load_id`` was already applied.

    The data and load id are committed atomically. After an interruption, reapply the same loads.
    """
    store = Store(feeds.export_requests.sparkSession, target)
    if load_id in store.snapshot().marks.get("loads", []):
        return False
    with store.transaction() as transaction:
        merge_journal_entries(transaction, build_journal_entries(feeds))
        transaction.marks.setdefault("loads", []).append(load_id)
    return True


def build_journal_entries(feeds: RunFeeds) -> DataFrame:
    """Project the fields the audit needs from each feed into one schema. Supports streaming."""
    return union_by_name(
        parse_requests(feeds.export_requests).selectExpr(
            "run_id", *status.REQUEST_EVIDENCE, records.RUNNING_TEXT, REQUEST_DEFECT
        ),
        status.get_launcher_evidence(feeds),
        decode_files(feeds.log_files).selectExpr(
            "run_id", *status.FILE_EVIDENCE, *records.FILE_PIECE, FILE_DEFECT
        ),
        get_shipped_lines(feeds.log_lines).selectExpr(
            "run_id",
            f"if({has_sql_failure('line')}, true, NULL) AS lines_failed",
            *records.LINE_PIECE,
        ),
    )


def merge_journal_entries(transaction: Transaction, entries_df: DataFrame) -> None:
    """Append :func:`build_journal_entries` output to the journal and update the other tables."""
    entries_df = transaction.append(JOURNAL, entries_df)
    partitions = transaction.partitions_of(JOURNAL, entries_df)
    run_in_parallel(
        transaction.spark,
        lambda: _update_audit(
            transaction, _update_runs(transaction, entries_df, partitions)
        ),
        lambda: set_aside(transaction, entries_df),
    )


def _update_runs(
    transaction: Transaction, entries_df: DataFrame, partitions: set[str]
) -> DataFrame:
    """Merge journal entries into the ``runs`` table and return the rows of the affected runs."""
    is_shipped_line = "has_file IS FALSE"
    evidence_df = union_by_name(
        entries_df.filter(f"NOT ({is_shipped_line})"),
        entries_df.filter(is_shipped_line)
        .selectExpr("run_id", "lines_failed")
        .distinct(),
    ).selectExpr(
        "*", f"{transaction.version}L AS last_load", "bigint(NULL) AS closed_in"
    )
    evidence_df = transaction.with_stored(evidence_df, RUNS, partitions)
    is_closed = f"work_order_code IS NOT NULL AND {status.JOB_STATUS} <> {RUNNING}"
    run_facts_df = status.aggregate_evidence(
        evidence_df, ["running_text", "closed_in"], ["last_load"]
    ).selectExpr(
        "* EXCEPT (closed_in)",
        f"coalesce(closed_in, if({is_closed}, last_load, NULL)) closed_in",
    )
    return transaction.replace(RUNS, run_facts_df, partitions).filter(
        f"last_load = {transaction.version}"
    )


def _update_audit(transaction: Transaction, run_facts_df: DataFrame) -> None:
    latest_runs_df = records.latest_runs(
        status.resolve_status(run_facts_df, ["running_text"])
    )
    partition_expr = transaction.partition_of_row(JOURNAL, latest_runs_df)
    has_closed_by_partition = dict(
        aggregate_by(latest_runs_df, [partition_expr], f"any({IS_CLOSED})").collect()
    )
    journal_df = transaction.read(
        JOURNAL, set(filter(has_closed_by_partition.get, has_closed_by_partition))
    )
    log_text_df = journal_df.filter("text IS NOT NULL").select(
        "run_id", "has_file", "line_no", "text"
    )
    updates_df, _ = run_in_parallel(
        transaction.spark,
        lambda: materialize(records.write_up(latest_runs_df, log_text_df), "records"),
        lambda: _update_baseline(
            transaction, run_facts_df, set(has_closed_by_partition)
        ),
    )
    if (
        baseline_partitions := transaction.partitions(BASELINE)
        & has_closed_by_partition.keys()
    ):
        # A run may still be open in the feeds even though the baseline has its closing record.
        baseline_df = transaction.read(BASELINE, baseline_partitions)
        updates_df = apply_writes(
            baseline_df.join(latest_runs_df, _RUN_KEYS, "semi"), updates_df
        )
    # Late-arriving data can reopen a closed run, so its latest record wins regardless of phase.
    merge_into_audit(transaction, updates_df, precedence=["run_id"])


def _update_baseline(
    transaction: Transaction, run_facts_df: DataFrame, partitions: set[str]
) -> None:
    """Upsert externally written closing records into the baseline.

    If no earlier load closed a run, its closing record must have come from a seed or another job.
    """
    if audit_partitions := transaction.partitions(AUDIT) & {UNPARTITIONED, *partitions}:
        runs_df = run_facts_df.filter(
            f"(closed_in < {transaction.version}) IS NOT TRUE"
        )
        closing_df = transaction.read(AUDIT, audit_partitions).filter(
            f"phase >= {CLOSING_PHASE}"
        )
        if not closing_df.join(runs_df, _RUN_KEYS, "semi").isEmpty():
            matched_df = (
                prefilter_by_keys(closing_df, runs_df, _RUN_KEYS)
                .join(runs_df, _RUN_KEYS, "semi")
                .select(closing_df.columns)
            )
            transaction.upsert(BASELINE, matched_df, _RUN_KEYS, partitions=partitions)
