"""Resolve the actual status of each run.

Each feed is projected, row by row, to *evidence* columns about a run. One aggregation reduces them
to the run's *facts*, so the five feeds are combined in a single shuffle of narrow rows, without a
join. The aggregation uses only min and max, so duplicates and row order do not affect it, hot runs
are partially aggregated before the shuffle, and stored facts can be merged with later evidence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.conventions import FAILED, RUNNING
from runledger.functions.logtext import has_sql_failure
from runledger.functions.sql import union_by_name, aggregate_by
from runledger.functions.states import IS_CLOSED, IS_SUCCESSFUL, is_final, state_code
from runledger.operators.logs import decode_files
from runledger.operators.requests import REQUEST_FIELDS, parse_requests
from runledger.operators.states import FINAL_EVENT_STRUCT
from runledger.sources.feeds import RunFeeds

REQUEST_EVIDENCE = ("submitted_at", *REQUEST_FIELDS)
FILE_EVIDENCE = (
    "log_text IS NULL AS file_undecodable",
    f"{has_sql_failure('log_text')} AS file_failed",
)
LOG_FACTS = ("file_undecodable", "file_failed", "lines_failed")
FACTS = (*REQUEST_EVIDENCE, "ending", "failed_at", *LOG_FACTS)

# A run's log file, if it has one, is its complete log and takes precedence over shipped lines.
_SQL_FAILED = "(if(file_undecodable IS NULL, lines_failed, file_failed) IS TRUE)"
JOB_STATUS = f"""CASE WHEN file_undecodable THEN {RUNNING}
                      WHEN failed_at IS NOT NULL THEN {FAILED}
                      WHEN ending IS NULL THEN {RUNNING}
                      WHEN {_SQL_FAILED} THEN {FAILED}
                      ELSE {state_code("ending.state")} END"""


def get_launcher_evidence(feeds: RunFeeds) -> DataFrame:
    """Union the final states and launch errors reported by the launcher."""
    return union_by_name(
        feeds.state_events.filter(is_final("state")).selectExpr(
            "run_id", f"{FINAL_EVENT_STRUCT} AS ending"
        ),
        feeds.launch_errors.selectExpr("run_id", "failed_at"),
    )


def get_run_evidence(
    feeds: RunFeeds, request_exprs: Sequence[str] = (), file_exprs: Sequence[str] = ()
) -> DataFrame:
    """Union the evidence from all five feeds, with any extra request or log file expressions."""
    return union_by_name(
        parse_requests(feeds.export_requests).selectExpr(
            "run_id", *REQUEST_EVIDENCE, *request_exprs
        ),
        get_launcher_evidence(feeds),
        decode_files(feeds.log_files).selectExpr("run_id", *FILE_EVIDENCE, *file_exprs),
        feeds.log_lines.filter(has_sql_failure("line")).selectExpr(
            "run_id", "true AS lines_failed"
        ),
    )


def aggregate_evidence(
    evidence_df: DataFrame,
    extra_min_cols: Sequence[str] = (),
    extra_max_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row of facts per run. A fact is null until there is evidence for it."""
    return aggregate_by(
        evidence_df,
        ["run_id"],
        *(f"min({fact}) AS {fact}" for fact in (*FACTS, *extra_min_cols)),
        *(f"max({fact}) AS {fact}" for fact in extra_max_cols),
    )


def resolve_status(facts_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Resolve the status of every run whose request was accepted, using the first matching rule.

    1. Its log file cannot be decoded: still RUNNING, since the outcome cannot be verified.
    2. Its launch raised an error: FAILED, without an application id.
    3. It has no final state: RUNNING.
    4. Its unmasked log shows an SQL failure: FAILED, even if it ended FINISHED.
    5. Otherwise its first final state.
    """
    accepted_df = facts_df.filter("work_order_code IS NOT NULL")
    return accepted_df.selectExpr("*", f"{JOB_STATUS} AS job_status").selectExpr(
        "run_id",
        *REQUEST_EVIDENCE,
        "ending.state AS final_state",
        f"{_SQL_FAILED} AS sql_failed",
        "job_status",
        f"if({IS_CLOSED} AND failed_at IS NULL, ending.application_id, NULL) AS application_id",
        f"if({IS_CLOSED}, coalesce(failed_at, ending.event_time), NULL) AS closed_at",
        "failed_at IS NOT NULL AS launch_failed",
        "file_undecodable IS NOT NULL AS has_file",
        "file_undecodable IS TRUE AS file_undecodable",
        *extra_cols,
    )


def run_status(feeds: RunFeeds) -> DataFrame:
    """Return one row per accepted request with its fields, status and supporting facts."""
    return resolve_status(aggregate_evidence(get_run_evidence(feeds)))


def get_run_outcomes(runs_df: DataFrame) -> DataFrame:
    """Return the response to each run's caller.

    A synchronous caller gets a success flag once the run is closed. An asynchronous caller gets
    the application id instead.
    """
    return runs_df.selectExpr(
        "run_id",
        "work_order_code",
        "is_async",
        f"if(NOT is_async AND {IS_CLOSED}, {IS_SUCCESSFUL}, NULL) AS succeeded",
        "if(is_async, application_id, NULL) AS application_id",
    )


def get_latest_run_ids(runs_df: DataFrame) -> DataFrame:
    """Return ``(run_id, is_latest)`` for each work order's latest run, the source of its audit row.

    Using ``run_id`` rather than the work order as the join key avoids skew from hot work orders.
    """
    latest_df = aggregate_by(runs_df, ["work_order_code"], "max(run_id) AS run_id")
    return latest_df.selectExpr("run_id", "true AS is_latest")
