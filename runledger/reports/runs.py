"""Reports over run statuses.

``runs`` is the result of :func:`runledger.operators.status.run_status`. Order-dependent
reports split runs into blocks using sampled boundaries. Unless ``runs`` is materialized, pass the
raw requests as ``sample_from`` to avoid recomputing it for the sample.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runledger.conventions import FAILED, KILLED, LOST
from runledger.functions.sql import create_single_row_df, union_by_name, aggregate_by
from runledger.functions.states import (
    IS_CLOSED,
    IS_OPEN,
    IS_SUCCESSFUL,
    IS_UNSUCCESSFUL,
)
from runledger.functions.times import to_micros, micros_between, utc_day
from runledger.operators.ordered import sampled_block, with_preceding_aggregates
from runledger.operators.requests import SOURCE_DATABASE
from runledger.operators.status import get_latest_run_ids, run_status
from runledger.sources.feeds import RunFeeds
from runledger.sources.scratch import materialize


def compute_status_rollup(runs: DataFrame) -> DataFrame:
    """Compute status counts and the success rate per day and application, with all subtotals.

    ``hidden_failures`` are failed runs that the cluster reported as FINISHED.
    """
    count_conditions = {
        "runs": "run_id IS NOT NULL",
        "open_runs": IS_OPEN,
        "finished": IS_SUCCESSFUL,
        "failed": f"job_status = {FAILED}",
        "killed": f"job_status = {KILLED}",
        "lost": f"job_status = {LOST}",
        "hidden_failures": f"job_status = {FAILED} AND final_state = 'FINISHED'",
    }
    # An uncounted placeholder row keeps the grand total in the result when there are no runs.
    placeholder_df = create_single_row_df(runs.sparkSession, {"run_id": "BIGINT"})
    dated_runs = union_by_name(
        runs.selectExpr("*", f"{utc_day('submitted_at')} AS run_day"), placeholder_df
    )
    totals = dated_runs.cube("run_day", "app_name").agg(
        expr("elt(int(grouping_id()) + 1, 'day_app', 'day', 'app', 'all') AS grain"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        expr("count(DISTINCT work_order_code) AS work_orders"),
    )
    return totals.filter("runs > 0 OR grain = 'all'").selectExpr(
        "grain",
        "run_day",
        "app_name",
        *count_conditions,
        "work_orders",
        "try_divide(finished, runs - open_runs) AS success_rate",
    )


def summarize_reruns(
    runs: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Summarize each work order's attempts, time to success and whether a rerun overwrote it."""
    numbered_runs = with_preceding_aggregates(
        runs.selectExpr(
            "work_order_code", "run_id", "job_status", "submitted_at", "closed_at"
        ),
        ["work_order_code"],
        ["run_id"],
        sampled_block(sample_from or runs, ["run_id"]),
        totals={"earlier_runs": "1"},
    )
    return aggregate_by(
        numbered_runs,
        ["work_order_code"],
        "count(*) AS runs",
        f"count_if({IS_UNSUCCESSFUL}) AS unsuccessful_runs",
        f"min(struct(earlier_runs, closed_at)) FILTER (WHERE {IS_SUCCESSFUL}) AS success",
        "min_by(submitted_at, run_id) AS first_submitted_at",
        "max_by(job_status, run_id) AS job_status",
    ).selectExpr(
        "work_order_code",
        "runs",
        "unsuccessful_runs",
        "success.earlier_runs + 1 AS runs_to_success",
        f"{micros_between('first_submitted_at', 'success.closed_at')} AS time_to_success_us",
        "job_status AS latest_status",
        f"success IS NOT NULL AND NOT {IS_SUCCESSFUL} AS success_overwritten",
    )


def find_overlapping_runs(
    runs: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Find runs submitted while earlier, now closed, runs of the same work order were active.

    A sweep line over submit (+1) and close (-1) events counts concurrent runs without a self-join.
    Close events sort first at equal timestamps, so back-to-back runs do not overlap.
    """
    has_duration = "(closed_at > submitted_at IS TRUE)"
    events = runs.selectExpr(
        "work_order_code",
        "run_id",
        "closed_at",
        f"""stack(2, submitted_at, true, if({has_duration}, 1, 0),
                     if({has_duration}, closed_at, NULL), false, -1) AS (moment, is_submission, change)""",
    ).filter("moment IS NOT NULL")
    submissions = (sample_from or runs).selectExpr(
        "submitted_at AS moment", "true AS is_submission", "run_id"
    )
    concurrency_df = with_preceding_aggregates(
        events,
        ["work_order_code"],
        ["moment", "is_submission", "run_id"],
        sampled_block(submissions, ["unix_micros(moment)", "is_submission", "run_id"]),
        totals={"rivals": "change"},
        maxima={"longest": "if(is_submission, struct(closed_at, run_id), NULL)"},
    )
    return concurrency_df.filter("is_submission AND rivals > 0").selectExpr(
        "run_id",
        "work_order_code",
        "rivals",
        "longest.run_id AS rival_run_id",
        "longest.closed_at AS busy_until",
    )


def find_stuck_runs(
    feeds: RunFeeds, timeout: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find runs still open ``timeout`` after submission, with the reason and last activity time.

    Age is measured against the latest submission in the feed, so the report is deterministic.
    """
    activity = union_by_name(
        feeds.state_events.selectExpr("run_id", "event_time AS seen_at"),
        feeds.log_files.selectExpr("run_id", "modified_at AS seen_at"),
        feeds.log_lines.selectExpr("run_id", "logged_at AS seen_at"),
    )
    last_activity = aggregate_by(activity, ["run_id"], "max(seen_at) AS seen_at")
    last_events = aggregate_by(
        feeds.state_events, ["run_id"], "max(struct(seq, state)) AS last_event"
    )
    reason_expr = """CASE WHEN file_undecodable THEN 'undecodable_log'
                     WHEN last_event IS NULL THEN 'no_events'
                     ELSE 'no_final_state' END"""
    required_cols = (
        "run_id",
        "work_order_code",
        "submitted_at",
        "job_status",
        "file_undecodable",
    )
    runs = materialize(run_status(feeds).selectExpr(*required_cols), "runs")
    return (
        runs.withColumn(
            "clock", feeds.export_requests.selectExpr("max(submitted_at)").scalar()
        )
        .filter(
            f"{IS_OPEN} AND {micros_between('submitted_at', 'clock')} > {to_micros(timeout)}"
        )
        .join(last_activity, "run_id", "left")
        .join(last_events, "run_id", "left")
        .join(get_latest_run_ids(runs), "run_id", "left")
        .selectExpr(
            "run_id",
            "work_order_code",
            f"{reason_expr} AS reason",
            "last_event.state AS last_state",
            "greatest(submitted_at, seen_at) AS last_seen_at",
            "is_latest IS NULL AS superseded",
        )
    )


def find_failure_streaks(
    runs: DataFrame, sample_from: DataFrame | None = None, min_runs: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_runs`` unsuccessful runs per application, and their recovery.

    Closed runs are grouped by the last preceding success, so each group contains one streak and
    the successful run that ends it.
    """
    closed_runs = runs.filter(IS_CLOSED).selectExpr(
        "app_name",
        "run_id",
        "work_order_code",
        "job_status",
        "submitted_at",
        "closed_at",
    )
    runs_with_last_success = with_preceding_aggregates(
        closed_runs,
        ["app_name"],
        ["run_id"],
        sampled_block(sample_from or runs, ["run_id"]),
        maxima={"last_success": f"if({IS_SUCCESSFUL}, run_id, NULL)"},
    )
    streak_filter = f"FILTER (WHERE {IS_UNSUCCESSFUL})"
    recovery_filter = f"FILTER (WHERE {IS_SUCCESSFUL})"
    streaks = aggregate_by(
        runs_with_last_success,
        ["app_name", "last_success"],
        f"min(run_id) {streak_filter} AS first_run_id",
        f"max(run_id) {streak_filter} AS last_run_id",
        f"count(*) {streak_filter} AS streak_runs",
        f"count(DISTINCT if({IS_UNSUCCESSFUL}, work_order_code, NULL)) AS work_orders",
        f"min_by(submitted_at, run_id) {streak_filter} AS began_at",
        f"min(run_id) {recovery_filter} AS recovered_run_id",
        f"min(closed_at) {recovery_filter} AS recovered_at",
    )
    return streaks.filter(f"streak_runs >= {min_runs}").drop("last_success")


def detect_failure_spikes(
    runs: DataFrame, baseline_days: int = 7, factor: int = 2, min_failures: int = 3
) -> DataFrame:
    """Compare each source database's daily failure rate with its trailing baseline.

    A day is a spike if it has at least ``min_failures`` and its rate is strictly more than
    ``factor`` times the baseline. The rates are compared as exact fractions.
    """
    daily_counts = aggregate_by(
        runs.filter(f"{IS_CLOSED} AND source IS NOT NULL"),
        [f"{SOURCE_DATABASE} AS source_db", f"{utc_day('submitted_at')} AS run_day"],
        "count(*) AS closed_runs",
        f"count_if({IS_UNSUCCESSFUL}) AS unsuccessful_runs",
    )
    baseline_window = f"""OVER (PARTITION BY source_db ORDER BY unix_date(run_day)
                       RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    exceeds_threshold = f"""CAST(unsuccessful_runs AS DECIMAL(19)) * usual_runs
                         > CAST(usual_failures AS DECIMAL(19)) * closed_runs * {factor}"""
    return daily_counts.selectExpr(
        "*",
        f"sum(closed_runs) {baseline_window} AS usual_runs",
        f"sum(unsuccessful_runs) {baseline_window} AS usual_failures",
    ).selectExpr(
        *daily_counts.columns,
        "unsuccessful_runs / closed_runs AS failure_rate",
        "usual_failures / usual_runs AS baseline_rate",
        f"(unsuccessful_runs >= {min_failures} AND {exceeds_threshold}) IS TRUE AS is_spike",
    )
