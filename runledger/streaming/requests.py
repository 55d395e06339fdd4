"""Streaming jobs that process export requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runledger.functions.sql import union_by_name, aggregate_by
from runledger.functions.times import to_micros, micros_between
from runledger.operators.joins import join_salted
from runledger.operators.requests import get_accepted_with_duplicates
from runledger.operators.sessions import session_slot, with_session
from runledger.sources.partitions import BY_RUN_RANGE, by_period
from runledger.sources.scratch import materialize
from runledger.sources.store import Table, Transaction
from runledger.streaming.sink import insert_if_absent, start_transactional_sink

STARTS = Table("starts", BY_RUN_RANGE)
VERDICTS = Table("start_verdicts", BY_RUN_RANGE)
SUBMISSIONS = Table("submissions", BY_RUN_RANGE)
BURST_MEMBERS = Table("burst_members", by_period("last_at"))
BURSTS = Table("bursts", by_period("last_at"))

_WAIT_MICROS = micros_between("submitted_at", "started_at")
_BURST_COLUMNS = ("work_order_code", "first_at", "last_at")


def start_deadline_watch(
    export_requests: DataFrame,
    state_events: DataFrame,
    target: str,
    until_drained: bool = False,
    deadline: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Track whether each accepted request reached RUNNING within ``deadline`` of submission.

    A request is recorded as missing its deadline until a RUNNING event timestamped within the
    deadline is seen. ``starts`` stores each request's earliest qualifying start time, and buffers
    unmatched events only until their request arrives.
    """
    request_cols = ["run_id", "work_order_code", "submitted_at"]
    running_df = state_events.filter("state = 'RUNNING'").selectExpr(
        "run_id", "event_time started_at"
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct(), "arrivals")
        partitions = transaction.partitions_of(STARTS, batch_df)
        combined_df = transaction.with_stored(batch_df, STARTS, partitions)
        requests_df = (
            combined_df.filter("submitted_at IS NOT NULL")
            .select(request_cols)
            .distinct()
        )
        events_df = combined_df.filter("started_at IS NOT NULL").select(
            "run_id", "started_at"
        )
        joined_df = join_salted(
            events_df, requests_df, ["run_id"], "started_at", "left"
        )
        candidates_df = joined_df.filter(
            f"({_WAIT_MICROS} BETWEEN 0 AND {to_micros(deadline)}) IS NOT FALSE"
        )
        group_keys = [*request_cols, "if(submitted_at IS NULL, started_at, NULL)"]
        starts_df = aggregate_by(
            union_by_name(requests_df, candidates_df),
            group_keys,
            "min(started_at) AS started_at",
        )
        starts_df = transaction.replace(
            STARTS, starts_df.select(batch_df.columns), partitions
        )
        results_df = starts_df.filter("submitted_at IS NOT NULL").selectExpr(
            *request_cols[:2],
            "started_at IS NOT NULL AS met_deadline",
            "started_at",
            f"{_WAIT_MICROS} wait_us",
        )
        transaction.replace(VERDICTS, results_df, partitions)

    stream_df = union_by_name(
        get_accepted_with_duplicates(export_requests).select(request_cols), running_df
    )
    return start_transactional_sink(stream_df, target, process_batch, until_drained)


def start_burst_watch(
    export_requests: DataFrame,
    target: str,
    until_drained: bool = False,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each work order's requests into ``bursts`` of requests less than ``gap`` apart.

    ``burst_members`` stores per-requester totals for every session, including single-request
    sessions. Both tables are partitioned by session end time, so a batch reads only the partitions
    from ``gap`` before its earliest request onward. A late request can therefore merge two bursts.
    """
    agg_exprs = ("sum(runs) AS runs", "max(last_run_id) AS last_run_id")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_df = insert_if_absent(
            transaction, SUBMISSIONS, batch_df, ["run_id"]
        ).selectExpr(
            "work_order_code",
            "submitted_at AS first_at",
            "submitted_at AS last_at",
            "requester",
            "1L AS runs",
            "run_id AS last_run_id",
        )
        lookback_expr = (
            f"timestamp_micros(unix_micros(min(last_at)) - {to_micros(gap)}) AS last_at"
        )
        (min_partition,) = transaction.partitions_of(
            BURST_MEMBERS, new_df.selectExpr(lookback_expr)
        )
        stored_partitions = transaction.partitions(BURST_MEMBERS)
        partitions = {
            name
            for name in stored_partitions
            if min_partition and int(name) >= int(min_partition)
        }

        members_df = _merge_intervals(
            transaction.with_stored(new_df, BURST_MEMBERS, partitions), gap
        )
        members_df = aggregate_by(
            members_df, [*_BURST_COLUMNS, "requester"], *agg_exprs
        )
        members_df = transaction.replace(BURST_MEMBERS, members_df, partitions)
        sessions_df = aggregate_by(
            members_df,
            _BURST_COLUMNS,
            agg_exprs[0],
            "count(requester) AS requesters",
            agg_exprs[1],
        )
        transaction.replace(BURSTS, sessions_df.filter("runs > 1"), partitions)

    columns = ("run_id", "submitted_at", "work_order_code", "requester")
    submissions_df = get_accepted_with_duplicates(export_requests).select(*columns)
    return start_transactional_sink(
        submissions_df, target, process_batch, until_drained
    )


def _merge_intervals(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize intervals less than ``gap`` apart and give each row its session's bounds."""
    intervals_df = intervals_df.selectExpr(
        "*", f"{session_slot('first_at', gap)} AS slot"
    )
    slot_keys = ["work_order_code", "slot"]
    slots_df = aggregate_by(
        intervals_df, slot_keys, "min(first_at) AS first_at", "max(last_at) AS last_at"
    )
    window = "OVER (PARTITION BY work_order_code, session)"
    bounds_df = with_session(
        slots_df, slot_keys[:1], gap, inclusive=False, named_by="slot"
    ).selectExpr(
        *slot_keys,
        f"min(first_at) {window} AS first_at",
        f"max(last_at) {window} AS last_at",
    )
    return join_salted(
        intervals_df.drop("first_at", "last_at"), bounds_df, slot_keys, "last_run_id"
    )
