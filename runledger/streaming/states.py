"""Streaming jobs that process run state callback events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runledger.functions.sql import aggregate_by
from runledger.functions.states import is_final, state_or_other
from runledger.functions.times import (
    HOUR_SECONDS,
    to_micros,
    micros_between,
    time_bucket,
)
from runledger.operators.sessions import session_slot
from runledger.operators.states import filter_final_events
from runledger.session import run_in_parallel
from runledger.sources.partitions import BY_RUN_RANGE, by_period
from runledger.sources.store import Table, Transaction
from runledger.streaming.sink import start_transactional_sink

ENDED_RUNS = Table("ended_runs", BY_RUN_RANGE)
COUNTED_EVENTS = Table("counted_events", by_period("hour_start"))
HOURLY_COUNTS = Table("hourly_counts", by_period("hour_start"))
RUN_ACTIVITY = Table("activity", BY_RUN_RANGE)
INACTIVITY_GAPS = Table("silences", BY_RUN_RANGE)

_MIN_EVENT_TIME_US = -(1 << 62)


def start_final_states(
    state_events: DataFrame, target: str, until_drained: bool = False
) -> StreamingQuery:
    """Upsert each run's final-state event, keeping the one with the lowest ``seq``."""
    return start_transactional_sink(
        filter_final_events(state_events),
        target,
        lambda transaction, batch_df: transaction.upsert(
            ENDED_RUNS, batch_df, ["run_id"], ["~seq"]
        ),
        until_drained,
    )


def start_hourly_counts(
    state_events: DataFrame,
    target: str,
    until_drained: bool = False,
    late_after: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Count on-time and late events by UTC hour and state.

    An event is late if it was received more than ``late_after`` after its event time. Events are
    tracked in per-run bitmaps, each covering 64 consecutive ``seq`` values, so duplicates do not
    affect the counts no matter when they arrive.
    """
    events_df = state_events.selectExpr(
        f"timestamp_seconds({time_bucket('event_time', HOUR_SECONDS)} * {HOUR_SECONDS}) hour_start",
        f"{state_or_other('state')} AS state",
        f"{micros_between('event_time', 'received_at')} > {to_micros(late_after)} AS is_late",
        "run_id",
        "seq >> 6 AS word",
        "shiftleft(1L, int(seq & 63)) AS bits",
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        partitions = transaction.partitions_of(COUNTED_EVENTS, batch_df)
        combined_df = transaction.with_stored(batch_df, COUNTED_EVENTS, partitions)
        bitmaps_df = aggregate_by(
            combined_df, batch_df.columns[:-1], "bit_or(bits) AS bits"
        )
        counts_df = aggregate_by(
            transaction.replace(COUNTED_EVENTS, bitmaps_df, partitions),
            ["hour_start", "state"],
            "sum(if(is_late, 0, bit_count(bits))) AS on_time_events",
            "sum(if(is_late, bit_count(bits), 0)) AS late_events",
        )
        transaction.replace(HOURLY_COUNTS, counts_df, partitions)

    return start_transactional_sink(events_df, target, process_batch, until_drained)


def start_silence_alerts(
    state_events: DataFrame,
    target: str,
    until_drained: bool = False,
    patience: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Alert on runs that are inactive for longer than the ``patience`` timeout before they end.

    The clock is the maximum event time across all runs, so an alert can fire without another event
    from the inactive run; ``heard_again_at`` is null until that run resumes. A late event can
    shorten, split or retract an inactivity gap.

    A reportable gap cannot fit inside a time slot of width ``patience``, so one row per run and
    slot is enough regardless of event volume. The ``waiting`` marker stores the oldest last-event
    time among each partition's active runs, so partitions with no new events and no timeouts due
    are skipped.
    """
    activity_df = state_events.selectExpr(
        "run_id",
        f"{session_slot('event_time', patience)} AS slot",
        "unix_micros(event_time) AS first_us",
        "unix_micros(event_time) AS last_us",
        f"if({is_final('state')}, unix_micros(event_time), NULL) AS end_us",
    )
    agg_exprs = (
        "min(first_us) AS first_us",
        "max(last_us) AS last_us",
        "min(end_us) AS end_us",
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        marks = transaction.marks
        partition_keys = [transaction.partition_of_row(RUN_ACTIVITY, batch_df)]
        max_event_times = dict(
            aggregate_by(batch_df, partition_keys, "max(last_us)").collect()
        )
        marks["clock_us"] = max(
            [*max_event_times.values(), marks.get("clock_us", _MIN_EVENT_TIME_US)]
        )
        cutoff_us = marks["clock_us"] - to_micros(patience)
        pending = marks.get("waiting", {})
        partitions = max_event_times.keys() | {
            name for name, last_us in pending.items() if last_us < cutoff_us
        }

        combined_df = transaction.with_stored(batch_df, RUN_ACTIVITY, partitions)
        slots_df = aggregate_by(combined_df, ["run_id", "slot"], *agg_exprs)
        slots_df = transaction.replace(RUN_ACTIVITY, slots_df, partitions)
        runs_df = aggregate_by(slots_df, ["run_id"], *agg_exprs)
        active_runs_df = runs_df.filter(f"end_us IS NULL AND last_us >= {cutoff_us}")
        _, still_pending = run_in_parallel(
            transaction.spark,
            lambda: transaction.replace(
                INACTIVITY_GAPS,
                _find_inactivity_gaps(slots_df, cutoff_us, patience),
                partitions,
            ),
            aggregate_by(active_runs_df, partition_keys, "min(last_us)").collect,
        )
        marks["waiting"] = {name: pending[name] for name in pending.keys() - partitions}
        marks["waiting"].update(still_pending)

    return start_transactional_sink(activity_df, target, process_batch, until_drained)


def _find_inactivity_gaps(
    slots_df: DataFrame, cutoff_us: int, patience: timedelta
) -> DataFrame:
    window = "OVER (PARTITION BY run_id ORDER BY slot)"
    gaps_df = slots_df.selectExpr(
        "run_id",
        "last_us",
        f"lead(first_us) {window} AS until_us",
        f"min(end_us) {window} IS NULL AS is_open",
    )
    exceeds_timeout = (
        f"coalesce(until_us - last_us > {to_micros(patience)}, last_us < {cutoff_us})"
    )
    return gaps_df.filter(f"is_open AND {exceeds_timeout}").selectExpr(
        "run_id",
        "timestamp_micros(last_us) AS silent_from",
        "timestamp_micros(until_us) AS heard_again_at",
    )
