"""State callbacks: how each run ended and how long its stages took."""

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.functions.states import is_final, state_code
from runledger.functions.times import micros_between

# The minimum of this struct over a run's final events is the event that ended the run.
FINAL_EVENT_STRUCT = "struct(seq, state, application_id, event_time)"


def with_state_codes(events_df: DataFrame) -> DataFrame:
    """Add ``state_code`` (null for an unrecognised state) and ``is_final`` to each event."""
    return events_df.selectExpr(
        "run_id",
        "seq",
        "state",
        f"{state_code('state')} AS state_code",
        f"{is_final('state')} IS TRUE AS is_final",
        "application_id",
        "event_time",
    )


def filter_final_events(events_df: DataFrame) -> DataFrame:
    """Return the final-state events with their status codes. Supports streaming."""
    return with_state_codes(events_df.filter(is_final("state"))).drop("is_final")


def final_states(events_df: DataFrame) -> DataFrame:
    """Return each ended run's final event with the lowest ``seq``, regardless of event time."""
    first_event = (
        "min(struct(seq, state, state_code, application_id, event_time)) AS ending"
    )
    return aggregate_by(
        filter_final_events(events_df), ["run_id"], first_event
    ).selectExpr("run_id", "ending.*")


def run_durations(events_df: DataFrame) -> DataFrame:
    """Compute each run's queue time (SUBMITTED to RUNNING) and run time (RUNNING to its end).

    Each stage is marked by its first event by ``seq``; events after the end are ignored. Clocks
    can run backwards, so negative durations are kept to expose clock skew.
    """

    def first_event_where(condition: str) -> str:
        return f"min(struct(seq, state, event_time)) FILTER (WHERE {condition})"

    def time_if_before_end(event: str) -> str:
        return f"if({event}.seq > ended.seq, NULL, {event}.event_time)"

    milestones_df = aggregate_by(
        events_df,
        ["run_id"],
        first_event_where("state = 'SUBMITTED'") + " AS queued",
        first_event_where("state = 'RUNNING'") + " AS started",
        first_event_where(is_final("state")) + " AS ended",
    )
    return milestones_df.selectExpr(
        "run_id",
        "ended.state AS final_state",
        f"{time_if_before_end('queued')} AS queued_at",
        f"{time_if_before_end('started')} AS started_at",
        "ended.event_time AS ended_at",
    ).selectExpr(
        "*",
        f"{micros_between('queued_at', 'started_at')} AS queue_us",
        f"{micros_between('started_at', 'ended_at')} AS run_us",
    )
