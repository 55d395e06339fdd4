"""Run lifecycle reports: launcher state transitions and callback consistency checks."""

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.functions.states import is_final, state_code, state_or_other
from runledger.functions.times import micros_between
from runledger.operators.history import extract_history_attempts
from runledger.operators.joins import join_salted
from runledger.operators.ordered import deduplicate_with_preceding

SEQUENCE_RULES = {
    "unknown_state": f"{state_code('state')} IS NULL",
    "seq_gap": "seq <> coalesce(previous.seq + 1, 0)",
    "after_final": "has_ended",
    "time_reversed": "event_time < previous.event_time",
    "id_changed": "application_id <> last_known.application_id",
}


def compute_transition_stats(state_events: DataFrame) -> DataFrame:
    """Compute transition counts and durations for each pair of consecutive states."""
    events = state_events.selectExpr(
        "run_id", "seq", f"{state_or_other('state')} AS state", "event_time"
    )
    transitions = deduplicate_with_preceding(
        events, "run_id", "seq", previous="struct(seq, state, event_time)"
    )
    duration_us = micros_between("previous.event_time", "event_time")
    return aggregate_by(
        transitions.filter("previous IS NOT NULL"),
        ["previous.state AS from_state", "state AS to_state"],
        "count(*) AS transitions",
        "count(DISTINCT run_id) AS runs",
        f"sum({duration_us}) AS total_us",
        f"max({duration_us}) AS longest_us",
    )


def find_sequence_violations(state_events: DataFrame) -> DataFrame:
    """Return one row per callback and violated rule in :data:`SEQUENCE_RULES`."""
    events = deduplicate_with_preceding(
        state_events.selectExpr(
            "run_id", "seq", "state", "application_id", "event_time"
        ),
        "run_id",
        "seq",
        previous="struct(seq, event_time)",
        has_ended=is_final("state"),
        last_known="if(application_id IS NULL, NULL, struct(seq, application_id))",
    )
    checks = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in SEQUENCE_RULES.items()
    )
    results = events.selectExpr(
        "run_id", "seq", f"explode(array({checks})) AS fault", "state"
    )
    return results.filter("fault IS NOT NULL")


def reconcile_history(state_events: DataFrame, app_history: DataFrame) -> DataFrame:
    """Compare each run's callbacks with the history of its last known application ID.

    The verdict is ``no_history``, ``missed_end`` (only the history reports that the run ended),
    ``history_behind`` (only the launcher does) or ``agree``.
    """
    runs = aggregate_by(
        state_events,
        ["run_id"],
        "max_by(application_id, seq) FILTER (WHERE application_id IS NOT NULL) AS application_id",
        f"min_by(state, seq) FILTER (WHERE {is_final('state')}) AS final_state",
    )
    histories = aggregate_by(
        extract_history_attempts(app_history),
        ["application_id"],
        "count(*) AS attempts",
        "every(completed IS TRUE) AS is_complete",
    )
    verdict = """CASE WHEN attempts IS NULL THEN 'no_history'
                      WHEN is_complete AND final_state IS NULL THEN 'missed_end'
                      WHEN NOT is_complete AND final_state IS NOT NULL THEN 'history_behind'
                      ELSE 'agree' END"""
    return join_salted(
        runs, histories, ["application_id"], "run_id", "left"
    ).selectExpr(
        "run_id",
        "application_id",
        "final_state",
        "coalesce(attempts, 0) AS attempts",
        f"{verdict} AS verdict",
    )
