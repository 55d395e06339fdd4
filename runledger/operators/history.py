"""The documents that the cluster's history service keeps about each application."""

from pyspark.sql import DataFrame

from runledger.functions import jsontext
from runledger.operators.joins import join_salted
from runledger.operators.requests import get_accepted_requests
from runledger.operators.states import final_states

MAX_EPOCH_MILLIS = 9_999_999_999_999

# History documents are much alike, so their files are many times smaller than they are.
_COMPRESSION_RATIO = 20

_ATTEMPT_FIELDS = ("attemptId", "startTimeEpoch", "endTimeEpoch", "completed")


def attach_history(
    export_requests: DataFrame, state_events: DataFrame, app_history: DataFrame
) -> DataFrame:
    """Each accepted request with its application's document on one line, if it was synchronous.

    The document is not parsed, and a missing one is not an error.
    """
    endings = final_states(state_events).selectExpr("run_id", "application_id")
    runs = get_accepted_requests(export_requests, "is_async").join(
        endings, "run_id", "left"
    )
    documents = app_history.selectExpr(
        "application_id",
        "false AS is_async",
        r"replace(replace(body, '\r'), '\n') AS history",
    )
    # Any number of runs may share an application id, or lack one.
    keys = ["application_id", "is_async"]
    attached = join_salted(
        runs, documents, keys, "run_id", "left", growth=_COMPRESSION_RATIO
    )
    return attached.selectExpr("run_id", "is_async", "application_id", "history")


def parse_history(app_history: DataFrame) -> DataFrame:
    """Add the raw ``attempts`` list, and a ``reject_reason`` where a document is unusable."""
    reason = f"""CASE
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN document IS NULL THEN 'not_one_json_object'
        WHEN {jsontext.is_array("document.attempts")} IS NOT TRUE THEN 'no_attempt_list' END"""
    return jsontext.with_json_object(
        app_history, "body", ["attempts"], "document"
    ).selectExpr(
        "application_id", "body", "document.attempts", f"{reason} AS reject_reason"
    )


def extract_history_attempts(app_history: DataFrame) -> DataFrame:
    """One typed row per attempt of every usable document. A value of the wrong type is null."""

    def moment(value: str) -> str:
        millis = jsontext.as_integer(value)
        return f"timestamp_millis(if({millis} BETWEEN 0 AND {MAX_EPOCH_MILLIS}, {millis}, NULL))"

    usable = parse_history(app_history).filter("reject_reason IS NULL")
    listed = usable.selectExpr(
        "application_id",
        f"posexplode({jsontext.parse_array('attempts')}) AS (attempt_pos, element)",
    )
    return listed.selectExpr(
        "*", f"{jsontext.extract_members('element', _ATTEMPT_FIELDS)} AS attempt"
    ).selectExpr(
        "application_id",
        "attempt_pos",
        f"{jsontext.as_string('attempt.attemptId')} AS attempt_id",
        f"{moment('attempt.startTimeEpoch')} AS started_at",
        f"{moment('attempt.endTimeEpoch')} AS ended_at",
        f"{jsontext.as_boolean('attempt.completed')} AS completed",
    )


def get_rejected_history(app_history: DataFrame) -> DataFrame:
    rejected = parse_history(app_history).filter("reject_reason IS NOT NULL")
    return rejected.selectExpr("application_id", "reject_reason AS reason", "body")
