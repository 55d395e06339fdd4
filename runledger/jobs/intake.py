"""Ingest raw JSON documents into typed tables."""

from pyspark.sql import DataFrame

from runledger.functions.sql import union_by_name
from runledger.operators.history import extract_history_attempts, get_rejected_history
from runledger.operators.requests import (
    REQUEST_FIELDS,
    get_accepted_requests,
    parse_requests,
)
from runledger.session import run_in_parallel
from runledger.sources.store import Store, Table

REQUESTS = Table("requests")
REJECTED_REQUESTS = Table("rejected_requests")
ATTEMPTS = Table("attempts")
REJECTED_HISTORY = Table("rejected_history")


def ingest_requests(export_requests: DataFrame, target: str) -> DataFrame:
    """Publish ``requests`` (typed, with the raw text) and ``rejected_requests`` (with the reason).

    Return one row per request, with an ``accepted`` flag and, if accepted, its parsed fields.
    """
    spark = export_requests.sparkSession
    accepted_df = get_accepted_requests(
        export_requests, "submitted_at", *REQUEST_FIELDS, "request_text"
    )
    rejected_df = (
        parse_requests(export_requests)
        .filter("reject_reason IS NOT NULL")
        .selectExpr("run_id", "submitted_at", "reject_reason AS reason", "request_text")
        .distinct()
    )
    with Store(spark, target).transaction() as transaction:
        written_dfs = run_in_parallel(
            spark,
            lambda: transaction.replace(REQUESTS, accepted_df),
            lambda: transaction.replace(REJECTED_REQUESTS, rejected_df),
        )
    return union_by_name(*written_dfs).selectExpr(
        "run_id", "submitted_at", "reason IS NULL AS accepted", *REQUEST_FIELDS
    )


def ingest_history(app_history: DataFrame, target: str) -> DataFrame:
    """Publish and return ``attempts``, writing invalid documents to ``rejected_history``."""
    spark = app_history.sparkSession
    with Store(spark, target).transaction() as transaction:
        attempts_df, _ = run_in_parallel(
            spark,
            lambda: transaction.replace(
                ATTEMPTS, extract_history_attempts(app_history)
            ),
            lambda: transaction.replace(
                REJECTED_HISTORY, get_rejected_history(app_history)
            ),
        )
    return attempts_df
