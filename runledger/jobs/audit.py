"""The main job: rebuild the audit table from the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from runledger.conventions import RUNNING
from runledger.jobs.job_log import replace_audit
from runledger.jobs.quarantine import (
    DEFECTS,
    FILE_DEFECT,
    QUARANTINE,
    REQUEST_DEFECT,
    quarantined,
)
from runledger.operators.records import RUNNING_TEXT, latest_runs, log_pieces, write_up
from runledger.operators.status import (
    JOB_STATUS,
    aggregate_evidence,
    resolve_status,
    get_run_evidence,
)
from runledger.session import run_in_parallel
from runledger.sources.feeds import RunFeeds, read_feeds
from runledger.sources.scratch import materialize
from runledger.sources.store import Store


def run_audit(spark: SparkSession, input_dir: str, target: str) -> DataFrame:
    """Run :func:`publish_audit` on the feeds in ``input_dir`` without modifying them."""
    return publish_audit(read_feeds(spark, input_dir), target)


def publish_audit(feeds: RunFeeds, target: str) -> DataFrame:
    """Publish each work order's latest status and masked log, and return that table.

    The ``audit`` and ``quarantine`` tables in ``target`` are overwritten in a single transaction.
    Statuses are resolved first, without shuffling any log text, and the logs are assembled after.
    """
    spark = feeds.export_requests.sparkSession
    evidence_df = get_run_evidence(feeds, [RUNNING_TEXT, REQUEST_DEFECT], [FILE_DEFECT])
    run_facts_df = aggregate_evidence(
        evidence_df, ["running_text", *DEFECTS]
    ).selectExpr(
        "* EXCEPT (running_text)",
        f"if({JOB_STATUS} = {RUNNING}, running_text, NULL) AS running_text",
    )
    run_facts_df = materialize(run_facts_df, "run-facts")
    runs_df = resolve_status(run_facts_df, ["running_text"])
    with Store(spark, target).transaction() as transaction:
        audit_df, _ = run_in_parallel(
            spark,
            lambda: replace_audit(
                transaction, write_up(latest_runs(runs_df), log_pieces(feeds))
            ),
            lambda: transaction.replace(QUARANTINE, quarantined(run_facts_df)),
        )
    return audit_df
