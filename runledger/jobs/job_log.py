"""Maintain the file-backed audit table. All batch and streaming jobs share it via this module."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.operators.filters import prefilter_by_keys
from runledger.operators.upsert import AUDIT_COLUMNS, WRITE_ORDER, apply_writes
from runledger.reports.audit_table import hide_passwords, remask_logs
from runledger.session import run_in_parallel
from runledger.sources.partitions import BY_RUN_RANGE, BY_WORK_ORDER
from runledger.sources.scratch import materialize
from runledger.sources.store import UNPARTITIONED, Store, Table, Transaction

AUDIT = Table("audit", BY_RUN_RANGE)
SCRUBBED = Table("scrubbed")

# Index of each work order's latest run, used to locate the partition that holds its audit row.
WORK_ORDERS = Table("work_orders", BY_WORK_ORDER)

_MERGE_KEYS = ["work_order_code"]


def replace_audit(transaction: Transaction, df: DataFrame) -> DataFrame:
    """Overwrite the audit table, deferring partitioning to the first merge to avoid a shuffle."""
    transaction.drop(WORK_ORDERS)
    return transaction.replace(Table(AUDIT.name), df.selectExpr(*AUDIT_COLUMNS))


def merge_into_audit(
    transaction: Transaction, writes: DataFrame, precedence: Sequence[str] = WRITE_ORDER
) -> None:
    """Upsert ``writes``, rewriting their partitions and those of rows with the same merge key."""
    writes = writes.selectExpr(*AUDIT_COLUMNS)
    unpartitioned_rows = transaction.with_stored(writes, AUDIT, {UNPARTITIONED})
    affected_partitions = transaction.partitions_of(AUDIT, unpartitioned_rows) | {
        UNPARTITIONED
    }
    if (
        transaction.has(WORK_ORDERS)
        or not transaction.partitions(AUDIT) <= affected_partitions
    ):
        affected_partitions |= transaction.partitions_of(
            AUDIT, _update_latest_runs(transaction, writes)
        )
    transaction.upsert(AUDIT, writes, _MERGE_KEYS, precedence, affected_partitions)


def upsert_job_log(
    writes: DataFrame, target: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert audit writes into the table at ``target`` and return the updated table.

    If the target has no audit table, it is initialised from ``initial`` or starts empty.
    """
    with Store(writes.sparkSession, target).transaction() as transaction:
        if initial is None or transaction.has(AUDIT):
            merge_into_audit(transaction, writes)
        else:
            replace_audit(transaction, apply_writes(initial, writes))
    return transaction.read(AUDIT)


def remask_job_log(job_log: DataFrame, target: str) -> DataFrame:
    """Publish ``job_log`` with every log masked, and return it with ``changed_lines`` per row."""
    return _publish_scrubbed(remask_logs(job_log), "changed_lines", target)


def redact_job_log(job_log: DataFrame, target: str) -> DataFrame:
    """Redact quoted passwords, publish ``job_log`` and return it with ``redactions`` per row."""
    return _publish_scrubbed(hide_passwords(job_log), "redactions", target)


def _update_latest_runs(transaction: Transaction, writes: DataFrame) -> DataFrame:
    """Update the ``work_orders`` index and return its previous rows for the keys in ``writes``."""
    if not transaction.has(WORK_ORDERS):
        transaction.replace(
            WORK_ORDERS, transaction.read(AUDIT).select(*_MERGE_KEYS, "run_id")
        )
    latest_runs = materialize(
        writes.groupBy(*_MERGE_KEYS).max("run_id").toDF(*_MERGE_KEYS, "run_id"),
        "written-runs",
    )
    buckets = transaction.partitions_of(WORK_ORDERS, latest_runs)
    previous_runs = prefilter_by_keys(
        transaction.read(WORK_ORDERS, buckets), latest_runs, _MERGE_KEYS
    ).join(latest_runs, _MERGE_KEYS, "semi")
    transaction.upsert(WORK_ORDERS, latest_runs, _MERGE_KEYS, ["run_id"], buckets)
    return previous_runs


def _publish_scrubbed(df: DataFrame, count_col: str, target: str) -> DataFrame:
    """Overwrite the target's audit table with ``df``, which may be derived from that table.

    The ``scrubbed`` table records which work orders changed. The replaced files still contain
    the secrets until they are reclaimed.
    """
    spark = df.sparkSession
    changes = df.selectExpr("work_order_code", count_col).filter(f"{count_col} > 0")
    with Store(spark, target).transaction() as transaction:
        audit, scrubbed = run_in_parallel(
            spark,
            lambda: replace_audit(transaction, df),
            lambda: transaction.replace(SCRUBBED, changes),
        )
    return audit.join(scrubbed, "work_order_code", "left").selectExpr(
        *AUDIT_COLUMNS, f"coalesce({count_col}, 0) AS {count_col}"
    )
