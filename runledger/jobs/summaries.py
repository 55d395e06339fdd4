"""Reports persisted as tables."""

from pyspark.sql import DataFrame

from runledger.reports.estimates import build_daily_work_order_sketches
from runledger.reports.write_queue import build_status_history
from runledger.sources.store import Store, Table

STATUS_HISTORY = Table("status_history")
DAILY_SKETCHES = Table("daily_sketches")


def store_status_history(writes: DataFrame, target: str) -> DataFrame:
    """Publish and return the full version history of each audit row."""
    with Store(writes.sparkSession, target).transaction() as transaction:
        return transaction.replace(STATUS_HISTORY, build_status_history(writes))


def store_daily_sketches(export_requests: DataFrame, target: str) -> DataFrame:
    """Upsert a work order sketch for each day in the input and return all stored sketches.

    A new sketch overwrites the existing one for that day, so the input must contain complete days.
    """
    with Store(export_requests.sparkSession, target).transaction() as transaction:
        sketches = build_daily_work_order_sketches(export_requests)
        return transaction.upsert(DAILY_SKETCHES, sketches, ["run_day"])
