"""A masked archive of shipped log lines, partitioned by day with a retention period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.operators.logs import masked_shipped_lines
from runledger.sources.partitions import Partitioning
from runledger.sources.store import Store, Table

ARCHIVE = Table("archive", Partitioning("day", "log_day"))


def archive_lines(log_lines: DataFrame, target: str, keep_days: int = 30) -> DataFrame:
    """Append lines that are not yet archived, drop expired partitions and return the archive.

    The retention window covers the archive's latest day and the ``keep_days - 1`` days before it.
    Partitions outside the window are dropped, and incoming lines outside it are skipped. Retained
    partitions are never rewritten, and only partitions with incoming lines are read.
    """
    if keep_days < 1:
        raise ValueError("The archive must keep at least one day")
    masked_df = masked_shipped_lines(log_lines)
    incoming_days = {
        row[0] for row in masked_df.selectExpr("string(log_day)").distinct().collect()
    }
    with Store(log_lines.sparkSession, target).transaction() as transaction:
        existing_days = transaction.partitions(ARCHIVE)
        latest_day = max(
            map(date.fromisoformat, incoming_days | existing_days), default=date.max
        )
        retention_start = (latest_day - timedelta(days=keep_days - 1)).isoformat()
        new_lines_df = masked_df.filter(
            f"log_day >= DATE '{retention_start}'"
        ).distinct()
        if existing_days:
            transaction.drop(
                ARCHIVE, {day for day in existing_days if day < retention_start}
            )
            existing_df = transaction.read(ARCHIVE, incoming_days)
            new_lines_df = new_lines_df.join(existing_df, ["run_id", "line_no"], "anti")
        transaction.append(ARCHIVE, new_lines_df)
    return transaction.read(ARCHIVE)


def summarise_archive_by_day(archive_df: DataFrame) -> DataFrame:
    """Return daily counts of lines, runs, masked lines and text bytes."""
    return aggregate_by(
        archive_df,
        ["log_day"],
        "count(*) AS line_count",
        "count(DISTINCT run_id) AS run_count",
        "count_if(was_masked) AS masked_lines",
        "sum(octet_length(line)) AS text_bytes",
    )
