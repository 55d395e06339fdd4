"""Ingest a folder of raw log files into a table of masked, numbered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.logtext import split_file_lines, has_sql_failure
from runledger.functions.masking import mask_line, needs_mask
from runledger.jobs.quarantine import FILE_DEFECT, QUARANTINE, quarantined
from runledger.operators.logs import decode_files
from runledger.session import run_in_parallel
from runledger.sources.log_folders import read_log_folder
from runledger.sources.partitions import BY_RUN_RANGE
from runledger.sources.scratch import cached
from runledger.sources.store import Store, Table, Transaction

LINES = Table("lines")
FILES = Table("files", BY_RUN_RANGE)


def ingest_log_folder(
    spark: SparkSession, folder: str | Sequence[str], target: str
) -> DataFrame:
    """Ingest the log files of runs not yet in ``target`` and return the full ``files`` table.

    The ``lines``, ``files`` and ``quarantine`` tables are committed atomically, so rerunning or
    resuming is idempotent. Source files are never modified, and those of already ingested runs are
    not read. ``folder`` may be several folders, such as one per day, which are listed in parallel.
    """
    with Store(spark, target).transaction() as transaction:
        ingested_files = transaction.read(FILES) if transaction.has(FILES) else None
        store_files(
            transaction, mask_log_files(read_log_folder(spark, folder, ingested_files))
        )
    return transaction.read(FILES)


def mask_log_files(log_files: DataFrame) -> DataFrame:
    """Return each file's masked lines and pre-masking statistics. Supports streaming input."""
    return (
        decode_files(log_files)
        .selectExpr("*", f"{split_file_lines('log_text')} AS raw_lines")
        .selectExpr(
            "run_id",
            "charset",
            "bigint(array_size(raw_lines)) AS line_count",
            f"bigint(array_size(filter(raw_lines, line -> {needs_mask('line')}))) AS masked_lines",
            f"{has_sql_failure('log_text')} AS sql_failed",
            f"transform(raw_lines, line -> {mask_line('line')}) AS lines",
            FILE_DEFECT,
        )
    )


def store_files(transaction: Transaction, files: DataFrame) -> None:
    """Append :func:`mask_log_files` output to ``lines``, ``files`` and ``quarantine``.

    Each file is read and decoded only once. Runs already in the target are skipped, so batch and
    streaming ingestion can run one after the other on the same target.
    """
    with cached(files):
        new_files = _filter_new_files(transaction, files)
        exploded = new_files.selectExpr(
            "run_id", "charset", "posexplode(lines) AS (position, line)"
        )
        lines = exploded.selectExpr(
            "run_id", "bigint(position) AS line_no", "charset", "line"
        )
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(LINES, lines),
            lambda: transaction.append(FILES, new_files.drop("lines", "file_defect")),
            lambda: transaction.append(QUARANTINE, quarantined(new_files)),
        )


def _filter_new_files(transaction: Transaction, files: DataFrame) -> DataFrame:
    """Drop files of already ingested runs, scanning only the matching run range partitions.

    The anti join carries the file contents, so it is skipped when there are no duplicates.
    """
    if not transaction.has(FILES):
        return files
    ingested_runs = transaction.read(
        FILES, transaction.partitions_of(FILES, files)
    ).select("run_id")
    duplicate_runs = ingested_runs.join(files.select("run_id"), "run_id", "semi")
    return (
        files
        if duplicate_runs.isEmpty()
        else files.join(duplicate_runs, "run_id", "anti")
    )
