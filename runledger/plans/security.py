"""Security queries: secrets in logs and requests, export access and data lineage."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.requests import redact_requests
from runledger.operators.status import run_status
from runledger.reports import security
from runledger.sources.feeds import read_feeds, read_logs, read_table


def mask_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets that masking misses and harmless lines that it masks by mistake."""
    return security.check_mask_coverage(*read_logs(spark, data_dir))


def exposed_database_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database accounts whose passwords appear in raw logs."""
    return security.find_exposed_accounts(*read_logs(spark, data_dir))


def request_password_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request body with its database passwords redacted."""
    return redact_requests(read_table(spark, data_dir, "export_requests"))


def export_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who exported each dataset, with export, row and destination counts."""
    feeds = read_feeds(spark, data_dir)
    return security.build_access_report(
        run_status(feeds), security.extract_exported_row_counts(*feeds.logs)
    )


def export_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exports with far more rows than recent exports of the same dataset."""
    feeds = read_feeds(spark, data_dir)
    row_counts = security.extract_exported_row_counts(*feeds.logs)
    return security.find_volume_outliers(
        run_status(feeds), row_counts, feeds.export_requests
    )


def export_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each source dataset to its downstream destinations."""
    return security.compute_lineage(run_status(read_feeds(spark, data_dir)))
