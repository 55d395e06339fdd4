"""Streaming jobs that process raw logs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runledger.functions.logtext import has_sql_failure
from runledger.functions.masking import mask_line
from runledger.functions.sql import aggregate_by
from runledger.jobs.log_ingest import mask_log_files, store_files
from runledger.operators.filters import prefilter_by_keys
from runledger.operators.logs import masked_shipped_lines
from runledger.operators.requests import get_accepted_with_duplicates
from runledger.sources.partitions import BY_RUN_RANGE, by_period
from runledger.sources.scratch import materialize
from runledger.sources.store import Table, Transaction
from runledger.streaming.sink import insert_if_absent, start_transactional_sink

MASKED_LINES = Table("masked_lines", by_period("logged_at"))
MARKER_LINES = Table("marker_lines", BY_RUN_RANGE)
SQL_ALERTS = Table("sql_alerts", BY_RUN_RANGE)

_LINE_KEY = ["run_id", "line_no"]


def start_file_ingest(
    log_files: DataFrame, target: str, until_drained: bool = False
) -> StreamingQuery:
    """Decode and mask incoming log files, writing to the same tables as the batch ingest job."""
    return start_transactional_sink(
        mask_log_files(log_files), target, store_files, until_drained
    )


def start_masked_lines(
    log_lines: DataFrame, target: str, until_drained: bool = False
) -> StreamingQuery:
    """Mask and append shipped log lines, dropping duplicates no matter how late they arrive.

    Duplicates share the original's timestamp, so each batch is deduplicated only against the time
    partitions it affects.
    """
    return start_transactional_sink(
        masked_shipped_lines(log_lines),
        target,
        lambda transaction, batch_df: insert_if_absent(
            transaction, MASKED_LINES, batch_df, _LINE_KEY
        ),
        until_drained,
    )


def start_sql_alerts(
    log_lines: DataFrame,
    export_requests: DataFrame,
    target: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Maintain one alert per run that logs a SQL failure, with its first failure line, masked.

    ``export_requests`` is a static table used to look up work orders, and is parsed only once.
    """
    failures_df = log_lines.filter(has_sql_failure("line")).selectExpr(
        *_LINE_KEY, "logged_at", f"{mask_line('line')} AS line"
    )
    requests_df = get_accepted_with_duplicates(export_requests).select(
        "run_id", "work_order_code"
    )
    work_orders_df = materialize(requests_df, "work-orders")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_df = insert_if_absent(transaction, MARKER_LINES, batch_df, _LINE_KEY)
        partitions = transaction.partitions_of(SQL_ALERTS, new_df)
        in_run_range = work_orders_df.run_id.between(
            *new_df.selectExpr("min(run_id)", "max(run_id)").first()
        )
        updates_df = new_df.selectExpr("*", "1L AS marker_lines").unionByName(
            prefilter_by_keys(work_orders_df.filter(in_run_range), new_df, ["run_id"]),
            allowMissingColumns=True,
        )
        alerts_df = aggregate_by(
            transaction.with_stored(updates_df, SQL_ALERTS, partitions),
            ["run_id"],
            "min(work_order_code) AS work_order_code",
            "sum(marker_lines) AS marker_lines",
            "min_by(struct(line_no, logged_at, line), line_no) AS first",
        ).filter("marker_lines > 0")
        transaction.replace(
            SQL_ALERTS, alerts_df.selectExpr("* EXCEPT (first)", "first.*"), partitions
        )

    return start_transactional_sink(failures_df, target, process_batch, until_drained)
