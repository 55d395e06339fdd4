"""Completeness and integrity checks for the raw feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from runledger.functions.sql import union_by_name, aggregate_by
from runledger.functions.times import utc_day
from runledger.operators.logs import decode_files
from runledger.operators.ordered import deduplicate_with_preceding
from runledger.operators.requests import parse_requests

# Deduplication keys per feed: rows that match on these columns are duplicates.
FEED_KEYS = {
    "export_requests": ("run_id",),
    "launch_params": ("run_id",),
    "state_events": ("run_id", "seq"),
    "launch_errors": ("run_id",),
    "log_files": ("run_id",),
    "log_lines": ("run_id", "line_no"),
}


def check_feed_integrity(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows, runs without a request and missing requested runs in each feed.

    ``feeds`` maps names from :data:`FEED_KEYS` to DataFrames and must include ``export_requests``.
    Only key columns are read, and up to 64 positions of a run are shuffled as a single bitmap.
    """

    def select_positions(name: str, feed: DataFrame) -> DataFrame:
        position = FEED_KEYS[name][1] if len(FEED_KEYS[name]) > 1 else "0L"
        return feed.selectExpr(f"'{name}' AS feed", "run_id", f"{position} AS position")

    def build_totals_expr(name: str) -> str:
        present = f"rows_{name} > 0"
        requested = "rows_export_requests > 0"
        return f"""struct('{name}' AS table_name,
                          coalesce(sum(rows_{name}), 0) AS total_rows,
                          coalesce(sum(repeats_{name}), 0) AS repeated_rows,
                          count_if({present}) AS runs,
                          count_if({present} AND NOT {requested}) AS unknown_runs,
                          count_if({requested} AND NOT {present}) AS absent_runs)"""

    bitmaps = aggregate_by(
        union_by_name(*(select_positions(name, feed) for name, feed in feeds.items())),
        ["feed", "run_id", "shiftright(position, 6) AS word"],
        "count(*) AS rows",
        "count(*) - bit_count(bit_or(shiftleft(1L, int(position & 63)))) AS repeats",
    )
    counts_per_run = aggregate_by(
        bitmaps,
        ["run_id"],
        *(
            f"sum(if(feed = '{name}', {metric}, 0)) AS {metric}_{name}"
            for name in feeds
            for metric in ("rows", "repeats")
        ),
    )
    report = counts_per_run.selectExpr(
        f"array({', '.join(build_totals_expr(name) for name in feeds)}) AS feeds"
    )
    return report.selectExpr("inline(feeds)")


def count_rejected_input(export_requests: DataFrame, log_files: DataFrame) -> DataFrame:
    """Count runs with quarantined input by feed, UTC day and reason, with their daily share."""
    requests = parse_requests(export_requests).selectExpr(
        "'export_requests' AS feed",
        "run_id",
        "submitted_at AS moment",
        "reject_reason AS reason",
    )
    files = decode_files(log_files).selectExpr(
        "'log_files' AS feed",
        "run_id",
        "modified_at AS moment",
        "if(log_text IS NULL, charset, NULL) AS reason",
    )
    daily_counts = aggregate_by(
        union_by_name(requests, files),
        ["feed", f"{utc_day('moment')} AS input_day", "reason"],
        "count(DISTINCT run_id) AS runs",
        "min(run_id) AS example_run_id",
    )
    day_share = "runs / sum(runs) OVER (PARTITION BY feed, input_day) AS day_share"
    return daily_counts.selectExpr("*", day_share).filter("reason IS NOT NULL")


def find_delivery_gaps(log_lines: DataFrame) -> DataFrame:
    """Find ranges of missing line numbers below the highest one received for each run."""
    lines = log_lines.filter("line_no >= 0").selectExpr(
        "run_id", "line_no", "logged_at"
    )
    return (
        deduplicate_with_preceding(lines, "run_id", "line_no", previous_no="line_no")
        .selectExpr("*", "coalesce(previous_no + 1, 0) AS first_missing")
        .filter("first_missing < line_no")
        .selectExpr(
            "run_id",
            "first_missing",
            "line_no - 1 AS last_missing",
            "line_no - first_missing AS missing_lines",
            "logged_at AS resumed_at",
        )
    )
