"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.functions.logtext import extract_line_template
from runledger.functions.sql import aggregate_by
from runledger.functions.times import utc_day
from runledger.operators.logs import get_shipped_lines
from runledger.operators.requests import get_accepted_requests
from runledger.operators.states import run_durations

# 2^14 registers: at most 16 KB per day, with a standard error of 0.8%.
HLL_PRECISION = 14

# Partial sketches are merged in this many groups first, so that no task has to merge them all.
MERGE_GROUPS = 64


def estimate_run_time_percentiles(
    export_requests: DataFrame, state_events: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 95th and 99th percentile run duration per application."""
    durations = run_durations(state_events).filter("run_us >= 0")
    return aggregate_by(
        get_accepted_requests(export_requests, "app_name").join(durations, "run_id"),
        ["app_name"],
        "count(*) AS runs",
        f"approx_percentile(run_us, array(0.5, 0.95, 0.99), {int(1 / rank_error)}) AS levels",
    ).selectExpr(
        "app_name", "runs", "levels[0] p50_us", "levels[1] p95_us", "levels[2] p99_us"
    )


def build_daily_work_order_sketches(export_requests: DataFrame) -> DataFrame:
    """Return the exact run count and a HyperLogLog sketch of work orders for each UTC day."""
    return aggregate_by(
        get_accepted_requests(export_requests, "submitted_at", "work_order_code"),
        [f"{utc_day('submitted_at')} AS run_day"],
        "count(*) AS runs",
        f"hll_sketch_agg(work_order_code, {HLL_PRECISION}) AS sketch",
    )


def estimate_active_work_orders(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct work orders over each day's trailing windows, using only daily sketches."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
    )
    merged = aggregate_by(
        exploded,
        ["date_add(run_day, age) AS run_day"],
        "max(runs) FILTER (WHERE age = 0) AS runs",
        *(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
            f" AS work_orders_{days}d"
            for days in window_days
        ),
    )
    return merged.filter("runs IS NOT NULL")


def find_noisy_sources(log_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find runs and templates making up at least ``min_share`` of the feed, including duplicates.

    Frequent-items sketches are built in a single pass, and the error of their summed counts is
    below a tenth of ``min_share``. A reporting threshold of ``0.75 * min_share`` therefore includes
    every item that reaches ``min_share`` and none below half of it.
    """
    top_k = int(20 / min_share)
    max_items_tracked = int(100 / min_share)
    items = {"run": "string(run_id)", "template": extract_line_template("line")}
    partial_counts = aggregate_by(
        get_shipped_lines(log_lines).selectExpr(
            "*", f"spark_partition_id() % {MERGE_GROUPS} AS lane"
        ),
        ["lane"],
        "count(*) AS lane_rows",
        *(
            f"approx_top_k({item}, {top_k}, {max_items_tracked}) AS {kind}"
            for kind, item in items.items()
        ),
    )
    # A sentinel entry with a NULL item holds the merge group's total row count.
    total_entry = "struct(string(NULL) AS item, lane_rows AS count)"
    stack_args = ", ".join(
        f"'{kind}', array_append({kind}, {total_entry})" for kind in items
    )
    entries = partial_counts.selectExpr(
        f"stack({len(items)}, {stack_args}) AS (kind, entries)"
    )
    counts = aggregate_by(
        entries.selectExpr("kind", "inline(entries)"),
        ["kind", "item"],
        "sum(count) estimated_rows",
    )
    total_rows = (
        "max(if(item IS NULL, estimated_rows, 0)) OVER (PARTITION BY kind) AS all_rows"
    )
    return (
        counts.selectExpr("*", total_rows)
        .filter(
            f"item IS NOT NULL AND estimated_rows >= {0.75 * min_share}D * all_rows"
        )
        .drop("all_rows")
    )
