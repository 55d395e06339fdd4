"""Table partitioning schemes that let a load or batch read and rewrite only affected partitions.

``run_id`` increases over time, so new rows span only a few ID ranges or time periods.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from runledger.functions.times import DAY_SECONDS

RUN_IDS_PER_PARTITION = "spark.runledger.runIdsPerPartition"
SECONDS_PER_PARTITION = "spark.runledger.secondsPerPartition"
WORK_ORDER_BUCKETS = "spark.runledger.workOrderBuckets"

# By default, a range is sized to hold this many runs per shuffle partition of the session.
RUNS_PER_TASK = 128


class Partitioning(NamedTuple):
    """A partition column. Its ``{size}`` is chosen from a target's first rows and then fixed."""

    name: str
    expression: str
    choose_size: Callable[[DataFrame], int | None] = lambda rows: 1


def by_run_range(name: str) -> Partitioning:
    """Partition by ``run_id`` range. A target's tables that use the same ``name`` share ranges."""
    return Partitioning(name, "run_id div {size}", _infer_run_range_width)


def by_period(time_col: str) -> Partitioning:
    return Partitioning(
        "period",
        f"unix_seconds({time_col}) div {{size}}",
        lambda rows: _get_int_conf(rows, SECONDS_PER_PARTITION) or DAY_SECONDS,
    )


def _infer_run_range_width(rows: DataFrame) -> int | None:
    """Return the configured width, or infer it from ID spacing in ``rows`` as IDs may be sparse."""
    if width := _get_int_conf(rows, RUN_IDS_PER_PARTITION):
        return width
    run_ids = rows.select("run_id").distinct()
    run_count, quartiles = run_ids.selectExpr(
        "count(*)", "approx_percentile(run_id, array(0.25, 0.75))"
    ).first()
    if not run_count:
        return None
    runs_per_range, (q1, q3) = RUNS_PER_TASK * _get_shuffle_partitions(rows), quartiles
    # Spacing cannot be inferred from a single run. Use a fraction of its ID to avoid tiny ranges.
    width = 2 * (q3 - q1) * runs_per_range // run_count or abs(q3) >> 8
    return min(max(width, runs_per_range), 1 << 62)


def _get_int_conf(rows: DataFrame, key: str) -> int | None:
    value = rows.sparkSession.conf.get(key, None)
    if value and int(value) < 1:
        raise ValueError(f"{key} must be positive, not {value}")
    return value and int(value)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


BY_RUN_RANGE = by_run_range("run_range")
BY_WORK_ORDER = Partitioning(
    "bucket",
    "pmod(xxhash64(work_order_code), {size})",
    lambda rows: _get_int_conf(rows, WORK_ORDER_BUCKETS)
    or _get_shuffle_partitions(rows),
)
