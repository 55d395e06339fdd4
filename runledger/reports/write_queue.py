"""Reports on queued audit writes and their effect on the audit table."""

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.functions.times import utc_day
from runledger.operators.ordered import sampled_block, with_preceding_aggregates
from runledger.operators.upsert import AUDIT_COLUMNS, AUDIT_VALUES, latest_writes


def classify_pending_changes(job_log: DataFrame, writes: DataFrame) -> DataFrame:
    """Classify each written work order as ``insert``, ``update``, ``unchanged`` or ``stale``."""
    non_key_cols = ", ".join(AUDIT_COLUMNS[1:])
    target_df = job_log.selectExpr(
        "work_order_code", f"struct({non_key_cols}) AS stored"
    )
    is_unchanged = " AND ".join(f"stored.{name} <=> {name}" for name in AUDIT_VALUES)
    change_kind_expr = f"""CASE WHEN stored IS NULL THEN 'insert'
                    WHEN (stored.run_id, stored.phase) > (run_id, phase) THEN 'stale'
                    WHEN {is_unchanged} THEN 'unchanged'
                    ELSE 'update' END"""
    joined_df = latest_writes(writes).join(
        target_df.hint("merge"), "work_order_code", "left"
    )
    return joined_df.selectExpr(
        "work_order_code",
        f"{change_kind_expr} AS change_kind",
        "stored.job_status AS old_status",
        "job_status AS new_status",
        "run_id",
        "phase",
    )


def build_status_history(writes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each audit row, with a validity period per version.

    Writes are replayed in arrival order. A write takes effect only if its ``(run_id, phase)`` is
    greater than that of every earlier write to the same row.
    """
    key_cols = ["work_order_code"]
    order_cols = ["written_at", "run_id", "phase"]
    block = sampled_block(writes, ["unix_micros(written_at)", "run_id"])
    precedence = "struct(run_id, phase)"
    deduped_df = writes.selectExpr(
        *key_cols, *order_cols, "job_status", "application_id"
    ).distinct()
    replayed_df = with_preceding_aggregates(
        deduped_df, key_cols, order_cols, block, maxima={"best": precedence}
    )
    effective_df = replayed_df.filter(f"best IS NULL OR {precedence} > best").drop(
        "best"
    )
    numbered_df = with_preceding_aggregates(
        effective_df, key_cols, order_cols, block, totals={"earlier": "1"}
    )
    # Each write opens its own version and closes the previous one.
    opens_version = "version_no > earlier"
    version_expr = (
        "struct(run_id, phase, job_status, application_id, written_at AS valid_from)"
    )
    periods = aggregate_by(
        numbered_df.selectExpr(
            "*", "explode(array(earlier, earlier + 1)) AS version_no"
        ),
        [*key_cols, "version_no"],
        f"min({version_expr}) FILTER (WHERE {opens_version}) AS version",
        f"min(written_at) FILTER (WHERE NOT {opens_version}) AS valid_to",
    )
    return periods.filter("version_no > 0").selectExpr(
        *key_cols, "version_no", "version.*", "valid_to"
    )


def compute_daily_backlog(writes: DataFrame) -> DataFrame:
    """Compute the end-of-day work order count and daily net change for each status.

    Each status transition emits +1 and -1 deltas that are summed cumulatively, which avoids a
    daily snapshot of every work order. Window partitions have at most one row per calendar day.
    """
    dated_writes = writes.selectExpr("*", f"{utc_day('written_at')} AS audit_day")
    daily_latest = aggregate_by(
        dated_writes,
        ["work_order_code", "audit_day"],
        "max(struct(run_id, phase, job_status)) AS best",
    )
    work_order_window = "OVER (PARTITION BY work_order_code ORDER BY audit_day)"
    status_deltas = (
        daily_latest.selectExpr(
            "*", f"(max(best) {work_order_window}).job_status AS entered"
        )
        .selectExpr(
            "audit_day", "entered", f"lag(entered) {work_order_window} AS vacated"
        )
        .selectExpr(
            "audit_day", "stack(2, entered, 1, vacated, -1) AS (job_status, change)"
        )
        .filter("job_status IS NOT NULL")
    )
    all_days = dated_writes.selectExpr(
        "sequence(min(audit_day), max(audit_day))"
    ).scalar()
    statuses = writes.selectExpr("job_status", "0 AS change").distinct()
    date_spine = statuses.withColumn("days", all_days).selectExpr(
        "explode(days) AS audit_day", "job_status", "change"
    )
    net_changes = aggregate_by(
        status_deltas.unionByName(date_spine),
        ["audit_day", "job_status"],
        "sum(change) AS net_change",
    )
    return net_changes.selectExpr(
        "audit_day",
        "job_status",
        "sum(net_change) OVER (PARTITION BY job_status ORDER BY audit_day) AS work_orders",
        "net_change",
    )


def find_write_order_conflicts(writes: DataFrame) -> DataFrame:
    """Find work orders whose last write to arrive does not have the highest ``(run_id, phase)``."""
    candidate_writes = aggregate_by(
        writes,
        ["work_order_code"],
        "max(struct(written_at, run_id, phase, job_status)) AS arrived",
        "max(struct(run_id, phase, job_status)) AS proper",
    )
    conflicts = candidate_writes.filter(
        "arrived.run_id <> proper.run_id OR arrived.phase <> proper.phase"
    )
    return conflicts.selectExpr(
        "work_order_code",
        "if(arrived.run_id = proper.run_id, 'same_run', 'older_run') AS conflict",
        "arrived.run_id AS arrived_run_id",
        "arrived.phase AS arrived_phase",
        "arrived.job_status AS arrived_status",
        "proper.run_id AS proper_run_id",
        "proper.phase AS proper_phase",
        "proper.job_status AS proper_status",
    )
