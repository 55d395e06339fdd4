"""Build the full event history of each work order, whose audit row holds only the latest state."""

from pyspark.sql import DataFrame

from runledger.functions.masking import mask_line, redact_passwords
from runledger.functions.sql import literals, union_by_name
from runledger.operators.joins import join_by_block
from runledger.operators.logs import get_timestamped_run_lines
from runledger.operators.ordered import (
    position_block,
    sampled_block,
    with_preceding_aggregates,
)
from runledger.operators.requests import get_accepted_requests
from runledger.sources.feeds import RunFeeds
from runledger.sources.scratch import materialize
from runledger.sources.store import Store, Table

TRAIL = Table("trail")

# Entry kinds, in tie-break order for entries with the same run and timestamp.
ENTRY_KINDS = ("request", "state", "log", "launch_error")


def publish_trail(feeds: RunFeeds, target: str) -> DataFrame:
    """Publish the output of :func:`build_audit_trail` as the ``trail`` table and return it."""
    with Store(feeds.export_requests.sparkSession, target).transaction() as transaction:
        return transaction.replace(TRAIL, build_audit_trail(feeds))


def build_audit_trail(feeds: RunFeeds) -> DataFrame:
    """Return the requests, callbacks, log lines and launch errors of accepted runs.

    Entries are deduplicated and masked. ``entry_no`` numbers a work order's entries from 1, ordered
    by time, run, kind and ``item_no``. Numbering is done in blocks to avoid skew, so a high-volume
    work order or a very long log is not processed by a single task.
    """
    fields = (
        "work_order_code",
        "submitted_at",
        f"{redact_passwords('request_text')} AS body",
    )
    requests = materialize(
        get_accepted_requests(feeds.export_requests, *fields), "requests"
    )
    entries = union_by_name(
        _to_trail_entries(requests, "request", "submitted_at", "0L", "body"),
        _to_trail_entries(
            feeds.state_events, "state", "event_time", "seq", "state"
        ).distinct(),
        _to_trail_entries(
            get_timestamped_run_lines(*feeds.logs),
            "log",
            "logged_at",
            "line_no",
            "line",
        ),
        _to_trail_entries(
            feeds.launch_errors, "launch_error", "failed_at", "0L", "message"
        ).distinct(),
    )
    work_orders = requests.select("run_id", "work_order_code")
    entries = join_by_block(
        entries, work_orders, ["run_id"], position_block(entries, "item_no")
    )
    entries = materialize(entries, "entries")

    sort_keys = ["unix_micros(entry_time)", "run_id", "kind_no", "item_no"]
    block = sampled_block(entries, ["xxhash64(work_order_code)", *sort_keys])
    numbered = with_preceding_aggregates(
        entries, ["work_order_code"], sort_keys, block, totals={"earlier": "1"}
    )
    return numbered.selectExpr(
        "work_order_code",
        "earlier + 1 AS entry_no",
        "run_id",
        f"array({literals(ENTRY_KINDS)})[kind_no] AS kind",
        "entry_time",
        "item_no",
        "detail",
    )


def _to_trail_entries(
    df: DataFrame, kind: str, time_col: str, item_no_expr: str, detail_col: str
) -> DataFrame:
    return df.selectExpr(
        "run_id",
        f"{ENTRY_KINDS.index(kind)} AS kind_no",
        f"{time_col} AS entry_time",
        f"{item_no_expr} AS item_no",
        f"{mask_line(detail_col)} AS detail",
    )
