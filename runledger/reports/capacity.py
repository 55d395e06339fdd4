"""Cluster usage reports: concurrency, chargeback and launch config changes between reruns."""

from pyspark.sql import DataFrame

from runledger.functions.sql import literal, aggregate_by
from runledger.functions.times import HOUR_US
from runledger.operators.launch import (
    CONF_KEYS,
    DRIVER_MEMORY,
    EXECUTOR_CORES,
    EXECUTOR_INSTANCES,
    EXECUTOR_MEMORY,
    parse_count,
    find_launch_violations,
    parse_memory_gib,
    effective_setting,
)
from runledger.operators.ordered import sampled_block, with_preceding_aggregates
from runledger.operators.requests import get_accepted_requests
from runledger.operators.states import run_durations


def compute_hourly_concurrency(state_events: DataFrame) -> DataFrame:
    """Compute active runs, peak concurrency and busy time for each UTC hour with activity.

    A running sum of net starts and ends per timestamp gives a step function. Its intervals do not
    overlap, so splitting them by hour adds only one row per hour, regardless of run duration.
    """
    deltas = aggregate_by(
        run_durations(state_events)
        .filter("run_us > 0")
        .selectExpr("stack(2, started_at, 1, ended_at, -1) AS (moment, change)"),
        ["unix_micros(moment) AS at_us"],
        "sum(change) AS change",
        "count_if(change > 0) AS starts",
    )
    intervals = with_preceding_aggregates(
        deltas,
        [],
        ["at_us"],
        sampled_block(
            state_events.selectExpr("unix_micros(event_time) AS at_us"), ["at_us"]
        ),
        totals={"active": "change"},
        maxima={"began": "struct(at_us, starts)"},
    ).filter("active > 0")
    hours = (
        f"sequence(began.at_us - pmod(began.at_us, {HOUR_US}), at_us - 1, {HOUR_US})"
    )
    overlap = f"least(at_us, hour_us + {HOUR_US}) - greatest(began.at_us, hour_us)"
    return aggregate_by(
        intervals.selectExpr("*", f"explode({hours}) AS hour_us"),
        ["timestamp_micros(hour_us) AS hour_start"],
        "sum(if(began.at_us <= hour_us, active, began.starts)) AS active_runs",
        "max(active) AS peak_runs",
        f"sum(active * ({overlap})) AS busy_us",
    )


def compute_usage_by_app(
    export_requests: DataFrame, launch_params: DataFrame, state_events: DataFrame
) -> DataFrame:
    """Compute core hours, GiB hours and wasted core hours per application.

    Hours are wasted if the run's final state is not ``FINISHED``. Only runs with valid settings
    and a known, non-negative duration are priced.
    """
    executors = f"double(coalesce({parse_count(effective_setting(literal(EXECUTOR_INSTANCES)))}, 1))"
    resources = launch_params.selectExpr(
        "run_id",
        f"{executors} * {parse_count(effective_setting(literal(EXECUTOR_CORES)))} AS cores",
        f"""{executors} * {parse_memory_gib(effective_setting(literal(EXECUTOR_MEMORY)))}
            + {parse_memory_gib(effective_setting(literal(DRIVER_MEMORY)))} AS gib""",
    ).join(find_launch_violations(launch_params), "run_id", "anti")
    durations = (
        run_durations(state_events)
        .filter("run_us >= 0")
        .selectExpr(
            "run_id",
            "final_state <> 'FINISHED' AS wasted",
            f"run_us / {HOUR_US} AS hours",
        )
    )
    requests = get_accepted_requests(export_requests, "app_name")
    return aggregate_by(
        requests.join(
            durations.join(resources.hint("merge"), "run_id"), "run_id", "left"
        ),
        ["app_name"],
        "count(*) AS runs",
        "count(hours) AS priced_runs",
        "coalesce(sum(cores * hours), 0) AS core_hours",
        "coalesce(sum(gib * hours), 0) AS gib_hours",
        "coalesce(sum(cores * hours) FILTER (WHERE wasted), 0) AS wasted_core_hours",
    )


def find_conf_changes(
    export_requests: DataFrame, launch_params: DataFrame
) -> DataFrame:
    """Find settings ``added``, ``removed`` or ``changed`` since a work order's previous launch."""
    entries = f"transform({CONF_KEYS}, name -> struct(name, {effective_setting('name')})) AS entries"
    launches = get_accepted_requests(export_requests, "work_order_code").join(
        launch_params.selectExpr("run_id", entries).hint("merge"), "run_id"
    )
    changed_launches = with_preceding_aggregates(
        launches,
        ["work_order_code"],
        ["run_id"],
        sampled_block(launch_params, ["run_id"]),
        maxima={"previous": "struct(run_id, entries)"},
    ).filter("previous.entries <> entries")
    kind = """CASE WHEN NOT map_contains_key(old_conf, conf_key) THEN 'added'
                   WHEN NOT map_contains_key(new_conf, conf_key) THEN 'removed'
                   WHEN NOT old_conf[conf_key] <=> new_conf[conf_key] THEN 'changed' END"""
    return (
        changed_launches.selectExpr(
            "*",
            "map_from_entries(previous.entries) AS old_conf",
            "map_from_entries(entries) AS new_conf",
        )
        .selectExpr(
            "*",
            "explode(array_union(map_keys(old_conf), map_keys(new_conf))) AS conf_key",
        )
        .selectExpr(
            "run_id",
            "conf_key",
            "work_order_code",
            "previous.run_id AS previous_run_id",
            f"{kind} AS change_kind",
            "old_conf[conf_key] AS old_value",
            "new_conf[conf_key] AS new_value",
        )
        .filter("change_kind IS NOT NULL")
    )
