"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from runledger.operators.joins import fits_broadcast
from runledger.plans import audit, failures, logs, runs, security
from runledger.session import scoped_conf


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query):
        with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffles(plan):
    """Return the input columns and partitioning keys of each shuffle in the plan."""
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    return [
        tuple(re.findall(r"(\w+)#\d+", part) for part in exchange)
        for exchange in exchanges
    ]


def test_run_status_uses_one_shuffle_and_no_joins_or_python_udfs(plan_of):
    plan = plan_of(audit.run_status)
    assert [keys for _, keys in extract_shuffles(plan)] == [["run_id"]]
    assert not re.search("Join|Python|Arrow", plan)
    assert "StringContains(line,java.sql.SQLException:)" in plan
    assert "received_at" not in plan and "logged_at" not in plan


@pytest.mark.parametrize(
    "query", [logs.run_log_lines, logs.mask_secret_lines, security.mask_coverage_audit]
)
def test_log_text_is_shuffled_once_by_run_and_block(plan_of, query):
    block_keys = ["run_id", "block"]
    text_shuffle_keys = [
        keys
        for columns, keys in extract_shuffles(plan_of(query))
        if set(columns) - set(block_keys)
    ]
    assert text_shuffle_keys == [block_keys]


@pytest.mark.parametrize(
    "query",
    [runs.state_transition_stats, runs.state_sequence_faults, logs.log_delivery_gaps],
)
def test_no_window_spans_all_rows_of_a_run(plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(query)
    )
    assert windows and all("_block" in window for window in windows)


@pytest.mark.parametrize(
    "query", [runs.overlapping_runs, runs.stuck_runs, failures.failure_template_lift]
)
def test_avoids_cartesian_nested_loop_and_broadcast_joins(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_of(query))


def test_closing_records_scans_each_log_table_once_after_computing_status(plan_of):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(audit.closing_records)))
    assert schemas.count("line:string") == schemas.count("content:binary") == 1


def test_failure_context_prefilters_lines_before_shuffle(plan_of):
    plan = plan_of(logs.sql_failure_context)
    assert "collect_set" not in plan and "xxhash64(run_id" in plan


def test_integrity_report_reads_only_key_columns(plan_of):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(runs.input_integrity_report))
    assert len(schemas) == 6 and not re.search(
        "string|binary|timestamp", " ".join(schemas)
    )


def test_fits_broadcast_requires_small_size_estimate(spark):
    large_df = spark.range(10**15)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(large_df) and not fits_broadcast(
        large_df.join(large_df, "id")
    )
