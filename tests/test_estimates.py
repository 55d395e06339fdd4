"""Tests that validate sketch-based estimates and samples against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from runledger.plans.audit_table import audit_review_sample
from runledger.plans.cluster import approx_run_time_percentiles
from runledger.plans.logs import approx_noisy_log_sources
from runledger.plans.runs import approx_active_work_orders
from runledger.plans.sql import load_statement
from runledger.reports.audit_table import sample_by_status
from runledger.reports.estimates import find_noisy_sources
from runledger.sources.feeds import read_table
from tests.support import (
    run_reference_query,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_accepted_requests(data_dir):
    return [
        row
        for row in collect_records(run_reference_query(data_dir, "request_intake"))
        if row["accepted"]
    ]


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    duration_us_by_run = {
        row["run_id"]: row["run_us"]
        for row in collect_records(run_reference_query(data_dir, "run_durations"))
    }
    durations_by_app = defaultdict(list)
    for request in load_accepted_requests(data_dir):
        if (
            duration := duration_us_by_run.get(request["run_id"])
        ) is not None and duration >= 0:
            durations_by_app[request["app_name"]].append(duration)
    actual = collect_sorted_tuples(approx_run_time_percentiles(spark, data_dir))
    assert {app: run_count for app, run_count, *_ in actual} == {
        app: len(v) for app, v in durations_by_app.items()
    }
    for app, run_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, duration in enumerate(sorted(durations_by_app[app]), 1)
                if duration == estimate
            ]
            assert (
                min(abs(rank - quantile * run_count) for rank in ranks)
                <= 0.005 * run_count + 1
            )


def test_approx_active_work_orders_are_within_five_percent(spark, data_dir):
    work_orders_by_day = defaultdict(list)
    for request in load_accepted_requests(data_dir):
        work_orders_by_day[request["submitted_at"].date()].append(
            request["work_order_code"]
        )
    actual = collect_sorted_tuples(approx_active_work_orders(spark, data_dir))
    assert {day: run_count for day, run_count, *_ in actual} == {
        day: len(v) for day, v in work_orders_by_day.items()
    }
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 30), estimates):
            window_codes = [
                codes
                for other_day, codes in work_orders_by_day.items()
                if 0 <= (day - other_day).days < window_days
            ]
            assert estimate == pytest.approx(
                len(set().union(*window_codes)), rel=0.05, abs=2
            )


def test_noisy_sources_are_detected_with_counts_within_tolerance(spark, data_dir):
    lines = run_sql(
        data_dir,
        rf"""SELECT run_id, regexp_replace(masked.line, '[^ \t]*[0-9][^ \t]*', '<*>', 'g')
             FROM log_lines
             JOIN ({load_statement("masked_shipped_lines")}) masked USING (run_id, line_no)""",
    )
    exact_counts = Counter(
        ("run", str(run_id)) for run_id, _ in collect_sorted_tuples(lines)
    )
    exact_counts += Counter(
        ("template", template) for _, template in collect_sorted_tuples(lines)
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(approx_noisy_log_sources(spark, data_dir))
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.01 * len(lines)
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.005 * len(lines)
        assert abs(estimate - exact_counts[item]) <= 0.002 * len(lines)


def test_noisy_run_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(1_000_000).selectExpr(
        "if(id % 100 = 0, -1, id) AS run_id", "id AS line_no", "'same' AS line"
    )
    (noisy_run,) = collect_records(find_noisy_sources(lines_df).filter("kind = 'run'"))
    assert noisy_run["item"] == "-1" and noisy_run["estimated_rows"] == pytest.approx(
        10_000, abs=2_000
    )


def test_stratified_sample_has_exact_size_per_status(spark, data_dir):
    job_log_df = read_table(spark, data_dir, "job_log")
    population = collect_sorted_tuples(
        job_log_df.select("work_order_code", "job_status", "run_id")
    )
    stratum_sizes = Counter(status for _, status, _ in population)
    sample = collect_sorted_tuples(audit_review_sample(spark, data_dir))
    assert len({row[:3] for row in sample} & set(population)) == len(sample)
    assert Counter((row[1], *row[3:]) for row in sample) == {
        (status, size, math.ceil(size / 20)): math.ceil(size / 20)
        for status, size in stratum_sizes.items()
    }


def test_sample_is_unbiased_and_depends_only_on_seed(spark):
    job_log_df = spark.range(20_000).selectExpr(
        "string(id) AS work_order_code", "4 AS job_status", "id AS run_id"
    )
    sample = collect_sorted_tuples(sample_by_status(job_log_df, seed=1))
    assert sample == collect_sorted_tuples(
        sample_by_status(job_log_df.repartition(5), seed=1)
    )
    assert (
        len(
            set(sample)
            & set(collect_sorted_tuples(sample_by_status(job_log_df, seed=2)))
        )
        < 100
    )
    assert 440 < sum(row[2] < 10_000 for row in sample) < 560
