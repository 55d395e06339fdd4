"""Tests for the ML jobs: model quality on held-out runs, data leakage and edge cases."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from runledger.learning import forecasts, triage
from runledger.learning.anomalies import score_anomalies
from runledger.learning.models import QUALITY
from runledger.learning.templates import learn_templates
from runledger.operators.status import run_status
from runledger.plans import learned
from runledger.plans.learned import TRAINING_CUTOFF
from runledger.session import scoped_conf
from runledger.sources.feeds import read_feeds, read_table, read_tables
from runledger.sources.store import Store
from tests.support import (
    at_minute,
    run_reference_query,
    make_feeds,
    collect_records,
    make_table,
    collect_sorted_tuples,
)


def load_labels(spark, data_dir):
    return dict(
        collect_sorted_tuples(read_table(spark, data_dir, "failure_labels").dropna())
    )


def load_failed_run_ids(data_dir):
    runs = collect_records(run_reference_query(data_dir, "run_status"))
    return {row["run_id"] for row in runs if row["job_status"] > 4}


def load_signatures(data_dir):
    signatures = defaultdict(set)
    for run_id, _, template in collect_sorted_tuples(
        run_reference_query(data_dir, "line_templates")
    ):
        signatures[run_id].add(template)
    return signatures


def test_failure_risk_meets_auc_threshold_on_held_out_runs(
    spark, large_sample_dir, target
):
    runs_df = run_status(read_feeds(spark, large_sample_dir))
    params_df = read_table(spark, large_sample_dir, "launch_params")
    predictions = collect_sorted_tuples(
        forecasts.forecast_failures(runs_df, params_df, TRAINING_CUTOFF, target)
    )
    negative_scores = [risk for _, risk, status in predictions if status == 4]
    positive_scores = [risk for _, risk, status in predictions if status > 4]
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.65
    (metrics,) = collect_records(Store(spark, target).read(QUALITY))
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_failure_risk_has_no_target_leakage(spark, odd_dir, target):
    def predict_risks(runs_df):
        params_df = read_table(spark, odd_dir, "launch_params")
        predictions_df = forecasts.forecast_failures(
            runs_df, params_df, TRAINING_CUTOFF, target
        )
        return dict(collect_sorted_tuples(predictions_df.drop("job_status")))

    runs_df = run_status(read_feeds(spark, odd_dir))
    is_before_cutoff = (
        f"greatest(submitted_at, closed_at) < TIMESTAMP '{TRAINING_CUTOFF}'"
    )
    relabelled_df = runs_df.withColumn(
        "job_status", expr(f"if({is_before_cutoff}, job_status, 7)")
    )
    original_risks = predict_risks(runs_df)
    relabelled_risks = predict_risks(relabelled_df.repartition(3))
    submission_times = dict(
        collect_sorted_tuples(
            run_reference_query(odd_dir, "run_status").select(
                ["run_id", "submitted_at"]
            )
        )
    )
    assert original_risks.keys() == {
        run_id
        for run_id, submitted_at in submission_times.items()
        if submitted_at >= TRAINING_CUTOFF
    }
    assert original_risks == relabelled_risks and all(
        0 <= risk <= 1 for risk in original_risks.values()
    )


def test_run_time_model_outperforms_median_baseline(spark, large_sample_dir, target):
    table_names = ("export_requests", "launch_params", "state_events")
    tables = read_tables(spark, large_sample_dir, *table_names)
    predictions = collect_sorted_tuples(
        forecasts.forecast_run_times(*tables, TRAINING_CUTOFF, target)
    )
    mean_log_error = statistics.fmean(
        abs(math.log(predicted / actual))
        for _, predicted, actual in predictions
        if actual
    )
    (metrics,) = collect_records(Store(spark, target).read(QUALITY))
    assert metrics["mean_log_error"] == pytest.approx(mean_log_error)
    assert mean_log_error <= 0.75 * metrics["baseline_log_error"]


@pytest.mark.parametrize(
    "cut", [TRAINING_CUTOFF, at_minute(-10_000)], ids=["odd rows", "nothing to learn"]
)
def test_forecasts_are_within_valid_ranges(spark, odd_dir, cut):
    run_times = collect_sorted_tuples(learned.run_time_model(spark, odd_dir, cut))
    risks = collect_sorted_tuples(learned.failure_risk_model(spark, odd_dir, cut))
    assert len(run_times) == len(risks) > 0
    assert all(0 < predicted < math.inf for _, predicted, _ in run_times)
    assert all(0 <= risk <= 1 for _, risk, _ in risks)


def test_cause_classifier_meets_accuracy_threshold_on_held_out_runs(
    spark, large_sample_dir, target
):
    labels_df = read_table(spark, large_sample_dir, "failure_labels")
    predictions = collect_sorted_tuples(
        triage.classify_causes(read_feeds(spark, large_sample_dir), labels_df, target)
    )
    is_correct = [predicted == actual for _, predicted, actual in predictions if actual]
    assert statistics.fmean(is_correct) >= 0.8
    metrics = collect_sorted_tuples(Store(spark, target).read(QUALITY))
    assert sum(
        run_count * accuracy for _, run_count, accuracy in metrics
    ) == pytest.approx(sum(is_correct))


def test_held_out_labels_do_not_affect_predictions(spark, odd_dir, target):
    def predict_causes(cause_expr):
        labels_df = read_table(spark, odd_dir, "failure_labels").dropna()
        relabelled_df = labels_df.selectExpr("run_id", f"{cause_expr} AS cause")
        predictions_df = triage.classify_causes(
            read_feeds(spark, odd_dir), relabelled_df, target
        )
        return dict(collect_sorted_tuples(predictions_df.drop("held_out_cause")))

    labelled_ids = load_labels(spark, odd_dir).keys()
    training_ids = {run_id for run_id in labelled_ids if run_id % 5}
    predictions = predict_causes("cause")
    assert (
        predictions.keys()
        == (load_failed_run_ids(odd_dir) | labelled_ids) - training_ids
    )
    assert predictions == predict_causes("if(run_id % 5 = 0, 'unseen', cause)")
    assert set(predict_causes("'only'").values()) == {"only"}
    assert set(predict_causes("if(run_id % 5 = 0, cause, NULL)").values()) == {None}


def test_clusters_meet_purity_threshold_and_are_summarised(
    spark, large_sample_dir, target
):
    assignments = collect_sorted_tuples(
        triage.cluster_failures(read_feeds(spark, large_sample_dir), target)
    )
    labels = load_labels(spark, large_sample_dir)
    causes_by_cluster = defaultdict(Counter)
    for run_id, cluster_id, _ in assignments:
        if run_id in labels:
            causes_by_cluster[cluster_id][labels[run_id]] += 1
    majority_count = sum(max(counts.values()) for counts in causes_by_cluster.values())
    assert majority_count >= 0.7 * sum(
        counts.total() for counts in causes_by_cluster.values()
    )
    summary = collect_records(Store(spark, target).read(triage.CLUSTER_SUMMARY))
    assert {row["cluster_id"] for row in summary} == {
        cluster_id for _, cluster_id, _ in assignments
    }
    assert not any(
        "[ey" in row["line"] or row["line"].startswith("ey") for row in summary
    )


def test_clusters_are_valid_and_deterministic(spark, odd_dir):
    assignments = collect_sorted_tuples(learned.failure_log_clusters(spark, odd_dir))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_conf(spark, shuffle_conf):
        assert (
            collect_sorted_tuples(learned.failure_log_clusters(spark, odd_dir))
            == assignments
        )
    assert [row[0] for row in assignments] == sorted(
        load_failed_run_ids(odd_dir) & load_signatures(odd_dir).keys()
    )
    clusters = defaultdict(list)
    for run_id, cluster_id, size, _ in assignments:
        clusters[cluster_id, size].append(run_id)
    assert len(clusters) <= 30
    assert all(key == (min(run_ids), len(run_ids)) for key, run_ids in clusters.items())


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir"])
def test_similar_failures_approximate_exact_nearest_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    signatures = load_signatures(data_dir)
    labels = load_labels(spark, data_dir)
    labelled_ids = signatures.keys() & labels.keys()

    def jaccard_similarity(left_id, right_id):
        return len(signatures[left_id] & signatures[right_id]) / len(
            signatures[left_id] | signatures[right_id]
        )

    matches = collect_sorted_tuples(learned.similar_triaged_failures(spark, data_dir))
    assert [row[0] for row in matches] == sorted(
        (load_failed_run_ids(data_dir) & signatures.keys()) - labelled_ids
    )
    for run_id, match_id, cause, similarity in matches:
        max_similarity = max(
            jaccard_similarity(run_id, candidate_id) for candidate_id in labelled_ids
        )
        if match_id is None:
            assert max_similarity < 0.7 and cause is None and similarity is None
        else:
            assert (
                cause == labels[match_id]
                and similarity == jaccard_similarity(run_id, match_id) >= 0.5
            )
            assert max_similarity < 0.7 or similarity >= max_similarity - 0.1


def test_each_anomaly_type_ranks_above_normal_logs(spark, target):
    normal_lines = ["start", "read 5 rows", "wrote 5 rows"]
    logs = dict.fromkeys(range(40), normal_lines) | {
        40: [*normal_lines, "disk is on fire"],
        41: normal_lines + ["read 5 rows"] * 50,
        42: normal_lines[:2],
        43: [*normal_lines, "java.sql.SQLException: caught by the marker"],
    }
    feeds = make_feeds(
        spark,
        export_requests=[(run_id, at_minute(0), "{}") for run_id in logs],
        state_events=[
            (run_id, 0, "FINISHED", None, at_minute(1), at_minute(1)) for run_id in logs
        ],
        log_lines=[
            (run_id, line_no, line, at_minute(0))
            for run_id in logs
            for line_no, line in enumerate(logs[run_id])
        ],
    )
    ranked = collect_records(score_anomalies(feeds, target).orderBy("anomaly_rank"))
    assert [row["anomaly_rank"] for row in ranked] == list(range(1, 44))
    score_cols = ("novelty", "repetition", "omission")
    anomaly_types = {row["run_id"]: max(score_cols, key=row.get) for row in ranked[:3]}
    assert anomaly_types == {40: "novelty", 41: "repetition", 42: "omission"}
    assert [row["template"] for row in ranked if row["run_id"] == 40] == [
        "disk is on fire"
    ]


def test_anomalous_success_ranks_first_within_outcome_despite_failures(spark, target):
    logs = dict.fromkeys(range(20), ["start", "done"]) | {
        20: ["start", "half skipped", "done"]
    }
    logs |= dict.fromkeys(range(21, 25), ["start", "no memory", "giving up"])
    feeds = make_feeds(
        spark,
        export_requests=[(run_id, at_minute(0), "{}") for run_id in logs],
        state_events=[
            (
                run_id,
                0,
                "FAILED" if run_id > 20 else "FINISHED",
                None,
                at_minute(1),
                at_minute(1),
            )
            for run_id in logs
        ],
        log_lines=[
            (run_id, line_no, line, at_minute(0))
            for run_id in logs
            for line_no, line in enumerate(logs[run_id])
        ],
    )
    top_per_outcome_df = score_anomalies(feeds, target).filter("outcome_rank = 1")
    actual = collect_sorted_tuples(
        top_per_outcome_df.select("anomaly_rank", "outcome", "run_id")
    )
    assert actual == [(1, "failed", 21), (5, "successful", 20)]


def test_cause_classifier_supports_high_cardinality_labels(spark, target, monkeypatch):
    monkeypatch.setattr(triage, "FEATURES", 64)
    labels_df = make_table(
        spark, "failure_labels", [(5 * n + 1, f"cause {n}") for n in range(1_001)]
    )
    triage.classify_causes(make_feeds(spark), labels_df, target)
    assert len(Store(spark, target).snapshot().marks["causes"]) == 1_001


@pytest.mark.usefixtures("split_everything")
def test_template_wildcards_are_learned_in_english_and_chinese(spark):
    users = ["ann", "bob", "cy", "dee dee", "eve"]
    tables = ["orders", "parts", "items", "bins"]
    messages = [
        f"user {user} may not read {table} today" for user in users for table in tables
    ]
    messages += [
        f"用户{user}没有权限，已重试3次" for user in ["张三", "李四", "王小五", "赵六"]
    ]
    messages += [
        "Starting",
        "Stopping",
        "Waiting",
        "Done",
        "Lock is held",
        "Lock is free",
    ]
    header = "25/03/18 10:00:00 WARN Gate: "
    rows = [
        (1, line_no, header + text, at_minute(0))
        for line_no, text in enumerate(messages)
    ]
    templates_df = learn_templates(
        make_table(spark, "log_files"), make_table(spark, "log_lines", rows)
    )
    assert dict(
        collect_sorted_tuples(
            templates_df.filter("origin = 'WARN Gate'").select("template", "line_count")
        )
    ) == {
        "user <*> may not read <*> today": 20,
        "用户<*>没有权限，已重试<*>次": 4,
        **dict.fromkeys(messages[-6:], 1),
    }


def test_learned_templates_cover_every_line_with_fewer_templates(spark, sample_dir):
    learned_templates = collect_records(
        learned.learned_log_templates(spark, sample_dir)
    )
    digit_masked_templates = collect_records(
        run_reference_query(sample_dir, "log_template_counts")
    )
    assert sum(row["line_count"] for row in learned_templates) == sum(
        row["line_count"] for row in digit_masked_templates
    )
    assert len(learned_templates) < len(digit_masked_templates) / 2


def test_failures_with_identical_logs_form_one_cluster(spark, target):
    feeds = make_feeds(
        spark,
        export_requests=[(run_id, at_minute(0), "{}") for run_id in (4, 5, 6)],
        launch_errors=[(run_id, at_minute(1), None) for run_id in (4, 5, 6)],
        log_lines=[(run_id, 0, None, at_minute(0)) for run_id in (4, 5)],
    )
    assert collect_sorted_tuples(triage.cluster_failures(feeds, target)) == [
        (4, 4, 2),
        (5, 4, 2),
    ]


@pytest.mark.parametrize("state", ["FINISHED", "LOST"])
def test_failure_risk_handles_single_class_training_data(spark, target, state):
    feeds = make_feeds(
        spark,
        export_requests=[(1, at_minute(0), "{}"), (2, at_minute(20), "{}")],
        state_events=[(1, 0, state, None, at_minute(1), at_minute(1))],
    )
    params_df = make_table(spark, "launch_params")
    predictions_df = forecasts.forecast_failures(
        run_status(feeds), params_df, at_minute(10), target
    )
    assert collect_sorted_tuples(predictions_df) == [(2, float(state == "LOST"), 3)]


def test_failure_risk_counts_every_run_with_identical_features(spark, target):
    feeds = make_feeds(
        spark,
        export_requests=[
            (run_id, at_minute(20 if run_id == 10 else 0), "{}") for run_id in range(11)
        ],
        state_events=[
            (run_id, 0, "FINISHED", None, at_minute(1), at_minute(1))
            for run_id in range(9)
        ],
        launch_errors=[(9, at_minute(1), None)],
    )
    params_df = make_table(spark, "launch_params")
    (prediction,) = collect_records(
        forecasts.forecast_failures(run_status(feeds), params_df, at_minute(10), target)
    )
    assert prediction["failure_risk"] == pytest.approx(0.1, abs=0.01)
