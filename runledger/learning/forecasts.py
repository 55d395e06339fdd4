"""Forecast an export's failure risk and run time at submission.

Features come only from a run's request and launch settings. Each model is trained on runs that
ended before a cutoff, saved, and then evaluated on runs submitted at or after the cutoff. The model
and the ``predictions`` and ``quality`` tables are written to the target.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.functions.states import IS_CLOSED, IS_UNSUCCESSFUL
from runledger.functions.times import (
    HOUR_SECONDS,
    SECOND_US,
    timestamp_literal,
    time_bucket,
    utc_day,
)
from runledger.learning.models import (
    PREDICTIONS,
    QUALITY,
    hash_features,
    load_model,
    save_model,
    build_training_set,
)
from runledger.operators.launch import (
    CONF_KEYS,
    find_launch_violations,
    effective_setting,
)
from runledger.operators.requests import (
    REQUEST_FIELDS,
    SOURCE_DATABASE,
    get_accepted_requests,
)
from runledger.operators.states import run_durations
from runledger.sources.scratch import materialize
from runledger.sources.store import Snapshot, Store

FEATURES = 1 << 15

# Fallback predictions used when there is no training data.
DEFAULT_FAILURE_RISK = 0.5
DEFAULT_RUN_TIME_US = 60 * SECOND_US

_FEATURE_EXPRESSIONS = {
    "app": "app_name",
    "source": "source",
    "source_db": SOURCE_DATABASE,
    "sink_db": "substring_index(sink, '.', 1)",
    "requester": "requester",
    "async": "string(is_async)",
    "own_work_order": "string(work_order_code <> app_name)",
    "time_of_day": f"string(pmod({time_bucket('submitted_at', 3 * HOUR_SECONDS)}, 8))",
    "weekday": f"string(weekday({utc_day('submitted_at')}))",
    "jar": "jar_path",
    "main_class": "main_class",
    "master": "master",
    "deploy_mode": "deploy_mode",
    "fault": "fault",
}

# Without standardisation, L2 regularisation shrinks the coefficients of rare values towards zero.
_ESTIMATOR_PARAMS = {
    "standardization": False,
    "maxIter": 25,
    "tol": 1e-4,
    "weightCol": "weight",
}


def extract_submission_features(
    requests: DataFrame, launch_params: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``run_id``, ``submitted_at``, ``extra_cols`` and feature ``tokens`` for each run."""
    feature_tokens = ", ".join(
        f"concat_ws('=', '{name}', {expr})"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    conf_tokens = f"transform({CONF_KEYS}, name -> concat_ws('=', name, {effective_setting('name')}))"
    violations = aggregate_by(
        find_launch_violations(launch_params), ["run_id"], "min(fault) AS fault"
    )
    launches = launch_params.join(violations, "run_id", "left")
    return requests.join(launches.hint("merge"), "run_id", "left").selectExpr(
        "run_id",
        "submitted_at",
        *extra_cols,
        f"concat(array({feature_tokens}), {conf_tokens}) AS tokens",
    )


def forecast_failures(
    runs: DataFrame, launch_params: DataFrame, cutoff: datetime, target: str
) -> DataFrame:
    """Fit a logistic regression and return ``failure_risk`` for runs from ``cutoff`` onwards."""
    examples = extract_submission_features(
        runs, launch_params, "job_status", "closed_at"
    )
    examples = materialize(examples, "risk-examples")
    history = examples.filter(
        f"{IS_CLOSED} AND greatest(submitted_at, closed_at) < {timestamp_literal(cutoff)}"
    )
    training = history.selectExpr("tokens", f"double({IS_UNSUCCESSFUL}) AS label")
    with Store(runs.sparkSession, target).transaction() as transaction:
        model = None
        if row_count := training.count():
            estimator = LogisticRegression(regParam=10 / row_count, **_ESTIMATOR_PARAMS)
            model = estimator.fit(build_training_set(training, row_count, FEATURES))
        save_model(transaction, model)
        scored = score_failure_risk(
            transaction, examples.filter(f"submitted_at >= {timestamp_literal(cutoff)}")
        )
        scored = scored.select("run_id", "failure_risk", "job_status")
        scored = transaction.replace(PREDICTIONS, scored)
        transaction.replace(QUALITY, _evaluate_failure_risk(scored.filter(IS_CLOSED)))
    return scored


def score_failure_risk(snapshot: Snapshot, submissions: DataFrame) -> DataFrame:
    """Add ``failure_risk`` to :func:`extract_submission_features` output using the saved model."""
    model = load_model(snapshot, LogisticRegressionModel)
    if model is None:
        return submissions.selectExpr("*", f"{DEFAULT_FAILURE_RISK}D AS failure_risk")
    scored = model.transform(hash_features(submissions, model.numFeatures))
    # Round to six decimals, as summation order leaves floating-point noise in the coefficients.
    return scored.withColumn("chances", vector_to_array("probability")).selectExpr(
        *submissions.columns, "round(chances[1], 6) AS failure_risk"
    )


def _evaluate_failure_risk(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC, using risk bins of width 0.0001, and the Brier score."""
    risk_bins = aggregate_by(
        scored,
        ["round(failure_risk, 4) AS step"],
        f"count_if({IS_UNSUCCESSFUL}) AS bad",
        f"double(count_if(NOT {IS_UNSUCCESSFUL})) AS good",
        f"sum(power(failure_risk - int({IS_UNSUCCESSFUL}), 2)) AS error",
    )
    return risk_bins.selectExpr(
        "*", "sum(good) OVER (ORDER BY step) - good / 2 AS beaten"
    ).selectExpr(
        "bigint(coalesce(sum(bad + good), 0)) AS held_out_runs",
        "try_divide(sum(bad * beaten), sum(bad) * sum(good)) AS area_under_roc",
        "sum(error) / sum(bad + good) AS brier_score",
    )


def forecast_run_times(
    export_requests: DataFrame,
    launch_params: DataFrame,
    state_events: DataFrame,
    cutoff: datetime,
    target: str,
) -> DataFrame:
    """Fit a linear regression on the log-transformed durations of FINISHED runs.

    Returns ``predicted_us`` for runs submitted at or after ``cutoff``.
    """
    finished = run_durations(state_events).filter(
        "final_state = 'FINISHED' AND run_us > 0"
    )
    requests = get_accepted_requests(export_requests, "submitted_at", *REQUEST_FIELDS)
    examples = extract_submission_features(
        requests.join(finished, "run_id", "left"),
        launch_params,
        "ended_at",
        "run_us AS actual_us",
    )
    examples = materialize(examples, "run-time-examples")
    history = examples.filter(
        f"submitted_at < {timestamp_literal(cutoff)} AND ended_at < {timestamp_literal(cutoff)}"
    )
    training = history.selectExpr("tokens", "ln(actual_us) AS label")
    row_count, has_label_variance, median_us = training.selectExpr(
        "count(*)", "min(label) < max(label)", "exp(approx_percentile(label, 0.5))"
    ).first()
    with Store(export_requests.sparkSession, target).transaction() as transaction:
        model = None
        if has_label_variance:
            estimator = LinearRegression(
                regParam=5 / row_count, solver="l-bfgs", **_ESTIMATOR_PARAMS
            )
            model = estimator.fit(build_training_set(training, row_count, FEATURES))
        save_model(transaction, model)
        transaction.marks["median_us"] = median_us or DEFAULT_RUN_TIME_US
        scored = score_run_time(
            transaction, examples.filter(f"submitted_at >= {timestamp_literal(cutoff)}")
        )
        scored = scored.select("run_id", "predicted_us", "actual_us")
        scored = transaction.replace(PREDICTIONS, scored)
        metrics = scored.selectExpr(
            "count(actual_us) AS held_out_runs",
            "avg(abs(ln(predicted_us / actual_us))) AS mean_log_error",
            f"avg(abs(ln({transaction.marks['median_us']}D / actual_us))) AS baseline_log_error",
        )
        transaction.replace(QUALITY, metrics)
    return scored


def score_run_time(snapshot: Snapshot, submissions: DataFrame) -> DataFrame:
    """Add ``predicted_us`` to :func:`extract_submission_features` output using the saved model."""
    model = load_model(snapshot, LinearRegressionModel)
    if model is None:
        return submissions.selectExpr(
            "*", f"{snapshot.marks['median_us']}D AS predicted_us"
        )
    scored = model.transform(hash_features(submissions, model.numFeatures))
    return scored.selectExpr(
        *submissions.columns, "exp(round(prediction, 4)) AS predicted_us"
    )
