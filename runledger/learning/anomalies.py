"""Detect anomalies by ranking runs on how far their logs deviate from those of successful runs."""

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.functions.states import IS_OPEN, IS_SUCCESSFUL
from runledger.operators.joins import join_salted
from runledger.operators.logs import join_runs, aggregate_run_templates
from runledger.operators.ordered import sampled_block, with_preceding_aggregates
from runledger.operators.status import run_status
from runledger.sources.feeds import RunFeeds
from runledger.sources.scratch import materialize
from runledger.sources.store import Store, Table

PROFILE = Table("log_profile")

OUTCOMES = ("successful", "open", "failed")

# Floor on the standard deviation of a template's ln(line_count), so that exceeding the observed
# maximum by one line does not produce an extreme score.
MIN_STDDEV = 0.5


def score_anomalies(feeds: RunFeeds, target: str) -> DataFrame:
    """Rank the runs that have a log but no SQL failure marker by descending anomaly score.

    The target's ``log_profile`` table records how many successful runs log each template, and how
    often. A run's ``anomaly_score`` is the sum of three surprisal components, in nats:

    ``novelty``
        Templates that appear in few other successful runs.
    ``repetition``
        Templates logged far more often than usual.
    ``omission``
        Templates that appear in most successful runs but are missing from this one.

    ``line_no`` and ``template`` identify the most anomalous message. Known failures dominate the
    top of ``anomaly_rank``, so ``outcome_rank`` ranks ``successful``, ``open`` and ``failed`` runs
    separately. The first two groups surface anomalies that nothing else has flagged.
    """
    runs = run_status(feeds).filter("NOT sql_failed").select("run_id", "job_status")
    runs = materialize(runs, "unmarked-runs")
    templates = join_runs(
        aggregate_run_templates(*feeds.logs, runs).drop("example"), runs
    )
    templates = materialize(templates, "templates")
    baseline = templates.filter(IS_SUCCESSFUL)
    baseline_run_count = baseline.select("run_id").distinct().count()
    with Store(runs.sparkSession, target).transaction() as transaction:
        profile = transaction.replace(
            PROFILE, _build_log_profile(baseline, baseline_run_count)
        )
        transaction.marks["good_runs"] = baseline_run_count

    outcome_expr = (
        f"if({IS_SUCCESSFUL}, 'successful', if({IS_OPEN}, 'open', 'failed')) AS outcome"
    )
    scores = _compute_anomaly_scores(templates, profile, baseline_run_count).selectExpr(
        outcome_expr, "*"
    )
    scores = materialize(scores, "anomaly-scores")
    sort_keys = ["bigint(round(-1000 * anomaly_score))", "run_id"]
    outcome_flags = {f"{name}_ahead": f"int(outcome = '{name}')" for name in OUTCOMES}
    ranked = with_preceding_aggregates(
        scores, [], sort_keys, sampled_block(scores, sort_keys), totals=outcome_flags
    )
    preceding_in_outcome = " + ".join(
        f"{count_col} * {flag}" for count_col, flag in outcome_flags.items()
    )
    return ranked.selectExpr(
        f"1 + {' + '.join(outcome_flags)} AS anomaly_rank",
        f"1 + {preceding_in_outcome} outcome_rank",
        *scores.columns,
    )


def _build_log_profile(baseline: DataFrame, baseline_run_count: int) -> DataFrame:
    smoothed_frequency = f"((count(*) + 0.5D) / {baseline_run_count + 1})"
    return aggregate_by(
        baseline,
        ["template"],
        "count(*) AS runs",
        "avg(ln(line_count)) AS usual",
        f"greatest(stddev_pop(ln(line_count)), {MIN_STDDEV}) AS spread",
        f"if({smoothed_frequency} > 0.5, -ln(1 - {smoothed_frequency}), 0) AS if_absent",
    )


def _compute_anomaly_scores(
    templates: DataFrame, profile: DataFrame, baseline_run_count: int
) -> DataFrame:
    # Leave-one-out: exclude a successful run from the baseline counts it is scored against.
    in_baseline = f"int({IS_SUCCESSFUL})"
    clipped_z_score = (
        "greatest((ln(line_count) - coalesce(usual, 0)) / coalesce(spread, 1), 0)"
    )
    template_scores = join_salted(
        templates, profile, ["template"], "run_id", "left"
    ).selectExpr(
        "*",
        f"-ln((coalesce(runs, 0) - {in_baseline} + 0.5D) / ({baseline_run_count} - {in_baseline} + 1)) AS novelty",
        f"power({clipped_z_score}, 2) / 2 AS repetition",
    )
    run_scores = aggregate_by(
        template_scores,
        ["run_id", "job_status"],
        "round(sum(novelty), 3) AS novelty",
        "round(sum(repetition), 3) AS repetition",
        "coalesce(sum(if_absent), 0) AS present",
        "max(struct(round(novelty + repetition, 3), line_no, template)) AS worst",
    )
    return (
        run_scores.withColumn(
            "expected", profile.selectExpr("coalesce(sum(if_absent), 0)").scalar()
        )
        .selectExpr("*", "round(abs(expected - present), 3) AS omission")
        .selectExpr(
            "run_id",
            "job_status",
            "round(novelty + repetition + omission, 3) AS anomaly_score",
            "novelty",
            "repetition",
            "omission",
            "worst.line_no",
            "worst.template",
        )
    )
