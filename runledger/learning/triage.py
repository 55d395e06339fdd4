"""Triage unsuccessful runs from masked logs by classification, similarity search or clustering."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from runledger.functions.logtext import extract_exception_class, is_exception
from runledger.functions.sql import literal, literals, union_by_name, aggregate_by
from runledger.functions.states import IS_UNSUCCESSFUL
from runledger.learning.models import (
    PREDICTIONS,
    QUALITY,
    hash_features,
    load_model,
    save_model,
    build_training_set,
)
from runledger.operators.filters import prefilter_by_keys
from runledger.operators.joins import join_salted
from runledger.operators.logs import join_runs, aggregate_run_templates
from runledger.operators.similarity import find_nearest_known_sets
from runledger.operators.status import run_status
from runledger.sources.feeds import RunFeeds
from runledger.sources.scratch import cached, materialize
from runledger.sources.store import Snapshot, Store, Table

CLUSTERS = Table("clusters")
CLUSTER_SUMMARY = Table("cluster_summary")

FEATURES = 1 << 14

_WORD = literal(r"\p{L}++")


def extract_log_features(templates: DataFrame) -> DataFrame:
    """Return hashed features as ``(run_id, tokens)`` from :func:`aggregate_run_templates` output.

    Every line contributes its template. Exception lines also add their class and words, so they
    outweigh routine lines. Features are hashed before aggregation, which caps each run at
    ``FEATURES`` tokens.
    """
    exception_features = f"""concat(array(template, {extract_exception_class("example")}),
                              regexp_extract_all(template, {_WORD}, 0))"""
    features_expr = f"explode(if({is_exception('example')}, {exception_features}, array(template))) AS trait"
    tokens_expr = f"sort_array(collect_set(pmod(hash(trait), {FEATURES}))) AS tokens"
    return aggregate_by(
        templates.selectExpr("run_id", features_expr), ["run_id"], tokens_expr
    )


def classify_causes(
    feeds: RunFeeds,
    failure_labels: DataFrame,
    target: str,
    hold_out_every: int = 5,
    max_labels: int = 1_000_000,
) -> DataFrame:
    """Train naive Bayes on operator-assigned labels and predict the causes of the other failures.

    Labelled runs whose ``run_id`` is divisible by ``hold_out_every`` form the holdout set. They are
    also scored, and the target's ``quality`` table reports their accuracy per cause. The model is
    trained on a deterministic sample of at most ``max_labels`` of the remaining labels, and has
    ``FEATURES`` weights for each cause in that sample.
    """
    runs = _get_unsuccessful_or_labelled_runs(feeds, failure_labels)
    log_features = extract_log_features(_get_run_templates(feeds, runs))
    examples = runs.join(log_features, "run_id", "left").selectExpr(
        "run_id",
        "cause",
        f"cause IS NOT NULL AND run_id % {hold_out_every} <> 0 AS is_training",
        "coalesce(tokens, array()) AS tokens",
    )
    examples = materialize(examples, "cause-examples")
    labelled_runs = examples.filter("is_training").select("run_id")
    sampled_runs = labelled_runs.orderBy(xxhash64("run_id")).limit(max_labels)
    training = materialize(
        examples.join(sampled_runs, "run_id", "semi"), "cause-sample"
    )
    causes = sorted(row.cause for row in training.select("cause").distinct().collect())

    with Store(failure_labels.sparkSession, target).transaction() as transaction:
        model = None
        if causes:
            label_expr = (
                f"double(array_position(array({literals(causes)}), cause) - 1) AS label"
            )
            training_features = hash_features(
                training.selectExpr("tokens", label_expr), FEATURES
            )
            model = NaiveBayes(smoothing=0.05, modelType="complement").fit(
                training_features
            )
        save_model(transaction, model)
        transaction.marks["causes"] = causes
        scored = predict_causes(transaction, examples.filter("NOT is_training"))
        predictions = transaction.replace(
            PREDICTIONS,
            scored.selectExpr("run_id", "predicted_cause", "cause AS held_out_cause"),
        )
        metrics = aggregate_by(
            predictions.filter("held_out_cause IS NOT NULL"),
            ["held_out_cause AS cause"],
            "count(*) AS held_out_runs",
            "avg(int(predicted_cause <=> held_out_cause)) AS accuracy",
        )
        transaction.replace(QUALITY, metrics)
    return predictions


def predict_causes(snapshot: Snapshot, log_features: DataFrame) -> DataFrame:
    """Add ``predicted_cause`` to :func:`extract_log_features` output using the saved model."""
    model = load_model(snapshot, NaiveBayesModel)
    if model is None:
        return log_features.selectExpr("*", "string(NULL) AS predicted_cause")
    cause_expr = f"get(array({literals(snapshot.marks['causes'])}), int(prediction)) AS predicted_cause"
    scored = model.transform(hash_features(log_features, model.numFeatures))
    return scored.selectExpr(*log_features.columns, cause_expr)


def find_similar_failures(
    feeds: RunFeeds, failure_labels: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Find the most similar labelled run for each unlabelled failure that has a log.

    Logs are compared as sets of templates. The match columns are null if the approximate search in
    :func:`find_nearest_known_sets` finds no labelled run that reaches ``min_similarity``.
    """
    runs = _get_unsuccessful_or_labelled_runs(feeds, failure_labels)
    tokens = join_runs(_get_run_templates(feeds, runs), runs).selectExpr(
        "run_id AS set_id",
        "cause IS NOT NULL AS is_known",
        "xxhash64(template) AS token",
    )
    tokens = materialize(tokens, "signatures")
    matches = find_nearest_known_sets(tokens).filter(f"similarity >= {min_similarity}D")
    matches = materialize(matches, "matches")
    causes = runs.selectExpr("run_id AS match_id", "cause")
    return (
        tokens.filter("NOT is_known")
        .select("set_id")
        .distinct()
        .join(join_salted(matches, causes, ["match_id"], "set_id"), "set_id", "left")
        .selectExpr(
            "set_id AS run_id", "match_id AS match_run_id", "cause", "similarity"
        )
    )


def cluster_failures(feeds: RunFeeds, target: str, max_clusters: int = 30) -> DataFrame:
    """Group unsuccessful runs that have a log into at most ``max_clusters`` k-means clusters.

    Returns the ``clusters`` table, where each cluster is identified by its lowest ``run_id``. Also
    writes ``cluster_summary`` to the target, with each cluster's most representative masked lines.
    """
    failures = materialize(_get_unsuccessful_runs(feeds), "failures")
    templates = materialize(_get_run_templates(feeds, failures), "templates")
    assignments = _assign_clusters(
        materialize(extract_log_features(templates), "failure-logs"), max_clusters
    )
    # At most ``max_clusters`` rows, so this is safe to broadcast.
    cluster_stats = aggregate_by(
        assignments, ["family"], "min(run_id) cluster_id", "count(*) cluster_runs"
    )
    with Store(failures.sparkSession, target).transaction() as transaction:
        clustered = assignments.join(cluster_stats.hint("broadcast"), "family").drop(
            "family"
        )
        clustered = transaction.replace(CLUSTERS, clustered)
        transaction.replace(
            CLUSTER_SUMMARY,
            _find_representative_templates(join_runs(templates, clustered)),
        )
    return clustered


def _assign_clusters(log_features: DataFrame, max_clusters: int) -> DataFrame:
    row_count = log_features.count()
    if row_count < 2:
        return log_features.selectExpr("run_id", "0 AS family")
    training = build_training_set(log_features.select("tokens"), row_count, FEATURES)
    estimator = KMeans(
        k=max_clusters, seed=0, maxIter=10, weightCol="weight", distanceMeasure="cosine"
    )
    with cached(training):
        model = estimator.fit(training)
    assignments = model.transform(hash_features(log_features, FEATURES))
    return assignments.selectExpr("run_id", "prediction AS family")


def _find_representative_templates(templates: DataFrame, lines: int = 5) -> DataFrame:
    """Return each cluster's top templates: those common in its runs and rare in other failures."""
    counts = aggregate_by(
        templates,
        ["cluster_id", "cluster_runs", "template"],
        "count(*) AS runs",
        "min(example) AS line",
    )
    score_expr = "runs / cluster_runs * runs / sum(runs) OVER (PARTITION BY template) AS typicality"
    rank_expr = (
        "row_number() OVER (PARTITION BY cluster_id ORDER BY typicality DESC, template)"
    )
    ranked = counts.selectExpr("*", score_expr).selectExpr("*", f"{rank_expr} AS place")
    return ranked.filter(f"place <= {lines}")


def _get_run_templates(feeds: RunFeeds, runs: DataFrame) -> DataFrame:
    """Return the templates of ``runs``. Few runs fail, so lines are filtered before the shuffle."""
    return aggregate_run_templates(
        feeds.log_files, prefilter_by_keys(feeds.log_lines, runs, ["run_id"]), runs
    )


def _get_unsuccessful_or_labelled_runs(
    feeds: RunFeeds, failure_labels: DataFrame
) -> DataFrame:
    """Return ``(run_id, cause)`` for runs that are unsuccessful, labelled or both."""
    runs = union_by_name(
        _get_unsuccessful_runs(feeds), failure_labels.filter("cause IS NOT NULL")
    )
    return materialize(
        aggregate_by(runs, ["run_id"], "max(cause) AS cause"), "troubled-runs"
    )


def _get_unsuccessful_runs(feeds: RunFeeds) -> DataFrame:
    return run_status(feeds).filter(IS_UNSUCCESSFUL).select("run_id")
