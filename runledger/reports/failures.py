"""Failure analysis reports.

``runs`` is the output of :func:`runledger.operators.status.run_status`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runledger.functions.logtext import CAUSED_BY, extract_exception_class, is_exception
from runledger.functions.masking import mask_line
from runledger.functions.sql import union_by_name, aggregate_by
from runledger.functions.states import IS_CLOSED, IS_SUCCESSFUL, IS_UNSUCCESSFUL
from runledger.functions.times import utc_day
from runledger.operators.graphs import connected_components
from runledger.operators.joins import join_salted
from runledger.operators.logs import join_runs, get_run_lines, aggregate_run_templates
from runledger.operators.requests import SOURCE_DATABASE
from runledger.operators.sessions import session_slot, with_session
from runledger.operators.status import get_latest_run_ids, run_status
from runledger.sources.feeds import RunFeeds
from runledger.sources.scratch import materialize


def extract_root_causes(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Extract the root cause and outermost exception from each run's last stack trace."""
    exceptions = aggregate_by(
        get_run_lines(log_files, log_lines, where=is_exception("line")),
        ["run_id"],
        "count(*) AS exception_lines",
        "max(struct(line_no, line)) AS root",
        f"max_by(line, line_no) FILTER (WHERE NOT startswith(line, '{CAUSED_BY}')) AS outer_line",
    )
    return exceptions.selectExpr(
        "run_id",
        "exception_lines",
        "root.line_no AS root_line_no",
        f"{extract_exception_class('root.line')} AS root_class",
        f"{mask_line('root.line')} AS root_line",
        f"{extract_exception_class('outer_line')} AS outer_class",
    )


def rank_daily_causes(runs: DataFrame, causes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most common causes of unsuccessful runs per day.

    ``causes`` is the output of :func:`extract_root_causes`.
    """
    cause = "if(launch_failed, 'launch_error', coalesce(root_class, 'no_exception'))"
    failures = _join_failure_causes(runs, causes).selectExpr(
        "run_id",
        "work_order_code",
        f"{utc_day('submitted_at')} AS run_day",
        f"{cause} AS cause",
    )
    daily_counts = failures.groupingSets(
        [["run_day", "cause"], ["run_day"]], "run_day", "cause"
    ).agg(
        expr("count(*) AS runs"),
        expr("count(DISTINCT work_order_code) AS work_orders"),
        expr("min(run_id) AS example_run_id"),
    )
    # The daily total has a NULL cause and gets rank 0. Each task drops rows beyond the rank limit
    # before the shuffle.
    rank = (
        "row_number() OVER (PARTITION BY run_day ORDER BY runs DESC, cause NULLS FIRST)"
    )
    return (
        daily_counts.selectExpr("*", f"{rank} AS place")
        .filter(f"place <= {top_n + 1}")
        .selectExpr(
            "run_day",
            "place - 1 AS cause_rank",
            "cause",
            "runs",
            "work_orders",
            "runs / max(runs) OVER (PARTITION BY run_day) AS day_share",
            "example_run_id",
        )
        .filter("cause_rank > 0")
    )


def find_missed_sql_failures(feeds: RunFeeds) -> DataFrame:
    """Find successful runs that logged a ``java.sql`` exception not matched by the failure marker.

    ``shown_in_audit`` indicates whether the audit table currently shows this run as a success.
    """
    is_sql_exception = f"startswith({extract_exception_class('line')}, 'java.sql.')"
    lines = get_run_lines(
        *feeds.logs, where=f"contains(line, 'java.sql.') AND {is_sql_exception}"
    )
    sql_exceptions = aggregate_by(
        lines,
        ["run_id"],
        "count(*) AS sql_lines",
        "min(struct(line_no, line)) AS first",
    )
    runs = materialize(
        run_status(feeds).select("run_id", "work_order_code", "job_status"), "runs"
    )
    return (
        runs.filter(IS_SUCCESSFUL)
        .join(sql_exceptions, "run_id")
        .join(get_latest_run_ids(runs), "run_id", "left")
        .selectExpr(
            "run_id",
            "work_order_code",
            "sql_lines",
            "first.line_no",
            f"{extract_exception_class('first.line')} AS exception_class",
            "is_latest IS TRUE AS shown_in_audit",
        )
    )


def compute_template_lift(feeds: RunFeeds, min_runs: int = 5) -> DataFrame:
    """Measure how strongly each log template is associated with failure across closed runs.

    ``coverage`` is the fraction of unsuccessful runs containing the template, and ``lift`` is its
    failure rate divided by the overall rate. A template high in both is a good failure marker.
    """
    closed_runs = (
        run_status(feeds)
        .filter(IS_CLOSED)
        .selectExpr("run_id", f"{IS_UNSUCCESSFUL} AS failed")
    )
    closed_runs = materialize(closed_runs, "closed-runs")
    totals = closed_runs.selectExpr(
        "struct(count(*) AS runs, count_if(failed) AS failures)"
    ).scalar()
    templates = aggregate_by(
        join_runs(aggregate_run_templates(*feeds.logs, closed_runs), closed_runs),
        ["template"],
        "count(*) AS runs",
        "count_if(failed) AS unsuccessful_runs",
    )
    return (
        templates.filter(f"runs >= {min_runs}")
        .withColumn("overall", totals)
        .selectExpr(
            *templates.columns,
            "unsuccessful_runs / runs AS failure_rate",
            "try_divide(unsuccessful_runs, overall.failures) AS coverage",
            "try_divide(unsuccessful_runs / runs, try_divide(overall.failures, overall.runs)) lift",
        )
    )


def group_incidents(
    runs: DataFrame, causes: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group unsuccessful runs into incidents.

    ``causes`` is the output of :func:`extract_root_causes`.

    Runs submitted within ``max_gap`` of each other are linked if they share an explicit work order
    (not one defaulted from the application name), or a root cause on the same source database. An
    incident is a set of transitively linked runs, identified by its lowest ``run_id``.

    To avoid a pairwise self-join, runs are sessionized by each link key, and each run becomes an
    edge between its two sessions. Incidents are the connected components of this far smaller graph.
    """
    work_order_key = "if(work_order_code <> app_name, array(work_order_code), NULL)"
    cause_key = f"if(root_class IS NULL OR source IS NULL, NULL, array(root_class, {SOURCE_DATABASE}))"
    failures = _join_failure_causes(runs, causes).selectExpr(
        "run_id",
        "submitted_at",
        f"{session_slot('submitted_at', max_gap)} AS slot",
        f"array_compact(array({work_order_key}, {cause_key})) AS traits",
    )
    edges = materialize(
        _build_session_edges(materialize(failures, "failures"), max_gap), "ties"
    )
    members = join_salted(
        edges, connected_components(edges), ["node"], "run_id", "left"
    ).selectExpr("run_id", "submitted_at", "coalesce(component, node) AS component")
    members = materialize(members, "incident-members")
    incidents = aggregate_by(
        members,
        ["component"],
        "min(run_id) AS incident_id",
        "count(*) AS incident_runs",
        "min(submitted_at) AS began_at",
    )
    return join_salted(members, incidents, ["component"], "run_id").selectExpr(
        "run_id", "incident_id", "incident_runs", "began_at"
    )


def _build_session_edges(failures: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build one edge per run between the sessions of its link keys (``traits``, at most two).

    A session's ID is the ID of one of its runs, so sessions sharing an ID are already connected.
    """
    run_keys = failures.selectExpr("* EXCEPT (traits)", "explode(traits) AS trait")
    slot_key = ["trait", "slot"]
    slots = aggregate_by(
        run_keys,
        slot_key,
        "min(submitted_at) AS first_at",
        "max(submitted_at) AS last_at",
        "min(run_id) AS first_run_id",
    )
    sessions = with_session(
        slots, ["trait"], max_gap, inclusive=True, named_by="first_run_id"
    )
    memberships = join_salted(
        run_keys, sessions.selectExpr(*slot_key, "session"), slot_key, "run_id"
    )
    isolated_runs = failures.filter("size(traits) = 0").selectExpr(
        "*", "run_id AS session"
    )
    return aggregate_by(
        union_by_name(memberships, isolated_runs),
        ["run_id"],
        "min(submitted_at) AS submitted_at",
        "min(session) AS node",
        "max(session) AS other",
    )


def _join_failure_causes(runs: DataFrame, causes: DataFrame) -> DataFrame:
    return runs.filter(IS_UNSUCCESSFUL).join(causes, "run_id", "left")
