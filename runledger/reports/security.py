"""Data security reports covering secrets in logs, data access and lineage."""

from pyspark.sql import DataFrame

from runledger.conventions import SECRET_PREFIX
from runledger.functions import jsontext
from runledger.functions.logtext import (
    extract_exported_row_count,
    has_exported_row_count,
)
from runledger.functions.masking import needs_mask
from runledger.functions.sql import literal, aggregate_by
from runledger.functions.states import IS_SUCCESSFUL
from runledger.operators.graphs import shortest_paths_from_origins
from runledger.operators.logs import get_run_lines
from runledger.operators.ordered import sampled_block, with_preceding_values

# Matches a Base64-encoded JSON object that is long enough to contain data.
_TOKEN_PATTERN = literal(r"eyJ[A-Za-z0-9+/]{13,}+")
_BASE64_LINE_PATTERN = literal(r"\A[A-Za-z0-9+/]++={0,2}\z")


def check_mask_coverage(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Find unmasked lines with a token (``leak``) and masked lines without one (``needless``).

    The result contains no log text.
    """
    is_mismatch = f"contains(line, 'ey') AND (line RLIKE {_TOKEN_PATTERN}) <> {needs_mask('line')}"
    return get_run_lines(log_files, log_lines, where=is_mismatch).selectExpr(
        "run_id",
        "line_no",
        f"if({needs_mask('line')}, 'needless', 'leak') AS finding",
        f"regexp_count(line, {_TOKEN_PATTERN}) AS tokens",
    )


def find_exposed_accounts(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Find database accounts whose password appears in a Base64-encoded request in a raw log.

    The password is only checked for presence and is never included in the result.
    """
    is_encoded_request = f"""startswith(line, {literal(SECRET_PREFIX)})
                  AND octet_length(line) % 4 = 0 AND line RLIKE {_BASE64_LINE_PATTERN}"""
    decoded_requests = get_run_lines(
        log_files, log_lines, where=is_encoded_request
    ).selectExpr(
        "run_id", "try_validate_utf8(string(try_to_binary(line, 'base64'))) AS text"
    )
    accounts = jsontext.with_json_object(
        decoded_requests, "text", ["dbUrl", "dbUser", "dbPassword"], "body"
    )
    exposed_accounts = accounts.filter(
        f"{jsontext.as_string('body.dbPassword')} <> ''"
    ).selectExpr(
        "run_id",
        f"{jsontext.as_string('body.dbUrl')} AS db_url",
        f"{jsontext.as_string('body.dbUser')} AS db_user",
    )
    return aggregate_by(
        exposed_accounts.filter("db_url <> '' AND db_user <> ''"),
        ["db_url", "db_user"],
        "count(*) AS echoes",
        "count(DISTINCT run_id) AS runs",
        "min(run_id) AS first_run_id",
        "max(run_id) AS last_run_id",
    )


def extract_exported_row_counts(
    log_files: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return ``(run_id, rows_exported)`` with the last row count reported in each run's log."""
    row_count_lines = get_run_lines(
        log_files, log_lines, where=has_exported_row_count("line")
    )
    last_count_expr = (
        f"max_by({extract_exported_row_count('line')}, line_no) AS rows_exported"
    )
    return aggregate_by(row_count_lines, ["run_id"], last_count_expr)


def build_access_report(runs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Count runs, exported rows and distinct sinks per requester and source.

    ``row_counts`` is the result of :func:`extract_exported_row_counts`. All metrics except
    ``runs`` cover successful runs only.
    """
    success_filter = f"FILTER (WHERE {IS_SUCCESSFUL})"
    return aggregate_by(
        runs.join(row_counts, "run_id", "left"),
        ["coalesce(requester, '') AS requester", "coalesce(source, '') AS source"],
        "count(*) AS runs",
        f"count(*) {success_filter} AS successful_runs",
        f"count(DISTINCT if({IS_SUCCESSFUL}, sink, NULL)) AS sinks",
        f"max(closed_at) {success_filter} AS last_export_at",
        f"coalesce(sum(rows_exported) {success_filter}, 0) AS rows_exported",
        f"count_if(rows_exported IS NULL) {success_filter} AS unreported_runs",
    )


def find_volume_outliers(
    runs: DataFrame,
    row_counts: DataFrame,
    sample_from: DataFrame | None = None,
    lookback_runs: int = 20,
    min_history: int = 3,
    factor: int = 5,
) -> DataFrame:
    """Find successful exports exceeding ``factor`` times their source's trailing median row count.

    ``row_counts`` is the result of :func:`extract_exported_row_counts`. See
    :mod:`runledger.reports.runs` for ``sample_from``.
    """
    exports = runs.filter(f"{IS_SUCCESSFUL} AND source IS NOT NULL").join(
        row_counts, "run_id"
    )
    exports_with_history = with_preceding_values(
        exports.selectExpr("run_id", "source", "requester", "rows_exported"),
        ["source"],
        "run_id",
        sampled_block(sample_from or runs, ["run_id"]),
        value="rows_exported",
        count=lookback_runs,
        alias="recent",
    )
    return exports_with_history.selectExpr(
        "* EXCEPT (recent)",
        "get(sort_array(recent), int((size(recent) - 1) div 2)) AS usual_rows",
        "size(recent) AS history_runs",
    ).filter(f"history_runs >= {min_history} AND rows_exported > {factor} * usual_rows")


def compute_lineage(runs: DataFrame) -> DataFrame:
    """Find all datasets downstream of each origin, following successful exports transitively.

    An origin is a source that is never a sink. ``hops`` is the number of exports on the shortest
    path from it to ``dataset``, and ``reached_from`` is the preceding dataset on that path.
    """
    edges = runs.filter(f"{IS_SUCCESSFUL} AND source <> sink").selectExpr(
        "source", "sink"
    )
    return shortest_paths_from_origins(edges).selectExpr(
        "origin", "node AS dataset", "hops", "previous AS reached_from"
    )
