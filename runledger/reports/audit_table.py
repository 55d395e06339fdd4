"""Validate, redact, search and sample the stored audit table."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.conventions import (
    APPLICATION_HEADING,
    BRACKETED_SECRET_PREFIX,
    CLOSING_PHASE,
    FINISHED,
    RUNNING_PHASE,
    SECRET_PREFIX,
    STATES,
    SUCCESS_BANNER,
    WAITING_SUFFIX,
)
from runledger.functions.logtext import split_content_lines
from runledger.functions.masking import (
    count_passwords,
    join_masked,
    needs_mask,
    redact_passwords,
)
from runledger.functions.sql import literal, aggregate_by
from runledger.functions.states import IS_SUCCESSFUL

SAMPLE_BUCKET_BITS = 16

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Check whether any line needs masking without splitting the content into lines.
_HAS_SECRET = rf"""(contains(log_content, {literal(BRACKETED_SECRET_PREFIX)})
    OR startswith(log_content, {literal(SECRET_PREFIX)})
    OR contains(log_content, concat('\n', {literal(SECRET_PREFIX)})))"""

AUDIT_RULES = {
    "bad_status": f"job_status IS NULL OR job_status NOT BETWEEN 0 AND {len(STATES) - 1}",
    "left_running": f"phase = {RUNNING_PHASE}",
    "closed_early": f"phase = {CLOSING_PHASE} AND job_status >= 0 AND job_status < {FINISHED}",
    "no_content": "log_content IS NULL",
    "no_application": f"{IS_SUCCESSFUL} AND application_id IS NULL",
    "banner": f"startswith(log_content, {literal(SUCCESS_BANNER)}) <> ({IS_SUCCESSFUL})",
    "unmasked": _HAS_SECRET,
}


def find_audit_violations(job_log: DataFrame) -> DataFrame:
    """Return one row per work order and violated rule in :data:`AUDIT_RULES`."""
    checks = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in AUDIT_RULES.items()
    )
    results = job_log.selectExpr(
        "work_order_code", f"explode(array({checks})) AS fault", "run_id"
    )
    return results.filter("fault IS NOT NULL")


def remask_logs(job_log: DataFrame) -> DataFrame:
    """Apply line masking to the stored logs and add a ``changed_lines`` count to each row."""
    lines = split_content_lines("log_content")
    changed_count = f"size(filter({lines}, piece -> {needs_mask('piece')}))"
    masked_content = (
        f"if({_HAS_SECRET}, {join_masked(lines)}, log_content) AS log_content"
    )
    return job_log.selectExpr(
        *(
            masked_content if name == "log_content" else name
            for name in job_log.columns
        ),
        f"bigint(if({_HAS_SECRET}, {changed_count}, 0)) AS changed_lines",
    )


def hide_passwords(job_log: DataFrame) -> DataFrame:
    """Redact request passwords in running records and add a ``redactions`` count to each row.

    Line masking does not cover these passwords. A truncated password is redacted up to the end of
    the request, preserving the trailing notice. Closing records have no request and are unchanged.
    """
    pattern = literal(rf"\n{APPLICATION_HEADING}[^\n]*\Q{WAITING_SUFFIX}\E\z")
    notice = f"regexp_extract(log_content, {pattern}, 0)"
    request = (
        f"if(phase = {RUNNING_PHASE}, regexp_replace(log_content, {pattern}, ''), NULL)"
    )
    redacted_content = (
        f"coalesce({redact_passwords(request)} || {notice}, log_content) AS log_content"
    )
    return job_log.selectExpr(
        *(
            redacted_content if name == "log_content" else name
            for name in job_log.columns
        ),
        f"{count_passwords(request)} AS redactions",
    )


def search_logs(job_log: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Return the matching line count and first match for each phrase and log containing it.

    Phrases are matched literally, and only A to Z are case-folded. Logs are filtered on their
    full text before being split into lines, and no shuffle is needed.
    """
    if not phrases:
        raise ValueError("Give at least one phrase to search for")
    search_terms = ", ".join(
        f"struct({literal(phrase)} AS phrase, {literal(phrase.translate(_ASCII_LOWER))} AS needle)"
        for phrase in dict.fromkeys(phrases)
    )
    lowercased = f"translate(log_content, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    matches = (
        f"transform({split_content_lines('folded')}, line -> contains(line, needle))"
    )
    return (
        job_log.selectExpr("*", f"{lowercased} AS folded")
        .selectExpr("*", f"inline(array({search_terms}))")
        .filter("contains(folded, needle)")
        .selectExpr("*", f"explode(array({matches})) AS matches")
        .filter("array_contains(matches, true)")
        .selectExpr("*", "array_position(matches, true) - 1 AS first_line_no")
        .selectExpr(
            "phrase",
            "work_order_code",
            "job_status",
            "bigint(size(array_remove(matches, false))) AS matching_lines",
            "first_line_no",
            f"get({split_content_lines('log_content')}, int(first_line_no)) AS first_line",
        )
    )


def sample_by_status(job_log: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Return a stratified random sample of exactly ``ceil(rows / one_in)`` rows per status.

    Rows are hashed by work order and seed, and the lowest hashes per status are selected, so each
    row of a status is equally likely. A histogram of the hashes gives each bucket its rank offset,
    which lets buckets be ranked independently and avoids sorting an entire status group.
    """
    hashed_rows = job_log.selectExpr(
        "work_order_code",
        "struct(job_status) AS stratum",
        "run_id",
        f"xxhash64({seed}L, work_order_code) AS ticket",
    ).selectExpr("*", f"shiftright(ticket, {64 - SAMPLE_BUCKET_BITS}) AS bucket")
    sampled_buckets = (
        aggregate_by(hashed_rows, ["stratum", "bucket"], "count(*) AS tickets")
        .selectExpr(
            "stratum",
            "bucket",
            "sum(tickets) OVER (PARTITION BY stratum ORDER BY bucket) - tickets AS below",
            "sum(tickets) OVER (PARTITION BY stratum) AS group_rows",
        )
        .selectExpr("*", f"(group_rows + {one_in - 1}) div {one_in} AS sample_rows")
        .filter("below < sample_rows")
    )
    rank = "row_number() OVER (PARTITION BY stratum, bucket ORDER BY ticket, work_order_code)"
    return (
        hashed_rows.join(sampled_buckets, ["stratum", "bucket"])
        .selectExpr("*", f"below + {rank} AS place")
        .filter("place <= sample_rows")
        .selectExpr(
            "work_order_code",
            "stratum.job_status",
            "run_id",
            "group_rows",
            "sample_rows",
        )
    )
