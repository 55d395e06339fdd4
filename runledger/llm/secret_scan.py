"""Secret scanning based on corpus-wide ownership counts, using only DataFrame operations.

Regex patterns find candidates. A candidate shared by many owners is assumed to come from
documentation or a template, while a random-looking one confined to its owner is probably a live
credential. The scan emits hashes and offsets instead of values, so no secret is stored or shuffled.
The text is read once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from runledger.functions.sql import identifier, literal, literals, aggregate_by
from runledger.llm.documents import TEXT
from runledger.llm.grouping import SALT_MASK_AGG, join_group_aggregates, add_salt
from runledger.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A detection rule. The secret is capture ``group`` of ``pattern`` and must end the match.

    Matches are leftmost and non-overlapping. Values shorter than ``min_length`` are dropped after
    matching. A rule that is not ``certain`` only reports candidates classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True


# High confidence: assignments to credential-like names, cloud access key ids and long hex strings.
# Low confidence: passwords in URLs and any long run of token characters.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6, certain=False
    ),
    SecretRule("opaque", r"(?<![\w+-])[\w+-]{32,}", certain=False),
)

# Matches values that look like placeholders.
PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|123456|(.)\1{5}"
)

MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    rules: Sequence[SecretRule] = RULES,
    max_owners: int = 2,
    max_shared_repositories: int = 20,
) -> DataFrame:
    """Return ``(doc_id, findings)`` for every row, with findings sorted by start, then rule order.

    A finding has a ``kind``, its value's ``start`` and ``end`` (code points, end exclusive) and
    ``sha256``, that value's ``n_owners`` and ``n_repositories`` in the corpus, and a ``verdict``:

    * ``example``: has more than ``max_owners`` owners, or multiple owners and more than
      ``max_shared_repositories`` repositories. A single owner has no repository limit.
    * ``live``: not an example, mixes letters and digits, and does not look like a placeholder.
    * ``weak``: neither of the above.

    ``match_start`` is where the full match begins, such as the variable name in an assignment.

    A null or empty text has no findings. Null counts as one owner, and as one repository per owner.
    Duplicate rows are each reported but do not increase these counts. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    scanned_df = materialize(
        _scan(docs, owner_col, repository_col, rules), "candidates"
    )
    matches_df = scanned_df.selectExpr(
        "row", "owner", "repository", "posexplode(matches) AS (n, match)"
    )
    matches_df = add_salt(matches_df.selectExpr("* EXCEPT (match)", "match.*"), "row")
    repositories_df = aggregate_by(
        matches_df.filter("sha256 IS NOT NULL"),
        ["sha256", "owner", "repository"],
        SALT_MASK_AGG,
    )
    owners_df = aggregate_by(
        repositories_df, ["sha256", "owner"], "count(*) AS size", SALT_MASK_AGG
    )
    ownership_df = aggregate_by(
        owners_df,
        ["sha256"],
        "count(*) AS n_owners",
        "sum(size) AS n_repositories",
        SALT_MASK_AGG,
    )

    spans_df = matches_df.selectExpr(
        "*", "sum(advance) OVER (PARTITION BY row, rule ORDER BY n) AS end"
    )
    is_widely_shared = f"n_owners > 1 AND n_repositories > {max_shared_repositories}"
    is_example = f"n_owners > {max_owners} OR {is_widely_shared}"
    classified_df = join_group_aggregates(
        spans_df, ownership_df, ["sha256"]
    ).selectExpr(
        "*",
        "end - length AS start",
        "end - match_length AS match_start",
        f"array({literals(rule.kind for rule in rules)})[rule] AS kind",
        f"array({', '.join(str(rule.certain) for rule in rules)})[rule] AS certain",
        f"CASE WHEN {is_example} THEN 'example' WHEN looks_live THEN 'live' ELSE 'weak' END AS verdict",
    )
    # A low-confidence finding is redundant if another finding contains it.
    preceding_max_end = (
        "max(end) OVER (PARTITION BY row ORDER BY start, certain DESC, end DESC, rule"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach"
    )
    reportable_df = classified_df.filter("certain OR verdict = 'live'").selectExpr(
        "*", preceding_max_end
    )
    fields = "kind, start, end, sha256, n_owners, n_repositories, verdict, match_start"
    finding_struct = f"struct({fields}) AS finding"
    findings_df = aggregate_by(
        reportable_df.filter("certain OR end > coalesce(reach, 0)"),
        ["row"],
        f"sort_array(collect_list(struct(start, rule, {finding_struct}))).finding AS findings",
    )
    joined_df = scanned_df.select("row", "doc_id").join(
        findings_df.hint("merge"), "row", "left"
    )
    return joined_df.selectExpr("doc_id", "coalesce(findings, array()) AS findings")


def _scan(
    docs: DataFrame, owner_col: str, repository_col: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Extract each row's matches. ``advance`` is the end offset delta from the rule's prior match."""
    texts_df = docs.selectExpr(
        "doc_id",
        f"{identifier(owner_col)} AS owner",
        f"{identifier(repository_col)} AS repository",
        f"{TEXT} AS text",
    )
    extracted_df = texts_df.selectExpr(
        "*",
        *(
            f"regexp_extract_all(text, {literal(rule.pattern)}, 0) AS whole_{index}"
            for index, rule in enumerate(rules)
        ),
    )
    match_exprs = ", ".join(
        _rule_matches_expr(index, rule) for index, rule in enumerate(rules)
    )
    return extracted_df.selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        "owner",
        "repository",
        f"concat({match_exprs}) AS matches",
    )


def _rule_matches_expr(index: int, rule: SecretRule) -> str:
    pattern = literal(rule.pattern)
    full_matches = f"whole_{index}"
    gaps = f"slice(split(text, {pattern}), 1, size({full_matches}))"
    extent_struct = "named_struct('gap', length(gap), 'whole', length(whole))"
    extents = f"zip_with({gaps}, {full_matches}, (gap, whole) -> {extent_struct})"
    values = (
        f"regexp_extract_all(text, {pattern}, {rule.group})"
        if rule.group
        else full_matches
    )
    looks_live = (
        f"value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]' AND value NOT RLIKE {literal(PLACEHOLDER)}"
        f" AND size(array_distinct(split(value, ''))) >= {MIN_DISTINCT_CHARACTERS}"
    )
    match_struct = (
        f"named_struct('rule', {index}, 'advance', extent.gap + extent.whole,"
        " 'match_length', extent.whole, 'length', length(value),"
        f" 'sha256', if(length(value) >= {rule.min_length}, sha2(value, 256), NULL),"
        f" 'looks_live', {looks_live})"
    )
    match_structs = f"zip_with({extents}, {values}, (extent, value) -> {match_struct})"
    return f"if(size({full_matches}) = 0, array(), {match_structs})"
