"""Mine message templates from log lines.

The fixed digit-based rule misses variables without digits, such as table and column names. It also
replaces an entire Chinese sentence that contains one number, since Chinese has no spaces. Here a
token span is a variable slot if it takes many distinct values across otherwise identical lines.

Lines are first normalised and deduplicated into *patterns*, and mining runs only on those. To avoid
pairwise comparisons, each span is keyed by hashes of its prefix and suffix, and distinct values are
counted per key.
"""

from pyspark.sql import DataFrame

from runledger.functions.logtext import (
    PLACEHOLDER,
    extract_header_origin,
    extract_header,
)
from runledger.functions.masking import mask_line
from runledger.functions.sql import literal, aggregate_by
from runledger.operators.joins import join_salted
from runledger.operators.logs import get_run_lines
from runledger.sources.scratch import materialize

# Non-digit word characters: ASCII letters and the punctuation found in identifiers and paths.
_WORD_CHARS = r"A-Za-z_.:/@$+#%&*?!~|^<>\\\-"
_WORD_WITH_DIGIT = literal(
    rf"(?<![{_WORD_CHARS}])(?>[{_WORD_CHARS}]*)[0-9][0-9{_WORD_CHARS}]*"
)
_PLACEHOLDER_LIST = literal(r"<\*>(?:[,，、] ?<\*>)++")

# A token is a word or any other single character, including its leading whitespace.
_TOKEN = literal(rf"(?s)\s*+(?:[0-9{_WORD_CHARS}]++|.)|\s++")
_LETTER = literal(r"\p{L}")


def learn_templates(
    log_files: DataFrame,
    log_lines: DataFrame,
    min_distinct_values: int = 4,
    max_slot_tokens: int = 3,
    passes: int = 2,
) -> DataFrame:
    """Return one row per template mined from the masked lines. Each line maps to exactly one.

    ``origin`` is the level and logger from the record header, if present. ``template`` is the rest
    of the line, with ``<*>`` for each of its ``slots``. ``variants`` counts the patterns merged
    into the template, and ``example`` is one of them. Each pass can find slots that were obscured
    by other variables in the previous pass.
    """
    lines = (
        get_run_lines(log_files, log_lines)
        .selectExpr(f"{mask_line('line')} AS line")
        .selectExpr("line", f"{extract_header('line')} AS header")
    )
    message = "substr(line, length(header) + 1)"
    normalised = f"regexp_replace({message}, {_WORD_WITH_DIGIT}, '{PLACEHOLDER}')"
    patterns = aggregate_by(
        lines,
        [
            f"{extract_header_origin('header')} AS origin",
            f"regexp_replace({normalised}, {_PLACEHOLDER_LIST}, '{PLACEHOLDER}') AS template",
        ],
        "count(*) AS line_count",
        "1L AS variants",
    ).selectExpr("*", "template AS example")
    for _ in range(passes):
        patterns = _generalise_templates(
            materialize(patterns, "shapes"), min_distinct_values, max_slot_tokens
        )
    slot_count_expr = f"regexp_count(template, {literal(r'<\*>')}) AS slots"
    return patterns.selectExpr(
        "origin", "template", slot_count_expr, "line_count", "variants", "example"
    )


def _generalise_templates(
    patterns: DataFrame, min_distinct_values: int, max_slot_tokens: int
) -> DataFrame:
    """Replace variable spans with placeholders and merge the patterns that become identical."""
    patterns = patterns.selectExpr(
        "*",
        "xxhash64(origin, template) AS shape",
        f"regexp_extract_all(template, {_TOKEN}, 0) AS tokens",
    )
    spans = _find_candidate_spans(patterns, max_slot_tokens)
    # If a span's first or last token has low cardinality, the slot is a shorter span within it.
    slot_contexts = aggregate_by(
        spans,
        ["context"],
        "least(count(DISTINCT first_token), count(DISTINCT last_token)) AS fillings",
    ).filter(f"fillings >= {min_distinct_values}")
    slot_contexts = materialize(slot_contexts.select("context"), "slot-contexts")
    slot_positions = aggregate_by(
        join_salted(spans, slot_contexts, ["context"], "shape", "semi"),
        ["shape"],
        "flatten(collect_list(sequence(position, position + extra))) AS covered",
    )
    template_tokens = rf"""transform(tokens, (token, position) -> CASE
        WHEN NOT array_contains(covered, position) THEN token
        WHEN array_contains(covered, position - 1) THEN ''
        ELSE concat(regexp_extract(token, '^\\s*', 0), '{PLACEHOLDER}') END)"""
    return aggregate_by(
        patterns.join(slot_positions, "shape", "left"),
        [
            "origin",
            f"if(covered IS NULL, template, array_join({template_tokens}, '')) AS template",
        ],
        "sum(line_count) AS line_count",
        "sum(variants) AS variants",
        "min(example) AS example",
    )


def _find_candidate_spans(patterns: DataFrame, max_tokens: int) -> DataFrame:
    """Return each pattern's candidate spans, keyed by a ``context`` hash of the surrounding tokens.

    Span length is limited to ``max_tokens`` and to half the pattern's word count. Prefix tokens are
    hashed with their offset from the start and suffix tokens with their offset from the end, so
    slot values of different lengths share a context.
    """
    running_window = "OVER (PARTITION BY shape ORDER BY position)"
    full_window = "OVER (PARTITION BY shape)"
    tokens = (
        patterns.selectExpr(
            "shape",
            "origin",
            "size(tokens) AS length",
            "posexplode(tokens) AS (position, token)",
        )
        .selectExpr(
            "shape",
            "origin",
            "position",
            "xxhash64(token) AS token",
            f"int(token RLIKE {_LETTER}) AS is_word",
            "xxhash64(position, token) AS from_start",
            "xxhash64(position - length, token) AS from_end",
        )
        .selectExpr(
            "*",
            f"bit_xor(from_start) {running_window} ^ from_start AS before",
            f"bit_xor(from_end) {full_window} ^ bit_xor(from_end) {running_window} AS after",
            f"sum(is_word) {full_window} AS words",
        )
    )
    span_ends = ", ".join(
        f"lead(struct(token, after), {n}) {running_window}" for n in range(max_tokens)
    )
    return (
        tokens.selectExpr("*", f"array({span_ends}) AS ends")
        .selectExpr("*", "posexplode(ends) AS (extra, last)")
        .filter("last IS NOT NULL AND 2 * (extra + 1) <= words")
        .selectExpr(
            "shape",
            "position",
            "extra",
            "xxhash64(origin, before, last.after) AS context",
            "token AS first_token",
            "last.token AS last_token",
        )
    )
