"""Log parsing reports: multiline records, templates and context around SQL failures."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from runledger.functions import logtext
from runledger.functions.masking import mask_line
from runledger.functions.sql import union_by_name, aggregate_by
from runledger.operators.filters import prefilter_by_keys
from runledger.operators.logs import (
    get_file_blocks,
    join_runs,
    aggregate_run_templates,
    get_shipped_blocks,
    get_shipped_lines,
)
from runledger.operators.ordered import (
    block_group,
    position_block,
    with_preceding_aggregates,
)
from runledger.sources.scratch import materialize


def assemble_log_records(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Group masked log lines into records, each spanning from one header line up to the next.

    This keeps a stack trace with its message. Lines before a run's first header form a record
    with no time, level or logger.

    Records are split within each file or block of shipped lines. Only a block's first and last
    fragments can be part of a cross-block record, so only those are shuffled again to be merged.
    """
    shipped_fragments = _split_record_fragments(
        get_shipped_blocks(log_files, log_lines)
    )
    block = f"{position_block(log_lines, 'line_no')} AS block"
    header_no = "if(header = '', NULL, line_no)"
    boundary_fragments = with_preceding_aggregates(
        shipped_fragments.filter("at_edge").selectExpr("*", block),
        ["run_id"],
        ["line_no"],
        block_group(log_lines.selectExpr("run_id", block), "run_id", "block"),
        maxima={"last_header_no": header_no},
    )
    merged = aggregate_by(
        boundary_fragments,
        ["run_id", f"coalesce({header_no}, last_header_no) AS header_no"],
        "min(line_no) AS line_no",
        "max(header) AS header",
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text",
        "sum(line_count) AS line_count",
    )
    records = union_by_name(
        _split_record_fragments(get_file_blocks(log_files)),
        shipped_fragments.filter("NOT at_edge"),
        merged,
    )
    return records.selectExpr(
        "*", f"{logtext.extract_header_origin('header')} AS origin"
    ).selectExpr(
        "run_id",
        "line_no",
        f"{logtext.parse_header_time('header')} AS record_time",
        "substring_index(origin, ' ', 1) AS log_level",
        "substring_index(origin, ' ', -1) AS logger",
        "substr(text, length(header) + 1) AS message",
        "line_count",
    )


def _split_record_fragments(blocks: DataFrame) -> DataFrame:
    """Mask each block's lines and split them into fragments before every header line."""
    is_start = f"position = 0 OR {logtext.is_header('line')}"
    starts = f"array_remove(transform(masked, (line, position) -> if({is_start}, position, -1)), -1)"
    end = "coalesce(get(starts, index + 1), size(masked))"
    joined_lines = (
        rf"array_join(transform(sequence(start, {end} - 1), at -> masked[at]), '\n')"
    )
    fragment = f"""struct(lines[start].line_no AS line_no, masked[start] AS first_line,
                          if({end} > start + 1, {joined_lines}, NULL) AS all_lines,
                          bigint({end} - start) AS line_count,
                          index = 0 OR index + 1 = size(starts) AS at_edge)"""
    return (
        blocks.selectExpr(
            "*", f"transform(lines.line, line -> {mask_line('line')}) AS masked"
        )
        .selectExpr("*", f"{starts} AS starts")
        .selectExpr(
            "run_id", f"inline(transform(starts, (start, index) -> {fragment}))"
        )
        .selectExpr("*", f"{logtext.extract_header('first_line')} AS header")
        .selectExpr(
            "run_id",
            "line_no",
            "header",
            "coalesce(all_lines, first_line) AS text",
            "line_count",
            "at_edge",
        )
    )


def extract_failure_context(
    log_files: DataFrame, log_lines: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return masked lines within ``max_distance`` lines of an SQL failure, with their distance.

    Failure markers are located first to determine the required line numbers, so other lines can
    be filtered out at scan time.
    """
    join_keys = ["run_id", "line_no"]
    file_runs = log_files.selectExpr("run_id", "true AS has_file")
    failure_blocks = get_file_blocks(
        log_files, where=logtext.has_sql_failure("log_text")
    )
    file_lines = failure_blocks.selectExpr("run_id", "inline(lines)")
    shipped_lines = get_shipped_lines(log_lines)

    def select_lines(line_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        # A log file holds the run's complete log, so use shipped lines only for runs without one.
        fallback_lines = join_runs(
            line_filter(shipped_lines).distinct(), file_runs, "left"
        ).filter("has_file IS NULL")
        return union_by_name(line_filter(file_lines), fallback_lines.drop("has_file"))

    markers = select_lines(
        lambda df: df.filter(logtext.has_sql_failure("line")).select(join_keys)
    )
    context_keys = aggregate_by(
        markers.selectExpr(
            "*", f"explode(sequence(-{max_distance}, {max_distance})) AS step"
        ),
        ["run_id", "try_add(line_no, step) AS line_no"],
        "min(abs(step)) AS distance",
    )
    context_keys = materialize(context_keys, "context-lines")
    lines = select_lines(lambda df: prefilter_by_keys(df, context_keys, join_keys))
    return lines.join(context_keys, join_keys).selectExpr(
        *join_keys, "distance", f"{mask_line('line')} AS line"
    )


def count_templates(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return the line count, run count and first and last run ID for each log template."""
    return aggregate_by(
        aggregate_run_templates(log_files, log_lines),
        ["template"],
        "sum(line_count) AS line_count",
        "count(*) AS run_count",
        "min(run_id) AS first_run_id",
        "max(run_id) AS last_run_id",
    )
