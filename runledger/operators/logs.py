"""Decode raw log files, number their lines and mask secrets."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from runledger.functions.logtext import split_file_lines, extract_line_template
from runledger.functions.masking import mask_line, mask_rule, needs_mask
from runledger.functions.sql import aggregate_by
from runledger.functions.times import utc_day
from runledger.operators.joins import fits_broadcast, join_by_block
from runledger.operators.ordered import position_block
from runledger.session import scoped_conf

UNDECODABLE = "undecodable"

# Spark reads both settings when it resolves ``decode``, so they are only needed during that call.
_LENIENT_GBK_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_lenient_gbk_lock = threading.Lock()


def decode_files(log_files: DataFrame) -> DataFrame:
    """Add ``charset`` and ``log_text`` to each file. Supports streaming DataFrames.

    Each file is decoded as UTF-8, falling back to GBK. If it is not fully valid in either, it is
    ``undecodable`` and its text is null. Null content is treated as an empty file. GBK cannot
    encode U+FFFD, so finding it after lenient decoding detects bad bytes without failing the job.
    """
    as_utf8 = "coalesce(string(content), '')"
    with_utf8_flag = log_files.selectExpr("*", f"is_valid_utf8({as_utf8}) AS is_utf8")
    with _lenient_gbk_lock, scoped_conf(log_files.sparkSession, _LENIENT_GBK_CONF):
        decoded = with_utf8_flag.selectExpr(
            "*", f"if(is_utf8, {as_utf8}, decode(content, 'GBK')) AS text"
        )
    is_gbk = r"NOT contains(text, '\uFFFD')"
    return decoded.selectExpr(
        *log_files.columns,
        f"CASE WHEN is_utf8 THEN 'UTF-8' WHEN {is_gbk} THEN 'GBK' ELSE '{UNDECODABLE}' END charset",
        f"if(is_utf8 OR {is_gbk}, text, NULL) AS log_text",
    )


def get_shipped_lines(log_lines: DataFrame, *keep: str) -> DataFrame:
    """Return shipped lines with null text replaced by an empty string. Does not deduplicate."""
    return log_lines.selectExpr(
        "run_id", "line_no", "coalesce(line, '') AS line", *keep
    )


def masked_shipped_lines(log_lines: DataFrame) -> DataFrame:
    """Mask the output of :func:`get_shipped_lines`, adding ``was_masked`` and UTC ``log_day``."""
    return get_shipped_lines(log_lines, "logged_at").selectExpr(
        "run_id",
        "line_no",
        f"{mask_line('line')} AS line",
        f"{needs_mask('line')} AS was_masked",
        "logged_at",
        f"{utc_day('logged_at')} AS log_day",
    )


def get_run_lines(
    log_files: DataFrame,
    log_lines: DataFrame,
    where: str = "true",
    runs: DataFrame | None = None,
) -> DataFrame:
    """Return each run's unmasked, deduplicated log as ``(run_id, line_no, line)``.

    If a run has a log file, only that file is used; otherwise its shipped lines are. ``where``
    filters lines before any shuffle, and ``runs`` filters by ``run_id``.
    """
    blocks = get_shipped_blocks(log_files, log_lines, where, runs)
    if runs is not None:
        log_files = log_files.join(runs, "run_id", "semi")
    explode_expr = f"posexplode({split_file_lines('log_text')}) AS (line_no, line)"
    file_lines = (
        decode_files(log_files).selectExpr("run_id", explode_expr).filter(where)
    )
    return blocks.selectExpr("run_id", "inline(lines)").unionByName(file_lines)


def get_timestamped_run_lines(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return :func:`get_run_lines` rows with ``logged_at``. Files use their modification time."""
    explode_expr = f"posexplode({split_file_lines('log_text')}) AS (line_no, line)"
    file_lines = decode_files(log_files).selectExpr(
        "run_id", explode_expr, "modified_at AS logged_at"
    )
    blocks = get_shipped_blocks(log_files, log_lines, keep=["logged_at"])
    return blocks.selectExpr("run_id", "inline(lines)").unionByName(file_lines)


def get_file_blocks(log_files: DataFrame, where: str = "true") -> DataFrame:
    """Return one ``(run_id, lines)`` block per non-empty file whose ``log_text`` matches ``where``."""
    to_line_struct = (
        "(line, position) -> struct(bigint(position) AS line_no, line AS line)"
    )
    decoded = decode_files(log_files).filter(f"log_text <> '' AND {where}")
    return decoded.selectExpr(
        "run_id",
        f"transform({split_file_lines('log_text')}, {to_line_struct}) AS lines",
    )


def get_shipped_blocks(
    log_files: DataFrame,
    log_lines: DataFrame,
    where: str = "true",
    runs: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Group the shipped lines of :func:`get_run_lines` into ``(run_id, block, lines)`` rows.

    ``lines`` is a sorted, deduplicated array of ``(line_no, line, *keep)`` covering a fixed range
    of line numbers, so its size is bounded regardless of log length. This is the only shuffle of
    the text, and duplicates are dropped map-side.
    """
    block_expr = position_block(log_lines, "line_no")
    lines = get_shipped_lines(log_lines, *keep).selectExpr(
        "*", f"{block_expr} AS block"
    )
    lines_agg = f"sort_array(collect_set(struct({', '.join(['line_no', 'line', *keep])}))) AS lines"
    blocks = aggregate_by(lines.filter(where), ["run_id", "block"], lines_agg)
    if runs is not None:
        blocks = filter_blocks(blocks, lines, runs, "semi")
    return filter_blocks(blocks, lines, log_files, "anti")


def filter_blocks(
    blocks: DataFrame, lines: DataFrame, runs: DataFrame, how: str
) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the blocks of ``runs`` without reshuffling ``blocks``.

    If ``runs`` is too large to broadcast, it is expanded to ``(run_id, block)`` join keys: block 0
    for every run, plus any additional blocks found in ``lines`` for runs with long logs.
    """
    runs = runs.selectExpr("run_id")
    join_keys = ["run_id", "block"]
    if fits_broadcast(runs):
        return blocks.join(broadcast(runs), "run_id", how)
    extra_blocks = (
        lines.filter("block <> 0")
        .selectExpr(*join_keys)
        .distinct()
        .join(runs, "run_id", "semi")
    )
    return blocks.join(
        runs.selectExpr("run_id", "0L AS block").union(extra_blocks), join_keys, how
    )


def get_masked_lines(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Mask secrets in the output of :func:`get_run_lines`, adding the rule applied to each line."""
    return get_run_lines(log_files, log_lines).selectExpr(
        "run_id",
        "line_no",
        f"{mask_line('line')} AS line",
        f"{mask_rule('line')} AS mask_rule",
    )


def aggregate_run_templates(
    log_files: DataFrame, log_lines: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Return ``line_count``, first ``line_no`` and a masked ``example`` per run and template."""
    return aggregate_by(
        get_run_lines(log_files, log_lines, runs=runs),
        ["run_id", f"{extract_line_template('line')} AS template"],
        "count(*) AS line_count",
        "min(line_no) AS line_no",
        f"min({mask_line('line')}) AS example",
    )


def join_runs(lines: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with a ``line_no`` to one row per run, splitting long logs up to avoid skew."""
    return join_by_block(lines, runs, ["run_id"], position_block(lines, "line_no"), how)
