"""Sample a corpus to target weights by iterative proportional fitting, using only DataFrames.

Token counts are summed per *cell*, a combination of values such as source, language and topic.
Cell weights are raked to each marginal in turn until they converge. A cell's weight, capped at
one, is then the sampling probability for each of its documents.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from runledger.functions.sql import identifier, literal, union_by_name, aggregate_by
from runledger.llm.documents import nest_document, unnest_document
from runledger.llm.grouping import with_group_aggregates
from runledger.operators.joins import join_salted
from runledger.session import get_block_rows
from runledger.sources.scratch import materialize

TOLERANCE = 1e-3
MAX_SWEEPS = 40
SWEEPS_PER_CHECK = 4

# If the cells fit in this many blocks, rake them in a single task to avoid shuffles.
ONE_TASK_BLOCKS = 16

# Without a cap, the weight of a fully sampled cell that is still below target would diverge.
MAX_WEIGHT = 1e9


class Tempered(NamedTuple):
    """Target shares proportional to ``tokens ** exponent``: 1 is unchanged, 0 is uniform."""

    exponent: float


Target = Tempered | Mapping[str | None, float]

DEFAULT_TARGETS = {
    "source": Tempered(0.5),
    "lang": Tempered(0.7),
    "topic": Tempered(0.9),
}


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    budget: float = 0.5,
    tokens_col: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Sample about a ``budget`` fraction of the tokens to match ``targets``, adding ``probability``.

    See :func:`rake` for the targets. Sampling uses a hash of ``seed``, the id, the cell and the
    token count, so it is deterministic across retries, and duplicate rows are kept or dropped
    together. Null ids are sampled like any other. A document with no tokens gets its cell's
    probability. An existing ``probability`` column is replaced. Empty input returns no rows.
    """
    cells = rake(docs, targets, budget, tokens_col).select("cell", "probability")
    nested_docs = nest_document(docs, f"{_cell_key_expr(targets)} AS cell").selectExpr(
        "*",
        f"xxhash64({seed}, doc.doc_id, cell, doc.{identifier(tokens_col)}) >>> 11 AS draw",
    )
    joined = join_salted(nested_docs, cells, ["cell"], "draw", "left")
    sampled = joined.filter(f"draw < coalesce(probability, 0) * {1 << 53}")
    return unnest_document(sampled, probability="probability")


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    budget: float = 0.5,
    tokens_col: str = "n_tokens",
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return ``(cell, tokens, probability)``, where ``cell`` is a JSON array of the target columns.

    ``targets`` maps columns to the target token shares of their values. Explicit weights are
    normalized over the values present in the data. A value with no weight or no tokens gets a
    zero share. Null is a distinct value. Null and negative token counts are treated as zero.

    Documents are never upsampled, so a value with too few tokens is kept in full and stays below
    its target. Raking stops when a sweep over all columns changes no probability by more than the
    relative ``tolerance``, or after ``max_sweeps``. If targets conflict, later ones take precedence.
    """
    cells = _fit_cell_weights(docs, targets, budget, tokens_col, tolerance, max_sweeps)
    return cells.selectExpr("cell", "tokens", "least(weight, 1) AS probability")


def mix_report(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    budget: float = 0.5,
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Return ``(column, value, tokens, wanted_tokens, expected_tokens)`` per target column value.

    ``expected_tokens`` is what :func:`mix` samples on average. It differs from ``wanted_tokens``
    when the value has too few tokens or the targets conflict. Nulls and negative token counts are
    handled as in :func:`rake`. Empty input returns no rows.
    """
    cells = _fit_cell_weights(docs, targets, budget, tokens_col, TOLERANCE, MAX_SWEEPS)
    margin_reports = (
        aggregate_by(
            cells,
            [
                f"{literal(column)} AS column",
                f"from_json({margin}, 'ARRAY<STRING>')[0] AS value",
            ],
            "sum(tokens) AS tokens",
            f"max(goal_of_{margin}) AS wanted_tokens",
            "sum(tokens * least(weight, 1)) AS expected_tokens",
        )
        for column, margin in zip(targets, _margin_columns(targets))
    )
    return union_by_name(*margin_reports)


def _fit_cell_weights(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    tokens_col: str,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Return each cell with its fitted ``weight``, and its value and target total per margin."""
    if not targets or not 0 < budget <= 1:
        raise ValueError("Mixing needs a target, and a budget above 0 and up to 1")
    margins = _margin_columns(targets)
    doc_tokens = docs.selectExpr(
        f"{_cell_key_expr(targets)} AS cell",
        *(
            f"{_cell_key_expr([column])} AS {margin}"
            for column, margin in zip(targets, margins)
        ),
        f"greatest(bigint({identifier(tokens_col)}), 0) AS tokens",
    )
    cells = materialize(
        aggregate_by(doc_tokens, ["cell", *margins], "sum(tokens) AS tokens"), "cells"
    )
    n_cells, n_tokens = cells.selectExpr("count(*)", "coalesce(sum(tokens), 0)").first()
    fits_one_task = n_cells <= ONE_TASK_BLOCKS * get_block_rows(docs.sparkSession)
    with_total = _margin_totals_by_window if fits_one_task else _margin_totals_by_join

    base_cells = cells
    for margin, target in zip(margins, targets.values()):
        share_expr = f"if(total > 0, {_target_share_expr(margin, target)}, 0D)"
        margin_totals = aggregate_by(base_cells, [margin], "sum(tokens) AS total")
        scale = (
            budget
            * n_tokens
            / (margin_totals.selectExpr(f"sum({share_expr})").first()[0] or 1)
        )
        cells = with_total(cells, margin, "tokens").selectExpr(
            "* EXCEPT (total)", f"{share_expr} * {scale}D AS goal_of_{margin}"
        )

    cells = cells.withColumn("weight", lit(float(budget)))
    for sweep in range(1, max_sweeps + 1):
        cells = cells.withColumn("before", expr("least(weight, 1)"))
        for margin in margins:
            factor = f"coalesce(try_divide(goal_of_{margin}, total), 0)"
            cells = with_total(cells, margin, "tokens * least(weight, 1)").selectExpr(
                "* EXCEPT (total, weight)",
                f"least(weight * {factor}, {MAX_WEIGHT}D) AS weight",
            )
        if sweep % SWEEPS_PER_CHECK == 0 or sweep == max_sweeps:
            cells = materialize(cells, "raked")
            if cells.filter(
                f"abs(least(weight, 1) - before) > {tolerance} * before"
            ).isEmpty():
                break
    return cells


def _margin_columns(targets: Mapping[str, Target]) -> list[str]:
    return [f"margin_{index}" for index in range(len(targets))]


def _cell_key_expr(columns) -> str:
    return f"to_json(array({', '.join(f'string({identifier(name)})' for name in columns)}))"


def _target_share_expr(margin: str, target: Target) -> str:
    """Build the SQL expression for the unnormalized share of a margin value with ``total`` tokens."""
    if isinstance(target, Tempered):
        return f"pow(total, {float(target.exponent)}D)"
    if not target or min(target.values()) < 0:
        raise ValueError("A target needs weights, and none of them may be negative")
    cases = " ".join(
        f"WHEN to_json(array(string({'NULL' if value is None else literal(str(value))})))"
        f" THEN {float(weight)}D"
        for value, weight in target.items()
    )
    return f"CASE {margin} {cases} ELSE 0D END"


def _margin_totals_by_window(cells: DataFrame, margin: str, value: str) -> DataFrame:
    return cells.coalesce(1).selectExpr(
        "*", f"sum({value}) OVER (PARTITION BY {margin}) AS total"
    )


def _margin_totals_by_join(cells: DataFrame, margin: str, value: str) -> DataFrame:
    return materialize(
        with_group_aggregates(cells, [margin], "cell", f"sum({value}) AS total"),
        "raked",
    )
