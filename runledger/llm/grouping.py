"""Attach group aggregates to each row, using salting to spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by

# A row's salt is one bit of a long, so this aggregate gives a bitmask of the salts in a group.
SALT_MASK_AGG = "bit_or(_salts) AS _salts"


def add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.selectExpr("*", f"shiftleft(1L, int(xxhash64({salt_by}) & 63)) AS _salts")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the output of :func:`add_salt` to its per-group aggregates.

    ``aggregates`` must be computed from ``df`` and include ``SALT_MASK_AGG``. Each aggregate row is
    replicated only for the salts present in its group. A hot key is split 64 ways, and adaptive
    execution can split it further, while a single-row group still joins to a single row.
    """
    salts_expr = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> bit & _salts <> 0)"
    replicated = aggregates.selectExpr(
        "* EXCEPT (_salts)", f"explode({salts_expr}) AS _salts"
    )
    return df.join(replicated.hint("merge"), [*keys, "_salts"], how).drop("_salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: str,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    ``df`` is read twice. Keys must not be null.
    """
    df = add_salt(df, salt_by)
    return join_group_aggregates(
        df, aggregate_by(df, keys, *agg_exprs, SALT_MASK_AGG).filter(having), keys
    )
