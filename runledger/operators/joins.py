"""Skew-resistant equi-joins that distribute hot keys across tasks.

A side whose size is known to be under the session's broadcast threshold is broadcast. Otherwise
each key is split according to its own row count, so rows of non-skewed keys are not replicated.

Spark estimates sizes from compressed files and ignores rows added by ``explode``. For repetitive
text or exploded rows, ``growth`` is the factor by which the real size may exceed that estimate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from runledger.functions.sql import aggregate_by
from runledger.session import get_block_rows
from runledger.sources.scratch import materialize

# A key with at least HOT_BLOCKS blocks of rows is hot, and gets up to MAX_SALTS salts per side.
HOT_BLOCKS = 2
MAX_SALTS = 4_096


def fits_broadcast(df: DataFrame, growth: int = 1) -> bool:
    """Check whether the estimated size of ``df`` times ``growth`` fits the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        growth * int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def join_by_block(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    block_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, partitioned by ``block_expr``, to a lookup table with one row per key.

    ``how`` is ``inner`` or ``left``. Each lookup row is replicated only to its key's actual blocks.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    with_block = df.selectExpr("*", f"{block_expr} AS _block")
    block_keys = [*keys, "_block"]
    block_lookup = _sort_merge_join(
        with_block.selectExpr(*block_keys).distinct(), lookup, keys, "inner"
    )
    return _sort_merge_join(with_block, block_lookup, block_keys, how).drop("_block")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    growth: int = 1,
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys with a hash of ``salt_by``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Detecting hot keys scans ``df`` once.
    """
    if fits_broadcast(lookup, growth):
        return df.join(broadcast(lookup), list(keys), how)
    key_counts = aggregate_by(df, keys, "count(*) AS on_left", "1 AS on_right")
    return _join_with_salt_grid(df, lookup, keys, how, key_counts, salt_by, "0")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_by: str,
    right_salt_by: str,
    growth: int = 1,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either side."""
    if fits_broadcast(right, growth):
        return left.join(broadcast(right), list(keys))
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts = aggregate_by(
        tagged_keys, keys, "count_if(is_left) on_left", "count_if(NOT is_left) on_right"
    )
    return _join_with_salt_grid(
        left, right, keys, "inner", key_counts, left_salt_by, right_salt_by
    )


def _join_with_salt_grid(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame,
    left_salt_by: str,
    right_salt_by: str,
) -> DataFrame:
    """Join hot keys on a salt grid: left records span one grid row, right records one column."""
    block_rows = get_block_rows(left.sparkSession)
    grids = key_counts.filter(
        f"greatest(on_left, on_right) >= {HOT_BLOCKS * block_rows}"
    ).selectExpr(
        *keys,
        f"least(1 + on_left div {block_rows}, {MAX_SALTS}) AS _rows",
        f"least(1 + greatest(on_right - 1, 0) div {block_rows}, {MAX_SALTS}) AS _columns",
    )
    grids = materialize(grids, "hot-keys")
    if grids.isEmpty():
        return _sort_merge_join(left, right, keys, how)

    # Null keys never match, even in the grid lookup, so their rows can take any salt.
    default_salt_count = (
        f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, {MAX_SALTS}, 1)"
    )

    def salt_and_replicate(
        df: DataFrame, salt_by: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salt = f"pmod(xxhash64({salt_by}), {MAX_SALTS})"
        return join_by_block(df, grids, keys, salt, "left").selectExpr(
            *df.columns,
            f"{salt} % coalesce({salt_axis}s, {default_salt_count}) AS {salt_axis}",
            f"explode(sequence(0, coalesce({replica_axis}s, 1) - 1)) AS {replica_axis}",
        )

    left = salt_and_replicate(left, left_salt_by, "_row", "_column")
    right = salt_and_replicate(right, right_salt_by, "_column", "_row")
    return _sort_merge_join(left, right, [*keys, "_row", "_column"], how).drop(
        "_row", "_column"
    )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right.hint("merge"), list(keys), how)
