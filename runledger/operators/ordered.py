"""Skew-resistant window aggregations that stay parallel when one key holds much of the table.

A plain window sends all rows of a key to one task. Here each key's rows are split into consecutive
*blocks*. One window runs within each block, a second runs over one summary row per block, and the
aggregate of the preceding blocks is joined back. The result is identical to the plain window's.

A block id is a SQL expression that is non-decreasing in the sort order.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.session import get_block_rows
from runledger.sources.scratch import materialize

MIN_SAMPLED_BLOCKS = 8
MAX_SAMPLED_BLOCKS = 8_192
SAMPLES_PER_BLOCK = 20

# A key's summary rows can go through a single window if they fill at most this many blocks.
MAX_SUMMARY_BLOCKS = 16


def position_block(df: DataFrame, position_col: str) -> str:
    """Return a block id expression for a counter unique per key, such as ``seq`` or ``line_no``."""
    return f"({position_col} div {get_block_rows(df.sparkSession)})"


def sampled_block(df: DataFrame, order_by: Sequence[str]) -> str | None:
    """Return a block id expression that range-partitions rows into blocks of about equal size.

    ``order_by`` holds integer expressions of unknown distribution. The boundaries come from a
    sample of bounded size. They only balance the work and never affect results, so ``df`` may be
    any cheap DataFrame distributed like the one to be split. Returns None if the whole table is
    too small to split.
    """
    row_count = df.count()
    num_blocks = min(row_count // get_block_rows(df.sparkSession), MAX_SAMPLED_BLOCKS)
    if num_blocks < MIN_SAMPLED_BLOCKS:
        return None
    sort_key = f"array({', '.join(f'bigint({expr})' for expr in order_by)})"
    fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / row_count)
    sample = sorted(
        row[0] for row in df.selectExpr(sort_key).sample(fraction, seed=0).collect()
    )
    bounds = [
        sample[len(sample) * index // num_blocks] for index in range(1, num_blocks)
    ]
    strides = ", ".join(
        str(1 << power) for power in reversed(range(len(bounds).bit_length()))
    )
    # Binary search for the number of boundaries at or below the row's sort key.
    bound = f"get(from_json('{bounds}', 'ARRAY<ARRAY<BIGINT>>'), passed + stride - 1)"
    step = f"if({sort_key} >= {bound}, passed + stride, passed)"
    return f"aggregate(array({strides}), 0, (passed, stride) -> {step})"


def block_group(blocked_df: DataFrame, key: str, block_col: str) -> str | None:
    """Return a second-level :func:`sampled_block` expression over a key and its position blocks.

    Returns None if the range of positions proves that no key has too many blocks for one task.
    """
    span = (
        blocked_df.selectExpr(f"double(max({block_col})) - min({block_col})").first()[0]
        or 0
    )
    if span < MAX_SUMMARY_BLOCKS * get_block_rows(blocked_df.sparkSession):
        return None
    return sampled_block(blocked_df, [key, block_col])


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_expr: str | None,
    *,
    totals: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over all rows of the same key that come strictly before each row.

    ``totals`` and ``maxima`` map new column names to the expressions to sum (0 if there is no
    earlier row) or to maximise (null if there is none). A total of ``1`` is the row's position,
    and the maximum of ``struct(<order_by>, x)`` is the previous row's ``x``.

    Keys must not be null and ``order_by`` must be unique within a key. ``block_expr`` comes from
    :func:`sampled_block`.
    """
    aggs = [
        _RunningAggregate(name, "sum", value) for name, value in (totals or {}).items()
    ]
    aggs += [
        _RunningAggregate(name, "max", value) for name, value in (maxima or {}).items()
    ]
    if block_expr is None:
        window = _over_clause(keys, order_by)
        return df.selectExpr(
            "*", *(agg.merge(f"{agg.of_rows} {window}") for agg in aggs)
        )
    blocked_df = _materialize_blocks(df, block_expr)
    return _aggregate_across_blocks(blocked_df, blocked_df, keys, order_by, aggs)


def deduplicate_with_preceding(
    df: DataFrame, key: str, position_col: str, **maxima: str
) -> DataFrame:
    """Deduplicate a feed and add ``maxima`` as in :func:`with_preceding_aggregates`.

    ``position_col`` is a counter within ``key``. Duplicates are dropped in the same shuffle that
    groups the rows by block.
    """
    blocked_df = df.selectExpr("*", f"{position_block(df, position_col)} AS _block")
    value_cols = ", ".join(name for name in df.columns if name != key)
    grouped_df = aggregate_by(
        blocked_df, [key, "_block"], f"collect_set(struct({value_cols})) AS _rows"
    )
    distinct_df = grouped_df.selectExpr(key, "_block", "inline(_rows)")
    aggs = [_RunningAggregate(name, "max", value) for name, value in maxima.items()]
    group_expr = block_group(
        blocked_df.withColumnRenamed("_block", "_inner_block"), key, "_inner_block"
    )
    return _aggregate_across_blocks(
        distinct_df, blocked_df, [key], [position_col], aggs, group_expr
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_expr: str | None,
    *,
    value: str,
    count: int,
    alias: str,
) -> DataFrame:
    """Add an array of each non-null ``value`` in the previous ``count`` rows of the same key."""
    if block_expr is None:
        return df.selectExpr(
            "*",
            f"collect_list({value}) {_over_clause(keys, [order_by], count)} {alias}",
        )

    def take_last(array_expr: str) -> str:
        return f"slice({array_expr}, greatest(size({array_expr}) - {count}, 0) + 1, {count})"

    blocked_df = _materialize_blocks(df, block_expr)
    block_keys = [*keys, "_block"]
    local_df = blocked_df.selectExpr(
        "*",
        f"collect_list({value}) {_over_clause(block_keys, [order_by], count)} AS _local",
    )
    reverse_rank = f"row_number() OVER (PARTITION BY {', '.join(block_keys)} ORDER BY {order_by} DESC)"
    tails_df = aggregate_by(
        blocked_df.selectExpr("*", f"{reverse_rank} AS _from_end").filter(
            f"_from_end <= {count}"
        ),
        block_keys,
        f"sort_array(collect_list(struct({order_by}, {value} AS value))).value AS _tail",
    )
    preceding_tails = f"flatten(collect_list(_tail) {_over_clause(keys, ['_block'], count)}) AS _earlier"
    carry_df = (
        tails_df.selectExpr(*block_keys, preceding_tails)
        .filter("size(_earlier) > 0")
        .selectExpr(*block_keys, f"{take_last('_earlier')} AS _carry")
    )
    return local_df.join(carry_df, block_keys, "left").selectExpr(
        *df.columns,
        f"coalesce({take_last('concat(_carry, _local)')}, _local) AS {alias}",
    )


class _RunningAggregate(NamedTuple):
    name: str
    function: str
    value: str

    @property
    def of_rows(self) -> str:
        return f"{self.function}({self.value})"

    def merge(self, local_expr: str, carry_expr: str = "NULL") -> str:
        if self.function == "sum":
            return (
                f"coalesce({local_expr}, 0) + coalesce({carry_expr}, 0) AS {self.name}"
            )
        return f"greatest({local_expr}, {carry_expr}) AS {self.name}"


def _aggregate_across_blocks(
    df: DataFrame,
    summary_input_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Sequence[_RunningAggregate],
    group_expr: str | None = None,
) -> DataFrame:
    block_keys = [*keys, "_block"]
    block_window = _over_clause(block_keys, order_by)
    local_df = df.selectExpr(
        "*", *(f"{agg.of_rows} {block_window} AS _local_{agg.name}" for agg in aggs)
    )
    # The block summaries are ordered too, so ``group_expr`` may split them into second-level blocks.
    summaries_df = aggregate_by(
        summary_input_df,
        [*keys, "_block AS _inner_block"],
        *(f"{agg.of_rows} AS {agg.name}" for agg in aggs),
    )
    totals = {f"_carry_{agg.name}": agg.name for agg in aggs if agg.function == "sum"}
    maxima = {f"_carry_{agg.name}": agg.name for agg in aggs if agg.function == "max"}
    carry_filters = [f"{name} <> 0" for name in totals] + [
        f"{name} IS NOT NULL" for name in maxima
    ]
    carry_df = (
        with_preceding_aggregates(
            summaries_df,
            keys,
            ["_inner_block"],
            group_expr,
            totals=totals,
            maxima=maxima,
        )
        .filter(" OR ".join(carry_filters))
        .selectExpr(*keys, "_inner_block AS _block", *totals, *maxima)
    )
    return local_df.join(carry_df, block_keys, "left").selectExpr(
        *df.drop("_block").columns,
        *(agg.merge(f"_local_{agg.name}", f"_carry_{agg.name}") for agg in aggs),
    )


def _materialize_blocks(df: DataFrame, block_expr: str) -> DataFrame:
    """Add ``_block`` and materialize the result, because both aggregation levels read it."""
    return materialize(df.selectExpr("*", f"{block_expr} AS _block"), "blocks")


def _over_clause(
    keys: Sequence[str], order_by: Sequence[str], lookback: int | str = "UNBOUNDED"
) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame = f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    return f"OVER ({partition} ORDER BY {', '.join(order_by)} {frame})"
