"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.functions.sql import identifier, aggregate_by
from runledger.llm.documents import nest_document, unnest_document

# The multiplier of the algorithm's linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key jumps about ln(n_shards) times. With 2^31 shards, the chance of this many is below 2^-170.
MAX_JUMPS = 128

BLOCKS_PER_TASK = 8


def jump_hash(key: str, n_shards: int) -> str:
    """Return SQL for the zero-based shard of a ``BIGINT`` expression, treated as unsigned."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError(f"shards must be a positive 32-bit number, not {n_shards}")
    next_state = _next_lcg_state("at.state")
    next_target = "bigint((at.target + 1) * (2147483648D / ((at.state >>> 33) + 1)))"
    next_acc = f"named_struct('shard', at.target, 'target', {next_target}, 'state', {next_state})"
    initial_acc = (
        f"named_struct('shard', 0L, 'target', 0L, 'state', {_next_lcg_state(key)})"
    )
    iterations = f"sequence(1, {min(n_shards, MAX_JUMPS)})"
    merge_lambda = f"(at, n) -> if(at.target < {n_shards}, {next_acc}, at)"
    return f"int(aggregate({iterations}, {initial_acc}, {merge_lambda}).shard)"


def shard_id_expr(key: str, n_shards: int) -> str:
    """Return SQL for the shard of a column of any type, based only on its value and ``n_shards``."""
    return jump_hash(f"xxhash64(string({identifier(key)}))", n_shards)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Adding a shard moves one row in ``n_shards + 1``, and only into the new shard. Slots are ordered
    by a hash of ``order_by``, giving a deterministic pseudorandom order. They are numbered per hash
    range, so no task has to sort a whole shard or all rows of a hot ``key``.

    Null is treated as a regular key. Duplicate rows and rows that tie on ``order_by`` are all kept
    and get adjacent slots. The text does not affect the assignment. Existing ``shard`` and ``slot``
    columns are replaced, and empty input returns no rows.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank_expr = f"xxhash64({', '.join(map(identifier, order_by))}) >>> 1"
    sharded_df = nest_document(
        docs, f"{shard_id_expr(key, n_shards)} AS shard", f"{rank_expr} AS rank"
    )
    block_bits = (BLOCKS_PER_TASK * n_partitions // n_shards).bit_length()
    sharded_df = sharded_df.selectExpr("*", f"rank >> {63 - block_bits} AS block")
    offsets_df = aggregate_by(
        sharded_df, ["shard", "block"], "count(*) AS size"
    ).selectExpr(
        "shard",
        "block",
        "sum(size) OVER (PARTITION BY shard ORDER BY block) - size AS before",
    )
    return unnest_document(
        sharded_df.join(offsets_df.hint("merge"), ["shard", "block"]),
        shard="shard",
        slot="before + row_number() OVER (PARTITION BY shard, block ORDER BY rank) - 1",
    )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet partitioned by shard."""
    assign_shards(docs, n_shards, key).write.partitionBy("shard").parquet(folder)


def find_moved_rows(
    docs: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are added."""
    sharded_df = nest_document(
        docs,
        f"{shard_id_expr(key, n_shards)} AS old",
        f"{shard_id_expr(key, new_n_shards)} AS new",
    )
    return unnest_document(
        sharded_df.filter("old <> new"), shard="old", grown_shard="new"
    )


def _next_lcg_state(state: str) -> str:
    """Return SQL for ``state * MULTIPLIER + 1`` modulo 2^64.

    The product is computed in 32-bit halves to avoid overflow errors in ANSI mode.
    """
    mask = (1 << 32) - 1
    mult_high = (MULTIPLIER >> 32) + 1
    mult_low = (MULTIPLIER & mask) - (1 << 32)
    state_low = f"({state} & {mask})"
    state_high = f"({state} >>> 32)"
    result_low = f"({state_low} * {mult_low} + 1)"
    result_high = f"({result_low} >> 32) + ({state_high} * {mult_low} & {mask}) + ({state_low} * {mult_high} & {mask})"
    return f"(shiftleft({result_high}, 32) | {result_low} & {mask})"
