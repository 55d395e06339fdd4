"""Pack token ids into fixed-capacity sequences using bounded-space online best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.llm.arrays import sizes_to_offsets
from runledger.llm.documents import ID_AND_TEXT
from runledger.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    split_batches,
    to_utf8_bytes,
)
from runledger.llm.tokens import default_tokenizer_path, encode_documents
from runledger.sources.scratch import materialize

# Number of tasks whose leftover windows are repacked together.
TASKS_PER_MERGE = 8

# Sequence id layout: the task or merge group id above these bits, a merge flag bit, then a counter.
_TASK_SHIFT = 37

_NUMBERS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = f"{', '.join(f'{name} BIGINT' for name in _NUMBERS)}, ids BINARY, is_leftover BOOLEAN"
_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_NUMBERS, pa.int64()),
        "ids": pa.binary(),
        "is_leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class Window(NamedTuple):
    room: int
    pieces: list[Piece]
    is_leftover: bool = False


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    open_windows: int = 128,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize documents and pack them into sequences.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    Each document's token ids end with ``eos_id``; ``ids`` holds little-endian 32-bit integers.
    Only documents longer than ``capacity`` are split, into full sequences and a remainder. Each
    task packs its documents in input order with :func:`pack_best_fit`, so no text is shuffled.
    Pieces in windows still open at the end are repacked with those of other tasks, longest first.

    Null or empty text yields only ``eos_id``. Duplicate rows and null ids are packed as usual.
    Other columns are ignored regardless of name, and empty input produces no rows.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    tokenizer_path = tokenizer_path or default_tokenizer_path()

    def pack_partition(batches: Batches) -> Batches:
        pieces = _split_into_pieces(batches, capacity, tokenizer_path, eos_id)
        first_id = TaskContext.get().partitionId() << _TASK_SHIFT
        return _windows_to_batches(
            pack_best_fit(pieces, capacity, open_windows), first_id
        )

    def repack_leftovers(group_id: int, batches: Batches) -> Batches:
        table = pa.Table.from_batches(batches).select(Piece._fields)
        pieces = [Piece(**row) for row in table.to_pylist()]
        pieces.sort(key=lambda piece: (-piece.length, piece.doc_id or 0, piece.ids))
        first_id = (2 * group_id + 1) << (_TASK_SHIFT - 1)
        return _windows_to_batches(
            pack_best_fit(pieces, capacity, TASKS_PER_MERGE * open_windows), first_id
        )

    packed = materialize(
        map_batches(docs.selectExpr(*ID_AND_TEXT), pack_partition, _SCHEMA), "windows"
    )
    leftovers = packed.filter("is_leftover").selectExpr(
        "*", f"(sequence_id >> {_TASK_SHIFT}) div {TASKS_PER_MERGE} AS merge"
    )
    repacked = map_groups(leftovers, "merge", repack_leftovers, _SCHEMA)
    return packed.filter("NOT is_leftover").union(repacked).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, doc_ids, lengths, ids)`` rows, with ``ids`` padded to ``capacity``."""
    padding = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    sorted_parts_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    concat_ids_expr = "aggregate(parts.ids, X'', (done, ids) -> done || ids)"
    return aggregate_by(pieces, ["sequence_id"], sorted_parts_expr).selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        f"rpad({concat_ids_expr}, {4 * capacity}, {padding}) AS ids",
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[Window]:
    """Assign each piece to the fullest open window it fits in, preferring the oldest on a tie.

    If it fits in none, open a new window, emitting the fullest to stay within ``open_windows``.
    """
    get_free_space = attrgetter("room")
    windows: list[Window] = []
    for piece in pieces:
        idx = bisect_left(windows, piece.length, key=get_free_space)
        free_space, contents, _ = (
            windows.pop(idx) if idx < len(windows) else Window(capacity, [])
        )
        contents.append(piece)
        insort(windows, Window(free_space - piece.length, contents), key=get_free_space)
        if windows[0].room == 0 or len(windows) > open_windows:
            yield windows.pop(0)
    yield from (window._replace(is_leftover=True) for window in windows)


def _split_into_pieces(
    batches: Batches, capacity: int, tokenizer_path: str, eos_id: int
) -> Iterator[Piece]:
    for batch in split_batches(batches):
        ids = encode_documents(to_utf8_bytes(batch["text"]), tokenizer_path, eos_id)
        spans = pairwise(sizes_to_offsets(ids.sizes).tolist())
        for doc_id, (doc_start, doc_end) in zip(batch["doc_id"].to_pylist(), spans):
            for start in range(doc_start, doc_end, capacity):
                chunk = ids.values[start : min(start + capacity, doc_end)]
                yield Piece(
                    doc_id,
                    start - doc_start,
                    len(chunk),
                    doc_end - doc_start,
                    chunk.tobytes(),
                )


def _windows_to_batches(windows: Iterable[Window], first_id: int) -> Batches:
    for window_batch in batched(enumerate(windows, first_id), 256):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (*piece[:-1], sequence_id, offset, piece.ids, window.is_leftover)
                )
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), schema=_ARROW_SCHEMA)
