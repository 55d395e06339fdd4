"""Shuffle many small integer records as compressed packets, at a few bytes per record.

A *table* is an int64 array with one row per field and one column per entry. Each task partitions
its table into one packet per destination, and a single Spark shuffle on ``key`` delivers them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from runledger.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64, stable_argsort
from runledger.llm.tasks import Batches

PACKET_SCHEMA = "key BIGINT, packet ARRAY<BINARY>"

ENTRIES_PER_TABLE = 1 << 19

# Values that are negative or at least this large are stored in full after the three byte planes.
_OVERFLOW_MARKER = 0xFFFFFF

_compress = zstandard.ZstdCompressor(level=1).compress
_decompress = zstandard.ZstdDecompressor().decompress


class PacketRouter:
    """Routes entries to the zero-based destinations returned by ``partitioner(table)``."""

    def __init__(self, n_fields: int, partitioner: Callable[[np.ndarray], np.ndarray]):
        self._fields = n_fields
        self._destinations_of = partitioner

    def send(self, table: np.ndarray) -> pa.RecordBatch:
        """Build one packet per destination, with entries clustered by their first field."""
        keys = self._destinations_of(table)
        order = stable_argsort(keys << 18 | table[0] & 0x3FFFF)
        table, keys = table.take(order, axis=1), keys[order]
        starts = np.flatnonzero(run_start_mask(keys))
        packets = [
            _pack(table[:, a:b]) for a, b in pairwise([*starts.tolist(), len(keys)])
        ]
        return pa.record_batch(
            {"key": keys[starts], "packet": pa.array(packets, pa.list_(pa.binary()))}
        )

    def receive(
        self, batches: Batches, min_entries: int = ENTRIES_PER_TABLE
    ) -> Iterator[np.ndarray]:
        packets = chain.from_iterable(
            batch["packet"].drop_null().to_pylist() for batch in batches
        )
        return coalesce_tables(
            (_unpack(packet, self._fields) for packet in packets), min_entries
        )


def coalesce_tables(
    tables: Iterable[np.ndarray], min_entries: int = ENTRIES_PER_TABLE
) -> Iterator[np.ndarray]:
    """Concatenate tables into chunks of at least ``min_entries``. The last may be smaller."""
    pending, size = [], 0
    for table in tables:
        pending.append(table)
        size += table.shape[1]
        if size >= min_entries:
            combined = np.concatenate(pending, axis=1)
            pending = []
            size = 0
            yield combined
    if pending:
        yield np.concatenate(pending, axis=1)


def sum_by_key(table: np.ndarray) -> np.ndarray:
    """Sum the last field, grouping by all other fields."""
    group_ids, keys = pd.factorize(hash_entries(table[:-1]))
    representative_idx = np.empty(len(keys), np.int64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    totals = table.take(representative_idx, axis=1)
    totals[-1] = np.bincount(group_ids, table[-1], len(keys))
    return totals


def hash_entries(table: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each entry."""
    hashes = GOLDEN_RATIO_64
    for field in table:
        hashes = mix64(hashes + field.view(np.uint64))
    return hashes.view(np.int64)


def _pack(table: np.ndarray) -> list[bytes]:
    values = table.ravel().view(np.uint64)
    clipped = np.minimum(values, _OVERFLOW_MARKER).astype(np.uint32)
    planes = [_compress((clipped >> shift).astype(np.uint8)) for shift in (0, 8, 16)]
    return [*planes, values[clipped == _OVERFLOW_MARKER].astype("<u8").tobytes()]


def _unpack(packet: Sequence[bytes], n_fields: int) -> np.ndarray:
    low, middle, high = (
        np.frombuffer(_decompress(plane), np.uint8) for plane in packet[:3]
    )
    clipped = low | middle.astype(np.uint32) << 8 | high.astype(np.uint32) << 16
    values = clipped.astype(np.int64)
    values[clipped == _OVERFLOW_MARKER] = np.frombuffer(packet[3], "<i8")
    return values.reshape(n_fields, -1)
