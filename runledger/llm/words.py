"""Vectorized 64-bit word hashing for batches of texts. Words are split on ASCII whitespace."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from runledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_64bit_view,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length sequences, one per text, concatenated into a flat array."""

    values: np.ndarray
    sizes: np.ndarray


class TextBuffer:
    """UTF-8 texts in a single buffer, separated and padded with spaces."""

    def __init__(self, texts: Sequence[bytes]):
        self.content = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self.content, np.uint8)
        self._bounds = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )

    def in_word(self) -> np.ndarray:
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Count the offsets that fall within each text. ``starts`` must be sorted ascending."""
        return np.diff(np.searchsorted(starts, self._bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range in 8-byte chunks."""
        chunks = sliding_64bit_view(self.data, "<u8")
        lengths = ends - starts
        hashes = mix64(chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            n_tail_chunks = (lengths[long_spans] - 1) // 8
            span_ids = np.repeat(long_spans, n_tail_chunks)
            offsets = 8 * concat_ranges(1, n_tail_chunks)
            tail_chunks = chunks[starts[span_ids] + offsets]
            tail_chunks &= _BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
            tail_chunks = mix64(mix64(tail_chunks) + offsets.view(np.uint64))
            hashes[long_spans] += np.add.reduceat(
                tail_chunks, sizes_to_offsets(n_tail_chunks)[:-1]
            )
        return hashes


def hash_words(texts: Sequence[bytes]) -> RaggedArray:
    buffer = TextBuffer(texts)
    in_word = buffer.in_word()
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return RaggedArray(buffer.hashes(starts, ends), buffer.per_text(starts))


def hash_windows(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` words. A shorter or empty text yields one window."""
    offsets = sizes_to_offsets(words.sizes + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.sizes)] = words.values
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    sizes = np.maximum(words.sizes - width + 1, 1)
    return RaggedArray(mix64(rolling_hashes[concat_ranges(offsets[:-1], sizes)]), sizes)
