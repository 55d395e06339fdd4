"""Compressed integer sequences that support vectorized lookups without full decoding.

Each sequence is encoded as one array of 64-bit words and read through a view of that array.
"""

import numpy as np

from runledger.llm.arrays import sliding_64bit_view

# Interval between the decoded values in the skip index, which narrows the range of a search.
SKIP_INTERVAL = 16


class PackedInts:
    """Bit-packed integers with a fixed width of up to 56 bits."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._bytes = sliding_64bit_view(words[1:], "<i8")

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        words = np.zeros(len(values) * width // 64 + 3, np.int64)
        words[0] = width
        bit_offsets = 64 + np.arange(len(values)) * width
        word_index = bit_offsets >> 6
        shift = bit_offsets & 63
        np.add.at(words, word_index, values << shift)
        np.add.at(words[1:], word_index, values >> 1 >> (63 - shift))
        return words

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self._bytes[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(average gap)`` bits per value.

    The low bits are bit-packed. The high bits are stored as a bit vector with a one for each
    value and a zero at the end of each *bucket* of equal high bits. The constructor builds an
    index over that vector; the low bits are read on demand.
    """

    def __init__(self, words: np.ndarray):
        high_offset = 1 + int(words[0])
        self._low = PackedInts(words[1:high_offset])
        bits = np.unpackbits(
            words[high_offset:].view(np.uint8), bitorder="little"
        ).view(bool)
        ones = np.flatnonzero(bits)
        zeros = np.flatnonzero(~bits)
        self._high = (ones - np.arange(len(ones))).astype(np.uint32)
        self._buckets = np.append(0, zeros - np.arange(len(zeros))).astype(np.uint32)
        self._skips = self[np.arange(0, len(ones), SKIP_INTERVAL)]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        width = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        low = PackedInts.encode(values & ((1 << width) - 1), width)
        ones = (values >> width) + np.arange(len(values))
        # Two trailing zeros terminate the last bucket and add an empty one for all larger targets.
        bits = np.zeros((int(ones.max(initial=0)) + 2) // 64 * 64 + 64, bool)
        bits[ones] = True
        return np.concatenate(
            [[len(low)], low, np.packbits(bits, bitorder="little").view("<i8")]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._high[positions].astype(np.int64) << self._low.width
            | self._low[positions]
        )

    def successors(
        self, targets: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the first position in ``[begin, end)`` with a value >= each target, or ``end``."""
        bucket = np.minimum(targets >> self._low.width, len(self._buckets) - 2)
        left = np.minimum(np.maximum(self._buckets[bucket], begin), end)
        right = np.minimum(np.maximum(self._buckets[bucket + 1], begin), end)

        wide = np.flatnonzero(right - left > SKIP_INTERVAL)
        skip_pos = SKIP_INTERVAL * np.searchsorted(self._skips, targets[wide])
        left[wide], right[wide] = np.clip(
            [skip_pos - SKIP_INTERVAL + 1, skip_pos], left[wide], right[wide]
        )

        active = np.flatnonzero(left < right)
        target_low = targets[active] & ((1 << self._low.width) - 1)
        base, size = left[active], (right - left)[active]
        while len(active):
            half = size >> 1
            is_below = self._low[base + half] < target_low
            base, size = base + is_below * (half + 1), (size - is_below) >> 1
            left[active] = base
            remaining = np.flatnonzero(size > 0)
            if len(remaining) < len(size):
                active, target_low, base, size = (
                    x[remaining] for x in (active, target_low, base, size)
                )
        return left
