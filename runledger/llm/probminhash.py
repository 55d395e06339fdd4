"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

The similarity of weights x and y is the sum, over shared shingles i, of
``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``. For texts with no repeated shingles, this
reduces to the standard Jaccard similarity.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from runledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    segment_ids,
    run_start_mask,
    mix64,
)
from runledger.llm.words import hash_windows, hash_words

type WeightedSet = tuple[np.ndarray, np.ndarray]


class Shingles(NamedTuple):
    """Sorted, distinct shingle hashes for each text, with weights that sum to one per text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> WeightedSet:
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[span], self.weights[span]


def weighted_shingles(texts: Sequence[bytes], width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words, weighted by ``1 + ln(occurrences)``."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    hashes, sizes = hash_windows(hash_words(lowercased), width)
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    occurrences = np.diff(run_starts, append=len(hashes))
    weights = 1 + np.log(
        occurrences, where=occurrences > 1, out=np.zeros(len(run_starts))
    )
    offsets = np.searchsorted(run_starts, offsets)
    weights /= np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
    return Shingles(hashes[run_starts], weights, offsets)


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a signature of ``size`` registers per text.

    The probability that two signatures match in a given register equals the texts' similarity.

    Each shingle is a Poisson process whose rate is its weight. Each arrival is assigned to a random
    register, which keeps the earliest. A shingle stops drawing once its arrival time passes those
    of all its text's registers, which for a long text happens after the first arrival.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    seeds = shingles.hashes
    rates = shingles.weights
    text_idx = segment_ids(np.diff(shingles.bounds))
    elapsed, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        counters = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)[
            :, None
        ]
        draws = mix64(seeds + counters * GOLDEN_RATIO_64)
        wait_times = np.log(((draws >> 24).view(np.int64) + 0.5) / (1 << 40)) / -rates
        times = elapsed + (
            np.cumsum(wait_times, axis=0) if len(counters) > 1 else wait_times
        )
        registers = text_idx * size + ((draws & 0xFFFFFF).view(np.int64) * size >> 24)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_min = times == min_times[registers]
        signatures[registers[is_min]] = draws[is_min]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_idx]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_idx = text_idx[active]
        elapsed = times[-1][active]
        n_drawn += len(counters)
    return signatures.reshape(n_texts, size)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash for each LSH band of each signature."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = mix64(keys + row)
    return keys.view(np.int64)


def similarity(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the exact probability Jaccard similarity of two :meth:`Shingles.of` results."""
    positions = np.minimum(np.searchsorted(right[0], left[0]), len(right[0]) - 1)
    is_shared = right[0][positions] == left[0]
    x = left[1][is_shared]
    y = right[1][positions[is_shared]]
    # After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
