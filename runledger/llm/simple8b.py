"""Block-based Simple-8b encoding of 32-bit ids (Anh and Moffat, 2010), with escapes for outliers.

Each 64-bit word holds a selector in its top four bits and as many equal-width ids as fit in the
rest. Outliers would force a larger bit width on their neighbours, so they are *escaped*: the block
stores zero in their place (other ids are stored as ``id + 1``), and a second stream of words stores
their excess over the block's limit. No word crosses a block boundary.
"""

from typing import NamedTuple

import numpy as np

from runledger.llm.arrays import sizes_to_offsets

# Bits per value and values per word for each of the 16 selectors.
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])

BLOCK_IDS = 512
MAX_ESCAPES = BLOCK_IDS // 32


class Blocks(NamedTuple):
    """Encoded ids. Offsets hold the index of each block's first word, then the total word count."""

    limits: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    escape_words: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> Blocks:
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    values = np.zeros((len(block_offsets) - 1, BLOCK_IDS), np.int64)
    flat_values = values.reshape(-1)[: len(ids)]
    flat_values += ids
    flat_values += 1
    widths = _bit_lengths(values)
    cutoff_widths = np.sort(widths, axis=1, kind="stable")[:, -1 - MAX_ESCAPES]
    limits = (1 << WIDTHS[np.searchsorted(WIDTHS, cutoff_widths)]) - 1
    escape_indices = np.flatnonzero(values > limits[:, None])
    excess = flat_values[escape_indices] - 1 - limits[escape_indices // BLOCK_IDS]
    flat_values[escape_indices] = widths.reshape(-1)[escape_indices] = 0
    return Blocks(
        limits,
        *_pack(flat_values, widths.reshape(-1)[: len(ids)], block_offsets),
        *_pack(
            excess, _bit_lengths(excess), np.searchsorted(escape_indices, block_offsets)
        ),
    )


def decode(blocks: Blocks, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    ids = (
        _unpack(blocks.words[blocks.offsets[first_block] : blocks.offsets[end_block]])
        - 1
    )
    excess = _unpack(
        blocks.escape_words[
            blocks.escape_offsets[first_block] : blocks.escape_offsets[end_block]
        ]
    )
    escape_indices = np.flatnonzero(ids < 0)
    ids[escape_indices] = (
        excess + blocks.limits[first_block + escape_indices // BLOCK_IDS]
    )
    return ids[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS].astype(
        "<u4"
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    exponents = (2 * values + 1).astype(np.float64).view(np.int64) >> 52
    return (exponents - 1023).astype(np.uint8)


def _pack(
    values: np.ndarray, widths: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values into words, vectorized across blocks."""
    best_selectors = _densest_selectors(widths)
    min_selector_by_remaining = np.searchsorted(
        -COUNTS, -np.arange(BLOCK_IDS + 1)
    ).astype(np.uint8)
    is_word_start = np.zeros(len(values), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        best_selectors[cursors] = next_selectors = np.maximum(
            best_selectors[cursors], min_selector_by_remaining[ends - cursors]
        )
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[next_selectors]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.int64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        words[word_indices] |= (
            values[starts[word_indices] + slots] << slots * WIDTHS[selector]
        ).sum(axis=0)
    return words, np.searchsorted(starts, block_offsets)


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    best_selectors = np.full(len(widths), len(COUNTS) - 1, np.uint8)
    max_widths = np.append(widths, np.zeros(COUNTS[0], np.uint8))
    for selector in reversed(range(len(COUNTS) - 1)):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-count_delta], max_widths[count_delta:])
        best_selectors -= max_widths[: len(widths)] <= int(WIDTHS[selector])
    return best_selectors


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60) & 15
    offsets = sizes_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        slots = np.arange(COUNTS[selector])[:, None]
        values[offsets[word_indices] + slots] = (
            words[word_indices] >> slots * width
        ) & ((1 << width) - 1)
    return values
