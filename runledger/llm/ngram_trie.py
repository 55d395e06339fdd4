"""One shard of a trigram model, as a trie of Elias-Fano coded levels (Pibiri and Venturini, 2017).

Contexts are stored in reverse order from the root: ``prev1`` (the previous word), then ``prev2``
(the word before that). Each context has a level of the words that follow it. Positive word ids are
small; the negative ids of rare words are remapped to shard-local ids.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from runledger.llm.array_files import read_arrays, write_arrays
from runledger.llm.arrays import sizes_to_offsets, distinct
from runledger.llm.elias_fano import EliasFano, PackedInts

MAGIC = b"EFTRIE01"

# Sentinel ``prev2`` id for counts that apply only to bigrams.
WILDCARD_ID = 0

# Probabilities are quantised as negative log10 in steps of 1/64, for a relative error under 2%.
PROBABILITY_BITS = 10
STEPS_PER_DECADE = 64
_PROBABILITIES = 10 ** (-np.arange(1 << PROBABILITY_BITS) / STEPS_PER_DECADE)


class Smoothing(NamedTuple):
    """Parameters for interpolated absolute discounting.

    Given a context seen ``T`` times with ``n`` distinct next words, a word that followed it ``c``
    times gets ``(c - discount) / (T + strength)``. The remaining probability mass,
    ``(n * discount + strength) / (T + strength)``, is the backoff weight of the lower-order model.
    """

    discount: float = 0.9
    strength: float = 10.0


def write_trie(
    uri: str, ngrams: np.ndarray, smoothing: Smoothing, with_bigrams: bool
) -> None:
    """Encode n-gram counts as a trie and write it to ``uri``.

    ``ngrams`` has four rows (prev1, prev2, word, count) and may contain duplicate n-grams.
    """
    rare_ids = np.unique(ngrams[:3][ngrams[:3] < 0])
    first_rare_id = int(ngrams[:3].max(initial=0)) + 1
    vocab_size = first_rare_id + len(rare_ids)
    prev1, prev2, word = (
        _to_local_ids(ids, first_rare_id, rare_ids) for ids in ngrams[:3]
    )
    counts = ngrams[3]

    def encode_arrays() -> Iterator[np.ndarray]:
        yield np.append(first_rare_id, rare_ids)
        roots, root_idx = distinct(prev1)
        yield from _Level.encode(roots, vocab_size, 1)
        bigram_slice = slice(None if with_bigrams else 0)
        keys = root_idx[bigram_slice] * vocab_size + word[bigram_slice]
        yield from _Followers.encode(
            keys, counts[bigram_slice], vocab_size, len(roots), smoothing
        )
        trigram_idx = np.flatnonzero(prev2 != WILDCARD_ID)
        contexts, context_idx = distinct(
            root_idx[trigram_idx] * vocab_size + prev2[trigram_idx]
        )
        yield from _Level.encode(contexts, vocab_size, len(roots))
        keys = context_idx * vocab_size + word[trigram_idx]
        yield from _Followers.encode(
            keys, counts[trigram_idx], vocab_size, len(contexts), smoothing
        )

    write_arrays(uri, MAGIC, encode_arrays())


class Trie:
    """A memory-mapped shard of the model.

    A lookup returns the word's discounted probability given the context, and the context's backoff
    weight. These are 0 and 1 for an unseen context.
    """

    def __init__(self, uri: str):
        ids, *self._arrays = read_arrays(uri, MAGIC)
        self._first_rare = int(ids[0])
        self._rare = ids[1:]
        self._roots = _Level(*self._arrays[:2])

    def bigrams(self, prev1: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self._after_word.look_up(self._root(prev1), self._own_ids(word))

    def trigrams(
        self, prev1: np.ndarray, prev2: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        context = self._pairs.find(self._root(prev1), self._own_ids(prev2))
        return self._after_pair.look_up(context, self._own_ids(word))

    @cached_property
    def _after_word(self) -> "_Followers":
        return _Followers(*self._arrays[2:6])

    @cached_property
    def _pairs(self) -> "_Level":
        return _Level(*self._arrays[6:8])

    @cached_property
    def _after_pair(self) -> "_Followers":
        return _Followers(*self._arrays[8:])

    def _root(self, prev1: np.ndarray) -> np.ndarray:
        """Find root nodes. Queries arrive in runs of equal ``prev1``, so search once per run."""
        run_starts = np.flatnonzero(np.append(True, prev1[1:] != prev1[:-1]))
        nodes = self._roots.find(
            np.zeros_like(run_starts), self._own_ids(prev1[run_starts])
        )
        return np.repeat(nodes, np.diff(run_starts, append=len(prev1)))

    def _own_ids(self, ids: np.ndarray) -> np.ndarray:
        return _to_local_ids(ids, self._first_rare, self._rare)


class _Level:
    """A trie level that stores the children of each parent node as two monotone sequences.

    ``pointers`` holds the start offset of each parent's children. Their sorted word ids are made
    monotone across the whole level by adding the value just before the parent's range, so a lookup
    is a successor search for that value plus the word id.
    """

    def __init__(self, pointers: np.ndarray, words: np.ndarray):
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)

    @staticmethod
    def encode(
        keys: np.ndarray, vocab_size: int, n_parents: int
    ) -> Iterator[np.ndarray]:
        """Encode a level from sorted, distinct keys of the form ``parent * vocab_size + word``."""
        parent = keys // vocab_size
        words = np.append(0, keys - parent * vocab_size)
        pointers = sizes_to_offsets(np.bincount(parent, minlength=n_parents))
        words[1:] += sizes_to_offsets(
            words[pointers[1:]] * (pointers[1:] > pointers[:-1])
        )[parent]
        yield EliasFano.encode(pointers)
        yield EliasFano.encode(words)

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each word's node under its parent. A missing node or parent is denoted by -1."""
        valid_idx = np.flatnonzero(parents >= 0)
        begin = self._pointers[parents[valid_idx]]
        end = self._pointers[parents[valid_idx] + 1]
        targets = self._words[begin] + ids[valid_idx]
        positions = self._words.successors(targets, begin + 1, end + 1)
        is_found = (positions <= end) & (
            self._words[np.minimum(positions, end)] == targets
        )
        nodes = np.full(len(parents), -1)
        nodes[valid_idx] = is_found * positions - 1
        return nodes


class _Followers:
    """A trie level of the words that follow each context, with quantised probabilities."""

    def __init__(
        self,
        pointers: np.ndarray,
        words: np.ndarray,
        probs: np.ndarray,
        backoff: np.ndarray,
    ):
        self._level = _Level(pointers, words)
        self._own = PackedInts(probs)
        self._backoff = PackedInts(backoff)

    @staticmethod
    def encode(
        keys: np.ndarray,
        counts: np.ndarray,
        vocab_size: int,
        n_contexts: int,
        smoothing: Smoothing,
    ) -> Iterator[np.ndarray]:
        keys, inverse = distinct(keys)
        counts = np.bincount(inverse, counts, len(keys))
        context = keys // vocab_size
        totals = np.bincount(context, counts, n_contexts) + smoothing.strength
        backoff_mass = (
            np.bincount(context, minlength=n_contexts) * smoothing.discount
            + smoothing.strength
        )
        yield from _Level.encode(keys, vocab_size, n_contexts)
        yield _quantise_probabilities((counts - smoothing.discount) / totals[context])
        yield _quantise_probabilities(
            np.divide(backoff_mass, totals, where=totals > 0, out=np.ones(n_contexts))
        )

    def look_up(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        nodes = self._level.find(contexts, ids)
        probs = _PROBABILITIES[self._own[np.maximum(nodes, 0)]] * (nodes >= 0)
        backoff = _PROBABILITIES[
            self._backoff[np.maximum(contexts, 0)] * (contexts >= 0)
        ]
        return np.stack([probs, backoff])


def _quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    steps = np.rint(np.log(probabilities) * (-STEPS_PER_DECADE / np.log(10))).astype(
        np.int64
    )
    return PackedInts.encode(
        np.minimum(steps, len(_PROBABILITIES) - 1), PROBABILITY_BITS
    )


def _to_local_ids(
    ids: np.ndarray, first_rare_id: int, rare_ids: np.ndarray
) -> np.ndarray:
    """Map word ids to shard-local ids. Out-of-vocabulary words get the first unused id."""
    unknown_id = first_rare_id + len(rare_ids)
    local_ids = np.where(ids < first_rare_id, ids, unknown_id)
    rare_indices = np.flatnonzero(ids < 0)
    positions = np.searchsorted(rare_ids, ids[rare_indices])
    is_known = positions < len(rare_ids)
    is_known[is_known] = rare_ids[positions[is_known]] == ids[rare_indices[is_known]]
    local_ids[rare_indices] = np.where(is_known, first_rare_id + positions, unknown_id)
    return local_ids
