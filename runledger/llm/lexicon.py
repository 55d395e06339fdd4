"""The size-bounded, broadcast part of a language model: frequent words and the shard map."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.llm.arrays import sizes_to_offsets, mix64
from runledger.llm.ngram_trie import WILDCARD_ID
from runledger.llm.words import RaggedArray, hash_words

# Ids of the start- and end-of-document tokens, also used as their hashes.
START, END = 1, 2


def hash_tokens(texts: Sequence[bytes]) -> RaggedArray:
    """Return the signed hashes of each text's ASCII-lowercased words, followed by ``END``."""
    hashes, sizes = hash_words([text.lower() for text in texts])
    return RaggedArray(
        np.insert(hashes.view(np.int64) | -(1 << 63), np.cumsum(sizes), END), sizes + 1
    )


class Lexicon:
    """Maps frequent words to small ids. Any other word uses its hash, which is negative, as its id.

    N-grams are sharded by their second-to-last word, which determines their *home* shard. Ordinary
    words share the first ``n_shared`` shards. A *hot* word has a dedicated home shard for its
    bigrams, followed by a number of shards proportional to its count, across which its trigrams
    are hash-partitioned by their first word.
    """

    def __init__(self, vocabulary: DataFrame, max_words: int, shard_tokens: int):
        bucket_expr = "int(16 * log2(count))"
        histogram = aggregate_by(
            vocabulary, [bucket_expr], "count(*)", "sum(count)"
        ).collect()
        self.n_tokens = sum(row[2] for row in histogram)
        n_words = 0
        predicate = "false"
        for bucket, bucket_size, _ in sorted(histogram, reverse=True):
            n_words += bucket_size
            predicate = (
                f"{bucket_expr} >= {bucket}" if n_words <= max_words else predicate
            )
        self.total = self.n_tokens + n_words + 1

        frequent = vocabulary.where(f"word = {END} OR {predicate}").toArrow()
        hashes = frequent["word"].to_numpy()
        counts = frequent["count"].to_numpy()
        n_documents = counts[hashes == END].sum()
        order = np.lexsort((hashes, -counts))
        order = order[hashes[order] != END]
        self._hashes = np.concatenate([[WILDCARD_ID, START, END], hashes[order]])
        self.counts = np.concatenate([[0, n_documents, n_documents], counts[order]])

        is_hot = self.counts > shard_tokens // 4
        is_hot[END] = False
        shard_counts = np.trim_zeros(is_hot * -(-self.counts // shard_tokens), "b")
        self.n_shared = (
            int((self.n_tokens - self.counts[is_hot].sum()) // shard_tokens) + 1
        )
        self._parts = np.append(shard_counts, 0)
        self._homes = self.n_shared + sizes_to_offsets(
            shard_counts + (shard_counts > 0)
        )
        self.n_shards = int(self._homes[-1])

    def trigrams(self, tokens: RaggedArray) -> np.ndarray:
        """Return the word ids at positions ``i - 1``, ``i - 2`` and ``i`` for each token ``i``."""
        indices = self._index.get_indexer(tokens.values)
        prev_ids, prev2_ids, word_ids = ngrams = np.empty((3, len(indices)), np.int64)
        doc_starts = sizes_to_offsets(tokens.sizes)[:-1]
        word_ids[:] = np.where(indices < 0, tokens.values, indices)
        prev_ids[1:], prev_ids[doc_starts] = word_ids[:-1], START
        prev2_ids[1:], prev2_ids[doc_starts] = prev_ids[:-1], START
        return ngrams

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating infrequent words as unseen."""
        return (self.counts[np.maximum(ids, WILDCARD_ID)] + 1) / self.total

    def is_hot(self, prev_ids: np.ndarray) -> np.ndarray:
        return self._parts[self._hot_rank(prev_ids)] > 0

    def shards(self, prev_ids: np.ndarray, salt_by: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard, given its first word or ``WILDCARD_ID`` as ``salt_by``."""
        rank = self._hot_rank(prev_ids)
        shard_counts = self._parts[rank]
        is_hot = shard_counts > 0
        hashes = mix64(np.where(is_hot, salt_by, prev_ids).view(np.uint64)) >> 33
        offset = (
            hashes.view(np.int64) * np.where(is_hot, shard_counts, self.n_shared) >> 31
        )
        return np.where(
            is_hot, self._homes[rank] + (salt_by != WILDCARD_ID) * (1 + offset), offset
        )

    def home_of(self, shard: int) -> int:
        """Return the shard holding the bigrams of the words whose trigrams are in ``shard``."""
        if shard < self.n_shared:
            return shard
        return int(self._homes[np.searchsorted(self._homes, shard, "right") - 1])

    def _hot_rank(self, ids: np.ndarray) -> np.ndarray:
        return np.minimum(ids.view(np.uint64), len(self._parts) - 1).view(np.int64)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._hashes)
