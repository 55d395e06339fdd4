"""Tokenization using a ``tokenizers`` library file and a word-level cache."""

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from runledger.llm.arrays import sizes_to_offsets, concat_ranges
from runledger.llm.words import TextBuffer, RaggedArray

DEFAULT_TOKENIZER = "word_bpe_49k.json"

CACHE_SLOTS = 1 << 20
CACHE_IDS = 1 << 22

# The cache is enabled only if encoding this text whole and word by word gives the same ids.
_PROBE_TEXT = " It's a\ttest, isn't it...\n\n  Yes.\x0bÉté,\r\nnaïve 3.14  (a.b,c) -x. 'd 東京 A,.! "


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def encode_documents(
    texts: Sequence[bytes], tokenizer_path: str, eos_id: int
) -> RaggedArray:
    """Return each text's token ids followed by ``eos_id``, as little-endian 32-bit integers."""
    ids = _get_encoder(tokenizer_path).encode(texts)
    return RaggedArray(
        np.insert(ids.values, np.cumsum(ids.sizes), eos_id), ids.sizes + 1
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if tokenization is context-independent.

    The cache is fixed-size and direct-mapped, keyed by a 64-bit hash of the word.
    """

    def __init__(self, path: str, slots: int = CACHE_SLOTS, max_ids: int = CACHE_IDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._slots = np.zeros(slots, [("hash", "u8"), ("start", "i4"), ("size", "i4")])
        self._ids = np.empty(max_ids, "<u4")
        self._used = 0
        per_word_ids = self._by_word([_PROBE_TEXT.encode()])
        full_text_ids = self._each([_PROBE_TEXT])
        self.ignores_context = np.array_equal(per_word_ids.values, full_text_ids.values)

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        if self.ignores_context:
            return self._by_word(texts)
        return self._each([text.decode(errors="replace") for text in texts])

    def _by_word(self, texts: Sequence[bytes]) -> RaggedArray:
        if self._used > len(self._ids) * 7 // 8:
            self._slots[:], self._used = 0, 0
        buffer = TextBuffer(texts)
        starts, ends = _find_word_spans(buffer)
        hashes = buffer.hashes(starts, ends)
        slots = (hashes >> 1).view(np.int64) % len(self._slots)
        entries = self._slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(starts[unique_misses].tolist(), ends[unique_misses].tolist())
        new_entries = self._learn(
            [buffer.content[start:end].decode(errors="replace") for start, end in spans]
        )
        new_entries["hash"] = hashes[unique_misses]
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )

        sizes = entries["size"].astype(np.int64)
        tokens_per_text = np.diff(
            sizes_to_offsets(sizes)[sizes_to_offsets(buffer.per_text(starts))]
        )
        return RaggedArray(
            self._ids.take(concat_ranges(entries["start"], sizes)), tokens_per_text
        )

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode the words, store their token ids, and return cache entries pointing to them."""
        entries = np.zeros(len(words), self._slots.dtype)
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        for mask, encode in ((is_alpha, self._together), (~is_alpha, self._each)):
            indices = np.flatnonzero(mask)
            ids = encode([words[index] for index in indices.tolist()])
            offsets = self._used + sizes_to_offsets(ids.sizes)
            if offsets[-1] > len(self._ids):
                self._ids = np.resize(self._ids, offsets[-1])
            self._ids[offsets[0] : offsets[-1]], self._used = ids.values, offsets[-1]
            entries["start"][indices], entries["size"][indices] = (
                offsets[:-1],
                ids.sizes,
            )
        return entries

    def _together(self, words: list[str]) -> RaggedArray:
        """Encode alphabetic words as one string, or separately if boundaries can't be recovered."""
        ids = self._each([" ".join(words)]).values
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            RaggedArray(ids, np.diff(ends, prepend=0))
            if len(ends) == len(words)
            else self._each(words)
        )

    def _each(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), "<u4", sizes.sum()), sizes
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> CachingEncoder:
    """Return the worker's encoder, which is single-threaded and reuses its cache across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(path)


def _find_word_spans(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return word spans, split on whitespace and before a period or comma after an ASCII letter."""
    data, in_word = buffer.data, buffer.in_word()
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_split_point = is_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    starts = np.flatnonzero((in_word[1:] > in_word[:-1]) | is_split_point) + 1
    ends = np.flatnonzero((in_word[1:] < in_word[:-1]) | is_split_point) + 1
    return starts, ends
