import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm.elias_fano import EliasFano
from runledger.llm.language_model import load_language_model, train_language_model
from runledger.llm.ngram_trie import Smoothing
from runledger.llm.queries import trigram_scores
from runledger.llm.scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_records, collect_sorted_tuples

# A token's probability has up to three quantised factors, each with at most half a step of error.
TOKEN_ERROR = 0.02


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model, without quantisation."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for text in texts:
            for prev2, prev1, word in self.trigrams(text):
                for context in ((), (prev1,), (prev2, prev1)):
                    self.counts[context][word] += 1
        self.totals = {
            context: word_counts.total() for context, word_counts in self.counts.items()
        }

    @staticmethod
    def trigrams(text):
        tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
        return zip(tokens, tokens[1:], tokens[2:])

    def score(self, text):
        (discount, strength), unigrams = Smoothing(), self.counts[()]
        n_tokens = n_known = base_score = score = 0
        for prev2, prev1, word in self.trigrams(text):
            prob = (unigrams[word] + 1) / (self.totals.get((), 0) + len(unigrams) + 1)
            base_score += math.log10(prob)
            for context in ((prev1,), (prev2, prev1)):
                if word_counts := self.counts.get(context):
                    backoff_mass = (len(word_counts) * discount + strength) * prob
                    discounted_count = max(word_counts[word] - discount, 0)
                    prob = (discounted_count + backoff_mass) / (
                        self.totals[context] + strength
                    )
            score += math.log10(prob)
            n_tokens = n_tokens + 1
            n_known = n_known + (word in unigrams)
        tolerance = TOKEN_ERROR * n_tokens
        return (
            n_tokens,
            n_known,
            pytest.approx(base_score),
            pytest.approx(score, abs=tolerance),
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=200),
    st.data(),
)
def test_elias_fano_access_and_successors(gaps, data):
    values = np.cumsum([*[1] * 70, *gaps])
    sequence = EliasFano(EliasFano.encode(values))
    assert np.array_equal(sequence[np.arange(len(values))], values)
    begin, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    targets = np.concatenate([values, values + 1, values - 1, [2**55]])
    actual = sequence.successors(
        targets, np.full(len(targets), begin), np.full(len(targets), end)
    )
    assert np.array_equal(actual, begin + np.searchsorted(values[begin:end], targets))


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2_048, 10_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 12.2


def test_query_matches_reference_model(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = collect_records(trigram_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert row["held_out"] == (row["doc_id"] in held_out_ids)
        assert row["train_tokens"] == reference.totals[()]
        actual = (row["n_tokens"], row["n_known"], row["base_score"], row["score"])
        assert actual == reference.score(texts[row["doc_id"]])
    held_out_rows = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )


def test_scores_are_independent_of_sharding_and_broadcast_vocabulary(spark, tmp_path):
    rng = random.Random(0)
    words = ["of the", *generate_text(0, 400).split()]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(40))) for _ in range(200)
    ]
    docs_df = documents(spark, enumerate(texts))
    reference = ReferenceModel(texts[:150])

    unsharded = train_language_model(
        docs_df.filter("doc_id < 150"), str(tmp_path / "whole")
    )
    limits = {"frequent_words": 20, "shard_tokens": 200}
    train_language_model(
        docs_df.filter("doc_id < 150"), str(tmp_path / "split"), **limits
    )
    sharded = load_language_model(spark, str(tmp_path / "split"))
    assert unsharded.lexicon.value.n_shards == 1 and sharded.lexicon.value.n_shards > 20

    unsharded_scores, sharded_scores = (
        collect_sorted_tuples(score_documents(docs_df, model))
        for model in (unsharded, sharded)
    )
    assert unsharded_scores == [
        (n, *reference.score(text)) for n, text in enumerate(texts)
    ]
    assert np.array(sharded_scores) == pytest.approx(
        np.array(unsharded_scores), abs=0.02
    )


def test_shuffle_count_is_independent_of_shard_count(spark, tmp_path):
    texts = [generate_text(n, 60) for n in range(40)]
    docs_df = documents(spark, enumerate(texts))
    reference = ReferenceModel(texts)
    unsharded = train_language_model(docs_df, str(tmp_path / "whole"))
    sharded = train_language_model(docs_df, str(tmp_path / "split"), shard_tokens=4)
    assert sharded.lexicon.value.n_shards > 600

    def count_shuffles(model):
        plan = score_documents(docs_df, model)._jdf.queryExecution().executedPlan()
        return plan.toString().count("Exchange")

    assert count_shuffles(sharded) == count_shuffles(unsharded)
    expected = [(n, *reference.score(text)) for n, text in enumerate(texts)]
    assert collect_sorted_tuples(score_documents(docs_df, sharded)) == expected


def test_handles_edge_case_rows(spark, target):
    docs_df = make_edge_case_documents(spark, "score", "word", "shard")
    reference = ReferenceModel(r[1] for r in EDGE_CASE_ROWS)
    actual = collect_sorted_tuples(
        score_documents(docs_df, train_language_model(docs_df, target))
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all((row[0], *reference.score(row[1])) in actual for row in EDGE_CASE_ROWS)


def test_handles_empty_input(spark, target):
    model = train_language_model(documents(spark, []), target)
    assert score_documents(documents(spark, []), model).isEmpty()
    assert collect_sorted_tuples(
        score_documents(documents(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0, 0)]
