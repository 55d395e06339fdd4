import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from runledger.llm import components as components_module
from runledger.llm.components import components
from runledger.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from runledger.llm.probminhash import compute_signatures, similarity, weighted_shingles
from runledger.llm.queries import near_duplicates
from runledger.llm.verification import Verifier
from tests.llm.support import (
    documents,
    keeps_clashing_columns,
    make_edge_case_documents,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support import make_df, collect_records, collect_sorted_tuples


def compute_shingle_weights(text):
    words = split_words(text.lower())
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in pair_counts.items())
        for (xi, yi), count in pair_counts.items()
        if xi and yi
    )


def brute_force_classes(texts):
    weights = {doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(weights):
        for shingle in weights[doc_id]:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: doc_id for doc_id in texts}
    groups = set(map(tuple, inverted_index.values()))
    for left, right in {
        pair for group in groups for pair in itertools.combinations(group, 2)
    }:
        if reference_probability_jaccard(weights[left], weights[right]) >= 0.8 - 1e-9:
            low, high = sorted((classes[left], classes[right]))
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return classes


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_similarity_and_signature_estimate_match_probability_jaccard():
    a = generate_text(1, 30)
    b = generate_text(2, 50)
    c = generate_text(3, 20)
    texts = [
        f"{a} {b}",
        f"{a} {c}",
        f"{a} " * 40 + b,
        f"{a} {c} " * 3 + f"{b} " * 9,
        "few",
        "",
    ]
    shingles = weighted_shingles([text.encode() for text in texts], 5)
    signatures = compute_signatures(shingles, 4_096)
    for left, right in itertools.product(range(len(texts)), repeat=2):
        expected = reference_probability_jaccard(
            compute_shingle_weights(texts[left]), compute_shingle_weights(texts[right])
        )
        assert similarity(shingles.of(left), shingles.of(right)) == pytest.approx(
            expected
        )
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_are_independent_of_batching():
    texts = [
        generate_text(seed, n_words).encode()
        for seed, n_words in enumerate([5, 70, 3_000])
    ]
    batch_signatures = compute_signatures(weighted_shingles(texts, 5), 120)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(weighted_shingles([text], 5), 120) == signature
        ).all()


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_classes(load_sample_texts(sample_dir))
    sizes = Counter(expected.values())
    assert len(sizes) < len(expected)
    assert collect_sorted_tuples(near_duplicates(spark, sample_dir)) == [
        (doc_id, class_id, sizes[class_id], doc_id == class_id)
        for doc_id, class_id in sorted(expected.items())
    ]


@pytest.mark.parametrize(
    "block_bytes", [2 << 20, 3_000], ids=["whole buckets", "tiles"]
)
def test_large_buckets_match_brute_force(spark, block_bytes):
    base = generate_text(0, 120)
    passage = generate_text(1, 80)
    texts = [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(90)]
    texts += [
        apply_random_edits(text, 1, 1_000 + seed)
        for seed, text in enumerate(texts[3::4])
    ]
    texts += [
        f"{passage} {generate_text(seed, 5 + seed % 30)}" for seed in range(2, 62)
    ]
    chain_start = generate_text(99, 120)
    texts += itertools.accumulate(
        range(12), lambda text, n: apply_random_edits(text, 2, n), initial=chain_start
    )
    expected = brute_force_classes(dict(enumerate(texts)))
    assert 50 < len(set(expected.values())) < 130
    config = NearDuplicateConfig(block_bytes=block_bytes)
    result_df = near_duplicate_classes(documents(spark, enumerate(texts)), config)
    assert (
        dict(collect_sorted_tuples(result_df.select("doc_id", "class_id"))) == expected
    )


def test_mutually_dissimilar_variants_of_one_text_cluster_without_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(Verifier, "_tile_links", None)
    base = generate_text(0, 150)
    texts = [apply_random_edits(base, 3, seed) for seed in range(300)]
    texts.insert(150, base)
    result_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        result_df.select("class_id", "class_size").distinct()
    ) == [(0, 301)]


@pytest.mark.usefixtures("split_everything")
def test_finds_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components_module, "BLOCKS_PER_TASK", 1)
    edges = make_df(
        spark, "node BIGINT, other BIGINT", [(n + 2, n) for n in range(6)] + [(9, 9)]
    )
    assert collect_sorted_tuples(components(edges)) == [(n, n % 2) for n in range(2, 8)]


def test_deduplicates_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "class_id", "kept", "bands")
    classes = collect_sorted_tuples(near_duplicate_classes(docs))
    assert [row for row in classes if row[2] > 1 or row[0] is None] == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 3, 4, False),
    ]
    deduplicated = collect_records(drop_near_duplicates(docs))
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == sorted(
        [1, 3, 6, 7, 8, 9, 9, None, -(2**63), 2**63 - 1], key=str
    )
    assert all(
        keeps_clashing_columns(row) and row["kept"] == "kept" for row in deduplicated
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
