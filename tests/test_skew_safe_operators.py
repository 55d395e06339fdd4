"""Compare the skew-safe operators, which split hot keys, with brute-force implementations."""

import random
from collections import Counter

import pytest

from runledger.operators.filters import FILTER_WORDS, prefilter_by_keys
from runledger.operators.graphs import connected_components, shortest_paths_from_origins
from runledger.operators.joins import join_many_to_many, join_salted
from runledger.operators.ordered import (
    deduplicate_with_preceding,
    sampled_block,
    with_preceding_aggregates,
    with_preceding_values,
)
from runledger.operators.similarity import find_nearest_known_sets
from runledger.session import scoped_conf
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def hot_rows():
    """Return skewed rows: about half share one key, and positions are clustered and partly negative."""
    rng = random.Random(3)
    positions = [*range(-100, 300), *range(10**15, 10**15 + 100)]
    return [
        (rng.choice("aaabcd"), position, rng.randrange(50)) for position in positions
    ]


@pytest.mark.usefixtures("split_everything")
def test_blockwise_windows_match_standard_window(spark, hot_rows):
    df = make_df(spark, "key STRING, position BIGINT, value INT", hot_rows)
    block_expr = sampled_block(df, ["position"])
    preceding_values = {
        row: [
            value
            for key, position, value in hot_rows
            if key == row[0] and position < row[1]
        ]
        for row in hot_rows
    }
    aggregated_df = with_preceding_aggregates(
        df,
        ["key"],
        ["position"],
        block_expr,
        totals={"total": "value"},
        maxima={"most": "value"},
    )
    assert collect_sorted_tuples(aggregated_df) == sorted(
        (*row, sum(values), max(values, default=None))
        for row, values in preceding_values.items()
    )
    recent_df = with_preceding_values(
        df, ["key"], "position", block_expr, value="value", count=20, alias="recent"
    )
    assert collect_sorted_tuples(recent_df) == sorted(
        (*row, values[-20:]) for row, values in preceding_values.items()
    )
    block_sizes = Counter(
        collect_sorted_tuples(df.selectExpr(f"{block_expr} AS block"))
    )
    assert max(block_sizes.values()) < len(hot_rows) / 5


@pytest.mark.usefixtures("split_everything")
def test_deduplicate_with_preceding_handles_duplicates_and_large_gaps(spark, hot_rows):
    sparse_rows = [
        (ord(key), position * 1_000, value) for key, position, value in hot_rows
    ]
    df = make_df(spark, "key BIGINT, position BIGINT, value INT", sparse_rows * 2)
    previous_positions, expected = {}, []
    for key, position, value in sparse_rows:
        expected.append((key, position, value, previous_positions.get(key)))
        previous_positions[key] = position
    assert collect_sorted_tuples(
        deduplicate_with_preceding(df, "key", "position", previous="position")
    ) == sorted(expected)


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, hot_rows, how):
    null_key_rows = [(None, position, 0) for position in range(20)]
    skewed_df = make_df(
        spark, "key STRING, position BIGINT, value INT", hot_rows + null_key_rows
    )
    lookup_df = make_df(
        spark, "key STRING, name STRING", [("a", "A"), ("b", None), ("z", "Z")]
    )
    assert collect_sorted_tuples(
        join_salted(skewed_df, lookup_df, ["key"], "position", how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("split_everything")
def test_many_to_many_join_matches_standard_join(spark, hot_rows):
    left_df = make_df(spark, "key STRING, position BIGINT, value INT", hot_rows[:60])
    right_df = make_df(spark, "key STRING, other BIGINT, weight INT", hot_rows[60:120])
    joined_df = join_many_to_many(left_df, right_df, ["key"], "position", "other")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(1_000), 600)
    edges = [*zip(path, path[1:]), *((5_000, leaf) for leaf in range(4_900, 5_100))]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    components = {}
    for source, sink in edges:
        merged = components.get(source, {source}) | components.get(sink, {sink})
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(make_df(spark, "node BIGINT, other BIGINT", edges))
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def reference_shortest_paths(edges):
    paths = []
    for origin in {source for source, _ in edges} - {sink for _, sink in edges}:
        visited, frontier, hops = {origin}, {origin}, 0
        while frontier:
            hops += 1
            frontier_edges = [
                edge for edge in edges if edge[0] in frontier and edge[1] not in visited
            ]
            predecessors = {
                sink: source for source, sink in sorted(frontier_edges, reverse=True)
            }
            paths += [
                (origin, sink, hops, source) for sink, source in predecessors.items()
            ]
            frontier = set(predecessors)
            visited |= frontier
    return sorted(paths)


def test_shortest_paths_on_deep_chain_with_shortcuts_and_cycles(spark):
    rng = random.Random(7)
    edges = [(f"c{n}", f"c{n + 1}") for n in range(700)] + [
        ("c650", "c20"),
        ("side", "c400"),
    ]
    edges += [
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("ring3", "c500"),
    ]
    edges += [(f"n{rng.randrange(40)}", f"n{rng.randrange(10, 40)}") for _ in range(70)]
    edges = [(source, sink) for source, sink in edges if source != sink]
    result_df = shortest_paths_from_origins(
        make_df(spark, "source STRING, sink STRING", edges)
    )
    assert collect_sorted_tuples(result_df) == reference_shortest_paths(edges)


def test_shortest_paths_on_deep_layered_graph(spark):
    edges = [("top", "a0"), ("top", "b0"), ("middle", "b90")]
    for layer in range(150):
        edges += [
            (f"{source}{layer}", f"{sink}{layer + 1}")
            for source in "ab"
            for sink in "ab"
        ]
        edges += [(f"a{layer + 1}", f"a{layer}")]
    result_df = shortest_paths_from_origins(
        make_df(spark, "source STRING, sink STRING", edges)
    )
    assert collect_sorted_tuples(result_df) == reference_shortest_paths(edges)


@pytest.mark.usefixtures("split_everything")
def test_similar_sets_match_within_tolerance_of_best_jaccard_score(spark):
    rng = random.Random(11)
    token_sets = {
        set_id: {
            token
            for token in range(60)
            if rng.random() < 0.97 / (1 + (token / 12) ** 4)
        }
        for set_id in range(500)
    }
    token_sets |= {500: {900}, 501: {900}, 503: {901}}
    known_ids = [set_id for set_id in token_sets if set_id % 2 == 0]
    rows = [
        (set_id, set_id % 2 == 0, token)
        for set_id, tokens in token_sets.items()
        for token in tokens
    ]
    tokens_df = make_df(spark, "set_id BIGINT, is_known BOOLEAN, token BIGINT", rows)
    matches_df = find_nearest_known_sets(tokens_df)
    actual = {
        set_id: (match_id, score)
        for set_id, match_id, score in collect_sorted_tuples(matches_df)
    }

    def jaccard_similarity(left_id, right_id):
        return len(token_sets[left_id] & token_sets[right_id]) / len(
            token_sets[left_id] | token_sets[right_id]
        )

    for set_id, (match_id, score) in actual.items():
        assert match_id in known_ids and score == jaccard_similarity(set_id, match_id)
    best_scores = {
        set_id: max(jaccard_similarity(set_id, known_id) for known_id in known_ids)
        for set_id in token_sets.keys() - known_ids
    }
    high_scores = {
        set_id: score for set_id, score in best_scores.items() if score >= 0.7
    }
    assert len(high_scores) > 100
    assert all(
        actual[set_id][1] >= score - 0.1 for set_id, score in high_scores.items()
    )


def test_set_matching_is_consistent_across_set_sizes(spark):
    set_sizes = {1: 1_000, 2: 690, 11: 1_001, 12: 690}
    rows = [
        (set_id, set_id % 2 == 0, set_id // 10 * 5_000 + offset)
        for set_id in set_sizes
        for offset in range(set_sizes[set_id])
    ]
    tokens_df = make_df(spark, "set_id BIGINT, is_known BOOLEAN, token BIGINT", rows)
    assert collect_sorted_tuples(find_nearest_known_sets(tokens_df)) == [
        (1, 2, 690 / 1_000),
        (11, 12, 690 / 1_001),
    ]


@pytest.mark.parametrize("words, strangers", [("1", 900), ("65536", 0)])
@pytest.mark.usefixtures("split_everything")
def test_key_prefilter_has_no_false_negatives(spark, words, strangers):
    with scoped_conf(spark, {FILTER_WORDS: words}):
        filtered_rows = collect_sorted_tuples(
            prefilter_by_keys(spark.range(1_000), spark.range(100), ["id"])
        )
    assert (
        filtered_rows[:100] == [(n,) for n in range(100)]
        and len(filtered_rows) <= 100 + strangers
    )
