import json
from collections import Counter

import pytest

from runledger.llm import mixing
from runledger.llm.mixing import Tempered, mix, mix_report, rake
from runledger.llm.topics import with_topics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    make_edge_case_documents,
    split_words,
)
from tests.support import collect_records, collect_sorted_tuples

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": Tempered(0),
}


@pytest.fixture
def skewed(spark):
    """Return documents with skewed, correlated source, language and topic distributions."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < if(id % 10 < 7, 6, 3), 'en', 'de') AS lang",
        "if(id % 3 = 0, 'law', 'general') AS topic",
        "10 + id % 11 * if(id % 10 < 7, 1, 3) AS n_tokens",
    )


def compute_token_shares(pairs):
    totals = Counter()
    for value, tokens in pairs:
        totals[value] += tokens
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_sample_matches_target_marginals_and_budget(skewed):
    sample = collect_records(mix(skewed, TARGETS, budget=0.3))
    expected = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"law": 0.5, "general": 0.5},
    }
    for column, target in expected.items():
        actual = compute_token_shares((row[column], row["n_tokens"]) for row in sample)
        assert actual == pytest.approx(target, abs=0.01)
    total = skewed.selectExpr("sum(n_tokens)").first()[0]
    assert sum(row["n_tokens"] for row in sample) == pytest.approx(
        0.3 * total, rel=0.02
    )


@pytest.mark.parametrize("one_task_blocks", [16, 0], ids=["in one task", "by joins"])
def test_single_sweep_matches_iterative_proportional_fitting(
    skewed, monkeypatch, one_task_blocks
):
    monkeypatch.setattr(mixing, "ONE_TASK_BLOCKS", one_task_blocks)
    targets = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": TARGETS["lang"],
    }
    cells = collect_sorted_tuples(rake(skewed, targets, budget=0.1, max_sweeps=1))
    tokens = {tuple(json.loads(cell)): size for cell, size, _ in cells}
    weights = dict.fromkeys(tokens, 0.1)
    for axis, target in enumerate(targets.values()):
        for value, share in target.items():
            matching_cells = [cell for cell in tokens if cell[axis] == value]
            factor = (
                share
                * 0.1
                * sum(tokens.values())
                / sum(tokens[c] * weights[c] for c in matching_cells)
            )
            weights |= {cell: weights[cell] * factor for cell in matching_cells}
    assert [row[2] for row in cells] == pytest.approx(list(weights.values()))


def test_rake_fully_samples_scarce_values_and_excludes_untargeted_values(skewed):
    cells = rake(skewed, {"source": {None: 9, "web": 1, "absent": 5}}, budget=0.5)
    probabilities = {
        json.loads(cell)[0]: probability
        for cell, _, probability in collect_sorted_tuples(cells)
    }
    assert (
        probabilities[None] == 1
        and probabilities["books"] == 0 < probabilities["web"] < 0.2
    )


def test_mix_report_shows_token_shortfall(skewed):
    targets = {"source": {None: 9, "web": 1}}
    report = {
        row["value"]: row
        for row in collect_records(mix_report(skewed, targets, budget=0.5))
    }
    total = skewed.selectExpr("sum(n_tokens)").first()[0]
    assert report[None]["wanted_tokens"] == pytest.approx(0.45 * total)
    assert report[None]["expected_tokens"] == report[None]["tokens"] < 0.2 * total
    assert report["web"]["expected_tokens"] == pytest.approx(0.05 * total)
    assert report["books"]["expected_tokens"] == report["books"]["wanted_tokens"] == 0
    assert mix_report(skewed.limit(0), targets).isEmpty()


def test_with_topics_adds_topic_and_token_count(spark):
    texts = [
        "The Court kept its rights token",
        " install\tthe\nserver ",
        "court server",
        "plain",
    ]
    labeled_df = with_topics(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(labeled_df.select("doc_id", "n_tokens", "topic")) == [
        (0, 6, "law"),
        (1, 3, "software"),
        (2, 2, "law"),
        (3, 1, "general"),
    ]


def test_full_budget_keeps_edge_case_rows_except_zero_token_language(spark):
    labeled_df = with_topics(
        make_edge_case_documents(spark, "probability", "topic", "draw")
    )
    rows = collect_records(
        mix(labeled_df, dict.fromkeys(TARGETS, Tempered(1)), budget=1)
    )
    assert all(
        keeps_clashing_columns(row) and row["probability"] > 0.99 for row in rows
    )
    assert sorted(row["n_tokens"] for row in rows) == sorted(
        len(split_words(text)) for _, text, lang, *_ in EDGE_CASE_ROWS if lang != "de"
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_input_without_tokens_returns_empty_sample(spark, rows):
    assert mix(with_topics(documents(spark, rows))).isEmpty()
