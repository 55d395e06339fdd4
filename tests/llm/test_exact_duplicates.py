import pytest

from runledger.llm import exact_duplicates as module
from runledger.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from runledger.llm.queries import exact_duplicates
from runledger.llm.statements import EXACT_DUPLICATES_SQL
from runledger.operators.filters import FILTER_WORDS
from runledger.session import scoped_conf
from tests.llm.support import (
    documents,
    keeps_clashing_columns,
    make_edge_case_documents,
)
from tests.support import (
    assert_same_table,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, EXACT_DUPLICATES_SQL)
    assert_same_table(exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("filter_words", ["1", "4096"])
def test_texts_differing_at_any_stage_are_not_grouped(spark, filter_words):
    texts = ["same A", "same B", "same A", "Same A", "same A ", "é", "ab"]
    with scoped_conf(spark, {FILTER_WORDS: filter_words}):
        groups_df = exact_duplicate_groups(
            documents(spark, enumerate(texts)), prefix_chars=4
        )
        assert [row[1] for row in collect_sorted_tuples(groups_df)] == [
            2,
            1,
            2,
            3,
            4,
            5,
            6,
        ]


def test_computes_full_hash_only_for_duplicate_candidates(spark, monkeypatch):
    guarded_hash = f"if(doc.text LIKE 'copy%', {module._FULL_HASH}, raise_error('hashed needlessly'))"
    monkeypatch.setattr(module, "_FULL_HASH", guarded_hash)
    docs_df = documents(
        spark, enumerate(["copy", "copy", "lone", "a length of its own"])
    )
    assert [
        row[0] for row in collect_sorted_tuples(drop_exact_duplicates(docs_df))
    ] == [1, 2, 3]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "keep_id", "kept", "survives")
    groups = [
        row
        for row in collect_sorted_tuples(exact_duplicate_groups(docs_df))
        if row[2] > 1
    ]
    assert groups == [
        (None, 4, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 3, False),
        (4, 4, 3, True),
    ]
    deduped_rows = collect_records(drop_exact_duplicates(docs_df))
    assert sorted((row["doc_id"] for row in deduped_rows), key=str) == sorted(
        [2, 4, 5, 6, 7, 8, 9, 9, None, -(2**63), 2**63 - 1], key=str
    )
    assert all(
        keeps_clashing_columns(row) and row["kept"] == "kept" for row in deduped_rows
    )


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
