import pytest

from runledger.llm.quality import MEASURES, apply_quality_rules
from runledger.llm.queries import line_frequency_quality
from runledger.llm.statements import QUALITY_MEASURES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    has_all_edge_case_values,
    keeps_clashing_columns,
    make_edge_case_documents,
    generate_text,
    load_sample_texts,
)
from tests.support import (
    assert_same_table,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


def get_quality_results(spark, rows, **thresholds):
    result_df = apply_quality_rules(documents(spark, rows), **thresholds)
    return {
        doc_id: rest
        for doc_id, *rest in collect_sorted_tuples(
            result_df.select("doc_id", "text", "kept")
        )
    }


def test_quality_measures_match_reference_sql(spark, sample_dir, tmp_path):
    # Synthetic repetitive texts. These also check that n-gram windows never span two documents.
    texts = [
        "a b c d e",
        "a b c d e",
        "a a a a a a",
        "a b c d e x a b c d e f",
        "a a a a",
        "a a",
    ]
    texts += ["x\nx\n\n\n \n \nx \nx\r", "<a> & 50% | #$*"]
    texts += [row[1] for row in EDGE_CASE_ROWS if row[0] != 6] + list(
        load_sample_texts(sample_dir).values()
    )
    documents(spark, enumerate(texts)).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    expected = run_sql(str(tmp_path), QUALITY_MEASURES_SQL)
    result_df = apply_quality_rules(documents(spark, enumerate(texts), partitions=1))
    assert_same_table(result_df.select(expected.column_names), expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, QUALITY_MEASURES_SQL)
    result_df = line_frequency_quality(spark, sample_dir)
    assert_same_table(result_df.select(expected.column_names), expected)
    assert result_df.where("kept AND base_failed").isEmpty()


@pytest.mark.parametrize("layout", ["spark", "split_everything"])
def test_strips_host_boilerplate_and_rejects_mostly_boilerplate_documents(
    spark, request, layout
):
    request.getfixturevalue(layout)
    footer = f"Été {generate_text(0, 40)}"
    rows = [
        (n, f"{generate_text(n, 30)}\n\n{footer}  {n}", "en", "shop")
        for n in range(1, 6)
    ]
    rows += [(6, f"{footer.upper()} 0\n{generate_text(6, 12)}", "en", "shop")]
    rows += [(7, f"{generate_text(7, 12)}\n{footer} 0", "en", None)]
    results = get_quality_results(spark, rows)
    assert results[1] == [f"{generate_text(1, 30)}\n", True]
    assert results[6] == [generate_text(6, 12), False]
    assert results[7] == [rows[-1][1], True]


def test_boilerplate_must_exceed_both_thresholds_in_distinct_documents(spark):
    rows = [(n, generate_text(0, 20)) for n in range(10)]
    rows += [(10 + n, f"{generate_text(n + 1, 60)}\nsix texts") for n in range(6)]
    rows += [
        (20 + n, f"{generate_text(n + 7, 60)}\nfour texts\nfour texts")
        for n in range(4)
    ]
    results = get_quality_results(spark, rows)
    assert (
        results[0] == [generate_text(0, 20), True]
        and "four" in results[20][0]
        and "six" not in results[10][0]
    )
    assert "six" in get_quality_results(spark, rows, max_share=0.6)[10][0]


@pytest.mark.parametrize("layout", ["spark", "split_everything"])
def test_strips_rare_footer_from_large_host_and_keeps_near_duplicates(
    spark, request, layout
):
    request.getfixturevalue(layout)
    footer = generate_text(5_000, 40)
    article = generate_text(5_001, 80)
    rows = [(n, f"{generate_text(n, 30)}\n{footer}") for n in range(20)]
    rows += [(20, f"{generate_text(20, 3)}\n{footer}")]
    rows += [(n, f"{article}\n{generate_text(n, 2)}") for n in range(21, 41)]
    rows += [(n, generate_text(41, 30)) for n in range(41, 100)]
    rows += [(n, generate_text(n, 12)) for n in range(100, 3_000)]
    rows += [(3_000, rows[0][1], "en", "elsewhere")]
    expected = {row[0]: [row[1], True] for row in rows}
    expected |= {n: [generate_text(n, 30), True] for n in range(20)} | {
        20: [generate_text(20, 3), False]
    }
    assert get_quality_results(spark, rows) == expected


def test_zero_max_share_uses_only_document_count_threshold(spark):
    rows = [(n, generate_text(n, 30) + "\nmenu" * (n < 5)) for n in range(600)]
    assert get_quality_results(spark, rows, max_share=0) == {
        n: [generate_text(n, 30), True] for n in range(600)
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = collect_records(
        apply_quality_rules(
            make_edge_case_documents(spark, "kept", "n_words", "frequent")
        )
    )
    assert has_all_edge_case_values(rows, "text")
    assert all(
        keeps_clashing_columns(row) and row["kept"] == (row["n_words"] > 9)
        for row in rows
    )
    assert all(row[name] == 0 for row in rows if not row["text"] for name in MEASURES)
    assert apply_quality_rules(documents(spark, [])).isEmpty()
