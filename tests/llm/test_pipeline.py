import pytest

from corpus_pipeline import STAGES, run
from runledger.sources.scratch import materialize
from tests.llm.support import (
    ids_to_bytes,
    documents,
    keeps_clashing_columns,
    make_edge_case_documents,
    generate_text,
    token_ids,
)
from tests.support import collect_records, collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 60)}\nmenu", "en", "big" if n % 8 else "small")
        for n in range(400)
    ]
    rows += [
        (400, "too short"),
        (401, "on and " * 30),
        (402, None),
        (403, generate_text(1, 60)),
    ]
    rows += [(404, f"{generate_text(2, 60)} more")]
    docs, outputs = documents(spark, rows), {}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in STAGES[:-1]:
        result_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result_df.dtypes == docs.dtypes
        docs, outputs[name] = result_df, dict(
            collect_sorted_tuples(result_df.select("doc_id", "text"))
        )

    assert outputs["quality_rules"].keys() == {*range(400), 403, 404}
    assert outputs["quality_rules"][0] == generate_text(0, 60)
    assert outputs["quality_rules"].keys() - outputs["exact_dedup"].keys() == {1}
    assert outputs["exact_dedup"].keys() - outputs["near_dedup"].keys() == {404}
    assert (
        outputs["mixing"].items() < outputs["near_dedup"].items()
        and 170 < len(outputs["mixing"]) < 230
    )
    assert sum(doc_id % 8 == 0 for doc_id in outputs["mixing"]) > 40
    assert collect_sorted_tuples(run(spark, str(tmp_path)).select("doc_id", "ids")) == [
        (doc_id, ids_to_bytes(token_ids(text)))
        for doc_id, text in outputs["mixing"].items()
    ]


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    docs = make_edge_case_documents(
        spark, "kept", "n_words", "topic", "n_tokens", "probability"
    )
    result_df = stage(spark, docs, "unused")
    rows = collect_records(result_df)
    assert rows
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        assert all(
            keeps_clashing_columns(row) and row["kept"] == "kept" for row in rows
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()
