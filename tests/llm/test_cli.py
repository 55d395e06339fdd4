import pytest

from runledger.llm.cli import SURROGATE_KEY_ENV_VAR, main
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_tuples


@pytest.fixture
def source(spark, tmp_path):
    path = str(tmp_path / "documents")
    documents(spark, [(n, generate_text(n, 20)) for n in range(6)]).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "operator, rows", [("exact-dedup", 6), ("shard", 6), ("pack", 1)]
)
def test_operator_writes_output(spark, source, target, operator, rows):
    main([operator, source, target])
    assert spark.read.parquet(target).count() == rows


def test_score_uses_saved_model(spark, source, tmp_path, target):
    main(["train", source, str(tmp_path / "model")])
    main(["score", source, target, "--model", str(tmp_path / "model")])
    assert spark.read.parquet(target).filter("n_known = 21 AND score < 0").count() == 6


def test_mix_applies_target_weights_and_preserves_existing_topics(
    spark, tmp_path, target
):
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(6)])
    source = str(tmp_path / "documents")
    docs_df.selectExpr("*", "if(doc_id < 2, 'maths', 'chat') AS topic").write.parquet(
        source
    )
    main(["mix", source, target, "--targets", '{"source": 1, "topic": {"maths": 1}}'])
    sampled_df = spark.read.parquet(target).select("doc_id", "topic", "n_tokens")
    assert collect_sorted_tuples(sampled_df) == [(0, "maths", 20), (1, "maths", 20)]


def test_surrogates_command_requires_key(source, target, monkeypatch):
    monkeypatch.delenv(SURROGATE_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="need a key"):
        main(["surrogates", source, target])
