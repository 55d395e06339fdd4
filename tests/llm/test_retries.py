"""Test retries of tasks that fail after completing all their work, including file writes."""

import pytest
from pyspark import TaskContext

from runledger.llm import queries
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "query", [queries.packed_sequences, queries.token_id_files, queries.trigram_scores]
)
def test_task_retries_are_idempotent(spark, tmp_path, monkeypatch, query):
    docs = documents(spark, [(n, generate_text(n % 40, 100)) for n in range(60)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_sorted_tuples(query(spark, str(tmp_path)))
    map_in_arrow = type(docs).mapInArrow

    def fail_first_attempts(df, function, schema):
        def run(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return map_in_arrow(df, run, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", fail_first_attempts)
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == expected
