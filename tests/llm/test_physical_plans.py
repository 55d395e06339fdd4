"""Check physical plans for scalability problems that small test datasets would not reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from runledger.llm import queries


@pytest.fixture
def plans_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that captures the plans of a query's result and intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain


def shuffled_columns(plans):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


@pytest.mark.parametrize(
    "query, text_scans",
    [
        (queries.source_mix, 1),
        (queries.jump_shards, 1),
        (queries.secret_ownership, 1),
        (queries.exact_duplicates, 2),
        (queries.pii_surrogates, 3),
    ],
)
def test_native_queries_avoid_python_udfs_cross_joins_and_extra_scans(
    plans_of, query, text_scans
):
    plans = plans_of(query)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
    assert len(re.findall("ReadSchema: .*[<,]text:string", plans)) == text_scans


@pytest.mark.parametrize(
    "query",
    [queries.line_frequency_quality, queries.packed_sequences, queries.trigram_scores],
)
def test_no_text_is_shuffled(plans_of, query):
    shuffled = shuffled_columns(plans_of(query))
    assert shuffled and not shuffled & {"text", "doc"}
