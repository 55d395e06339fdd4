"""Pipeline from raw documents to packed training sequences, built on ``runledger.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of column names. Texts are never truncated on
read, and every stage returns an empty result for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from runledger.llm.documents import (
    nest_document,
    text_update_columns,
    read_documents,
    unnest_document,
)
from runledger.llm.exact_duplicates import drop_exact_duplicates
from runledger.llm.mixing import mix
from runledger.llm.near_duplicates import drop_near_duplicates
from runledger.llm.packing import pack_documents
from runledger.llm.quality import apply_quality_rules
from runledger.llm.topics import with_topics
from runledger.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy texts.

    Null and empty texts count as short. A null source is treated as a separate source, and
    duplicate rows get the same result.
    """
    nested_df = nest_document(docs, "doc_id", "text", "source")
    nested_df = nested_df.withColumn(
        "doc", nested_df["doc"].withField("text", nested_df["text"].isNull())
    )
    return unnest_document(
        apply_quality_rules(nested_df).filter("kept"),
        **text_update_columns(docs, "text")
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null and empty texts are equal, null ids rank lowest, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Texts without words form one cluster, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the distribution of sources, languages and topics.

    A null source or language forms its own group, and a null text has no tokens. Duplicate rows are
    either all sampled or all dropped.
    """
    return unnest_document(
        mix(
            with_topics(nest_document(docs, "doc_id", "text", "source", "lang")).drop(
                "text"
            )
        )
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of up to 2048 tokens, with one row per document chunk.

    A null or empty text yields only the end token. Null ids and duplicate rows are packed as usual.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
