"""The documents table, and helpers to isolate its columns from an operator's working columns."""

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.sql import identifier
from runledger.sources.feeds import table_path

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

TEXT = "coalesce(text, '')"
ID_AND_TEXT = ("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def nest_document(docs: DataFrame, *expressions: str) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions, and append ``expressions``."""
    return docs.selectExpr("struct(*) AS doc", *expressions)


def unnest_document(nested_docs: DataFrame, **columns: str) -> DataFrame:
    """Flatten the ``doc`` struct. ``columns`` replace fields of the same name, or are appended."""
    overrides = {
        name: f"{expr} AS {identifier(name)}" for name, expr in columns.items()
    }
    doc_columns = [
        overrides.pop(name.lower(), f"doc.{identifier(name)}")
        for name in nested_docs.schema["doc"].dataType.names
    ]
    return nested_docs.selectExpr(*doc_columns, *overrides.values())


def text_update_columns(docs: DataFrame, text_expr: str) -> dict[str, str]:
    """Return column expressions that replace ``text`` and recompute ``n_chars`` if present."""
    length_update = (
        {"n_chars": f"bigint(length({text_expr}))"} if "n_chars" in docs.columns else {}
    )
    return {"text": text_expr, **length_update}
