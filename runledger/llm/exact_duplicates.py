"""Exact deduplication by progressive refinement: length, then a prefix hash, then a full hash.

A text with no match at some stage is unique, so it skips the full hash and the shuffle.
Only identical texts are duplicates, and null text is treated as an empty string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.functions.sql import top_row_per_key, identifier, aggregate_by
from runledger.llm.documents import TEXT, nest_document, unnest_document
from runledger.llm.grouping import with_group_aggregates
from runledger.operators.filters import KeyFilter
from runledger.sources.scratch import materialize

_FULL_HASH = "unhex(sha2(coalesce(doc.text, ''), 256))"


def exact_duplicate_groups(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = 256
) -> DataFrame:
    """Return ``(doc_id, *carry, keep_id, group_size, kept)`` for every document.

    Each duplicate group keeps its largest ``doc_id``, with null ids ranked lowest. Rows with the
    same id and text are reported as one document. Extra columns not listed in ``carry`` are
    ignored, regardless of name. Empty input returns no rows.
    """
    output_fields = ", ".join(f"doc.{identifier(name)}" for name in ("doc_id", *carry))
    digests = _flag_duplicate_candidates(docs, prefix_chars).selectExpr(
        f"struct({output_fields}) AS doc", f"if(survives, {_FULL_HASH}, NULL) AS digest"
    )
    digests = materialize(digests, "digests")
    unique = digests.filter("digest IS NULL").selectExpr(
        "doc", "doc.doc_id AS keep_id", "1L AS size"
    )
    candidates = aggregate_by(
        digests.filter("digest IS NOT NULL"),
        ["digest", "doc.doc_id AS id"],
        "first(doc) AS doc",
    )
    grouped = with_group_aggregates(
        candidates, ["digest"], "id", "max(id) AS keep_id", "count(*) AS size"
    )
    return unnest_document(
        unique.unionByName(grouped.select(unique.columns)),
        keep_id="keep_id",
        group_size="size",
        kept="doc.doc_id <=> keep_id",
    )


def drop_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Deduplicate by text, keeping the row selected by :func:`exact_duplicate_groups`.

    Only one row is kept among those with the same id and text. All columns are unchanged.
    """
    flagged = _flag_duplicate_candidates(docs, prefix_chars)
    candidates = flagged.filter("survives").selectExpr("doc", f"{_FULL_HASH} AS digest")
    deduplicated = top_row_per_key(candidates, ["digest"], ["doc.doc_id"])
    return unnest_document(
        flagged.filter("NOT survives").select("doc").union(deduplicated.select("doc"))
    )


def _flag_duplicate_candidates(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Nest the documents and set ``survives`` where length and prefix both match another row.

    The flag may have false positives, but no false negatives.
    """
    nested_docs = nest_document(
        docs,
        f"octet_length({TEXT}) AS length",
        f"xxhash64(substring({TEXT}, 1, {prefix_chars})) AS prefix",
    )
    candidates = materialize(nested_docs.drop("doc"), "outlines")
    for keys in (["length"], ["length", "prefix"]):
        key_expr = ", ".join(keys)
        key_filter = KeyFilter(
            aggregate_by(candidates, keys, "count(*) AS size").filter("size > 1"),
            key_expr,
        )
        candidates = key_filter.admit(candidates, key_expr)
    return key_filter.flag(nested_docs, key_expr, "survives")
