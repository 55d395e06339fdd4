"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.llm.documents import ID_AND_TEXT, TEXT, nest_document, unnest_document
from runledger.llm.grouping import (
    SALT_MASK_AGG,
    join_group_aggregates,
    add_salt,
    with_group_aggregates,
)
from runledger.llm.probminhash import band_keys, compute_signatures, weighted_shingles
from runledger.llm.tasks import (
    ROW_BYTES,
    Batches,
    map_batches,
    split_batches,
    to_utf8_bytes,
)
from runledger.llm.verification import Verifier
from runledger.operators.filters import KeyFilter
from runledger.sources.scratch import materialize

_DIGEST = f"substring(unhex(sha2({TEXT}, 256)), 1, 16)"


class NearDuplicateConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the :mod:`similarity <runledger.llm.probminhash>` of their shingles of
    ``width`` words is at least ``threshold``. Banding misses a pair with probability
    ``(1 - similarity ** rows) ** bands``: by default one in 14,000 at 0.8, and one in a million
    at 0.85. ``block_bytes`` is the text size per side of a comparison tile; it never affects results.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 24
    rows: int = 5
    block_bytes: int = 256 << 10


def near_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every document.

    A class is a connected component of matching texts. Its id is its lowest ``doc_id``, and that
    document is kept. Identical texts are deduplicated before the search, and neither buckets nor
    candidate lists are capped.

    A text of fewer than ``width`` words is a single shingle, so null, empty and blank texts form
    one class. Rows with the same id and text are reported as one document. Null ids sort last,
    and ties on id are broken by a hash of the text. Other columns are ignored, regardless of
    name. Empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, config).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per near-duplicate class, as selected by :func:`near_duplicate_classes`.

    Only one copy of identical rows is kept. All columns are unchanged.
    """
    duplicates = _assign_duplicate_classes(docs, config).filter(
        "NOT kept OR n_rows > 1"
    )
    duplicates = materialize(
        duplicates.selectExpr("struct(doc_id, digest) AS key", "kept"), "verdicts"
    )
    nested_docs = nest_document(
        docs, f"struct(bigint(doc_id) AS doc_id, {_DIGEST} AS digest) AS key"
    )
    nested_docs = KeyFilter(duplicates, "key").flag(nested_docs, "key", "is_suspect")
    candidates = aggregate_by(
        nested_docs.filter("is_suspect"), ["key"], "first(doc) AS doc"
    )
    deduplicated = candidates.join(
        duplicates.filter("NOT kept").hint("merge"), "key", "anti"
    )
    return unnest_document(
        nested_docs.filter("NOT is_suspect")
        .select("doc")
        .union(deduplicated.select("doc"))
    )


def _assign_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    texts = docs.selectExpr(*ID_AND_TEXT, f"{_DIGEST} AS digest")
    sketches = add_salt(
        materialize(_compute_sketches(texts, config), "sketches"), "doc_id"
    )
    nodes = aggregate_by(
        sketches,
        ["digest"],
        "min(row) AS node",
        "first(size) size",
        "first(bands) bands",
        SALT_MASK_AGG,
    )
    nodes = materialize(nodes, "distinct-texts")

    banded = nodes.selectExpr("node", "size", "posexplode(bands) AS (band, bucket)")
    bucket_members = with_group_aggregates(
        banded, ["bucket"], "node", "count(*) AS n", having="n > 1"
    )
    bucket_members = bucket_members.selectExpr(
        "* EXCEPT (n)", "sum(n) OVER (PARTITION BY node) AS company"
    )
    bucket_members = materialize(bucket_members, "buckets")
    verifier = Verifier(config.threshold, config.width, config.block_bytes)
    components = verifier.components(
        bucket_members, _get_candidate_texts(bucket_members, nodes, texts)
    )

    labels = nodes.join(components.hint("merge"), "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component", "_salts"
    )
    documents = aggregate_by(
        sketches, ["doc_id", "digest", "_salts"], "count(*) AS n_rows"
    )
    documents = materialize(
        join_group_aggregates(documents, labels, ["digest"]), "classes"
    )
    sort_key = "struct(doc_id IS NULL, doc_id, digest)"
    classes = with_group_aggregates(
        documents,
        ["component"],
        "doc_id, digest",
        f"min({sort_key}) AS best",
        "count(*) AS class_size",
    )
    return classes.selectExpr(
        "*", "best.doc_id AS class_id", f"{sort_key} = best AS kept"
    )


def _compute_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, 1 << 19):
            encoded_texts = to_utf8_bytes(batch["text"])
            shingles = weighted_shingles(encoded_texts, config.width)
            keys = band_keys(
                compute_signatures(shingles, config.bands * config.rows), config.bands
            )
            offsets = range(0, keys.size + 1, config.bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "size": [
                        min(len(text) + ROW_BYTES, config.block_bytes)
                        for text in encoded_texts
                    ],
                    "bands": pa.ListArray.from_arrays(offsets, keys.ravel()),
                }
            )

    schema = "doc_id BIGINT, digest BINARY, size BIGINT, bands ARRAY<BIGINT>"
    return map_batches(texts, sketch_batches, schema).selectExpr(
        "*", "monotonically_increasing_id() row"
    )


def _get_candidate_texts(
    bucket_members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``(node, bands, text)`` for texts that share an LSH bucket.

    Most other texts are filtered out before the shuffle.
    """
    candidate_ids = bucket_members.select("node").distinct()
    candidates = nodes.join(candidate_ids.hint("merge"), "node").select(
        "node", "digest", "bands"
    )
    candidates = materialize(candidates, "involved")
    prefiltered = KeyFilter(candidates, "digest").admit(texts, "digest")
    distinct_texts = aggregate_by(prefiltered, ["digest"], "first(text) AS text")
    return materialize(
        candidates.join(distinct_texts.hint("merge"), "digest").drop("digest"), "texts"
    )
