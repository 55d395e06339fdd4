"""Quality rules based on cross-document line frequency.

Lines shared by many documents of one host are boilerplate, such as menus, footers or notices. They
are removed, and documents with too little remaining text are rejected. Lines are compared by hash
after normalisation: lowercasing, collapsing whitespace and replacing every digit with zero.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from runledger.functions.sql import identifier, aggregate_by
from runledger.llm.arrays import GOLDEN_RATIO_64, segment_ids
from runledger.llm.documents import (
    TEXT,
    nest_document,
    text_update_columns,
    unnest_document,
)
from runledger.llm.grouping import with_group_aggregates
from runledger.llm.tasks import Batches, map_batches, split_batches, to_utf8_bytes
from runledger.llm.words import RaggedArray, hash_windows, hash_words
from runledger.operators.joins import join_salted
from runledger.sources.scratch import materialize

REPEAT_WINDOW = 5

SYMBOLS = b"#*$%&|<>"

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")

# Expansion factor: arrays of the same few hashes are much larger in memory than on disk.
_LIST_GROWTH = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_removed_lines",
    "n_removed_words",
)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 4,
    max_share: float = 0.01,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_retained_percent: int = 25,
    hard_max_documents: int = 20,
) -> DataFrame:
    """Remove each host's frequent lines, and add ``MEASURES`` and quality flags to every row.

    A line is frequent if its document count within a host exceeds ``max_documents`` and also
    exceeds either ``max_share`` of the host's documents or ``hard_max_documents``. The share
    threshold protects small groups of near duplicates in a large host. Exact duplicates count as
    one document, so duplication does not turn a text into boilerplate. Blank lines are never
    frequent.

    Metrics are computed on the original text. They count words, code points in words, ``SYMBOLS``,
    non-blank lines that duplicate an earlier line, and words covered by a repeated 5-gram.
    ``base_failed`` means fewer than ``min_words`` or more than ``max_repeat_percent`` repeated
    words. ``depleted`` means that line removal left fewer than ``min_words`` or less than
    ``min_retained_percent`` of the words. ``kept`` means that neither flag is set.

    Null or empty text is unchanged, has all-zero metrics and fails. Null is treated as a separate
    host. Ids do not affect the result, and duplicate rows get identical results. ``n_chars`` is
    updated if present, input columns named like an output column are overwritten, and empty input
    produces no rows.
    """
    if max_share < 0:
        raise ValueError("max_share must not be negative")
    keyed_text_exprs = (
        _host_hash_expr(host),
        f"xxhash64({TEXT}) AS document",
        f"{TEXT} AS text",
    )
    lines = _explode_line_hashes(docs.selectExpr(*keyed_text_exprs))
    frequent_lines = _find_frequent_lines(
        lines, max_documents, max_share, hard_max_documents
    )
    matched = join_salted(
        lines.filter(f"line <> {_BLANK_LINE_HASH}"),
        frequent_lines,
        ["host", "line"],
        "document",
    )
    lines_to_remove = aggregate_by(
        matched, ["host", "document"], "collect_set(line) AS frequent"
    )
    lines_to_remove = materialize(lines_to_remove, "lines-to-remove")
    df = nest_document(docs, *keyed_text_exprs, "text IS NULL AS is_null")
    # Replace the nested text with a null flag to avoid carrying a second copy of it.
    df = df.withColumn("doc", df["doc"].withField("text", df["is_null"])).drop(
        "is_null"
    )
    df = join_salted(
        df, lines_to_remove, ["host", "document"], "doc.doc_id", "left", _LIST_GROWTH
    )
    metrics_ddl = ", ".join(f"{name} BIGINT" for name in MEASURES)
    schema = f"{df.select('doc').schema.toDDL()}, text STRING, {metrics_ddl}"
    with_metrics = map_batches(df, _clean_and_measure, schema).selectExpr(
        "*",
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS failed",
        "n_words - n_removed_words AS n_left",
    )
    is_short = (
        f"n_left < {min_words} OR 100 * n_left < {min_retained_percent} * n_words"
    )
    is_depleted = f"n_removed_lines > 0 AND ({is_short})"
    return unnest_document(
        with_metrics,
        **text_update_columns(docs, "if(doc.text, NULL, text)"),
        **{name: name for name in MEASURES},
        base_failed="failed",
        depleted=is_depleted,
        kept=f"NOT (failed OR {is_depleted})",
    )


def _explode_line_hashes(texts: DataFrame) -> DataFrame:
    """Return ``(host, document, line)`` hashes for each row's distinct lines plus a blank line."""
    hashed = map_batches(
        texts, _hash_lines, "host BIGINT, document BIGINT, lines ARRAY<BIGINT>"
    )
    hashed = materialize(hashed, "line-hashes")
    return hashed.selectExpr("host", "document", "explode(lines) AS line")


def _find_frequent_lines(
    lines: DataFrame, max_documents: int, max_share: float, hard_max_documents: int
) -> DataFrame:
    """Return every ``(host, line)`` above the frequency thresholds, with no limit per host."""
    counts = aggregate_by(
        lines, ["host", "line"], "count(DISTINCT document) AS n_documents"
    )
    counts = materialize(counts.filter(f"n_documents > {max_documents}"), "line-counts")
    # Every document emits the blank line, so the maximum count is the host's document count.
    with_host_size = with_group_aggregates(
        counts, ["host"], "line", "max(n_documents) AS size"
    )
    is_frequent = f"line <> {_BLANK_LINE_HASH} AND n_documents > least({max_share} * size, {hard_max_documents})"
    return materialize(
        with_host_size.filter(is_frequent).select("host", "line"), "frequent-lines"
    )


def _host_hash_expr(column: str) -> str:
    return f"xxhash64(string({identifier(column)})) AS host"


def _line_hashes(text: bytes) -> list[int]:
    normalised = (
        text.decode(errors="replace").lower().encode().translate(_DIGITS_TO_ZERO)
    )
    return [
        xxh3_64_intdigest(b" ".join(line.split())) >> 1
        for line in normalised.split(b"\n")
    ]


_BLANK_LINE_HASH = _line_hashes(b"")[0]


def _hash_lines(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = to_utf8_bytes(batch["text"])
        yield pa.record_batch(
            {
                "host": batch["host"],
                "document": batch["document"],
                "lines": [
                    list({_BLANK_LINE_HASH, *_line_hashes(text)}) for text in texts
                ],
            }
        )


def _clean_and_measure(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts, rows = to_utf8_bytes(batch["text"]), []
        words = hash_words(texts)
        counts = zip(words.sizes.tolist(), _count_repeated_words(words).tolist())
        for text, hash_list, (n_words, n_repeat_words) in zip(
            texts, batch["frequent"], counts
        ):
            frequent_hashes = set(hash_list.as_py() or ())
            lines, retained, removed = text.split(b"\n"), [], []
            for line, line_hash in zip(lines, _line_hashes(text)):
                (removed if line_hash in frequent_hashes else retained).append(line)
            non_blank_lines = [line for line in lines if line and not line.isspace()]
            rows.append(
                {
                    "text": b"\n".join(retained),
                    "n_words": n_words,
                    "word_chars": len(text.translate(None, _NON_WORD_BYTES)),
                    "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
                    "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
                    "n_repeat_words": n_repeat_words,
                    "n_removed_lines": len(removed),
                    "n_removed_words": sum(len(line.split()) for line in removed),
                }
            )
        result = pa.RecordBatch.from_pylist(rows)
        columns = [
            batch["doc"],
            result["text"].view(pa.string()),
            *result.select(MEASURES).columns,
        ]
        yield pa.record_batch(columns, names=["doc", "text", *MEASURES])


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = hash_windows(words, REPEAT_WINDOW)
    text_idx = segment_ids(ngrams.sizes)
    keys = ngrams.values + text_idx.view(np.uint64) * GOLDEN_RATIO_64
    sorted_keys = np.sort(keys)
    repeated_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    match_idx = np.flatnonzero(pc.is_in(keys, repeated_keys))
    # Count overlaps once by stopping at the next match; other texts are at least a window away.
    gaps = np.diff(
        match_idx + REPEAT_WINDOW * text_idx[match_idx], append=np.iinfo(np.int64).max
    )
    n_covered = np.bincount(
        text_idx[match_idx], np.minimum(gaps, REPEAT_WINDOW), len(words.sizes)
    )
    return n_covered.astype(np.int64)
