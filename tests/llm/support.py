"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import struct
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from runledger.llm.documents import DOCUMENT_SCHEMA
from runledger.llm.tokens import default_tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that collide with operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "digest",
    "size",
    "length",
    "count",
    "block",
    "rank",
    "cell",
    "host",
    "line",
    "pattern",
    "words",
    "tokens",
    "node",
    "_word",
    "_bits",
    "_salts",
    "odd.name",
    "a `b`",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables so that different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, empty and very long texts, ties and duplicate rows.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 40), "en", "a", None),
    (1, generate_text(1, 40), "en", "a", None),
    (2, generate_text(1, 40), None, None, 7),
    (3, None, "en", "a", None),
    (4, "", "de", "b", 0),
    (5, " \t\r\n\x0b\x0c", "de", None, 6),
    (6, generate_text(6, 60_000), "en", "a", None),
    (7, "x" * 200_000, "en", "b", None),
    (
        8,
        "Ünï cöde 🚚 İSTANBUL ΟΔΟΣ é 权限 a\x00b\x1c <|endoftext|> it's.",
        "tr",
        "c",
        1,
    ),
    (9, generate_text(9, 30), "fr", "c", None),
    (9, generate_text(10, 30), "fr", "c", None),
    (None, generate_text(11, 30), "en", "a", None),
    (None, None, None, None, None),
    (-(2**63), generate_text(12, 30), "en", "a", None),
    (2**63 - 1, generate_text(13, 30), "en", "a", None),
]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame, using defaults for fields omitted after ``(doc_id, text)``."""
    records = [
        dict(zip(COLUMNS, (*row, *("en", "a", None)[len(row) - 2 :]))) for row in rows
    ]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    arrow_table = pa.Table.from_pylist(records, pa.schema(zip(COLUMNS, types)))
    return spark.createDataFrame(arrow_table, DOCUMENT_SCHEMA).repartition(partitions)


def make_edge_case_documents(spark: SparkSession, *extra_cols: str) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS``, adding ``CONFLICTING_COLUMNS`` and ``extra_cols``.

    Each added column contains its own name as a literal value.
    """
    added_cols = (*CONFLICTING_COLUMNS, *extra_cols)
    df = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'{name}'" for name in added_cols)
    )
    return df.toDF(*COLUMNS, *added_cols)


def keeps_clashing_columns(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def has_all_edge_case_values(rows: list[dict], column: str) -> bool:
    expected = Counter(row[COLUMNS.index(column)] for row in EDGE_CASE_ROWS)
    return Counter(row[column] for row in rows) == expected


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    arrow_table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def token_ids(text: str | None, path: str | None = None) -> tuple[int, ...]:
    encoding = _tokenizer(path or default_tokenizer_path()).encode(
        text or "", add_special_tokens=False
    )
    return (*encoding.ids, 1)


def ids_to_bytes(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
