import itertools
import os
import zlib
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from runledger.llm import array_files, simple8b
from runledger.llm.array_files import read_arrays, write_arrays
from runledger.llm.queries import token_id_files
from runledger.llm.token_files import read_token_files, write_token_files
from runledger.llm.tokens import CachingEncoder, default_tokenizer_path
from runledger.session import scoped_conf
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    documents,
    make_edge_case_documents,
    load_sample_texts,
    token_ids,
)
from tests.support import collect_records, collect_sorted_tuples

id_run_strategy = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 700)), min_size=1, max_size=6
)
edge_case_text_strategy = st.text(
    st.sampled_from("aZs.,'!1 \n\t\x0b\x1c\x85\xa0é́Σİ权🚚")
    | st.characters(codec="utf-8")
)


@settings(deadline=None, database=None)
@given(id_run_strategy, st.data())
def test_simple8b_round_trips_any_id_range(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(0, 1 << bits, size, "<u4") for bits, size in runs]
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    blocks = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(blocks, 0, len(ids)), ids)
    assert np.array_equal(simple8b.decode(blocks, start, stop), ids[start:stop])


def test_simple8b_bit_packs_small_ids_and_escapes_outliers():
    ids = np.full(simple8b.BLOCK_IDS, 5, "<u4")
    ids[::50] = 2**32 - 1
    blocks = simple8b.encode(ids)
    assert len(blocks.words) == 26 and len(blocks.escape_words) == 11


@pytest.fixture(scope="module")
def forgetful_encoder():
    return CachingEncoder(default_tokenizer_path(), slots=16, max_ids=64)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_caching_encoder_matches_tokenizer(forgetful_encoder, texts):
    assert forgetful_encoder.ignores_context
    ids, sizes = forgetful_encoder.encode([text.encode() for text in texts])
    assert [tuple(part) for part in np.split(ids, np.cumsum(sizes)[:-1])] == [
        token_ids(text)[:-1] for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "one  two\nthree."
    assert (
        tuple(CachingEncoder(path).encode([text.encode()]).values)
        == token_ids(text, path)[:-1]
    )


def test_query_matches_tokenizer(spark, sample_dir):
    ids_by_doc = {
        doc_id: token_ids(text)
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    }
    starts = itertools.accumulate(map(len, ids_by_doc.values()), initial=0)
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_tuples(token_id_files(spark, sample_dir)) == [
            (doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids)))
            for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
        ]


def test_handles_edge_case_rows_range_reads_and_orphaned_files(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    write_token_files(make_edge_case_documents(spark, "tie", "part"), output_dir)
    Path(output_dir, "parts", "000000-of-a-lost-task.s8b").write_bytes(b"cut off")
    rows = sorted(
        collect_records(read_token_files(spark, output_dir)),
        key=lambda row: row["start"],
    )
    assert Counter((row["doc_id"], row["ids"]) for row in rows) == Counter(
        (row[0], ids_to_bytes(token_ids(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert [row["doc_id"] for row in rows[:5]] == [None, None, -(2**63), 1, 1]
    assert all(
        a["start"] + a["n_tokens"] == b["start"] for a, b in itertools.pairwise(rows)
    )
    range_rows = collect_records(
        read_token_files(spark, output_dir, between=(0, 8)).orderBy("start")
    )
    assert range_rows == [row for row in rows if row["doc_id"] in range(9)]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir)


def test_writer_rolls_over_to_new_file_when_full(spark, target):
    # Each document forms one segment, and two segments fill a file.
    words = ["apple", "house", "river", "stone", "water"]
    repeats = 200_000
    docs = documents(spark, [(n, f"{word} " * repeats) for n, word in enumerate(words)])
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(docs, target, file_ids=2 * repeats)
    index = spark.read.parquet(f"{target}/index").select(
        "part", "min_doc_id", "max_doc_id"
    )
    assert collect_sorted_tuples(index) == [(0, 0, 1), (1, 2, 3), (2, 4, 4)]
    expected = [
        (
            n,
            n * (repeats + 1),
            zlib.crc32(ids_to_bytes(token_ids(word)[:-1] * repeats + (1,))),
        )
        for n, word in enumerate(words)
    ]
    for doc_id_range, rows in {
        None: expected,
        (1, 2): expected[1:3],
        (7, 9): [],
    }.items():
        stored_df = read_token_files(spark, target, doc_id_range)
        assert (
            collect_sorted_tuples(stored_df.selectExpr("doc_id", "start", "crc32(ids)"))
            == rows
        )


def test_remote_file_is_streamed_with_bounded_memory(tmp_path, monkeypatch):
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    remote_stub = SimpleNamespace(from_uri=lambda uri: (filesystem, uri))
    monkeypatch.setattr(array_files, "FileSystem", remote_stub)
    sizes = [0, *[array_files.READ_BUFFER_BYTES // 32] * 20, 0]
    write_arrays("parts/arrays", b"12345678", map(np.arange, sizes))
    limit = pa.total_allocated_bytes() + 2 * array_files.READ_BUFFER_BYTES
    for size, array in zip(
        sizes, read_arrays("parts/arrays", b"12345678"), strict=True
    ):
        assert (
            np.array_equal(array, np.arange(size))
            and pa.total_allocated_bytes() < limit
        )


def test_empty_table_round_trips(spark, target):
    write_token_files(documents(spark, []), target)
    assert read_token_files(spark, target).isEmpty()


def test_rejects_wrong_magic_bytes_and_truncated_file(tmp_path):
    path = tmp_path / "arrays"
    write_arrays(path.as_uri(), b"12345678", [np.arange(3)])
    with pytest.raises(ValueError, match="does not start"):
        list(read_arrays(path.as_uri(), b"87654321"))
    path.write_bytes(path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="cut off"):
        list(read_arrays(path.as_uri(), b"12345678"))
