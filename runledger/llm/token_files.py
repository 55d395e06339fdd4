"""Read and write a corpus as files of Simple-8b encoded token ids, sorted by document id.

A folder holds ``parts/*.s8b`` and a Parquet ``index`` with one row per file. Each file is an
:mod:`array file <runledger.llm.array_files>` of segments. A segment has eight arrays: document ids,
indices of null ids, per-document token offsets, and the five fields of
:class:`~runledger.llm.simple8b.Blocks`.
"""

import uuid
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from runledger.llm import simple8b
from runledger.llm.array_files import read_arrays, write_arrays
from runledger.llm.arrays import sizes_to_offsets
from runledger.llm.documents import ID_AND_TEXT
from runledger.llm.tasks import Batches, map_batches, split_batches, to_utf8_bytes
from runledger.llm.tokens import default_tokenizer_path, encode_documents
from runledger.llm.words import RaggedArray
from runledger.operators.ordered import position_block, with_preceding_aggregates
from runledger.sources.files import Folder

MAGIC = b"TOKS8B01"

_FILE_SCHEMA = "name STRING, n_ids BIGINT, min_doc_id BIGINT, max_doc_id BIGINT"
_INDEX_SCHEMA = f"{_FILE_SCHEMA}, part BIGINT, start BIGINT"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
    file_ids: int = 1 << 26,
) -> None:
    """Tokenize each document, append ``eos_id``, and write to a new folder on shared storage.

    Each task rolls over to a new file after the segment that reaches ``file_ids`` tokens, about
    150 MB by default. No document spans two files. The index is written last and lists only files
    from successful tasks, so orphan files left by a lost executor are never read.

    A null or empty text is encoded as just ``eos_id``. Null ids sort first, ties on id are broken
    by a hash of the text, and duplicate rows are all written. Other columns are ignored regardless
    of name, and empty input produces an empty index.
    """
    target = Folder(docs.sparkSession, folder)
    if target.exists("index"):
        raise FileExistsError(f"{folder} already holds token files")
    parts_uri, tokenizer_path = (
        f"{target.arrow_uri}/parts",
        tokenizer_path or default_tokenizer_path(),
    )

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        segments = (
            (
                batch["doc_id"],
                encode_documents(to_utf8_bytes(batch["text"]), tokenizer_path, eos_id),
            )
            for batch in split_batches(batches)
        )
        for file_number, first_segment in enumerate(segments):
            file_name = f"{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex}.s8b"
            file_stats = _write_file(
                f"{parts_uri}/{file_name}", chain([first_segment], segments), file_ids
            )
            yield pa.record_batch(
                {"task": [partition_id], "number": [file_number], "name": [file_name]}
                | file_stats
            )

    texts_df = docs.selectExpr(*ID_AND_TEXT).selectExpr("*", "xxhash64(text) AS tie")
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    files_df = map_batches(
        sorted_df, write_partition, f"task BIGINT, number BIGINT, {_FILE_SCHEMA}"
    )
    block = position_block(files_df, "task")
    totals = {"part": "1", "start": "n_ids"}
    index_df = with_preceding_aggregates(
        files_df, [], ["task", "number"], block, totals=totals
    )
    index_df.drop("task", "number").write.parquet(target.path_of("index"))


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

    ``ids`` holds little-endian 32-bit integers. If ``between`` gives an inclusive ``doc_id`` range,
    only the files and blocks that overlap it are decoded.
    """
    source = Folder(spark, folder)
    parts_uri = f"{source.arrow_uri}/parts"

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(
                    f"{parts_uri}/{entry['name']}", entry["start"], between
                )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(source.path_of("index"))
    if between:
        index_df = index_df.filter(
            f"max_doc_id >= {between[0]} AND min_doc_id <= {between[1]}"
        )
    files_df = index_df.repartitionById(
        max(index_df.count(), 1), index_df["part"].cast("int")
    )
    return map_batches(
        files_df,
        read_partition,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _write_file(
    uri: str, segments: Iterator[tuple[pa.Array, RaggedArray]], file_ids: int
) -> dict:
    """Write segments until the file reaches ``file_ids`` tokens, and return its index statistics."""
    n_ids, boundary_doc_ids = 0, []

    def iter_arrays() -> Iterator[np.ndarray]:
        nonlocal n_ids
        for doc_ids, token_ids in segments:
            non_null_ids = doc_ids.drop_null().to_pylist()
            n_ids += len(token_ids.values)
            boundary_doc_ids.extend(non_null_ids[:1] + non_null_ids[-1:])
            yield doc_ids.fill_null(0).to_numpy()
            yield np.flatnonzero(doc_ids.is_null())
            yield sizes_to_offsets(token_ids.sizes)
            yield from simple8b.encode(token_ids.values)
            if n_ids >= file_ids:
                break

    write_arrays(uri, MAGIC, iter_arrays())
    min_doc_id, max_doc_id = (
        pa.array([agg(boundary_doc_ids, default=None)], pa.int64())
        for agg in (min, max)
    )
    return {"n_ids": [n_ids], "min_doc_id": min_doc_id, "max_doc_id": max_doc_id}


def _read_file(uri: str, base_offset: int, between: tuple[int, int] | None) -> Batches:
    for doc_ids, null_indices, token_offsets, *blocks in batched(
        read_arrays(uri, MAGIC), 8
    ):
        first_row, end_row = 0, len(doc_ids)
        if between:
            non_null_ids = doc_ids[len(null_indices) :]
            first_row = len(null_indices) + np.searchsorted(
                non_null_ids, between[0], "left"
            )
            end_row = len(null_indices) + np.searchsorted(
                non_null_ids, between[1], "right"
            )
        if first_row < end_row:
            selected_offsets = token_offsets[first_row : end_row + 1]
            token_ids = simple8b.decode(
                simple8b.Blocks(*blocks),
                int(selected_offsets[0]),
                int(selected_offsets[-1]),
            )
            buffers = [
                None,
                pa.py_buffer(4 * (selected_offsets - selected_offsets[0])),
                pa.py_buffer(token_ids),
            ]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), end_row - first_row, buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[first_row:end_row],
                        mask=np.arange(first_row, end_row) < len(null_indices),
                    ),
                    "start": base_offset + selected_offsets[:-1],
                    "n_tokens": np.diff(selected_offsets),
                    "ids": token_bytes.cast(pa.binary()),
                }
            )
        base_offset += int(token_offsets[-1])
