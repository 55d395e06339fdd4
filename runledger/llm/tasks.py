"""Helpers for running this package's Arrow code in Spark tasks with bounded batch sizes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from runledger.sources.files import Folder
from runledger.sources.scratch import scratch_path

type Batches = Iterable[pa.RecordBatch]

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 << 20

# Estimated per-row overhead, so that rows with empty text still count towards the batch size.
ROW_BYTES = 256

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to the executors and apply ``func`` with ``mapInArrow``.

    Sets the session's Arrow batch size to ``DEFAULT_BATCH_BYTES`` unless it is already configured.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(DEFAULT_BATCH_BYTES))
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[int, Batches], Batches],
    schema: str,
    divisible: bool = False,
) -> DataFrame:
    """Group rows by the integer ``key_col`` and stream each group through ``func(key, batches)``.

    If ``divisible`` is true, Spark may split a skewed group across several calls.
    """

    def process_partition(batches: Batches) -> Batches:
        for key, keyed_batches in groupby(
            _split_batches_by_key(batches, key_col), itemgetter(0)
        ):
            yield from func(key, (batch for _, batch in keyed_batches))

    partitioned_df = (
        df.hint("rebalance", key_col) if divisible else df.repartition(key_col)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key_col), process_partition, schema
    )


def split_batches(
    batches: Batches, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices of about ``max_bytes`` of ``text``."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + np.int64(ROW_BYTES)
            )
            n_chunks = max(1, round(end_offsets[-1] / max_bytes))
            yield from (
                chunk
                for _, chunk in _split_batch_by_labels(
                    batch, (end_offsets - 1) * n_chunks // end_offsets[-1]
                )
            )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _split_batches_by_key(
    batches: Batches, key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        if batch.num_rows:
            yield from _split_batch_by_labels(batch, batch[key_col].to_numpy())


def _split_batch_by_labels(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(labels)]):
        yield int(labels[start]), batch.slice(start, end - start)


def _ship_library(spark: SparkSession) -> None:
    """Ship the package sources to the executors once per SparkContext.

    Skipped if the package was loaded from an archive, which is how spark-submit distributes it.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    # An empty context keeps the archive out of any scratch scope: later executors need it too.
    folder = Folder(spark, Context().run(scratch_path, spark, "library"))
    archive_name = f"{folder.new_name('runledger-')}.zip"
    folder.publish(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
    _contexts_with_library.add(spark.sparkContext)
