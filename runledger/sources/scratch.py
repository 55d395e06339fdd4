"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from runledger.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="runledger-")


def _application_folder(spark: SparkSession) -> str:
    shared_path = shared_folder(spark)
    if shared_path not in _application_folders:
        folder = Folder(spark, shared_path)
        name = folder.new_name("runledger-")
        folder.make_temporary(name)
        _application_folders[shared_path] = folder.path_of(name)
    return _application_folders[shared_path]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, deleted when its scope or the application ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in this context on exit, as long-running streams require."""
    folder = Folder(spark, _application_folder(spark))
    name = folder.new_name("scope-")
    token = _scope_folder.set(folder.path_of(name))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard(name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics, so the result is
    only broadcast if it is under the session's broadcast threshold.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for reuse by the actions in this context, and unpersist it on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
