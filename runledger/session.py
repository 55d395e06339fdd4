"""SparkSession construction and library configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.runledger.blockRows"
DEFAULT_BLOCK_ROWS = 4_096


def build_session(
    app_name: str = "runledger",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. This is optional: jobs work with any Spark 4.1 session."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column makes plan building several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Loads and micro-batches reuse the same plans, which exceed the default cache size.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_block_rows(spark: SparkSession) -> int:
    """Return how many rows of one key may be sorted or collected before the key is split."""
    block_rows = int(spark.conf.get(BLOCK_ROWS, str(DEFAULT_BLOCK_ROWS)))
    if block_rows < 1:
        raise ValueError(f"{BLOCK_ROWS} must be positive, not {block_rows}")
    return block_rows


@contextmanager
def scoped_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
