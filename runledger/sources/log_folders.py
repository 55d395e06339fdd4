"""Readers for raw stderr files, stored one per run as ``<folder>/run_id=<n>/<any name>``."""

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from runledger.sources.files import Folder

BYTES_PER_BATCH = 4 << 20

_SCHEMA = "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"


def read_log_folder(
    spark: SparkSession,
    folder: str | Sequence[str],
    ingested_runs: DataFrame | None = None,
) -> DataFrame:
    """Read ``(run_id, content)`` for each run not in ``ingested_runs``, including empty files.

    ``folder`` may be several root folders, such as one per day. Each root is listed by its own
    task, which holds the listing in memory. Paths of new runs are distributed across tasks that
    read the files directly, so no paths are collected to the driver and no content is shuffled.
    A run with multiple files, even across roots, fails the job because its line order is undefined.
    """
    root_paths = [folder] if isinstance(folder, str) else folder
    root_uris = sorted({Folder(spark, root_path).arrow_uri for root_path in root_paths})

    def list_folders(batches):
        for root_index in (
            root_index for batch in batches for root_index in batch["id"].to_pylist()
        ):
            fs, path = FileSystem.from_uri(root_uris[root_index])
            entries = fs.get_file_info(FileSelector(path))
            paths = pa.array(
                [entry.path for entry in entries if not entry.is_file], pa.string()
            )
            listing = pa.table(
                {"parent": pa.repeat(root_index, len(paths)), "path": paths}
            )
            yield from listing.to_batches(10_000)

    def read_files(batches):
        get_fs = cache(lambda root_index: FileSystem.from_uri(root_uris[root_index])[0])
        records, batch_bytes = [], 0
        for run in (run for batch in batches for run in batch.to_pylist()):
            paths = [
                (get_fs(location["parent"]), entry.path)
                for location in run["places"]
                for entry in get_fs(location["parent"]).get_file_info(
                    FileSelector(location["path"])
                )
                if entry.is_file and not entry.base_name.startswith((".", "_"))
            ]
            if len(paths) > 1:
                raise ValueError(f"Run {run['run_id']} has more than one log file")
            for fs, path in paths:
                with fs.open_input_file(path) as stream:
                    records.append({"run_id": run["run_id"], "content": stream.read()})
                batch_bytes += len(path) + len(records[-1]["content"])
            if batch_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records)
                records, batch_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    root_indices = spark.range(len(root_uris), numPartitions=max(len(root_uris), 1))
    run_folders = root_indices.mapInArrow(list_folders, "parent BIGINT, path STRING")
    # Paths are far smaller than their files, so Spark would otherwise use too few partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = _extract_run_id(
        run_folders, "$", "struct(parent, path) AS place"
    ).repartition(num_partitions, "run_id")
    if ingested_runs is not None:
        runs = runs.join(ingested_runs, "run_id", "anti")
    runs = (
        runs.groupBy("run_id").agg({"place": "collect_list"}).toDF("run_id", "places")
    )
    return runs.mapInArrow(read_files, "run_id BIGINT, content BINARY")


def read_log_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream ``(run_id, content)`` for log files as they arrive.

    Each file is read once, so move it into its run's folder only when it is complete. Spark's
    file source skips empty files. They have no lines, and a batch ingest into the same target, run
    while the stream is stopped, adds them to its report.
    """
    reader = spark.readStream.format("binaryFile").schema(_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return _extract_run_id(reader.load(folder), "/[^/]+$", "content")


def _extract_run_id(df: DataFrame, suffix_pattern: str, select_expr: str) -> DataFrame:
    run_id_expr = f"try_cast(regexp_extract(path, '/run_id=(-?[0-9]+){suffix_pattern}', 1) AS BIGINT) AS run_id"
    return df.selectExpr(run_id_expr, select_expr).filter("run_id IS NOT NULL")
