"""Streaming sink that commits each micro-batch to a store exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runledger.session import scoped_conf
from runledger.sources.files import Folder
from runledger.sources.scratch import cached, scratch_scope
from runledger.sources.store import Store, Table, Transaction

CHECKPOINT = "_checkpoint"

# On mounted file systems, Spark's default checkpoint manager spawns shell processes on each rename.
MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def start_transactional_sink(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    until_drained: bool,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch in a transaction that also records the batch ID.

    Spark replays the last batch if the query stopped before checkpointing its completion. The
    recorded batch ID makes replays idempotent: batches that were already committed are skipped.
    """
    spark = stream_df.sparkSession
    store = Store(spark, target)
    folder = Folder(spark, target)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(folder.read_text(f"{CHECKPOINT}/metadata"))["id"]
        progress = store.snapshot().marks.get(
            "stream", {"query": query_id, "batch": -1}
        )
        if progress["query"] != query_id:
            raise RuntimeError(
                f"{target} was written by a stream whose checkpoint is gone"
            )
        if batch_id > progress["batch"]:
            with scratch_scope(spark), store.transaction() as transaction:
                process_batch(transaction, batch_df)
                transaction.marks["stream"] = {"query": query_id, "batch": batch_id}

    return start_foreach_batch(stream_df, target, process_batch_once, until_drained)


def start_foreach_batch(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, int], None],
    until_drained: bool,
) -> StreamingQuery:
    """Call ``process_batch`` at least once per micro-batch, checkpointing under ``target``."""
    spark = stream_df.sparkSession
    folder = Folder(spark, target)
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", folder.path_of(CHECKPOINT))
    if until_drained:
        writer = writer.trigger(availableNow=True)
    defaults = MOUNTED_FS_DEFAULTS if folder.uri.startswith("file:") else {}
    missing_conf = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with scoped_conf(spark, missing_conf):
        return writer.start()


def insert_if_absent(
    transaction: Transaction, table: Table, batch_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Deduplicate the batch, then append and return the rows whose key is not yet in the table.

    Rows sharing a key must be exact duplicates, so that they map to the same partition.
    """
    if not transaction.has(table):
        return transaction.append(table, batch_df.distinct())
    with cached(batch_df):
        existing_df = transaction.read(
            table, transaction.partitions_of(table, batch_df)
        )
        new_df = batch_df.dropDuplicates(key_cols).join(existing_df, key_cols, "anti")
        return transaction.append(table, new_df.select(batch_df.columns))
