from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from runledger.session import run_in_parallel, scoped_conf
from runledger.sources.files import Folder
from runledger.sources.partitions import (
    BY_RUN_RANGE,
    RUN_IDS_PER_PARTITION,
    Partitioning,
)
from runledger.sources.scratch import materialize, scratch_scope, shared_folder
from runledger.sources.store import Store, Table
from tests.support import make_df, collect_sorted_tuples

UNPARTITIONED_TABLE = Table("plain")
PARTITIONED_TABLE = Table("keyed", Partitioning("initial", "left(name, 1)"))


def rows(spark, *values):
    return make_df(spark, "name STRING, rank INT, note STRING", values)


def test_uncommitted_writes_are_not_visible_outside_transaction(spark, target):
    store = Store(spark, target)
    with store.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, rows(spark, ("a", 1, None)))
        assert transaction.read(UNPARTITIONED_TABLE).count() == 1
        with pytest.raises(LookupError):
            store.read(UNPARTITIONED_TABLE)
    assert store.read(UNPARTITIONED_TABLE).count() == 1


def test_failed_write_rolls_back_without_orphan_files(spark, target):
    store = Store(spark, target)
    with store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, rows(spark, ("old", 1, None)))
    with pytest.raises(PySparkException), store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, rows(spark, ("new", 2, None)))
        transaction.marks["done"] = True
        transaction.replace(
            PARTITIONED_TABLE,
            rows(spark, ("a", 1, None)).filter("raise_error(name) IS NULL"),
        )
    assert collect_sorted_tuples(store.read(UNPARTITIONED_TABLE)) == [("old", 1, None)]
    assert store.snapshot().marks == {} and store.reclaimable() == []


def test_snapshot_is_isolated_from_table_replacement(spark, target):
    store = Store(spark, target)
    with store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, rows(spark, ("old", 1, None)))
    snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, rows(spark, ("new", 2, None)))
    assert collect_sorted_tuples(snapshot.read(UNPARTITIONED_TABLE)) == [
        ("old", 1, None)
    ]
    assert store.reclaimable() == snapshot.paths(UNPARTITIONED_TABLE)


def test_second_concurrent_commit_fails(spark, target):
    store = Store(spark, target)
    with pytest.raises(FileExistsError), store.transaction() as slow_transaction:
        slow_transaction.marks["writer"] = "slow"
        with store.transaction() as quick_transaction:
            quick_transaction.marks["writer"] = "quick"
    assert store.snapshot().marks == {"writer": "quick"}


def test_upsert_rewrites_only_affected_partitions_and_deduplicates_by_key(
    spark, target
):
    store = Store(spark, target)
    with store.transaction() as initial_transaction:
        initial_transaction.replace(PARTITIONED_TABLE, rows(spark, ("other", 0, None)))
    for step in range(3):
        batch_df = rows(spark, ("tied", 1, f"step {step}"), ("top", -step, None))
        with store.transaction() as upsert_transaction:
            upsert_transaction.upsert(
                PARTITIONED_TABLE, batch_df.union(batch_df), ["name"], ["rank"]
            )
    paths = store.snapshot().paths(PARTITIONED_TABLE)
    assert len(paths) == 2 and initial_transaction.paths(PARTITIONED_TABLE)[0] in paths
    expected = [("other", 0, None), ("tied", 1, "step 2"), ("top", 0, None)]
    assert collect_sorted_tuples(spark.read.parquet(*paths)) == expected


@pytest.mark.parametrize("spacing", [1, 10**9])
def test_range_partition_width_is_fixed_by_initial_run_id_spacing(
    spark, target, spacing
):
    range_table = Table("ranged", BY_RUN_RANGE)
    runs_df = spark.range(5_000).selectExpr(f"id * {spacing} run_id")
    with Store(spark, target).transaction() as transaction:
        transaction.append(range_table, runs_df.limit(0))
        transaction.append(range_table, runs_df)
    with scoped_conf(spark, {RUN_IDS_PER_PARTITION: "1"}):
        snapshot = Store(spark, target).snapshot()
        assert (
            snapshot.partitions_of(range_table, runs_df)
            == snapshot.partitions(range_table)
            == set("01234")
        )


def test_append_rejects_schema_mismatch(spark, target):
    with Store(spark, target).transaction() as transaction:
        transaction.append(PARTITIONED_TABLE, rows(spark))
        with pytest.raises(ValueError, match="has columns"):
            transaction.append(PARTITIONED_TABLE, rows(spark).drop("note"))


def test_folder_discard_rejects_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_uri = Path(shared_folder(spark).removeprefix("file:")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(
            materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    existing_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = run_in_parallel(spark, create_scratch_file, create_scratch_file)
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(file.exists() for file in scoped_files)
