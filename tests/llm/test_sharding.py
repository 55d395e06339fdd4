import random
import zlib
from collections import defaultdict

import pytest

from runledger.llm.queries import jump_shards
from runledger.llm.sharding import assign_shards, jump_hash, find_moved_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    make_edge_case_documents,
    load_sample_texts,
)
from tests.support import make_df, collect_records, collect_sorted_tuples


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 40, 1_000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    keys_df = make_df(spark, "key BIGINT", [(key,) for key in keys])
    shard_exprs = [f"{jump_hash('key', n)} AS of_{n}" for n in shard_counts]
    assert collect_sorted_tuples(keys_df.selectExpr("key", *shard_exprs)) == [
        (key, *(reference_jump_hash(key, n) for n in shard_counts))
        for key in sorted(keys)
    ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved = collect_records(find_moved_rows(spark.range(20_000).toDF("doc_id"), 8, 10))
    assert len(moved) == pytest.approx(4_000, rel=0.05)
    assert {row["grown_shard"] for row in moved} == {8, 9}


def test_slots_are_independent_of_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS site"
    )
    baseline = collect_sorted_tuples(assign_shards(docs, 5, key="site"))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    rerun_df = assign_shards(
        other_session.createDataFrame(docs.toArrow()), 5, key="site"
    )
    assert collect_sorted_tuples(rerun_df) == baseline
    assert len({shard for _, site, shard, _ in baseline if site == 0}) == 1


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = collect_records(
        assign_shards(make_edge_case_documents(spark, "shard", "slot"), 3)
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(map(keeps_clashing_columns, rows))
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert_contiguous_slots(rows)
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_query_shards_sample_data(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    rows = collect_records(jump_shards(spark, sample_dir))
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row["shard"] for row in rows} == set(range(40))
    assert all(row["grown_shard"] in (row["shard"], 40) for row in rows)
    assert_contiguous_slots(rows)
