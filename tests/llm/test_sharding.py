import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextreel.llm import queries, sharding
from tests.llm import corpus
from tests.support import assert_rows_equal, rows


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard, key = -1, 0, key % 2**64
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 8, 1000, sharding.MAX_SHARDS])
def test_vectorized_jump_hash_matches_reference(n_shards):
    keys = [*range(-50, 300), 2**63 - 1, -(2**63), 0xDEADBEEF]
    actual = sharding.jump_hash(np.array(keys), n_shards)
    assert actual.tolist() == [reference_jump_hash(key, n_shards) for key in keys]


def test_adding_shards_moves_rows_only_to_new_shards(spark):
    moved_counts = rows(
        sharding.find_moved_rows(spark.range(60_000), 8, 10, "id")
        .groupBy("shard")
        .count()
    )
    assert dict(moved_counts) == {
        8: pytest.approx(6000, rel=0.05),
        9: pytest.approx(6000, rel=0.05),
    }


def test_edge_case_rows_get_expected_metadata_and_shards(spark, tmp_path):
    records = corpus.make_edge_case_documents()
    sharded_df = queries.document_shards(
        spark, corpus.write_documents_table(tmp_path, records)
    )
    expected = [
        (
            key,
            len(encoded) + 1,
            zlib.crc32(encoded),
            "key",
            *(reference_jump_hash(key or 0, n) for n in (8, 9)),
        )
        for key, text, *_ in records
        for encoded in [(text or "").encode()]
    ]
    assert_rows_equal(sharded_df.drop("slot"), expected)
    assert_contiguous_slots(sharded_df)


def test_slots_are_contiguous_and_sorted_by_key_when_hot_key_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(9000).select(
        F.expr("if(id % 2 = 0, 'hot', string(id % 999)) AS name")
    )
    sharded_df = sharding.assign_shards(
        corpus.with_conflicting_columns(skewed_df), 3, "name"
    )
    assert_contiguous_slots(sharded_df)
    corpus.assert_columns_preserved(sharded_df, "shard", "slot")
    shard_keys = [
        (row[0], row[2])
        for row in sorted(rows(sharded_df.select("shard", "slot", "name")))
    ]
    assert len(shard_keys) == 9000 and shard_keys == sorted(shard_keys)


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    sharding.write_shards(spark.range(100), str(tmp_path / "shards"), 4, "id")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df, [(key, reference_jump_hash(key, 4)) for key in range(100)]
    )
