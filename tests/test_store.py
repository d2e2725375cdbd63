"""Tests for the versioned output store and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from nextreel.sources import files
from nextreel.sources.scratch import (
    get_checkpoint_folder,
    new_scratch_location,
    scratch_scope,
)
from nextreel.sources.store import Store
from tests.support import assert_rows_equal

SCHEMA = "key INT, value BIGINT"


def test_failed_commit_is_not_visible_and_old_versions_are_retained(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit(run="first") as commit:
        commit.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), store.commit(run="stopped") as commit:
        commit.write("numbers", spark.range(5, 6))
        raise InterruptedError
    assert store.snapshot().notes == {"run": "first"}
    with store.commit() as commit:
        commit.write("numbers", spark.range(7, 8))
    assert_rows_equal(store.read("numbers"), [(7,)])
    assert_rows_equal(store.snapshot(1).read("numbers"), [(0,)])
    assert store.obsolete_folders(oldest_wanted=1) == []
    assert_rows_equal(spark.read.parquet(*store.obsolete_folders()), [(0,), (5,)])


def test_concurrent_commit_that_finishes_last_fails(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.commit(run="slow"), store.commit(
        run="fast"
    ):
        pass
    assert store.snapshot().notes == {"run": "fast"}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with Store(spark, tmp_path).commit() as commit:
        commit.append("numbers", spark.range(1))
        with pytest.raises(ValueError, match="other columns"):
            commit.append("numbers", spark.range(1).toDF("other"))


def test_compaction_preserves_upserts_and_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("nextreel.sources.store.MAX_PARTS", 3)
    store = Store(spark, tmp_path)
    rng = random.Random(3)
    keys = [None, *range(11)]
    expected_latest, expected_log = {}, []
    for step in range(9):
        updates = {key: step for key in rng.sample(keys, 2 if step else 12)}
        deleted_key = rng.choice(keys)
        expected_latest = {
            key: value for key, value in expected_latest.items() if key != deleted_key
        } | updates
        updates_df = spark.createDataFrame(list(updates.items()), SCHEMA).coalesce(1)
        with store.commit() as commit:
            commit.upsert(
                "latest",
                updates_df,
                ["key"],
                spark.createDataFrame([(deleted_key,)], "key INT"),
            )
            commit.append("log", updates_df)
        expected_log += updates.items()
        assert_rows_equal(store.read("latest"), list(expected_latest.items()))
    assert_rows_equal(store.read("log"), expected_log)
    assert len({Path(name).parent for name in store.read("log").inputFiles()}) <= 3


def test_scratch_scope_cleans_up_only_its_own_locations(spark):
    outer_path = new_scratch_location(spark)
    files.publish_text(spark, outer_path, "kept")
    with scratch_scope(spark):
        scoped_path = new_scratch_location(spark)
        files.publish_text(spark, scoped_path, "passing")
    assert scoped_path.startswith(get_checkpoint_folder(spark))
    assert files.read_text(spark, outer_path) == "kept" and not files.exists(
        spark, scoped_path
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c"}
    )
    assert get_checkpoint_folder(configured) == "hdfs:///c"


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w"}
    )
    assert get_checkpoint_folder(session) == "file:/w"
