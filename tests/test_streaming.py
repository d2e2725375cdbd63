"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from nextreel.sources import tables
from nextreel.sources.store import Store
from nextreel.streaming import activity, audit, logs, serving
from nextreel.streaming.runner import Pace
from tests.odd_tables import make_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_before_publishing,
    rows,
    write_rows,
)

ROWS = make_rows()
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class FileFeed:
    """A streaming source directory that receives a table's rows in three files, one at a time."""

    def __init__(
        self, parent_dir: Path, table: tables.Table, order_by: str | None = None
    ):
        self.table = table
        self.location = str(parent_dir / table.name)
        records = ROWS[table]
        if order_by is not None:
            column_index = StructType.fromDDL(table.schema).names.index(order_by)
            records = sorted(records, key=lambda record: record[column_index])
        size = len(records) // 3 + 1
        self._waiting = [
            records[start : start + size] for start in range(0, len(records), size)
        ]
        Path(self.location).mkdir()

    def deliver(self) -> None:
        path = f"{self.location}/{len(self._waiting)}.parquet"
        write_rows(path, self.table, self._waiting.pop(0))
        # Spark processes files in modification time order, so the timestamps must differ.
        time.sleep(0.02)


def delete_last_batch_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the sink write but before Spark records the batch as committed."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def run_with_replay(start_query, feed: FileFeed, checkpoint_dir: Path) -> None:
    feed.deliver()
    feed.deliver()
    start_query(pace=ONE_FILE_PER_BATCH).awaitTermination()
    delete_last_batch_commit(checkpoint_dir)
    feed.deliver()
    start_query(pace=ONE_FILE_PER_BATCH).awaitTermination()


def run_stream_and_snapshot(
    spark, tmp_path, stream_fn, feed: FileFeed, *extra_inputs: str
):
    store = Store(spark, tmp_path / "out")
    start_query = partial(stream_fn, spark, feed.location, *extra_inputs, store.root)
    run_with_replay(start_query, feed, tmp_path / "out" / "_checkpoint")
    assert store.latest_version() == 3
    return store.snapshot()


def test_level_counts(spark, odd_dir, tmp_path):
    snapshot = run_stream_and_snapshot(
        spark,
        tmp_path,
        logs.follow_level_counts,
        FileFeed(tmp_path, tables.LOG_RECORDS),
    )
    assert_matches_sql(snapshot.read("counts"), "stream_log_level_counts", odd_dir)


def test_level_counts_include_very_late_records_without_streaming_state(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "out")
    old_ts = at("1969-12-31T23:55")
    new_ts = at("2025-06-01")
    for index, ts in enumerate([old_ts, new_ts, old_ts]):
        write_rows(
            tmp_path / "in" / str(index), tables.LOG_RECORDS, [(index, ts, ts, "INFO")]
        )
        query = logs.follow_level_counts(spark, str(tmp_path / "in"), store.root)
        query.awaitTermination()
    assert_rows_equal(
        store.read("counts"), [(old_ts, None, "INFO", 2), (new_ts, None, "INFO", 1)]
    )
    assert not query.lastProgress["stateOperators"]


def test_error_bursts(spark, odd_dir, tmp_path):
    snapshot = run_stream_and_snapshot(
        spark,
        tmp_path,
        logs.follow_error_bursts,
        FileFeed(tmp_path, tables.LOG_RECORDS),
    )
    assert_matches_sql(snapshot.read("bursts"), "stream_error_bursts", odd_dir)


def test_commit_verdicts(spark, odd_dir, tmp_path):
    feed = FileFeed(tmp_path, tables.FILE_CHANGES)
    snapshot = run_stream_and_snapshot(
        spark, tmp_path, audit.follow_commit_verdicts, feed
    )
    assert_matches_sql(snapshot.read("verdicts"), "stream_commit_verdicts", odd_dir)


def test_feedback_ingestion(spark, odd_dir, tmp_path):
    snapshot = run_stream_and_snapshot(
        spark, tmp_path, serving.follow_inbox, FileFeed(tmp_path, tables.FEEDBACK_INBOX)
    )
    assert_matches_sql(snapshot.read("events"), "stream_feedback_ingest", odd_dir)
    delivery_count = sum(event[-1] for event in rows(snapshot.read("events")))
    assert delivery_count + snapshot.read("quarantine").count() == len(
        ROWS[tables.FEEDBACK_INBOX]
    )


@pytest.mark.parametrize("order_by", ["received_at", None])
def test_trending(spark, odd_dir, tmp_path, order_by):
    feed = FileFeed(tmp_path, tables.FEEDBACK, order_by)
    snapshot = run_stream_and_snapshot(spark, tmp_path, activity.follow_trending, feed)
    assert_matches_sql(snapshot.read("rankings"), "stream_trending_titles", odd_dir)


def test_closed_sessions_are_final_for_events_in_arrival_order(
    spark, odd_dir, tmp_path
):
    feed = FileFeed(tmp_path, tables.FEEDBACK, order_by="received_at")
    snapshot = run_stream_and_snapshot(spark, tmp_path, activity.follow_sessions, feed)
    assert_matches_sql(
        activity.read_all_sessions(snapshot), "stream_viewing_sessions", odd_dir
    )
    closed_in_v1 = set(
        rows(Store(spark, tmp_path / "out").snapshot(1).read("closed_sessions"))
    )
    assert closed_in_v1 and closed_in_v1 < set(rows(snapshot.read("closed_sessions")))


def test_out_of_order_events_reopen_sessions(spark, odd_dir, tmp_path):
    snapshot = run_stream_and_snapshot(
        spark, tmp_path, activity.follow_sessions, FileFeed(tmp_path, tables.FEEDBACK)
    )
    assert_matches_sql(
        activity.read_all_sessions(snapshot), "stream_viewing_sessions", odd_dir
    )


@pytest.mark.parametrize(
    "schedule", [["iii", "ff", "f"], ["fff", "ii", "i"], ["if", "if", "if"]]
)
def test_take_up_is_independent_of_stream_arrival_order(
    spark, odd_dir, tmp_path, schedule
):
    feeds = {
        "i": FileFeed(tmp_path, tables.IMPRESSIONS, order_by="shown_at"),
        "f": FileFeed(tmp_path, tables.FEEDBACK, order_by="received_at"),
    }
    store = Store(spark, tmp_path / "out")
    locations = [feed.location for feed in feeds.values()]
    for deliveries in schedule:
        for feed_key in deliveries:
            feeds[feed_key].deliver()
        activity.follow_take_up(spark, *locations, store.root).awaitTermination()
    outcomes = store.read("outcomes").select(
        "request_id", "slot", "user_id", "item_id", "taken_at"
    )
    assert_matches_sql(outcomes, "stream_impression_take_up", odd_dir)


def test_failed_batch_is_not_visible_and_is_retried_on_restart(
    spark, odd_dir, tmp_path
):
    feed = FileFeed(tmp_path, tables.LOG_RECORDS)
    store = Store(spark, tmp_path / "out")
    start_query = partial(logs.follow_level_counts, spark, feed.location, store.root)
    feed.deliver()
    start_query().awaitTermination()
    counts_before_crash = rows(store.read("counts"))
    feed.deliver()
    with crash_before_publishing(), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    assert_rows_equal(store.read("counts"), counts_before_crash)
    feed.deliver()
    query = start_query(pace=Pace(every="1 second"))
    query.processAllAvailable()
    query.stop()
    assert_matches_sql(store.read("counts"), "stream_log_level_counts", odd_dir)
