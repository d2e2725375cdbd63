"""A small increment costs what it holds, however much history is stored."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from nextreel.sources import tables
from nextreel.sources.merging import make_merge_function, merge_by_key, merge_by_period
from nextreel.sources.store import Snapshot, Store
from nextreel.streaming import audit, logs, serving
from tests.support import assert_rows_equal, at, get_physical_plan, write_rows

START = at("2020-01-02")
SUM_BY_KEY = make_merge_function(["key"], {"n": "sum(n)"})
# An event as the API would send it, made up for the test.
EVENT_TEMPLATE = '{"event_id": "e%d", "user_id": 1, "item_id": 1, "ts": "2025-01-01T00:00:00Z", "weight": 1}'
ROW_FACTORIES = {
    tables.FILE_CHANGES: lambda n: (f"commit {n}", "M", "src/a.py"),
    tables.FEEDBACK: lambda n: (n, 1, START, 1.0, START),
    tables.FEEDBACK_INBOX: lambda n: (n, START, EVENT_TEMPLATE % n),
    tables.LOG_RECORDS: lambda n: (n, START, START + timedelta(hours=4 * n), "ERROR"),
}
STREAMS = {
    audit.follow_commit_verdicts: tables.FILE_CHANGES,
    serving.follow_recent_history: tables.FEEDBACK,
    serving.follow_watch_next: tables.FEEDBACK,
    serving.follow_inbox: tables.FEEDBACK_INBOX,
    logs.follow_error_bursts: tables.LOG_RECORDS,
    logs.follow_level_counts: tables.LOG_RECORDS,
}


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_merges_survive_the_growth_of_their_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("nextreel.sources.merging.ROWS_PER_BUCKET", 8)
    store, totals = Store(spark, tmp_path), {}
    for keys in [[], [1, None], list(range(20)), [3], [], [None, 40]]:
        totals |= {key: totals.get(key, 0) + 1 for key in keys}
        news = spark.createDataFrame(
            [(key, 1) for key in keys], "key INT, n BIGINT"
        ).coalesce(1)
        with store.commit() as commit:
            merge_by_key(commit, "hashed", news, "key", SUM_BY_KEY)
            merge_by_period(
                commit, "ranged", news, F.expr("coalesce(key div 5, -1)"), SUM_BY_KEY
            )
    assert len(store.snapshot().buckets("hashed")) == 3
    accounted_for = [
        it for at in store.obsolete_folders() for it in local(at).rglob("*.parquet")
    ]
    for name in ("hashed", "ranged"):
        assert_rows_equal(store.read(name), list(totals.items()))
        assert "Exchange" not in get_physical_plan(store.read(name))
        accounted_for += map(local, store.read(name).inputFiles())
    assert sorted(accounted_for) == sorted(tmp_path.rglob("*.parquet"))


def test_a_small_batch_reads_little_more_after_ten_times_the_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nextreel.sources.merging.ROWS_PER_BUCKET", 50)
    titles = write_rows(tmp_path / "titles", tables.TITLES, [(1,)])
    scans, scan = defaultdict(list), Snapshot._scan

    def recorded_scan(snapshot: Snapshot, *args):
        scans[snapshot._root].append(scan(snapshot, *args))
        return scans[snapshot._root][-1]

    monkeypatch.setattr(Snapshot, "_scan", recorded_scan)

    def growth(follow) -> float:
        table, feed, output = STREAMS[follow], *(
            tmp_path / follow.__name__ / it for it in "io"
        )
        inputs = (
            [str(feed), titles] if follow is serving.follow_watch_next else [str(feed)]
        )
        opened = []
        for numbers in (range(40), range(40, 41), range(41, 400), range(400, 401)):
            write_rows(
                feed / str(numbers.start),
                table,
                list(map(ROW_FACTORIES[table], numbers)),
            )
            query = follow(spark, *inputs, str(output))
            query.awaitTermination()
            assert not query.lastProgress["stateOperators"]
            opened.append(scans.pop(str(output)))
        early, late = (sum(rows.count() for rows in batch) for batch in opened[1::2])
        return late / early

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        growths = dict(zip(STREAMS, pool.map(growth, STREAMS)))
    # The late batch is the worst case: besides its own bucket, it splits another.
    assert max(growths.values()) <= 2.5, growths
