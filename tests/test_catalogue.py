"""Tests for catalogue merges and history, neighbour refreshes and title centrality."""

from pyspark.sql import functions as F

from nextreel.catalogue.history import snapshot_as_of
from nextreel.catalogue.spelling import find_spelling_variants
from nextreel.jobs.catalogue import (
    merge_catalogue,
    record_catalogue_history,
    refresh_content_neighbors,
)
from nextreel.plans.catalogue import title_centrality
from nextreel.sources.store import Store
from nextreel.sources.tables import TITLE_UPDATES, TITLES
from tests.odd_tables import make_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    rows,
    run_sql,
    write_rows,
)


def test_stale_upsert_does_not_restore_deleted_title(spark, tmp_path):
    titles_path = write_rows(
        tmp_path / "titles", TITLES, [(1, "s", ["a"]), (2, "s", ["a"])]
    )
    invalid_update = (9, 2, at("2025-03-01"), "DELETE", None, None)
    batches = [
        [(1, 1, at("2025-02-01"), "delete"), invalid_update, invalid_update],
        [(2, 1, at("2025-01-01"), "upsert", "t", ["b"]), invalid_update],
    ]
    store = Store(spark, tmp_path / "out")
    for batch_id, batch in enumerate(batches):
        updates_path = write_rows(tmp_path / f"feed{batch_id}", TITLE_UPDATES, batch)
        merge_catalogue(spark, titles_path, updates_path, store.root)
    assert_rows_equal(store.read("catalogue"), [(2, "s", ["a"], None)])
    assert_rows_equal(store.read("quarantine"), [invalid_update])


def test_incremental_refresh_matches_full_recompute(spark, odd_dir, tmp_path):
    titles_path = TITLES.location(odd_dir)
    store = Store(spark, tmp_path / "out")
    updates = make_rows()[TITLE_UPDATES]
    batch_paths = [
        write_rows(tmp_path / f"feed{n}", TITLE_UPDATES, updates[n::3])
        for n in range(3)
    ]
    refresh_content_neighbors(spark, titles_path, batch_paths[0], store.root)
    merge_catalogue(spark, titles_path, batch_paths[1], store.root)
    expected = [
        row[:3] for row in rows(run_sql("content_neighbors_refresh_job", odd_dir))
    ]
    for _ in range(2):
        refresh_content_neighbors(spark, titles_path, batch_paths[2], store.root)
        assert_rows_equal(store.read("content_neighbors"), expected)
    assert_matches_sql(store.read("catalogue"), "catalogue_merge_job", odd_dir)


def test_spelling_variants_differ_only_in_case_padding_or_unicode_form(spark):
    tag_lists = [
        ["びょういん", "café"],
        ["びょういん", "café"],
        ["びよういん", "cafe", " CAFE\u0301"],
    ]
    titles_df = spark.createDataFrame(
        [(None, tags) for tags in tag_lists], "block STRING, tags ARRAY<STRING>"
    )
    assert_rows_equal(
        find_spelling_variants(titles_df), [("tag", " CAFE\u0301", 1, "café")]
    )


def test_history_handles_late_and_duplicate_updates(spark, odd_dir, tmp_path):
    titles_path = TITLES.location(odd_dir)
    store = Store(spark, tmp_path / "out")
    updates = make_rows()[TITLE_UPDATES]
    batch_paths = [
        write_rows(tmp_path / f"feed{n}", TITLE_UPDATES, updates[n::2])
        for n in range(2)
    ]
    for batch_path in (batch_paths[1], batch_paths[0], batch_paths[1]):
        record_catalogue_history(spark, titles_path, batch_path, store.root)
    assert_matches_sql(store.read("history"), "catalogue_history_job", odd_dir)
    expected_by_year = {
        1900: TITLES.load(spark, odd_dir),
        2999: run_sql("catalogue_merge_job", odd_dir),
    }
    for year, expected in expected_by_year.items():
        snapshot_df = snapshot_as_of(store.read("history"), F.lit(at(f"{year}-01-01")))
        assert_rows_equal(snapshot_df, [row[:3] for row in rows(expected)])
