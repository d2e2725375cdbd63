"""Jobs that sync the catalogue and its content neighbours with the change feed."""

from pyspark.sql import DataFrame, SparkSession

from nextreel.catalogue import history
from nextreel.catalogue.updates import (
    find_affected_titles,
    filter_invalid_updates,
    get_latest_unapplied_updates,
)
from nextreel.operators.partitioning import union_by_name
from nextreel.recommend.neighbors import content_neighbors
from nextreel.sources.merging import merge_by_key
from nextreel.sources.scratch import frees_scratch, materialize
from nextreel.sources.store import Commit, Store
from nextreel.sources.tables import TITLE_UPDATES, TITLES


def merge_catalogue(
    spark: SparkSession, titles: str, updates: str, output: str
) -> None:
    """Apply a change feed to the stored catalogue, seeding it from the titles on the first run.

    Maintains ``catalogue``, ``quarantine`` (invalid updates) and ``applied`` (the latest update per
    item). ``applied`` retains tombstones, so a late-arriving older edit cannot undo a delete.
    """
    with Store(spark, output).commit() as commit:
        _seed_catalogue(commit, TITLES.read(spark, titles))
        _apply_updates(commit, TITLE_UPDATES.read(spark, updates))


@frees_scratch
def refresh_content_neighbors(
    spark: SparkSession, titles: str, updates: str, output: str
) -> None:
    """Merge a change feed and recompute the content neighbours of the affected titles.

    Maintains ``content_neighbors`` alongside the ``merge_catalogue`` tables. The first run commits
    the baseline neighbours as a separate version before applying the changes.
    """
    store = Store(spark, output)
    if "content_neighbors" not in store.snapshot():
        with store.commit() as commit:
            _seed_catalogue(commit, TITLES.read(spark, titles))
            neighbors = content_neighbors(commit.read("catalogue"))
            commit.upsert("content_neighbors", neighbors, ["item_id"])
            commit.notes["neighbors_version"] = commit.version
    with store.commit() as commit:
        old_catalogue = store.snapshot(commit.notes["neighbors_version"]).read(
            "catalogue"
        )
        _apply_updates(commit, TITLE_UPDATES.read(spark, updates))
        new_catalogue = commit.read("catalogue")
        affected_titles = materialize(
            find_affected_titles(old_catalogue, new_catalogue)
        )
        updated_neighbors = content_neighbors(new_catalogue, only=affected_titles)
        commit.upsert(
            "content_neighbors", updated_neighbors, ["item_id"], remove=affected_titles
        )
        commit.notes["neighbors_version"] = commit.version


@frees_scratch
def record_catalogue_history(
    spark: SparkSession, titles: str, updates: str, output: str
) -> None:
    """Record the SCD Type 2 history of each title, seeding it from the titles on the first run.

    Maintains ``history`` and its underlying ``edits``. Validity periods for items in ``updates``
    are rebuilt from all their edits, so late and duplicate updates are handled correctly.
    """
    new_edits = history.updates_to_edits(TITLE_UPDATES.read(spark, updates))
    with Store(spark, output).commit() as commit:
        if "edits" not in commit:
            new_edits = union_by_name(
                [history.titles_to_initial_edits(TITLES.read(spark, titles)), new_edits]
            )
        affected_ids = materialize(new_edits.select("item_id").distinct())
        merged_edits = merge_by_key(
            commit, "edits", new_edits, "item_id", history.decisive
        )
        periods = history.build_validity_periods(
            merged_edits.join(affected_ids, "item_id", "semi")
        )
        commit.upsert("history", periods, ["item_id"], remove=affected_ids)


def _seed_catalogue(commit: Commit, titles: DataFrame) -> None:
    if "catalogue" not in commit:
        initial_catalogue = titles.selectExpr(
            "item_id", "block", "tags", "bigint(NULL) AS update_id"
        )
        commit.upsert("catalogue", initial_catalogue, ["item_id"])


def _apply_updates(commit: Commit, updates: DataFrame) -> None:
    applied_updates = commit.read("applied") if "applied" in commit else None
    latest_updates = commit.upsert(
        "applied", get_latest_unapplied_updates(updates, applied_updates), ["item_id"]
    )
    upserts = latest_updates.filter("action = 'upsert'").select(
        "item_id", "block", "tags", "update_id"
    )
    commit.upsert(
        "catalogue",
        upserts,
        ["item_id"],
        remove=latest_updates.filter("action = 'delete'"),
    )
    commit.upsert("quarantine", filter_invalid_updates(updates), ["update_id"])
