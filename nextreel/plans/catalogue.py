"""Queries on the catalogue and the relationships between its titles."""

from pyspark.sql import DataFrame, SparkSession

from nextreel.catalogue import links, spelling
from nextreel.jobs import catalogue as jobs
from nextreel.plans.inputs import materialize_interactions, materialize_user_item_pairs
from nextreel.recommend import neighbors
from nextreel.recommend.strong_pairs import find_strong_pairs
from nextreel.sources.scratch import materialize, new_scratch_location
from nextreel.sources.store import Store
from nextreel.sources.tables import TITLE_UPDATES, TITLES


def catalogue_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the stored catalogue."""
    store = Store(spark, new_scratch_location(spark))
    input_paths = TITLES.location(data_dir), TITLE_UPDATES.location(data_dir)
    jobs.merge_catalogue(spark, *input_paths, store.root)
    return store.read("catalogue")


def content_neighbors_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the content neighbours with their previous similarity."""
    store = Store(spark, new_scratch_location(spark))
    input_paths = TITLES.location(data_dir), TITLE_UPDATES.location(data_dir)
    jobs.refresh_content_neighbors(spark, *input_paths, store.root)
    previous = (
        store.snapshot(1)
        .read("content_neighbors")
        .withColumnRenamed("sim", "previous_sim")
    )
    return store.read("content_neighbors").join(
        previous, ["item_id", "neighbor_id"], "left"
    )


def catalogue_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each title with its validity period (SCD Type 2)."""
    store = Store(spark, new_scratch_location(spark))
    input_paths = TITLES.location(data_dir), TITLE_UPDATES.location(data_dir)
    jobs.record_catalogue_history(spark, *input_paths, store.root)
    return store.read("history")


def stray_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags and studios that are case, padding or Unicode variants of a more common value."""
    return spelling.find_spelling_variants(TITLES.load(spark, data_dir))


def collaborative_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top 20 neighbours by audience overlap."""
    return neighbors.collaborative_neighbors(materialize_interactions(spark, data_dir))


def content_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top 20 neighbours by tag similarity within its block."""
    return neighbors.content_neighbors(TITLES.load(spark, data_dir))


def approx_tag_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 neighbours per title, from any block, with tag similarity of at least 0.5."""
    return neighbors.compute_tag_neighbors(TITLES.load(spark, data_dir))


def approx_collaborative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strongly co-watched title pairs, computed over full user histories."""
    return find_strong_pairs(materialize_user_item_pairs(spark, data_dir))


def franchise_watch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each title's franchise and the title's position in the watch order."""
    return links.compute_watch_order(TITLES.load(spark, data_dir))


def title_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of titles connected by strong, mutual audience overlap."""
    interactions = materialize_interactions(spark, data_dir)
    similarities = neighbors.collaborative_neighbors(interactions)
    return links.find_communities(
        interactions.select("item_id").distinct(), similarities
    )


def title_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centrality of titles in the collaborative neighbour graph."""
    return links.compute_centrality(
        materialize(collaborative_neighbors(spark, data_dir))
    )
