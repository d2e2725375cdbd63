"""Graph analysis of the catalogue: watch order, communities and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.operators.graphs import connected_components, find_roots, page_rank
from nextreel.sources.scratch import materialize


def compute_watch_order(titles: DataFrame) -> DataFrame:
    """Compute each title's series root, its depth in the prequel chain and the series size.

    Titles whose prequel chain contains a cycle get nulls for all three and are marked ``circular``.
    """
    node_roots = find_roots(titles.selectExpr("item_id AS id", "prequel_id AS parent"))
    sizes = materialize(node_roots.groupBy("root").agg(F.expr("count(*) AS n_titles")))
    series = node_roots.join(sizes, "root").withColumnRenamed("id", "item_id")
    return titles.join(series, "item_id", "left").selectExpr(
        "item_id",
        "root AS start_id",
        "int(depth) AS depth",
        "n_titles",
        "root IS NULL AS circular",
    )


def find_communities(
    items: DataFrame, neighbors: DataFrame, min_sim: int = 200_000
) -> DataFrame:
    """Group ``items`` into connected components of mutual neighbours with ``sim >= min_sim``."""
    mutual_edges = (
        neighbors.filter(F.col("sim") >= min_sim)
        .selectExpr(
            "least(item_id, neighbor_id) AS a", "greatest(item_id, neighbor_id) AS b"
        )
        .groupBy("a", "b")
        .count()
        .filter("count = 2")
    )
    non_root_members = connected_components(mutual_edges).toDF(
        "item_id", "community_id"
    )
    sizes = materialize(non_root_members.groupBy("community_id").count())
    return (
        items.join(non_root_members, "item_id", "left")
        .withColumn("community_id", F.coalesce("community_id", "item_id"))
        .join(sizes, "community_id", "left")
        .selectExpr("item_id", "community_id", "coalesce(count, 0) + 1 AS n_titles")
    )


def compute_centrality(neighbors: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Compute each title's PageRank on the neighbour graph, weighted by similarity."""
    edges = neighbors.selectExpr(
        "item_id AS source", "neighbor_id AS target", "sim AS weight"
    )
    return page_rank(edges, n_iterations).withColumnRenamed("id", "item_id")
