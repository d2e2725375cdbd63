"""Iterative graph algorithms. Intermediate results are materialized to truncate lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextreel.operators.partitioning import prepare_for_skew_join, union_by_name
from nextreel.sources.scratch import materialize, materialize_with_metrics

# Number of PageRank iterations chained into one Spark job.
ITERATIONS_PER_JOB = 5


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``(id, root, depth)`` for each ``(id, parent)`` node that descends from a root.

    A root's parent is null or unknown. Nodes on a cycle or descending from one are excluded. Uses
    pointer jumping with four hops per iteration, so the iteration count is logarithmic in depth.
    """
    known_parents = nodes.selectExpr("id AS parent", "true AS has_parent")
    pointers = nodes.join(known_parents, "parent", "left").selectExpr(
        "id",
        "if(has_parent, parent, id) AS root",
        "if(has_parent, 1L, 0L) AS depth",
        "has_parent IS NULL AS arrived",
    )
    prev_resolved_count = 0
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers, n_arrived=F.count_if("arrived")
        )
        # Depths are contiguous, so if an iteration resolves no new nodes, only cycles remain.
        if metrics["n_arrived"] in (prev_resolved_count, metrics["n_rows"]):
            return pointers.filter("arrived").drop("arrived")
        prev_resolved_count = metrics["n_arrived"]
        next_hops = pointers.toDF("via", "next_root", "next_depth", "next_arrived")
        for _ in range(3):
            # Resolved nodes join on their own id, so a popular root does not become a hot key.
            lookups = pointers.selectExpr(
                "id", "if(arrived, id, root) AS via", "if(arrived, 0, depth) AS depth"
            )
            pointers = lookups.join(next_hops, "via").selectExpr(
                "id",
                "next_root AS root",
                "depth + next_depth AS depth",
                "next_arrived AS arrived",
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for undirected ``(a, b)`` edges.

    A component is labelled with its smallest node id, and that node itself gets no row. Repeats
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never add edges and shorten long paths geometrically, until only stars
    are left.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = materialize(oriented_edges.distinct())
    while True:
        next_edges = _small_star(_large_star(current_edges))
        current_edges, metrics = materialize_with_metrics(
            next_edges, n_moved=F.count_if("moved")
        )
        if metrics["n_moved"] == 0:
            return current_edges.selectExpr("high AS id", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return (
        edges.join(prepare_for_skew_join(min_neighbors), "low", "left")
        .groupBy("high", F.coalesce("least", "low").alias("low"))
        .agg(F.expr("count(least) > 0 AS moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them.

    High-degree nodes end up in ``low``, so window partitions on ``high`` stay small.
    """
    return edges.withColumn(
        "least", F.min("low").over(Window.partitionBy("high"))
    ).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``(id, score)`` after ``steps`` iterations over ``(source, target, weight)`` edges.

    A node distributes its score in proportion to its outgoing edge weights, or evenly to all nodes
    if it has none. In-degree is unbounded, but out-degree must be small, as in a top-k table.
    """
    endpoints = union_by_name(
        [
            edges.selectExpr(
                "source AS id", "struct(target, double(weight) AS weight) AS edge"
            ),
            edges.selectExpr("target AS id").distinct(),
        ]
    )
    # A weightless self-loop keeps nodes without incoming edges in the result.
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("id")
        .agg(F.collect_list("edge").alias("edges"), F.sum("edge.weight").alias("total"))
        .selectExpr(
            "id", "total", "array_append(edges.target, id) AS targets", "edges.weight"
        ),
        n_dead_ends=F.expr("count_if(total IS NULL)"),
    )
    uniform_score = 1 / max(metrics["n_rows"], 1)
    scores = nodes.select("id", F.lit(uniform_score).alias("score"))
    for step in range(1, steps + 1):
        scored_nodes = nodes.join(scores.hint("shuffle_hash"), "id")
        dangling_mass = 0.0
        if metrics["n_dead_ends"]:
            dangling_mass = (
                scored_nodes.filter("total IS NULL").agg(F.sum("score")).first()[0]
            )
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        incoming_score = F.expr("coalesce(sum(score * get(weight, place) / total), 0)")
        scores = (
            scored_nodes.selectExpr(
                "score", "weight", "total", "posexplode(targets) AS (place, id)"
            )
            .groupBy("id")
            .agg((incoming_score * damping + base_score).alias("score"))
        )
        if metrics["n_dead_ends"] or (step % ITERATIONS_PER_JOB == 0 and step < steps):
            scores = materialize(scores)
    return scores
