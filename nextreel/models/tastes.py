"""Taste clustering: k-means on the tags of the titles each user watched.

Each distinct tag is a separate dimension. Vectors and centroids are DataFrames joined on tag, so
there is no limit on the number of tags.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextreel.feedback.habits import count_user_tags
from nextreel.operators.partitioning import prepare_for_skew_join, repartition_by_keys
from nextreel.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_location,
)

# Cluster initialization uses only this many of the most frequent tags, which limits the size of
# MLlib's broadcasts. Subsequent iterations use all tags.
GUESSING_TAGS = 1 << 12
# Iteration stops once at most this fraction of users change cluster, or after MAX_ITERATIONS
# iterations.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 30
# Approximate limit on the entries that one task assembles into vectors.
VECTOR_ENTRIES_PER_TASK = 600_000


def build_taste_vectors(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(user_id, tag, share)``: each user's L2-normalized title counts per tag.

    ``pairs`` should already be materialized.
    """
    counts = materialize(count_user_tags(pairs, titles))
    norms = counts.groupBy("user_id").agg(
        F.expr("sqrt(sum(pow(n_titles, 2))) AS length")
    )
    counts_with_norms = counts.join(prepare_for_skew_join(norms), "user_id")
    return materialize(
        counts_with_norms.selectExpr("user_id", "tag", "n_titles / length AS share")
    )


def fit_centroids(
    vectors: DataFrame, n_clusters: int = 12, seed: int = 42
) -> DataFrame:
    """Run k-means and return the centroids as ``(tag, weights)``.

    ``weights[i]`` is the tag's coordinate in centroid ``i``, or null if that cluster is empty.
    """
    assignments = _initialize_clusters(vectors, n_clusters, seed)
    for _ in range(MAX_ITERATIONS):
        centroids = _compute_centroids(vectors, assignments, n_clusters)
        previous_assignments = assignments.selectExpr("user_id", "cluster AS before")
        assignments, metrics = materialize_with_metrics(
            assign_clusters(centroids, vectors).join(previous_assignments, "user_id"),
            n_moved=F.expr("count_if(cluster != before)"),
        )
        if metrics["n_moved"] <= CONVERGENCE_THRESHOLD * metrics["n_rows"]:
            break
    return centroids


def assign_clusters(centroids: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``(user_id, cluster)`` by nearest centroid. Unseen users and tags are supported."""
    coordinates = centroids.select(F.posexplode("weights")).filter("col IS NOT NULL")
    squared_norms = sorted(
        coordinates.groupBy("pos").agg(F.expr("sum(col * col)")).collect()
    )
    # Squared distance to each centroid, omitting the user's squared norm, which is the same for all.
    distances = (
        f"struct({squared_norm!r}D - 2 * coalesce(sum(share * weights[{cluster}]), 0), {cluster} AS id)"
        for cluster, squared_norm in squared_norms or [(0, 0.0)]
    )
    nearest_cluster = F.expr(f"array_min(array({', '.join(distances)})).id AS cluster")
    return (
        vectors.join(centroids, "tag", "left").groupBy("user_id").agg(nearest_cluster)
    )


def _compute_centroids(
    vectors: DataFrame, assignments: DataFrame, n_clusters: int
) -> DataFrame:
    cluster_sizes = dict(assignments.groupBy("cluster").count().collect())
    means = (
        F.expr(
            f"try_divide(sum(if(cluster = {cluster}, share, 0)), {cluster_sizes.get(cluster, 0)})"
        )
        for cluster in range(n_clusters)
    )
    by_tag = vectors.join(assignments, "user_id").groupBy("tag")
    return materialize(by_tag.agg(F.array(*means).alias("weights")))


def _initialize_clusters(vectors: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Return initial ``(user_id, cluster)`` rows from MLlib k-means on the most frequent tags."""
    spark = vectors.sparkSession
    if vectors.isEmpty():
        return vectors.selectExpr("user_id", "0 AS cluster")
    top_tags = (
        vectors.groupBy("tag")
        .count()
        .orderBy(F.desc("count"), "tag")
        .limit(GUESSING_TAGS)
    )
    tag_indices = top_tags.agg(
        F.posexplode(F.sort_array(F.collect_list("tag"))).alias("place", "tag")
    )
    entries_expr = "sort_array(collect_list(if(place IS NULL, NULL, struct(place, share)))) AS known"
    sparse_vector_fields = f"0Y AS type, {GUESSING_TAGS} AS size, known.place AS indices, known.share AS values"
    n_tasks = vectors.count() / VECTOR_ENTRIES_PER_TASK
    features = (
        repartition_by_keys(
            vectors.join(F.broadcast(tag_indices), "tag", "left"),
            "user_id",
            at_least=n_tasks,
        )
        .groupBy("user_id")
        .agg(F.expr(entries_expr))
        .selectExpr("user_id", f"struct({sparse_vector_fields}) AS features")
    )
    # The struct matches MLlib's sparse vector layout, so it reads back as a vector without a UDF.
    location = new_scratch_location(spark)
    features.write.parquet(location)
    schema = StructType().add("user_id", "long").add("features", VectorUDT())
    training_data = spark.read.schema(schema).parquet(location)
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=20, tol=0.005, predictionCol="cluster"
    )
    return materialize(
        k_means.fit(training_data).transform(training_data).drop("features")
    )
