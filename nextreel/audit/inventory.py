"""List each repository's current files and find source files with no test in the repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.audit.changes import filter_test_changes, filter_source_changes, with_stem
from nextreel.functions.paths import COUNTED_STATUSES, DEFAULT_LAYOUT, Layout, stripped
from nextreel.operators.containment import join_on_substring
from nextreel.operators.partitioning import prepare_for_skew_join
from nextreel.sources.scratch import materialize

DELETED_STATUS = "D"


def get_live_paths(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Return ``(repo, path, last_changed_at)`` for paths whose latest changes aren't all deletes."""
    latest = F.max(
        F.struct("committed_at", (F.col("status") != DELETED_STATUS).alias("is_live"))
    )
    return (
        changes.filter(F.col("status").isin(*COUNTED_STATUSES, DELETED_STATUS))
        .withColumn("path", stripped("path"))
        .filter("path != ''")
        .join(commits, "commit_id")
        .groupBy("repo", "path")
        .agg(latest.alias("latest"))
        .filter("latest.is_live")
        .selectExpr("repo", "path", "latest.committed_at AS last_changed_at")
    )


def count_tests_per_source(
    live_paths: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each source file with ``n_tests``, the number of live tests that match it.

    ``live_paths`` is the materialized output of ``get_live_paths``.
    """
    sources = with_stem(filter_source_changes(live_paths, layout))
    tests = (
        with_stem(filter_test_changes(live_paths))
        .groupBy("repo", F.col("stem").alias("test_stem"))
        .count()
    )
    stems = materialize(sources.select("repo", "stem").distinct())
    test_counts = (
        join_on_substring(stems, "stem", materialize(tests), "test_stem", ["repo"])
        .groupBy("repo", "stem")
        .agg(F.sum("count").alias("n_tests"))
    )
    joined = sources.join(prepare_for_skew_join(test_counts), ["repo", "stem"], "left")
    return joined.selectExpr(*live_paths.columns, "coalesce(n_tests, 0) AS n_tests")
