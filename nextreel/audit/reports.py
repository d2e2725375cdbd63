"""Reports on how consistently source changes are accompanied by tests.

``coverage`` is the output of ``changes.check_test_coverage``; ``commits`` has one row per commit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.audit.changes import (
    get_changed_paths,
    filter_test_changes,
    check_test_coverage,
    verdict_agg_expr,
    filter_source_changes,
    with_stem,
    with_tested_flag,
)
from nextreel.functions import paths
from nextreel.functions.clock import (
    SECOND,
    to_micros,
    micros_between,
    month_label,
    utc_month,
)
from nextreel.functions.paths import DEFAULT_LAYOUT, Layout
from nextreel.operators.containment import join_on_substring
from nextreel.operators.partitioning import union_by_name
from nextreel.operators.ranking import collect_ordered_list, top_k
from nextreel.operators.sequences import with_next_event
from nextreel.sources.scratch import materialize


def compare_layouts(
    changes: DataFrame, default_layout: Layout, wider_layout: Layout
) -> DataFrame:
    """Return the commits whose verdict differs between two layouts.

    Whether a file is tested does not depend on the layout, so the matching runs only once.
    """

    def build_verdict_expr(layout: Layout) -> Column:
        is_source = layout.is_source(F.col("path"))
        return paths.verdict(
            F.lit(True), F.bool_or(is_source), F.bool_or(is_source & ~F.col("tested"))
        )

    return (
        check_test_coverage(changes, default_layout | wider_layout)
        .groupBy("commit_id")
        .agg(
            build_verdict_expr(default_layout).alias("default_verdict"),
            build_verdict_expr(wider_layout).alias("wider_verdict"),
        )
        .filter("default_verdict != wider_verdict")
    )


def find_accidental_matches(
    changes: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find sources that pass only because their stem is part of a longer word in a test name."""
    changed_paths = materialize(with_stem(get_changed_paths(changes).distinct()))
    sources = filter_source_changes(changed_paths, layout)
    tests = filter_test_changes(changed_paths).toDF(
        "commit_id", "test_path", "test_stem"
    )
    stems = sources.select("commit_id", "stem").distinct()
    is_whole_word = F.expr("contains('_' || test_stem || '_', '_' || stem || '_')")
    matches = materialize(
        join_on_substring(stems, "stem", tests, "test_stem", ["commit_id"])
    )
    return (
        matches.join(matches.filter(is_whole_word), ["commit_id", "stem"], "anti")
        .groupBy("commit_id", "stem")
        .agg(collect_ordered_list("test_path").alias("test_paths"))
        .join(sources, ["commit_id", "stem"])
        .select("commit_id", "path", "test_paths")
    )


def compute_rejection_trend(coverage: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute rejection rates per repository and UTC month, with a rollup under month ``all``."""
    verdicts = coverage.groupBy("commit_id").agg(verdict_agg_expr())
    return (
        commits.join(verdicts, "commit_id", "left")
        .withColumn("month", utc_month("committed_at"))
        .groupingSets([["repo", "month"], ["repo"]], "repo", "month")
        .agg(
            F.expr("count(*) AS n_commits"),
            F.expr("count_if(verdict = 'passed') AS n_passed"),
            F.expr("count_if(verdict = 'rejected') AS n_rejected"),
        )
        .withColumn("month", F.coalesce(month_label(F.col("month")), F.lit("all")))
        .withColumn(
            "rejection_rate", F.expr("try_divide(n_rejected, n_passed + n_rejected)")
        )
    )


def find_untested_hotspots(
    coverage: DataFrame, commits: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` source files most often changed without a test in each repository."""
    file_stats = (
        coverage.filter("role = 'source'")
        .join(commits, "commit_id")
        .groupBy("repo", "path")
        .agg(
            F.expr("count(*) AS n_changes"),
            F.expr("count_if(NOT tested) AS n_untested"),
            F.expr("count(DISTINCT if(tested, NULL, author)) AS n_authors"),
            F.expr("max(if(tested, NULL, committed_at)) AS last_untested_at"),
        )
        .filter("n_untested > 0")
    )
    return top_k(file_stats, ["repo"], [F.desc("n_untested"), "path"], k).select(
        "repo",
        "rank",
        "path",
        "n_changes",
        "n_untested",
        "n_authors",
        "last_untested_at",
    )


def find_follow_up_tests(coverage: DataFrame, commits: DataFrame) -> DataFrame:
    """For each untested change, find the next commit in its repository with a matching test.

    Stems are matched once per repository rather than per change; an as-of join then finds the commit.
    """
    timestamped = materialize(
        coverage.filter("role = 'test' OR NOT tested")
        .join(commits, "commit_id")
        .select("commit_id", "path", "role", "stem", "repo", "committed_at")
    )
    untested = timestamped.filter("role = 'source'")
    tests = timestamped.filter("role = 'test'").selectExpr(
        "repo", "stem AS test_stem", "committed_at AS tested_at", "commit_id"
    )
    stem_matches = join_on_substring(
        untested.select("repo", "stem").distinct(),
        "stem",
        tests.select("repo", "test_stem").distinct(),
        "test_stem",
        ["repo"],
    )
    follow_ups = with_next_event(
        untested,
        "committed_at",
        tests.join(materialize(stem_matches), ["repo", "test_stem"]),
        ["tested_at", "commit_id"],
        ["repo", "stem"],
        strictly_after=True,
    )
    delay_micros = micros_between("committed_at", "next_event.tested_at")
    return follow_ups.select(
        "commit_id",
        "path",
        "repo",
        F.col("next_event.commit_id").alias("catch_up_commit"),
        F.call_function("div", delay_micros, F.lit(to_micros(SECOND))).alias(
            "delay_seconds"
        ),
    )


def compute_review_verdicts(coverage: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute a verdict per change request, accepting a matching test from any of its commits."""
    review_keys = ["repo", "review_id"]
    review_commits = commits.filter("review_id IS NOT NULL").select(
        "commit_id", *review_keys
    )
    commit_coverage = materialize(coverage.join(review_commits, "commit_id"))
    rejected = (
        commit_coverage.filter("NOT tested")
        .selectExpr(*review_keys, "commit_id AS rejected")
        .distinct()
    )
    review_coverage = with_tested_flag(
        commit_coverage.drop("commit_id", "tested"), review_keys
    )
    return (
        union_by_name([review_commits, rejected, review_coverage])
        .groupBy(*review_keys)
        .agg(
            F.count("commit_id").alias("n_commits"),
            F.count("rejected").alias("n_rejected_commits"),
            F.expr("count_if(NOT tested) AS n_untested"),
            verdict_agg_expr(),
        )
    )
