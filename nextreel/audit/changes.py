"""Test coverage check for commits, based on a table of ``(commit_id, status, path)`` changes.

A changed source file counts as tested if the stem of a changed test contains its stem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.functions import paths
from nextreel.functions.paths import DEFAULT_LAYOUT, Layout
from nextreel.operators.containment import with_substring_match
from nextreel.operators.partitioning import union_by_name


def get_changed_paths(changes: DataFrame) -> DataFrame:
    """Return each commit's added, copied, modified or renamed paths, trimmed and non-blank."""
    return (
        changes.filter(F.col("status").isin(*paths.COUNTED_STATUSES))
        .select("commit_id", paths.stripped("path").alias("path"))
        .filter("path != ''")
    )


def filter_source_changes(
    changed_paths: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Filter the output of ``get_changed_paths`` to source files, which require a test."""
    return changed_paths.filter(layout.is_source(F.col("path")))


def filter_test_changes(changed_paths: DataFrame) -> DataFrame:
    """Filter the output of ``get_changed_paths`` to test files."""
    return changed_paths.filter(paths.is_test(F.col("path")))


def with_stem(changed_paths: DataFrame) -> DataFrame:
    """Add ``stem``, the name used to match source files to tests."""
    return changed_paths.withColumn("stem", paths.stem("path"))


def with_role(changed_paths: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``role`` (``source``, ``test`` or ``other``) and, for sources and tests, ``stem``."""
    classified = changed_paths.withColumn("role", layout.role(F.col("path")))
    return classified.withColumn(
        "stem", F.when(F.col("role") != "other", paths.stem("path"))
    )


def classify_changes(changes: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each commit's distinct changed paths with ``role`` and ``stem``."""
    return with_role(get_changed_paths(changes).distinct(), layout)


def with_tested_flag(
    classified: DataFrame, scope: Sequence[str] = ("commit_id",)
) -> DataFrame:
    """Deduplicate ``with_role`` rows and flag sources as ``tested`` by tests within ``scope``."""
    source_stem, test_stem = (
        F.expr(f"if(role = '{role}', stem, NULL)") for role in ("source", "test")
    )
    return with_substring_match(
        classified, "tested", source_stem, test_stem, scope, separator="/"
    )


def check_test_coverage(
    changes: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the rows of ``classify_changes`` with ``tested``, which is null for non-sources."""
    return with_tested_flag(with_role(get_changed_paths(changes), layout))


def filter_untested_changes(coverage: DataFrame) -> DataFrame:
    """Return the sources from ``check_test_coverage`` with no matching test in their commit."""
    return coverage.filter("NOT tested").select("commit_id", "path", "stem")


def build_violation_report(coverage: DataFrame) -> DataFrame:
    """Collect the violation messages for each rejected commit, ordered by path."""
    messages = F.transform(F.sort_array(F.collect_list("path")), paths.complaint)
    return (
        filter_untested_changes(coverage)
        .groupBy("commit_id")
        .agg(messages.alias("messages"))
    )


def verdict_agg_expr() -> Column:
    """Aggregate ``with_tested_flag`` rows into a verdict. Rows with a null role are ignored."""
    return paths.verdict(
        has_changes=F.expr("count(role) > 0"),
        has_sources=F.expr("count_if(role = 'source') > 0"),
        has_untested=F.expr("count_if(NOT tested) > 0"),
    ).alias("verdict")


def compute_commit_verdicts(changes: DataFrame, coverage: DataFrame) -> DataFrame:
    """Compute the counts, verdict and exit code for every ``commit_id`` in ``changes``.

    Commit IDs come from the unfiltered rows so that commits that only delete files are included.
    """
    return (
        union_by_name(
            [
                changes.select("commit_id"),
                coverage.select("commit_id", "role", "tested"),
            ]
        )
        .groupBy("commit_id")
        .agg(
            F.expr("count_if(role = 'source') AS n_sources"),
            F.expr("count_if(role = 'test') AS n_tests"),
            F.expr("count_if(NOT tested) AS n_untested"),
            verdict_agg_expr(),
        )
        .withColumn("exit_code", paths.exit_code(F.col("verdict")))
    )
