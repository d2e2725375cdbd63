"""Jobs that check commits for source changes without tests."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nextreel.audit.changes import (
    check_test_coverage,
    compute_commit_verdicts,
    filter_untested_changes,
)
from nextreel.audit.inventory import get_live_paths, count_tests_per_source
from nextreel.audit.listings import check_listings
from nextreel.functions.paths import ROOT_FILES, SOURCE_PREFIXES, Layout
from nextreel.operators.partitioning import union_by_name
from nextreel.sources.scratch import frees_scratch, materialize
from nextreel.sources.store import Store
from nextreel.sources.tables import FILE_CHANGES, REPO_COMMITS, STAGED_LISTINGS


@frees_scratch
def gate_commits(
    spark: SparkSession,
    listings: str,
    output: str,
    source_prefixes: Sequence[str] = SOURCE_PREFIXES,
    root_files: Sequence[str] = ROOT_FILES,
) -> int:
    """Check each listing of staged paths and return exit code 1 if any commit is blocked.

    Publishes ``results``.
    """
    layout = Layout(source_prefixes, root_files)
    with Store(spark, output).commit(**vars(layout)) as commit:
        checked_listings = check_listings(STAGED_LISTINGS.read(spark, listings), layout)
        results = commit.write("results", checked_listings)
    n_blocked = results.filter("exit_code = 1").count()
    logging.getLogger(__name__).info("%d listings block their commit", n_blocked)
    return 1 if n_blocked else 0


@frees_scratch
def audit_history(
    spark: SparkSession,
    changes: str,
    commits: str,
    output: str,
    source_prefixes: Sequence[str] = SOURCE_PREFIXES,
    root_files: Sequence[str] = ROOT_FILES,
) -> None:
    """Check every commit across repositories for source changes without matching tests.

    Publishes ``verdicts`` and ``untested``.
    """
    layout = Layout(source_prefixes, root_files)
    changes_df = FILE_CHANGES.read(spark, changes)
    commits_df = REPO_COMMITS.read(spark, commits).select("commit_id", "repo")
    coverage_df = materialize(check_test_coverage(changes_df, layout))
    verdicts = compute_commit_verdicts(
        union_by_name([changes_df, commits_df]), coverage_df
    )
    with Store(spark, output).commit(**vars(layout)) as commit:
        commit.write("untested", filter_untested_changes(coverage_df))
        commit.write("verdicts", commits_df.join(verdicts, "commit_id", "right"))


@frees_scratch
def take_inventory(
    spark: SparkSession,
    changes: str,
    commits: str,
    output: str,
    source_prefixes: Sequence[str] = SOURCE_PREFIXES,
    root_files: Sequence[str] = ROOT_FILES,
) -> None:
    """Derive each repository's current files from its history and count tests per source file.

    Publishes ``paths`` and ``sources``.
    """
    layout = Layout(source_prefixes, root_files)
    live_paths = get_live_paths(
        FILE_CHANGES.read(spark, changes), REPO_COMMITS.read(spark, commits)
    )
    with Store(spark, output).commit(**vars(layout)) as commit:
        commit.write(
            "sources", count_tests_per_source(commit.write("paths", live_paths), layout)
        )
