"""Queries that audit commits for test coverage."""

from pyspark.sql import DataFrame, SparkSession

from nextreel.audit import changes, reports
from nextreel.functions.paths import DEFAULT_LAYOUT, Layout
from nextreel.jobs import audit as jobs
from nextreel.sources.scratch import new_scratch_location
from nextreel.sources.store import Store
from nextreel.sources.tables import FILE_CHANGES, REPO_COMMITS, STAGED_LISTINGS

# Source directories that the default prefixes narrowly miss.
EXTENDED_LAYOUT = Layout(source_prefixes=("pipelines/", "utilities/"))


def _load_checked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.check_test_coverage(FILE_CHANGES.load(spark, data_dir))


def commit_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict, exit code and violations for each captured listing of staged paths."""
    output_path = new_scratch_location(spark)
    jobs.gate_commits(spark, STAGED_LISTINGS.location(data_dir), output_path)
    return Store(spark, output_path).read("results")


def history_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and verdict for each commit."""
    output_path = new_scratch_location(spark)
    jobs.audit_history(
        spark,
        FILE_CHANGES.location(data_dir),
        REPO_COMMITS.location(data_dir),
        output_path,
    )
    return Store(spark, output_path).read("verdicts")


def classified_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each relevant changed path as source, test or other."""
    return changes.classify_changes(FILE_CHANGES.load(spark, data_dir))


def untested_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed source files with no matching test in the same commit."""
    return changes.filter_untested_changes(_load_checked_changes(spark, data_dir))


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations for each rejected commit."""
    return changes.build_violation_report(_load_checked_changes(spark, data_dir))


def audit_prefix_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits whose verdict would change if ``EXTENDED_LAYOUT`` were also checked."""
    file_changes = FILE_CHANGES.load(spark, data_dir)
    return reports.compare_layouts(
        file_changes, DEFAULT_LAYOUT, DEFAULT_LAYOUT | EXTENDED_LAYOUT
    )


def accidental_test_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source files that pass on a false match, e.g. ``log`` matching ``test_catalog``."""
    return reports.find_accidental_matches(FILE_CHANGES.load(spark, data_dir))


def audit_repo_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's monthly and overall rejection rate."""
    return reports.compute_rejection_trend(
        _load_checked_changes(spark, data_dir), REPO_COMMITS.load(spark, data_dir)
    )


def untested_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten files per repository that most often change without a test."""
    return reports.find_untested_hotspots(
        _load_checked_changes(spark, data_dir), REPO_COMMITS.load(spark, data_dir)
    )


def untested_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay between each untested change and its follow-up test."""
    return reports.find_follow_up_tests(
        _load_checked_changes(spark, data_dir), REPO_COMMITS.load(spark, data_dir)
    )


def review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for each change request, evaluating its commits together."""
    return reports.compute_review_verdicts(
        _load_checked_changes(spark, data_dir), REPO_COMMITS.load(spark, data_dir)
    )


def repo_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's current source files with their number of matching tests."""
    output_path = new_scratch_location(spark)
    input_paths = FILE_CHANGES.location(data_dir), REPO_COMMITS.location(data_dir)
    jobs.take_inventory(spark, *input_paths, output_path)
    return Store(spark, output_path).read("sources")
