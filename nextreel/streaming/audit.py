"""Streaming job that audits commits for untested file changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nextreel.audit.changes import (
    classify_changes,
    compute_commit_verdicts,
    with_tested_flag,
)
from nextreel.sources.merging import merge_by_key
from nextreel.sources.scratch import materialize
from nextreel.sources.store import Commit
from nextreel.sources.tables import FILE_CHANGES
from nextreel.streaming.runner import AVAILABLE_NOW, Pace, start_store_stream


def follow_commit_verdicts(
    spark: SparkSession, changes: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Update each commit's verdict as its changed paths arrive, with no limit on lateness.

    Maintains ``verdicts`` and the underlying ``paths`` table. Only the commits in a batch are
    re-evaluated, and only their buckets are read. Paths are stored in a table rather than keyed
    streaming state because a single commit can be very large.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        paths = merge_by_key(
            commit,
            "paths",
            classify_changes(batch),
            "commit_id",
            lambda df: df.distinct(),
        )
        affected_commits = materialize(batch.select("commit_id").distinct())
        flagged_paths = with_tested_flag(
            paths.join(affected_commits, "commit_id", "semi")
        )
        verdicts = compute_commit_verdicts(affected_commits, flagged_paths).select(
            "commit_id", "n_untested", "verdict"
        )
        commit.upsert("verdicts", verdicts, ["commit_id"])

    return start_store_stream(
        pace.read(spark, FILE_CHANGES, changes), output, process_batch, pace
    )
