"""Queries that run a streaming job over the available files and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nextreel.logs.run_files import read_run_logs
from nextreel.sources.scratch import new_scratch_location
from nextreel.sources.store import Snapshot, Store
from nextreel.sources.tables import (
    FEEDBACK,
    FEEDBACK_INBOX,
    FILE_CHANGES,
    IMPRESSIONS,
    LOG_RECORDS,
    TITLES,
    Table,
)
from nextreel.streaming import activity, audit, logs, serving


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start_query: Callable, *inputs: Table
) -> Snapshot:
    output_path = new_scratch_location(spark)
    start_query(
        spark, *[table.location(data_dir) for table in inputs], output_path
    ).awaitTermination()
    return Store(spark, output_path).snapshot()


def run_log_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log records to a text log per run and read the logs back line by line."""
    output_path = new_scratch_location(spark)
    checkpoint_path = new_scratch_location(spark)
    input_path = LOG_RECORDS.location(data_dir)
    logs.follow_run_logs(
        spark, input_path, output_path, checkpoint_path
    ).awaitTermination()
    return read_run_logs(spark, output_path)


def stream_commit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verdict for each processed commit."""
    return _run_stream_to_completion(
        spark, data_dir, audit.follow_commit_verdicts, FILE_CHANGES
    ).read("verdicts")


def stream_log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log record counts by module and level in five-minute windows."""
    return _run_stream_to_completion(
        spark, data_dir, logs.follow_level_counts, LOG_RECORDS
    ).read("counts")


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error bursts within each run."""
    return _run_stream_to_completion(
        spark, data_dir, logs.follow_error_bursts, LOG_RECORDS
    ).read("bursts")


def stream_feedback_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid feedback events, deduplicated, with their delivery counts."""
    return _run_stream_to_completion(
        spark, data_dir, serving.follow_inbox, FEEDBACK_INBOX
    ).read("events")


def stream_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 20 most recently watched titles."""
    snapshot = _run_stream_to_completion(
        spark, data_dir, serving.follow_recent_history, FEEDBACK
    )
    return snapshot.read("histories").drop("times")


def stream_watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five unseen titles similar to each user's most recently watched title."""
    snapshot = _run_stream_to_completion(
        spark, data_dir, serving.follow_watch_next, FEEDBACK, TITLES
    )
    return snapshot.read("suggestions")


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched titles in each one-week sliding window."""
    return _run_stream_to_completion(
        spark, data_dir, activity.follow_trending, FEEDBACK
    ).read("rankings")


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's viewing sessions, both closed and open."""
    return activity.read_all_sessions(
        _run_stream_to_completion(spark, data_dir, activity.follow_sessions, FEEDBACK)
    )


def stream_impression_take_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the time its title was watched, if that was within a day."""
    snapshot = _run_stream_to_completion(
        spark, data_dir, activity.follow_take_up, IMPRESSIONS, FEEDBACK
    )
    return snapshot.read("outcomes").select(
        "request_id", "slot", "user_id", "item_id", "taken_at"
    )
