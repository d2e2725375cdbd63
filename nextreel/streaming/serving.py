"""Streaming jobs that maintain the serving tables. Results are independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextreel.feedback.inbox import (
    DELIVERY_AGGREGATIONS,
    filter_failed_lines,
    deduplicate_deliveries,
    validate_inbox,
)
from nextreel.feedback.interactions import (
    PAIR_KEYS,
    filter_timestamped_feedback,
    valid_feedback,
)
from nextreel.operators.ranking import collect_ordered_list, top_k
from nextreel.recommend.neighbors import content_neighbors
from nextreel.sources.merging import make_merge_function, merge_by_key
from nextreel.sources.scratch import materialize
from nextreel.sources.store import Commit
from nextreel.sources.tables import FEEDBACK, FEEDBACK_INBOX, TITLES
from nextreel.streaming.runner import AVAILABLE_NOW, Pace, start_store_stream


def follow_inbox(
    spark: SparkSession, inbox: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Validate raw feedback and deduplicate events, no matter how late they are redelivered.

    Maintains ``events``, with the values from each event's first line and its delivery count, and
    ``quarantine`` for lines that fail validation.
    """

    def process_batch(validated_batch: DataFrame, commit: Commit) -> None:
        commit.append("quarantine", filter_failed_lines(validated_batch))
        merge_deliveries = make_merge_function(["event_id"], DELIVERY_AGGREGATIONS)
        merge_by_key(
            commit,
            "events",
            deduplicate_deliveries(validated_batch),
            "event_id",
            merge_deliveries,
        )

    return start_store_stream(
        validate_inbox(pace.read(spark, FEEDBACK_INBOX, inbox)),
        output,
        process_batch,
        pace,
    )


def _collect_recent_histories(viewings: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` most recently watched distinct titles, with their ``times``."""
    latest_viewings = viewings.groupBy(*PAIR_KEYS).agg(F.max("ts").alias("ts"))
    return (
        top_k(latest_viewings, ["user_id"], [F.desc("ts"), "item_id"], k)
        .groupBy("user_id")
        .agg(collect_ordered_list(F.struct("item_id", "ts"), "rank").alias("latest"))
        .selectExpr(
            "user_id",
            "latest.item_id AS item_ids",
            "latest[0].ts AS last_ts",
            "latest.ts AS times",
        )
    )


def follow_recent_history(
    spark: SparkSession,
    feedback: str,
    output: str,
    k: int = 20,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track each user's most recently watched titles for serving.

    Maintains ``histories``, which is the only state needed: a title evicted from a history can
    only re-enter with a later viewing, so its earlier viewings need not be stored.
    """
    viewings = filter_timestamped_feedback(pace.read(spark, FEEDBACK, feedback)).select(
        *PAIR_KEYS, "ts"
    )

    def merge_histories(histories: DataFrame) -> DataFrame:
        entries = F.inline(F.arrays_zip("item_ids", "times")).alias("item_id", "ts")
        return _collect_recent_histories(histories.select("user_id", entries), k)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        merge_by_key(
            commit,
            "histories",
            _collect_recent_histories(batch, k),
            "user_id",
            merge_histories,
        )

    return start_store_stream(viewings, output, process_batch, pace)


def follow_watch_next(
    spark: SparkSession,
    feedback: str,
    titles: str,
    output: str,
    k: int = 5,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Recommend the unwatched titles most similar to each user's last watched title.

    Maintains ``suggestions``, the underlying ``viewings``, and ``content_neighbors``, which is
    computed in the first batch and never refreshed.
    """
    catalogue = TITLES.read(spark, titles)
    viewings = valid_feedback(pace.read(spark, FEEDBACK, feedback)).select(
        *PAIR_KEYS, "ts"
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        if "content_neighbors" not in commit:
            commit.write("content_neighbors", content_neighbors(catalogue))
        keep_latest = make_merge_function(PAIR_KEYS, {"ts": "max(ts)"})
        merged_viewings = merge_by_key(
            commit, "viewings", keep_latest(batch), "user_id", keep_latest
        )
        active_users = materialize(batch.select("user_id").distinct())
        user_viewings = merged_viewings.join(active_users, "user_id", "semi")
        last_watched = top_k(
            user_viewings.filter("ts IS NOT NULL"),
            ["user_id"],
            [F.desc("ts"), "item_id"],
            1,
        )
        candidates = (
            last_watched.selectExpr("user_id", "item_id AS anchor_id")
            .join(
                commit.read("content_neighbors").toDF("anchor_id", "item_id", "sim"),
                "anchor_id",
            )
            .join(user_viewings, PAIR_KEYS, "anti")
        )
        top_candidates = top_k(candidates, ["user_id"], [F.desc("sim"), "item_id"], k)
        suggestions = top_candidates.select(
            "user_id", "rank", "anchor_id", "item_id", "sim"
        )
        commit.upsert("suggestions", suggestions, ["user_id"], remove=active_users)

    return start_store_stream(viewings, output, process_batch, pace)
