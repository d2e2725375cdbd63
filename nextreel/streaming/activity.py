"""Streaming jobs for viewing activity: trending titles, sessions and impression conversions.

Only feedback whose event time is within a day of its arrival time is used. A micro-batch therefore
spans only a few days, and reads only those days from the stored tables.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextreel.evaluation.live import with_conversion_time
from nextreel.feedback.interactions import PAIR_KEYS, filter_timestamped_feedback
from nextreel.functions.clock import DAY, to_micros, micros_between, time_bucket
from nextreel.operators.partitioning import repartition_by_keys, union_by_name
from nextreel.operators.ranking import top_k
from nextreel.operators.sequences import with_episode_start
from nextreel.sources.merging import make_merge_function, merge_by_period
from nextreel.sources.scratch import materialize, materialize_with_metrics
from nextreel.sources.store import Commit, Snapshot
from nextreel.sources.tables import FEEDBACK, IMPRESSIONS
from nextreel.streaming.runner import AVAILABLE_NOW, Pace, start_store_stream

CLOCK_TOLERANCE = DAY
SESSION_GAP = timedelta(minutes=30)


def filter_on_time_feedback(feedback: DataFrame) -> DataFrame:
    """Return the valid rows whose ``ts`` is within ``CLOCK_TOLERANCE`` of ``received_at``."""
    clock_skew = F.abs(micros_between("ts", "received_at"))
    return filter_timestamped_feedback(feedback).filter(
        clock_skew <= to_micros(CLOCK_TOLERANCE)
    )


def follow_trending(
    spark: SparkSession,
    feedback: str,
    output: str,
    k: int = 10,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Rank titles by distinct users in seven-day sliding windows that start every UTC midnight.

    Maintains ``rankings``, including open windows, and the underlying ``viewings`` and
    ``audiences`` tables. Each batch adds the users who are new to a title's window and re-ranks
    only the affected windows. State is stored in tables because keyed streaming state would need
    seven entries per viewing.
    """
    on_time_feedback = filter_on_time_feedback(pace.read(spark, FEEDBACK, feedback))

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        first_day, last_day = map(F.lit, batch.agg(F.min("day"), F.max("day")).first())
        stored_viewings = commit.read("viewings") if "viewings" in commit else None
        viewings = commit.append("viewings", batch.distinct()).withColumn(
            "is_new", F.lit(True)
        )
        if stored_viewings is not None:
            viewings_in_range = stored_viewings.filter(
                F.col("day").between(first_day - 6, last_day + 6)
            )
            prior_viewings = viewings_in_range.join(
                viewings, PAIR_KEYS, "semi"
            ).withColumn("is_new", F.lit(False))
            viewings = union_by_name([viewings, prior_viewings])
        new_user_counts = (
            repartition_by_keys(viewings, *PAIR_KEYS)
            .withColumn("week", F.expr("explode(sequence(day - 6, day))"))
            .groupBy(*PAIR_KEYS, "week")
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .groupBy("week", "item_id")
            .agg(F.expr("count(*) AS n_users"))
        )
        sum_counts = make_merge_function(
            ["week", "item_id"], {"n_users": "sum(n_users)"}
        )
        merge_by_period(
            commit, "audiences", new_user_counts, F.floor(F.col("week") / 7), sum_counts
        )
        affected_audiences = commit.read("audiences").filter(
            F.col("week").between(first_day - 6, last_day)
        )
        ranked = top_k(affected_audiences, ["week"], [F.desc("n_users"), "item_id"], k)
        window_start = F.timestamp_micros(F.col("week") * to_micros(DAY)).alias(
            "window_start"
        )
        rankings = ranked.select(window_start, "rank", "item_id", "n_users")
        commit.upsert("rankings", rankings, ["window_start"])

    return start_store_stream(
        on_time_feedback.select(*PAIR_KEYS, time_bucket("ts", DAY).alias("day")),
        output,
        process_batch,
        pace,
    )


def follow_sessions(
    spark: SparkSession, feedback: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Group feedback into viewing sessions, split at inactivity gaps of over thirty minutes.

    A session is written to ``closed_sessions`` once no later arrival can change it. Until then it
    is in ``open_sessions``; ``read_all_sessions`` reads both. If batches are processed out of
    arrival order, the affected closed sessions are recomputed from the stored ``visits``.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        # Rows that arrive later cannot have an event time before the watermark.
        batch_watermark = F.unix_micros(F.max("received_at")) - to_micros(
            CLOCK_TOLERANCE
        )
        watermark = F.greatest(batch_watermark, F.lit(commit.notes.get("horizon")))
        commit.notes["horizon"] = batch.agg(watermark).first()[0]

        visits = commit.append("visits", _aggregate_visits(batch))
        reopened_sessions = None
        if "closed_sessions" in commit:
            reopened_sessions = materialize(
                _filter_recent_spans(
                    visits, commit.read("closed_sessions"), SESSION_GAP
                )
            )
            pending_spans = union_by_name(
                [visits, reopened_sessions, commit.read("open_sessions")]
            )
            visits = _filter_recent_spans(
                pending_spans, commit.read("visits"), timedelta(0)
            )
        sessions = materialize(_sessionize(visits))
        is_open = F.unix_micros("last_ts") + to_micros(SESSION_GAP) >= F.lit(
            commit.notes["horizon"]
        )
        closed_sessions = sessions.filter(~is_open)
        commit.upsert(
            "closed_sessions",
            closed_sessions,
            ["user_id", "first_ts"],
            remove=reopened_sessions,
        )
        commit.write("open_sessions", sessions.filter(is_open))

    return start_store_stream(
        filter_on_time_feedback(pace.read(spark, FEEDBACK, feedback)),
        output,
        process_batch,
        pace,
    )


def read_all_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the union of the closed and open sessions stored by ``follow_sessions``."""
    return union_by_name(
        [snapshot.read("closed_sessions"), snapshot.read("open_sessions")]
    )


def _aggregate_visits(feedback: DataFrame) -> DataFrame:
    """Aggregate by user, title and time bucket (``cell``). No session gap fits within a bucket."""
    return feedback.groupBy(
        *PAIR_KEYS, time_bucket("ts", SESSION_GAP).alias("cell")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.expr("count(*) AS n_rows"),
        F.sum("weight").alias("weight"),
    )


def _filter_recent_spans(
    reference_spans: DataFrame, stored_spans: DataFrame, margin: timedelta
) -> DataFrame:
    """Return stored spans that end at most ``margin`` before their user's first reference span."""
    cutoff = F.unix_micros(F.min("first_ts")) - to_micros(margin)
    user_cutoffs, metrics = materialize_with_metrics(
        reference_spans.groupBy("user_id").agg(cutoff.alias("begins")),
        earliest=F.min("begins"),
    )
    # Filter on a literal so predicate pushdown can skip files with older spans.
    recent_spans = stored_spans.filter(
        F.col("last_ts") >= F.timestamp_micros(F.lit(metrics["earliest"]))
    )
    return (
        recent_spans.join(user_cutoffs, "user_id")
        .filter("unix_micros(last_ts) >= begins")
        .drop("begins")
    )


def _sessionize(visits: DataFrame) -> DataFrame:
    span_aggs = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    bucket_spans = visits.groupBy("user_id", "cell").agg(*span_aggs)
    session_starts = with_episode_start(bucket_spans, ["user_id"], SESSION_GAP).drop(
        "first_ts", "last_ts"
    )
    return (
        visits.join(session_starts, ["user_id", "cell"])
        .groupBy("user_id", "episode_start")
        .agg(
            *span_aggs,
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("item_id").alias("n_titles"),
            F.sum("weight").alias("weight"),
        )
        .drop("episode_start")
    )


def follow_take_up(
    spark: SparkSession,
    impressions: str,
    feedback: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Record each impression's first viewing within a day, regardless of which arrives first.

    Maintains ``viewings`` and ``outcomes``, which has one row per impression as soon as it arrives.
    Each batch reads only the stored days within a day of its own date range, and only its own
    users and titles.
    """
    impression_events = (
        pace.read(spark, IMPRESSIONS, impressions)
        .filter("user_id IS NOT NULL")
        .drop("variant")
    )
    viewing_events = filter_on_time_feedback(
        pace.read(spark, FEEDBACK, feedback)
    ).select(*PAIR_KEYS, "ts")
    events = union_by_name([impression_events, viewing_events]).withColumn(
        "day", time_bucket(F.coalesce("shown_at", "ts"), DAY)
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        first_day, last_day = batch.agg(F.min("day") - 1, F.max("day") + 1).first()
        in_date_range = F.col("day").between(F.lit(first_day), F.lit(last_day))
        new_viewings = commit.append(
            "viewings", batch.filter("ts IS NOT NULL").select(*PAIR_KEYS, "ts", "day")
        )
        pending_impressions = batch.filter("ts IS NULL").drop("ts")
        if "outcomes" in commit:
            stored_impressions = (
                commit.read("outcomes").filter(in_date_range).drop("taken_at")
            )
            pending_impressions = union_by_name(
                [
                    pending_impressions,
                    stored_impressions.join(
                        new_viewings.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "semi"
                    ),
                ]
            )
        viewings_in_range = commit.read("viewings").filter(in_date_range)
        outcomes = with_conversion_time(
            materialize(pending_impressions.distinct()), viewings_in_range
        )
        commit.upsert("outcomes", outcomes, ["request_id", "slot"])

    return start_store_stream(events, output, process_batch, pace)
