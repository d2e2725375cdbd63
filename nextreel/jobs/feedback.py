"""Jobs that ingest feedback and maintain the tables derived from it."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextreel.feedback.inbox import (
    filter_failed_lines,
    deduplicate_deliveries,
    find_duplicate_lines,
    validate_inbox,
)
from nextreel.feedback.interactions import (
    PAIR_KEYS,
    PAIR_AGGREGATIONS,
    aggregate_pairs,
    received_before,
    temporal_split,
    valid_feedback,
)
from nextreel.feedback.monitoring import build_audience_sketches
from nextreel.functions.clock import utc_month
from nextreel.operators.partitioning import union_by_name
from nextreel.sources.merging import make_merge_function, merge_by_key
from nextreel.sources.scratch import frees_scratch, materialize, new_scratch_location
from nextreel.sources.store import Commit, Store
from nextreel.sources.tables import FEEDBACK, FEEDBACK_INBOX


@frees_scratch
def ingest_feedback(spark: SparkSession, inbox: str, output: str) -> None:
    """Parse, validate and deduplicate raw JSON feedback events.

    Publishes ``events``, and ``quarantine`` for invalid and duplicate lines.
    """
    validated_df = materialize(validate_inbox(FEEDBACK_INBOX.read(spark, inbox)))
    with Store(spark, output).commit() as commit:
        events = commit.write("events", deduplicate_deliveries(validated_df))
        quarantine_df = union_by_name(
            [
                filter_failed_lines(validated_df),
                find_duplicate_lines(validated_df, events),
            ]
        )
        commit.write("quarantine", quarantine_df)


class MonthlyLoad(NamedTuple):
    """Row count and latest arrival time (``until``, in epoch microseconds) for one UTC ``month``."""

    month: date
    n_rows: int
    until: int


def merge_load(store: Store, load: MonthlyLoad, interactions: DataFrame) -> None:
    """Merge one load's interactions into the stored table, skipping loads already merged."""
    notes = store.snapshot().notes
    month = load.month.isoformat()
    if "merged_until" not in notes or load.until > notes["merged_until"]:
        load_counts = notes.get("loads", {})
        load_counts[month] = load_counts.get(month, 0) + load.n_rows
        with store.commit(loads=load_counts, merged_until=load.until) as commit:
            _merge_interactions(
                commit, interactions.withColumn("load", F.lit(load.month))
            )


def _merge_interactions(commit: Commit, load_df: DataFrame) -> None:
    updates = load_df.selectExpr(*PAIR_KEYS, *PAIR_AGGREGATIONS, "load AS last_load")
    merge_fn = make_merge_function(
        PAIR_KEYS, {**PAIR_AGGREGATIONS, "last_load": "max(last_load)"}
    )
    merge_by_key(commit, "interactions", updates, "user_id", merge_fn)


def _collect_monthly_loads(feedback: DataFrame) -> list[MonthlyLoad]:
    by_month = feedback.groupBy(utc_month("received_at"))
    monthly_stats = by_month.agg(F.count("*"), F.unix_micros(F.max("received_at")))
    return sorted(map(MonthlyLoad._make, monthly_stats.collect()))


def get_unmerged_feedback(feedback: DataFrame, store: Store) -> DataFrame:
    """Return rows received after the high-water mark, using a filter that prunes older files.

    Raises ``ValueError`` if rows were backfilled behind the mark, as they would never be merged.
    """
    notes = store.snapshot().notes
    if "merged_until" not in notes:
        return feedback
    is_new = F.col("received_at") > F.timestamp_micros(F.lit(notes["merged_until"]))
    # The total count only reads file footers; old rows are scanned only if the counts do not match.
    if feedback.count() - feedback.filter(is_new).count() != sum(
        notes["loads"].values()
    ):
        for load in _collect_monthly_loads(feedback.filter(~is_new)):
            if load.n_rows != notes["loads"].get(load.month.isoformat()):
                raise ValueError(
                    f"the arrivals of {load.month:%Y-%m} changed after their merge"
                )
    return feedback.filter(is_new)


@frees_scratch
def upsert_interactions(
    spark: SparkSession, feedback: str, output: str, open_month: date | None = None
) -> None:
    """Incrementally merge feedback received since the last run into the stored interactions.

    Each month is committed separately, and the next run resumes a partially loaded month.
    ``open_month`` excludes that month and later ones. Maintains ``interactions``; the ``loads``
    commit note records the number of feedback rows merged per month.
    """
    store = Store(spark, output)
    new_feedback = get_unmerged_feedback(FEEDBACK.read(spark, feedback), store)
    if open_month is not None:
        new_feedback = new_feedback.filter(received_before(open_month.replace(day=1)))
    pending_df = aggregate_pairs(
        valid_feedback(new_feedback), utc_month("received_at").alias("load")
    )

    # Stage all pending loads in a single pass over the feedback.
    staging_path = new_scratch_location(spark)
    pending_df.write.partitionBy("load").parquet(staging_path)
    staged_df = spark.read.schema(pending_df.schema).parquet(staging_path)
    for load in _collect_monthly_loads(new_feedback):
        merge_load(store, load, staged_df.filter(F.col("load") == load.month))
    if store.latest_version() == 0:
        with store.commit() as commit:
            _merge_interactions(commit, staged_df)


@frees_scratch
def split_feedback(
    spark: SparkSession, feedback: str, output: str, cutoff: date
) -> None:
    """Split feedback at midnight UTC on the cutoff date, for reuse across experiments.

    Publishes ``train`` and ``test``.
    """
    split = temporal_split(FEEDBACK.read(spark, feedback), cutoff)
    with Store(spark, output).commit(cutoff=cutoff) as commit:
        commit.write("train", split.train)
        commit.write("test", split.test)


def sketch_audiences(spark: SparkSession, feedback: str, output: str) -> None:
    """Build mergeable HyperLogLog sketches of each title's monthly audience.

    Publishes ``sketches``; query any range of months with ``monitoring.estimate_audiences_between``.
    """
    with Store(spark, output).commit() as commit:
        commit.write(
            "sketches", build_audience_sketches(FEEDBACK.read(spark, feedback))
        )
