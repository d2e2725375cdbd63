"""Queries that ingest, aggregate and profile viewing feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextreel.feedback import habits, monitoring
from nextreel.feedback import interactions as signals
from nextreel.feedback.retention import retention
from nextreel.functions.clock import month_label
from nextreel.functions.events import EVENT_FIELDS
from nextreel.jobs import feedback as jobs
from nextreel.operators.partitioning import union_by_name
from nextreel.plans.inputs import CUTOFF, materialize_user_item_pairs
from nextreel.sources.scratch import new_scratch_location
from nextreel.sources.store import Store
from nextreel.sources.tables import FEEDBACK, FEEDBACK_INBOX, TITLES, VIEWERS


def feedback_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome of each inbox line, with parsed fields for accepted lines."""
    store = Store(spark, new_scratch_location(spark))
    jobs.ingest_feedback(spark, FEEDBACK_INBOX.location(data_dir), store.root)
    accepted = store.read("events").withColumn("outcome", F.lit("accepted"))
    return union_by_name([accepted, store.read("quarantine")]).select(
        "line_id", "outcome", *EVENT_FIELDS
    )


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted interaction per user and title."""
    return signals.interactions(FEEDBACK.load(spark, data_dir))


def interactions_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feedback month by month and return the stored interactions."""
    store = Store(spark, new_scratch_location(spark))
    jobs.upsert_interactions(spark, FEEDBACK.location(data_dir), store.root)
    return store.read("interactions")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training interactions and later test pairs, then read both splits back."""
    store = Store(spark, new_scratch_location(spark))
    jobs.split_feedback(spark, FEEDBACK.location(data_dir), store.root, CUTOFF)
    splits = union_by_name(
        store.read(split).withColumn("split", F.lit(split))
        for split in ("train", "test")
    )
    return splits.select("user_id", "item_id", "split", "weight", "ts")


def feedback_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, unmatched, late and duplicate feedback by arrival date."""
    tables = [table.load(spark, data_dir) for table in (FEEDBACK, TITLES, VIEWERS)]
    return monitoring.build_quality_report(*tables)


def bulk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with implausibly many titles, such as crawlers and list importers."""
    return monitoring.find_bulk_accounts(FEEDBACK.load(spark, data_dir))


def feedback_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month drift in the distribution of views across titles."""
    return monitoring.compute_monthly_drift(FEEDBACK.load(spark, data_dir))


def approx_feedback_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of history length, audience size, weight and arrival delay."""
    return monitoring.estimate_quantiles(FEEDBACK.load(spark, data_dir))


def approx_title_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's monthly and overall audience size from stored sketches."""
    store = Store(spark, new_scratch_location(spark))
    jobs.sketch_audiences(spark, FEEDBACK.location(data_dir), store.root)
    sketches = store.read("sketches")
    by_month = monitoring.estimate_monthly_audiences(sketches)
    overall = monitoring.estimate_audiences_between(sketches).withColumn(
        "month", F.lit("all")
    )
    return union_by_name(
        [by_month.withColumn("month", month_label(F.col("month"))), overall]
    )


def next_title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles that users most often start after each title."""
    return habits.compute_top_next_titles(FEEDBACK.load(spark, data_dir))


def viewer_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most watched tags."""
    return habits.build_tag_profiles(
        materialize_user_item_pairs(spark, data_dir), TITLES.load(spark, data_dir)
    )


def co_watch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between co-watched titles, with one or two antecedent titles."""
    return habits.mine_co_watch_rules(materialize_user_item_pairs(spark, data_dir))


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that is active in each later month."""
    return retention(FEEDBACK.load(spark, data_dir), VIEWERS.load(spark, data_dir))
